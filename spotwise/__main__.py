"""Build the published spot table: ``python -m spotwise FOLDER``.

The table is published even when its rows break an assertion; the exit status is then 1,
so that a scheduler sees the build as failed.
"""

from __future__ import annotations

import sys
import warnings

from pyspark.sql import SparkSession

from spotwise.plans.pipeline import ChecksFailed, pipeline_for


def main(arguments: list[str]) -> int:
    if len(arguments) != 1:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("spotwise").getOrCreate()
    warnings.simplefilter("ignore", ChecksFailed)
    result = pipeline_for(spark, arguments[0], fresh=True).build()
    print(f"Published {result.mart_location}; {result.failed_checks} checks failed")
    return 0 if result.quality_passed else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
