"""Rankings over aggregated members (brands, sectors, channel groups).

Top-k keeps at most ``k`` rows per partition before any exchange. A full ranking with
running totals sorts members with a range partitioning, numbers rows inside each
partition, and adds the counts and sums of the partitions before it, so no single
task ever holds all members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def member_order(measure: str, member: str) -> list[Column]:
    """Measure descending (NULL last), then name ascending in binary text order."""
    return [F.col(measure).desc_nulls_last(), F.col(member).asc()]


def top_k(members: DataFrame, member: str, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` best members (NULL names left out) with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its own k best,
    so only ``k`` rows per partition reach the final task.
    """
    best = members.where(F.col(member).isNotNull()).orderBy(*member_order(measure, member)).limit(k)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*member_order(measure, member))).cast("long")
    )


def top_k_per_group(members: DataFrame, group: str, member: str, measure: str, k: int = 10) -> DataFrame:
    """``top_k`` inside each ``group``; the filtered row number lets Spark limit each
    group to ``k`` rows before the shuffle."""
    w = Window.partitionBy(group).orderBy(*member_order(measure, member))
    ranked = members.where(F.col(member).isNotNull()).withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k)


def rank_with_running_total(members: DataFrame, order: list[Column], measure: str) -> DataFrame:
    """Adds ``rank`` (1, 2, 3 without gaps in ``order``) and ``running_total`` (the sum
    of ``measure`` over ranks 1 to this one, NULLs skipped).

    The sorted members are checkpointed so the per-partition offsets and the rows they
    are added to come from the same partitioning. Only one row per partition (its row
    count and sum) is collected.
    """
    spark = members.sparkSession
    tagged = (
        members.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    summary = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(measure).cast("double")).alias("_s"))
        .collect()
    )
    offsets, rows_before, sum_before = [], 0, 0.0
    for row in sorted(summary, key=lambda r: r["_part"]):
        offsets.append((row["_part"], rows_before, sum_before))
        rows_before += row["_n"]
        sum_before += row["_s"] or 0.0
    offset_df = spark.createDataFrame(offsets, "_part int, _rows_before long, _sum_before double")
    w = Window.partitionBy("_part").orderBy("_pos")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offset_df), "_part", "left")
    out = out.withColumn("rank", (F.col("_rows_before") + F.row_number().over(w)).cast("long")).withColumn(
        "running_total",
        F.col("_sum_before") + F.coalesce(F.sum(F.col(measure).cast("double")).over(running), F.lit(0.0)),
    )
    return out.drop("_part", "_pos", "_rows_before", "_sum_before")
