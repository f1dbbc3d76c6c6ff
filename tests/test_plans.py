"""Plan properties that matter at scale, and results that must not depend on history
older than the audit cycle or on row order."""

from __future__ import annotations

import compare
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise import schemas, session
from spotwise.operators import reconcile, staging
from spotwise.operators.unify import unify_markets
from spotwise.plans import jobs
from spotwise.plans.pipeline import SpotsPipeline, pipeline_for
from spotwise.sources import mart_io
from spotwise.sources.feeds import FeedPaths
from spotwise.sources.tables import TableStore


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_and_limit_groups_before_the_shuffle(spark):
    session.configure(spark)
    paths = FeedPaths.in_folder(data_dir("sf0.01"))
    staged = [staging.stage(paths.raw(spark, m), m) for m in ("BRASIL", "MEXICO")]
    unified = unify_markets(*staged)
    reconciled = reconcile.reconcile_deliveries(unified, reconcile.audit_cycle(unified))
    for df in [*staged, reconciled]:
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        # Rows are sorted in shuffle partitions of bounded size, never in whole input splits.
        steps = [line.strip(" :+-").split(" ")[0] for line in plan.splitlines()]
        picked = [steps[i + 1 : i + 3] for i, step in enumerate(steps) if step == "Window"]
        assert "WindowGroupLimit" not in plan and picked and all(below == ["Sort", "Exchange"] for below in picked)
    mart = jobs._mart(spark, data_dir("sf0.01"))
    for name in ["dashboard_scorecards", "hourly_heatmap", "brand_spend_concentration", "delivery_history_audit"]:
        plan = physical(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "Python" not in plan, name
    assert mart.columns == schemas.names(schemas.MART)


def test_day_range_reads_only_its_partitions(spark):
    pipe = pipeline_for(spark, data_dir("sf0.01"))
    df = mart_io.read_mart_days(spark, pipe.mart_location(), "2025-06-06", "2025-06-08")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fecha_emision" in plan
    files = set(df.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert files and all(any(f"fecha_emision=2025-06-0{d}" in f for d in (6, 7, 8)) for f in files)


def test_older_delivery_and_row_order_change_nothing(spark, scratch_dir):
    folder = data_dir("sf0.01")
    paths = FeedPaths.in_folder(folder)
    copy = f"{scratch_dir}/with_older_delivery"
    for market, name in [("BRASIL", "feed_brasil"), ("MEXICO", "feed_mexico")]:
        raw = paths.raw(spark, market)
        oldest = raw.agg(F.min("archivo_fuente")).first()[0]
        # A made-up delivery older than any real one, built from the oldest one's rows.
        older = raw.where(F.col("archivo_fuente") == oldest).withColumn("archivo_fuente", F.lit("19990101"))
        raw.unionByName(older).orderBy(F.rand(7)).repartition(5).write.parquet(f"{copy}/{name}.parquet")
    for name, schema in [("ref_canales", schemas.REF_CANALES), ("ref_marcas", schemas.REF_MARCAS),
                         ("feed_lines", schemas.FEED_LINES)]:
        spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    expected = compare.spark_rows(jobs.build_spots_mart(spark, folder))
    got = compare.spark_rows(jobs.build_spots_mart(spark, copy))
    assert compare.diff_bags(got, expected) is None


def test_spot_key_is_unique_and_newest_rows_are_valid(spark):
    pipe = pipeline_for(spark, data_dir("sf0.01"))
    rec = reconcile.with_spot_key(pipe.reconciled())
    assert rec.groupBy(*reconcile.KEY_NAMES).count().where(F.col("count") > 1).count() == 0
    cycle = pipe.cycle()
    newest = rec.join(cycle, "mercado").where(F.col("archivo_fuente") == F.col("newest"))
    assert newest.where(~F.col("is_valid")).count() == 0
    assert pipe.reconciled().count() == pipe.costed().count()


def test_another_application_reuses_written_layers(spark):
    built = pipeline_for(spark, data_dir("sf0.01"))
    location = built.mart_location()
    # A new store object over the same folder sees only what was recorded on disk.
    later = SpotsPipeline(spark, built.paths, TableStore(spark, built.store.root), reuse=True)
    assert later.mart_location() == location
    assert later.store._pending == [] and "build_spots_mart" in later._built
    expected = compare.spark_rows(built.mart())
    assert compare.diff_bags(compare.spark_rows(later.mart()), expected) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spots_and_table_need_no_layers_in_between(spark, scratch_dir, folder):
    paths = FeedPaths.in_folder(data_dir(folder))
    short, full = (SpotsPipeline(spark, paths, TableStore(spark, f"{scratch_dir}/{kind}_{folder}")) for kind in ("short", "full"))
    full.unified()
    full.branded()
    for layer in ("cycle", "reconciled", "mart"):
        got, expected = (compare.spark_rows(getattr(pipe, layer)()) for pipe in (short, full))
        assert compare.diff_bags(got, expected) is None, layer
    assert short._built == {"audit_cycle", "reconcile_deliveries", "build_spots_mart"}
