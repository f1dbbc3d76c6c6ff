"""Feeds read as streams give the batch results, across a stop and late rows."""

from __future__ import annotations

import dataclasses
import datetime

import compare
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise import schemas
from spotwise.operators import reconcile, staging
from spotwise.operators.unify import unify_markets
from spotwise.plans import jobs
from spotwise.sources.feeds import FeedPaths
from spotwise.sources.tables import TableStore
from spotwise.streaming import feeds as streams
from spotwise.streaming import retractions


def test_registered_streams_equal_batch_jobs(spark):
    folder = data_dir("sf0.01")
    mart = compare.spark_rows(jobs.stream_spots_mart(spark, folder))
    assert compare.diff_bags(mart, compare.spark_rows(jobs.build_spots_mart(spark, folder))) is None
    audit = compare.spark_rows(jobs.stream_provider_audit(spark, folder))
    assert compare.diff_bags(audit, compare.spark_rows(jobs.delivery_history_audit(spark, folder))) is None
    # A second run finds nothing new and returns the same rows.
    assert compare.diff_bags(compare.spark_rows(jobs.stream_spots_mart(spark, folder)), mart) is None


def test_stop_restart_and_late_rows(spark, scratch_dir):
    folder = data_dir("sf0.01")
    given = FeedPaths.in_folder(folder)
    source = f"{scratch_dir}/stream_source"
    paths = FeedPaths(
        feed_brasil=f"{source}/feed_brasil",
        feed_mexico=f"{source}/feed_mexico",
        ref_canales=given.ref_canales,
        ref_marcas=given.ref_marcas,
        feed_lines=given.feed_lines,
    )
    raws = {m: given.raw(spark, m) for m in ("BRASIL", "MEXICO")}
    ids = {m: sorted(r[0] for r in raws[m].select("archivo_fuente").distinct().collect()) for m in raws}
    target = {"BRASIL": paths.feed_brasil, "MEXICO": paths.feed_mexico}

    def held_back(m):
        # One whole middle delivery and half of the newest arrive late.
        middle, newest = ids[m][len(ids[m]) // 2], ids[m][-1]
        return (F.col("archivo_fuente") == middle) | (
            (F.col("archivo_fuente") == newest) & (F.hash(*raws[m].columns) % 2 != 0)
        )

    for m, raw in raws.items():
        raw.where(~held_back(m)).repartition(4).write.parquet(target[m])
    landing = streams.StreamLanding(spark, paths, f"{scratch_dir}/stream_state", max_files_per_trigger=1)
    streams.stream_spots_mart(landing, TableStore(spark, f"{scratch_dir}/stream_tables_1"))
    first_audit = compare.spark_rows(streams.stream_provider_audit(landing, f"{scratch_dir}/audit_state"))
    assert first_audit
    # Then the rest arrives, older rows after newer ones, and a new run resumes.
    for m, raw in raws.items():
        raw.where(held_back(m)).repartition(3).write.mode("append").parquet(target[m])
    restarted = streams.StreamLanding(spark, paths, f"{scratch_dir}/stream_state", max_files_per_trigger=2)
    mart = streams.stream_spots_mart(restarted, TableStore(spark, f"{scratch_dir}/stream_tables_2"))
    assert compare.diff_bags(compare.spark_rows(mart), compare.spark_rows(jobs.build_spots_mart(spark, folder))) is None
    for m in raws:
        landed = restarted.landed_raw(m)
        assert compare.diff_bags(compare.spark_rows(landed.select(*raws[m].columns)), compare.spark_rows(raws[m])) is None
    audit = streams.stream_provider_audit(restarted, f"{scratch_dir}/audit_state")
    assert compare.diff_bags(
        compare.spark_rows(audit), compare.spark_rows(jobs.delivery_history_audit(spark, folder))
    ) is None
    # A round with nothing new keeps the same results.
    again = streams.stream_provider_audit(restarted, f"{scratch_dir}/audit_state")
    assert compare.diff_bags(compare.spark_rows(again), compare.spark_rows(audit)) is None
    assert audit.columns == ["mercado", "previous", "newest", "previous_spots", "confirmed", "aged_out", "retracted", "new_spots"]
    assert set(schemas.names(schemas.MART)) == set(mart.columns)


def retracted_between(rows):
    """Spots of each delivery that the market's next one lacks, but for its first day."""
    expected = set()
    for market in {r.mercado for r in rows}:
        held = {}
        for r in rows:
            if r.mercado == market:
                held.setdefault(r.archivo_fuente, set()).add((r.fecha_emision, r.hora_emision, r.canal_raw, r.marca_raw, r.version_key, r.duration_key))
        order = sorted(held)
        for previous, newest in zip(order, order[1:]):
            first_day = min(s[0] for s in held[previous] if s[0])
            expected |= {(market, previous, newest, *s) for s in held[previous] - held[newest] if s[0] != first_day}
    return expected


def test_retraction_alerts_follow_late_rows_and_a_restart(spark, scratch_dir):
    given = FeedPaths.in_folder(data_dir("sf0.001"))
    source, root = f"{scratch_dir}/watched", f"{scratch_dir}/watch_state"
    paths = dataclasses.replace(given, feed_brasil=f"{source}/feed_brasil", feed_mexico=f"{source}/feed_mexico")
    target = {"BRASIL": paths.feed_brasil, "MEXICO": paths.feed_mexico}
    raws = {m: given.raw(spark, m) for m in target}

    def standing():
        landing = streams.StreamLanding(spark, paths, root, max_files_per_trigger=1)
        retractions.watch_retractions(landing, f"{root}/retractions")
        found = [tuple(r) for r in retractions.standing_alerts(spark, f"{root}/retractions").collect()]
        arrived = [staging.stage(spark.read.schema(raws[m].schema).parquet(target[m]), m, None, dedup=False) for m in target]
        assert len(found) == len(set(found)) and set(found) == retracted_between(reconcile.with_spot_key(unify_markets(*arrived)).collect())
        return set(found)

    # A delivery from the middle and a third of all other rows arrive late.
    late = {}
    for m, raw in raws.items():
        ids = sorted(r[0] for r in raw.select("archivo_fuente").distinct().collect())
        late[m] = (F.col("archivo_fuente") == ids[1]) | (F.xxhash64(*raw.columns) % 3 == 0)
        raw.where(~late[m]).repartition(2).write.parquet(target[m])
    early = standing()
    for m, raw in raws.items():
        raw.where(late[m]).write.mode("append").parquet(target[m])
    settled = standing()
    assert early - settled and settled - early
    given_out = spark.read.schema(retractions.ALERTS).parquet(f"{root}/retractions/alerts")
    assert given_out.where("given < 0").count() > 0
    count = given_out.count()
    assert standing() == settled and spark.read.parquet(f"{root}/retractions/alerts").count() == count


def test_a_batch_that_runs_again_gives_its_alerts_once(spark, scratch_dir):
    root = f"{scratch_dir}/repeated_batch"

    def arrive(batch, *rows):
        spots = [("BRASIL", delivery, day, "10:00:00", channel, "BRAND", "", 20, day is not None) for delivery, day, channel in rows]
        arrived = spark.createDataFrame(spots, f"mercado string, archivo_fuente string, {retractions.SPOT}, is_spot boolean")
        retractions._give_alerts(spark, root, arrived, batch)
        return sorted((r.previous, r.newest, r.canal_raw) for r in retractions.standing_alerts(spark, root).collect())

    first, second = datetime.date(2025, 6, 1), datetime.date(2025, 6, 2)
    early = [("1", first, "A"), ("1", second, "B"), ("1", second, "C"), ("3", second, "C")]
    assert arrive(0, *early) == arrive(0, *early) == [("1", "3", "B")]
    # A late delivery without a readable row stands between the two others.
    between = [("2", None, None)]
    assert arrive(1, *between) == arrive(1, *between) == [("1", "2", "B"), ("1", "2", "C")]
    late = [("2", second, "B")]
    # B aired on the first day of the late delivery, so the next one need not hold it.
    assert arrive(2, *late) == arrive(2, *late) == [("1", "2", "C")]
