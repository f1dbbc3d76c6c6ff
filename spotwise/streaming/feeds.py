"""Raw feeds read as streams of arriving rows.

Each feed is read with ``readStream`` and its declared schema, and written to a
landing table by Spark's file sink, partitioned by delivery so that reading a
market's newest deliveries touches only their folders. The sink's commit log and the stream's
checkpoint make the landing exactly-once: after a stop, the next start resumes at the
first unprocessed input file and a batch that was cut short is redone without
doubling its rows. Rows may arrive in any order, late ones included; the published
results are derived from everything landed, so the order does not change them.

Results settle after each round of arrivals: the spot table is rebuilt through the
batch pipeline (only the two newest deliveries per market are read again), and the
provider audit recomputes only the delivery pairs whose rows changed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas
from spotwise.operators import audits, staging
from spotwise.operators.unify import unify_markets
from spotwise.plans.pipeline import MARKETS, SpotsPipeline
from spotwise.session import path_exists
from spotwise.sources.feeds import FeedPaths
from spotwise.sources.tables import TableStore

FEEDS = {"BRASIL": "feed_brasil", "MEXICO": "feed_mexico"}


def stream_source(path: str) -> str:
    """The path as a one-match glob, which the file stream source accepts whether the
    path is a single file or a folder of files."""
    base = path.rstrip("/")
    return f"{base[:-1]}[{base[-1]}]"


@dataclass
class StreamLanding:
    """Landing tables and stream checkpoints of one set of feeds under ``root``."""

    spark: SparkSession
    sources: FeedPaths
    root: str
    max_files_per_trigger: int | None = None

    def landing_path(self, market: str) -> str:
        return f"{self.root.rstrip('/')}/landing/{FEEDS[market]}"

    def checkpoint_path(self, market: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{FEEDS[market]}"

    def stream(self, market: str) -> DataFrame:
        path = {"BRASIL": self.sources.feed_brasil, "MEXICO": self.sources.feed_mexico}[market]
        reader = self.spark.readStream.schema(schemas.FEED_SCHEMAS[market])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(stream_source(path))

    def land(self) -> None:
        """Process every row that has arrived, then stop (both feeds concurrently)."""
        queries = [
            self.stream(market)
            .writeStream.format("parquet")
            .partitionBy("archivo_fuente")
            .queryName(f"land_{FEEDS[market]}")
            .option("checkpointLocation", self.checkpoint_path(market))
            .trigger(availableNow=True)
            .start(self.landing_path(market))
            for market in MARKETS
        ]
        for query in queries:
            query.awaitTermination()

    def landed(self) -> FeedPaths:
        """Where the landed feeds are, with the source's dictionaries."""
        return FeedPaths(
            feed_brasil=self.landing_path("BRASIL"),
            feed_mexico=self.landing_path("MEXICO"),
            ref_canales=self.sources.ref_canales,
            ref_marcas=self.sources.ref_marcas,
            feed_lines=self.sources.feed_lines,
        )

    def landed_raw(self, market: str) -> DataFrame:
        landed = self.landed()
        if not path_exists(self.spark, landed.feed_brasil if market == "BRASIL" else landed.feed_mexico):
            return self.spark.createDataFrame([], schemas.FEED_SCHEMAS[market])
        return landed.raw(self.spark, market)


def stream_spots_mart(landing: StreamLanding, store: TableStore) -> DataFrame:
    """Land what has arrived, then publish the spot table from the landed rows."""
    landing.land()
    pipeline = SpotsPipeline(landing.spark, landing.landed(), store)
    return pipeline.mart()


def stream_provider_audit(landing: StreamLanding, root: str) -> DataFrame:
    """Land what has arrived, then bring the audit of every consecutive pair of
    landed deliveries up to date, recomputing only the pairs that changed."""
    return ProviderAudit(landing, root).refresh()


SUMMARY = T.StructType(
    [
        T.StructField("mercado", T.StringType()),
        T.StructField("archivo_fuente", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
    ]
)
AUDIT = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("mercado", "previous", "newest")]
    + [T.StructField(c, T.LongType()) for c in ("previous_spots", "confirmed", "aged_out", "retracted", "new_spots")]
)
ROUNDS = T.StructType(
    [
        T.StructField("summary_path", T.StringType()),
        T.StructField("results_path", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


class ProviderAudit:
    """The provider audit kept current as rows land, recomputing only what changed.

    A round lands what has arrived, counts the landed rows of every delivery (a
    scan of the delivery column only) and compares them with the previous round's
    per-delivery summary. Only deliveries whose count changed are staged again, and
    only delivery pairs that involve one of them, or that are new because a delivery
    arrived between two others, are recomputed, from those deliveries' folders alone.
    Each round's summary and results go to folders of their own, and the round is
    recorded last, so a stopped round is simply redone.
    """

    def __init__(self, landing: StreamLanding, root: str):
        self.landing = landing
        self.spark = landing.spark
        self.root = root.rstrip("/")
        self.rounds_path = f"{self.root}/rounds"

    def _last_round(self) -> dict | None:
        if not path_exists(self.spark, self.rounds_path):
            return None
        rows = self.spark.read.schema(ROUNDS).parquet(self.rounds_path).collect()
        return max((r.asDict() for r in rows), key=lambda r: r["finished_at"], default=None)

    def _staged(self, market: str, deliveries: list[str]) -> DataFrame:
        raw = self.landing.landed_raw(market).where(F.col("archivo_fuente").isin(deliveries))
        return staging.stage(raw, market, n_deliveries=None, dedup=False)

    def refresh(self) -> DataFrame:
        self.landing.land()
        last = self._last_round()
        before = (
            {(r.mercado, r.archivo_fuente): r for r in self.spark.read.schema(SUMMARY).parquet(last["summary_path"]).collect()}
            if last
            else {}
        )
        counts = {}
        for market in MARKETS:
            rows = self.landing.landed_raw(market).where(F.col("archivo_fuente").isNotNull())
            for r in rows.groupBy("archivo_fuente").count().collect():
                counts[(market, r.archivo_fuente)] = r["count"]
        touched = {md for md, n in counts.items() if md not in before or before[md].raw_rows != n}

        def pairs(deliveries: Iterable[tuple[str, str]]) -> set[tuple[str, str, str]]:
            out = set()
            for market in MARKETS:
                ids = sorted(d for m, d in deliveries if m == market)
                out |= {(market, a, b) for a, b in zip(ids, ids[1:])}
            return out

        old_pairs = pairs(before)
        new_pairs = pairs(counts)
        affected = {p for p in new_pairs if p not in old_pairs or (p[0], p[1]) in touched or (p[0], p[2]) in touched}

        parts, delivered = [], []
        for market in MARKETS:
            ids = sorted({d for m, a, b in affected if m == market for d in (a, b)})
            if ids:
                parts.append(self._staged(market, ids))
                delivered += [(market, d) for d in ids]
        recomputed = None
        if parts:
            ids = self.spark.createDataFrame(delivered, "mercado string, archivo_fuente string")
            audit = audits.delivery_history_audit(unify_markets(*parts), ids)
            wanted = self.spark.createDataFrame(sorted(affected), "mercado string, previous string, newest string")
            recomputed = audit.join(F.broadcast(wanted), ["mercado", "previous", "newest"], "left_semi")
        kept = self.spark.createDataFrame([], AUDIT)
        if last:
            keep = self.spark.createDataFrame(
                sorted(new_pairs - affected) or [], "mercado string, previous string, newest string"
            )
            kept = self.spark.read.schema(AUDIT).parquet(last["results_path"]).join(
                F.broadcast(keep), ["mercado", "previous", "newest"], "left_semi"
            )
        results = kept if recomputed is None else kept.unionByName(recomputed.select(*kept.columns))

        round_id = uuid.uuid4().hex
        summary_path = f"{self.root}/summary/{round_id}"
        results_path = f"{self.root}/results/{round_id}"
        summary_rows = [(m, d, counts[(m, d)]) for (m, d) in sorted(counts)]
        self.spark.createDataFrame(summary_rows, SUMMARY).coalesce(1).write.parquet(summary_path)
        results.coalesce(1).write.parquet(results_path)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(summary_path, results_path, now)], ROUNDS).coalesce(1).write.mode(
            "append"
        ).parquet(self.rounds_path)
        return self.spark.read.schema(AUDIT).parquet(results_path)
