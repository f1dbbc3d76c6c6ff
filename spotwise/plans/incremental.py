"""Keeping the spot table current one delivery at a time.

Only a market's two newest deliveries decide its spots, so applying a new delivery
needs that delivery's raw rows and the staged rows of the delivery before it, never
the whole raw history: the delivery is staged alone (a filter on its id, which a feed
partitioned by delivery prunes to one folder), reconciled with the stored previous
delivery by spot key, and the table follows from both markets' reconciled spots, so
cost estimates and dictionary names are recomputed as a full build would. It is written
after the last delivery of a run and worked out from the stored spots before that.

A journal table records every applied delivery with the folders it wrote; appending
its row is the last step of applying a delivery. Deliveries arrive in several batches, so
the journal also keeps how many raw rows each had: a delivery in the journal is applied
again only when it has grown since. A run after a stop resumes at the first delivery
missing from the journal.
Every attempt writes to folders of its own, so a stopped attempt leaves nothing that
a later one reads.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas
from spotwise.operators import reconcile, staging
from spotwise.operators.unify import unify_markets
from spotwise.plans.pipeline import MARKETS, enrich_reconciled, write_mart
from spotwise.session import input_fingerprint, path_exists
from spotwise.sources.feeds import FeedPaths, scan_lookup

JOURNAL = T.StructType(
    [
        T.StructField("mercado", T.StringType()),
        T.StructField("archivo_fuente", T.StringType()),
        T.StructField("staged_path", T.StringType()),
        T.StructField("reconciled_path", T.StringType()),
        T.StructField("mart_path", T.StringType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("names_version", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
    ]
)


class IncrementalMart:
    """The spot table of one dataset, refreshed delivery by delivery under ``root``."""

    def __init__(self, spark: SparkSession, paths: FeedPaths, root: str):
        self.spark = spark
        self.paths = paths
        self.root = root.rstrip("/")
        self.journal_path = f"{self.root}/journal"

    def journal(self) -> list[dict]:
        """Applied deliveries, oldest first (one row per market and delivery)."""
        if not path_exists(self.spark, self.journal_path):
            return []
        rows = self.spark.read.schema(JOURNAL).parquet(self.journal_path).collect()
        return sorted((r.asDict() for r in rows), key=lambda r: (r["applied_at"], r["mercado"], r["archivo_fuente"]))

    def arrived(self) -> dict[tuple[str, str], int]:
        """Every (market, delivery) in the raw feeds with its rows, in delivery order. A
        partial aggregation on one column: a few rows per task reach the driver."""
        found = {}
        for market in MARKETS:
            counts = self.paths.raw(self.spark, market).groupBy("archivo_fuente").count().collect()
            found |= {(market, r.archivo_fuente): r["count"] for r in counts if r.archivo_fuente is not None}
        return dict(sorted(found.items(), key=lambda item: (item[0][1], item[0][0])))

    def _fresh(self, kind: str, market: str, delivery: str) -> str:
        return f"{self.root}/{kind}/{market}/{delivery}/{uuid.uuid4().hex}"

    def apply(self, market: str, delivery: str, raw_rows: int, journal: list[dict], write_table: bool = True) -> dict:
        """Apply one delivery and append its journal row. ``raw_rows`` was counted before,
        so rows that arrive meanwhile make a later run apply the delivery again. Without
        ``write_table``, ``table`` works the table out from the stored spots."""
        raw = self.paths.raw(self.spark, market).where(F.col("archivo_fuente") == delivery)
        staged_path = self._fresh("staged", market, delivery)
        staging.stage(raw, market, n_deliveries=None).write.parquet(staged_path)

        applied = {r["archivo_fuente"]: r for r in journal if r["mercado"] == market}
        staged_paths = {d: r["staged_path"] for d, r in applied.items()}
        staged_paths[delivery] = staged_path
        cycle_ids = sorted(staged_paths)[-2:]
        staged_schema = staging.STAGED_SCHEMAS[market]
        cycle_rows = [self.spark.read.schema(staged_schema).parquet(staged_paths[d]) for d in cycle_ids]
        stacked = cycle_rows[0] if len(cycle_rows) == 1 else cycle_rows[0].unionByName(cycle_rows[1])
        unified = unify_markets(stacked)
        reconciled_path = self._fresh("reconciled", market, delivery)
        reconcile.reconcile_deliveries(unified, reconcile.audit_cycle(unified)).write.parquet(reconciled_path)

        return self._publish(market, delivery, raw_rows, staged_path, reconciled_path, journal, write_table)

    def names_version(self) -> str:
        """Changes whenever one of the two name dictionaries is edited."""
        return input_fingerprint(self.spark, [self.paths.ref_canales, self.paths.ref_marcas])

    def _current(self, journal: list[dict]) -> DataFrame:
        """The table that follows from the latest reconciled spots of every market."""
        latest = {r["mercado"]: r["reconciled_path"] for r in journal}
        reconciled = [self.spark.read.schema(schemas.VALIDATED).parquet(p) for p in latest.values()]
        return enrich_reconciled(
            reduce(DataFrame.unionByName, reconciled),
            scan_lookup(self.spark, self.paths.ref_canales, "canales"),
            scan_lookup(self.spark, self.paths.ref_marcas, "marcas"),
        )

    def _publish(
        self, market: str, delivery: str, raw_rows: int, staged_path: str, reconciled_path: str, journal: list[dict],
        write_table: bool = True,
    ) -> dict:
        """Write the table from both markets' reconciled spots and append the journal row."""
        names_version = self.names_version()
        mart_path = self._fresh("mart", market, delivery) if write_table else None
        if mart_path:
            write_mart(self._current([*journal, {"mercado": market, "reconciled_path": reconciled_path}]), mart_path)
        entry = {
            "mercado": market,
            "archivo_fuente": delivery,
            "staged_path": staged_path,
            "reconciled_path": reconciled_path,
            "mart_path": mart_path,
            "applied_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            "names_version": names_version,
            "raw_rows": raw_rows,
        }
        row = [tuple(entry[f.name] for f in JOURNAL.fields)]
        self.spark.createDataFrame(row, JOURNAL).coalesce(1).write.mode("append").parquet(self.journal_path)
        return entry

    def refresh(self) -> DataFrame:
        """Apply every arrived delivery that is missing from the journal or has other rows
        than it had then, and publish the stored spots again when a dictionary was edited
        since; then return the table."""
        journal = self.journal()
        done = {(r["mercado"], r["archivo_fuente"]): r["raw_rows"] for r in journal}
        waiting = [(*key, raw_rows) for key, raw_rows in self.arrived().items() if done.get(key) != raw_rows]
        for i, (market, delivery, raw_rows) in enumerate(waiting, 1):
            # Nobody reads the table between two deliveries of one run.
            journal.append(self.apply(market, delivery, raw_rows, journal, write_table=i == len(waiting)))
        if journal and journal[-1]["names_version"] != self.names_version():
            last = journal[-1]
            same = [last[k] for k in ("mercado", "archivo_fuente", "raw_rows", "staged_path", "reconciled_path")]
            journal.append(self._publish(*same, journal))
        return self.table(journal)

    def table(self, journal: list[dict] | None = None) -> DataFrame:
        journal = self.journal() if journal is None else journal
        if not journal:
            return self.spark.createDataFrame([], schemas.MART)
        written = journal[-1]["mart_path"]
        table = self.spark.read.schema(schemas.MART).parquet(written) if written else self._current(journal)
        return table.select(*schemas.names(schemas.MART))
