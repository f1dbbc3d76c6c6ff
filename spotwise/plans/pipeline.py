"""The spot pipeline as a chain of materialised layers.

``build`` writes every layer to the dataset's table store and reads it back before the next
one runs, so each stays inspectable. Jobs that need only the reconciled spots or the published
table get them without the layers in between. A written table is also the lineage cut: a lost
executor recomputes from the last one, not from the raw history.

Full-size shuffles: dealing rows by spot and the range partitioning of the mart write;
with every layer written, repeat removal and reconciliation shuffle separately. Everything
else is either narrow or a partial aggregation whose shuffle carries a few rows per partition.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas, session
from spotwise.operators import enrich, quality, reconcile, staging
from spotwise.operators.unify import unify_markets
from spotwise.sources import ingest
from spotwise.sources.feeds import FeedPaths, scan_lookup
from spotwise.sources.tables import TableStore

MARKETS = ("BRASIL", "MEXICO")

# Mart files are clustered by these columns within each air day, so Parquet
# statistics let a reader skip files for a market, medium or daypart.
MART_PARTITION = "fecha_emision"
MART_CLUSTER = ["mercado", "medio", "segmento_horario"]
# Range partitioning also splits on the air time and names, so one busy day (or one
# busy market-medium-daypart cell) is spread over many tasks instead of one.
MART_RANGE = [MART_PARTITION, *MART_CLUSTER, "hora_emision", "canal_raw", "marca_raw"]
MART_MAX_RECORDS_PER_FILE = "2000000"

LAYER_SCHEMAS: dict[str, T.StructType] = {
    "stage_brasil": schemas.STAGED_BRASIL,
    "stage_mexico": schemas.STAGED_MEXICO,
    "unify_markets": schemas.UNIFIED,
    "reconcile_deliveries": schemas.VALIDATED,
    "assign_dayparts": schemas.DAYPARTED,
    "impute_costs": schemas.COSTED,
    "normalize_channels": schemas.CHANNELED,
    "normalize_brands": schemas.BRANDED,
    "build_spots_mart": schemas.MART,
    "reconcile_history": schemas.VALIDATED,
    "build_spots_history": schemas.MART,
}


def mart_layout(published: DataFrame) -> DataFrame:
    """Rows in the order the mart is written: range-partitioned so each task writes
    a slice of days, and sorted within each day by the cluster columns."""
    return published.repartitionByRange(*MART_RANGE).sortWithinPartitions(MART_PARTITION, *MART_CLUSTER, "hora_emision")


def enrich_reconciled(reconciled: DataFrame, ref_canales: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """Dayparts, cost estimates and dictionary names of reconciled spots, projected
    to the published columns. ``reconciled`` is read twice (for the means and for
    the rows), so it should be a written table."""
    dayparted = enrich.assign_dayparts(reconciled)
    costed = enrich.impute_costs(dayparted, enrich.cost_means_by_level(dayparted))
    branded = enrich.normalize_brands(enrich.normalize_channels(costed, ref_canales), ref_marcas)
    return enrich.mart_projection(branded)


def write_mart(published: DataFrame, location: str) -> None:
    mart_layout(published).write.mode("errorifexists").partitionBy(MART_PARTITION).option(
        "maxRecordsPerFile", MART_MAX_RECORDS_PER_FILE
    ).parquet(location)


def stage_name(market: str) -> str:
    return f"stage_{market.lower()}"


class ChecksFailed(UserWarning):
    """A spot table was published although some of its rows break an assertion."""


@dataclass
class BuildResult:
    mart_location: str
    quality_passed: bool
    failed_checks: int


class SpotsPipeline:
    """Builds the layers of one dataset on demand, each at most once per instance."""

    def __init__(
        self,
        spark: SparkSession,
        paths: FeedPaths,
        store: TableStore,
        reuse: bool = False,
        state_root: str | None = None,
        landing: str | None = None,
        before: dict[str, str] | None = None,
    ):
        """``reuse=True`` takes a layer already in ``store`` instead of building it
        again; only safe when the store belongs to exactly these inputs.
        ``state_root`` holds state that outlives one set of inputs. ``landing`` names
        the table of loaded delivery files whose rows join the raw feeds. ``before``
        maps a market to a delivery: it and later ones are left out."""
        self.spark = session.configure(spark)
        self.paths = paths
        self.store = store
        self.reuse = reuse
        self.state_root = state_root or store.root
        self.landing = landing
        self.before = before or {}
        self._built: set[str] = set()

    def _have(self, *names: str) -> bool:
        if all(n in self._built for n in names):
            return True
        if self.reuse and all(self.store.exists(n) for n in names):
            self._built.update(names)
            return True
        return False

    # -- plumbing ------------------------------------------------------------------
    def _read(self, name: str) -> DataFrame:
        schema = LAYER_SCHEMAS.get(name)
        df = self.store.read(name, schema)
        return df.select(*schemas.names(schema)) if schema is not None else df

    def _layer(self, name: str, build, **write_args) -> DataFrame:
        if not self._have(name):
            self.store.write(build(), name, **write_args)
            self._built.add(name)
        return self._read(name)

    def raw(self, market: str) -> DataFrame:
        feed = self.paths.raw(self.spark, market)
        rows = feed.unionByName(ingest.raw_feed(self.spark, self.landing, market)) if self.landing else feed
        return rows.where(F.col("archivo_fuente") < self.before[market]) if market in self.before else rows

    def lookup(self, kind: str) -> DataFrame:
        path = self.paths.ref_canales if kind == "canales" else self.paths.ref_marcas
        return scan_lookup(self.spark, path, kind)

    # -- layers --------------------------------------------------------------------
    def staged(self, market: str) -> DataFrame:
        name = stage_name(market)
        if not self._have(name, f"{name}_quarantine"):
            rows = staging.ROWS[market](self.raw(market)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.store.write(staging.accepted(rows, market), name)
                self.store.write(staging.quarantined(rows, market), f"{name}_quarantine")
            finally:
                rows.unpersist()
            self._built.update([name, f"{name}_quarantine"])
        return self._read(name)

    def quarantine(self, market: str) -> DataFrame:
        self.staged(market)
        return self.store.read(f"{stage_name(market)}_quarantine")

    def unified(self) -> DataFrame:
        def build() -> DataFrame:
            # The markets are staged independently, so their jobs are submitted
            # together and share the cluster instead of running one after the other.
            with ThreadPoolExecutor(max_workers=len(MARKETS)) as pool:
                staged = list(pool.map(self.staged, MARKETS))
            return unify_markets(*staged)

        return self._layer("unify_markets", build)

    def cycle(self) -> DataFrame:
        def build() -> DataFrame:
            if self._have("unify_markets"):
                return reconcile.audit_cycle(self.unified())
            # Repeats change neither the deliveries nor their air days.
            return reconcile.audit_cycle(unify_markets(*[staging.stage(self.raw(m), m, dedup=False) for m in MARKETS]))

        return self._layer("audit_cycle", build)

    def reconciled(self) -> DataFrame:
        """Built from the unified layer where there is one, else from the raw feeds with one
        shuffle of the spots."""

        def reconcile_market(market: str) -> DataFrame:
            return reconcile.reconcile_deliveries(unify_markets(staging.stage(self.raw(market), market, by_spot=True)), self.cycle())

        def build() -> DataFrame:
            if self._have("unify_markets"):
                return reconcile.reconcile_deliveries(self.unified(), self.cycle())
            return reduce(DataFrame.unionByName, map(reconcile_market, MARKETS))

        return self._layer("reconcile_deliveries", build)

    def dayparted(self) -> DataFrame:
        return self._layer("assign_dayparts", lambda: enrich.assign_dayparts(self.reconciled()))

    def cost_means(self) -> DataFrame:
        return self._layer("cost_means_by_level", lambda: enrich.cost_means_by_level(self.dayparted()))

    def costed(self) -> DataFrame:
        return self._layer("impute_costs", lambda: enrich.impute_costs(self.dayparted(), self.cost_means()))

    def channeled(self) -> DataFrame:
        return self._layer(
            "normalize_channels", lambda: enrich.normalize_channels(self.costed(), self.lookup("canales"))
        )

    def branded(self) -> DataFrame:
        return self._layer(
            "normalize_brands", lambda: enrich.normalize_brands(self.channeled(), self.lookup("marcas"))
        )

    def mart(self) -> DataFrame:
        """The published table. Layers that are not built yet are computed on the way, but
        only the reconciled spots are written; ``build`` writes them all."""

        def build() -> DataFrame:
            if self._have("normalize_brands"):
                return mart_layout(enrich.mart_projection(self.branded()))
            return mart_layout(enrich_reconciled(self.reconciled(), self.lookup("canales"), self.lookup("marcas")))

        mart = self._layer(
            "build_spots_mart",
            build,
            partition_by=[MART_PARTITION],
            options={"maxRecordsPerFile": MART_MAX_RECORDS_PER_FILE},
            properties={"partitioned_by": [MART_PARTITION], "clustered_by": MART_CLUSTER},
        )
        # One manifest write records every layer built so far for other applications.
        self.store.flush()
        return mart

    def history(self, n_deliveries: int | None = None) -> DataFrame:
        """The spot table over every delivery, not only the audit cycle, or over each
        market's newest ``n_deliveries``: with two it equals ``mart``, but the layers in
        between are not kept. A store holds one of these tables."""

        def reconcile_market(market: str) -> DataFrame:
            # Repeats and earlier reports of a spot are dropped after one shuffle.
            rows = staging.stage(self.raw(market), market, n_deliveries, by_spot=True)
            aired = staging.stage(self.raw(market), market, n_deliveries, dedup=False)
            return reconcile.reconcile_history(unify_markets(rows), unify_markets(aired))

        reconciled = self._layer("reconcile_history", lambda: reduce(DataFrame.unionByName, map(reconcile_market, MARKETS)))
        history = self._layer(
            "build_spots_history",
            lambda: mart_layout(enrich_reconciled(reconciled, self.lookup("canales"), self.lookup("marcas"))),
            partition_by=[MART_PARTITION],
            options={"maxRecordsPerFile": MART_MAX_RECORDS_PER_FILE},
        )
        self.store.flush()
        return history

    def mart_location(self) -> str:
        self.mart()
        location = self.store.location("build_spots_mart")
        assert location is not None
        return location

    def quality(self) -> DataFrame:
        def build() -> DataFrame:
            tables = {
                "stage_brasil": self.staged("BRASIL"),
                "stage_mexico": self.staged("MEXICO"),
                "unify_markets": self.unified(),
                "reconcile_deliveries": self.reconciled(),
                "assign_dayparts": self.dayparted(),
                "impute_costs": self.costed(),
                "normalize_channels": self.channeled(),
                "normalize_brands": self.branded(),
                "build_spots_mart": self.mart(),
            }
            return quality.quality_report(tables).coalesce(1)

        report = self._layer("quality_report", build)
        if not self._have("build_status"):
            failed = report.where(F.col("failures") > 0).count()
            status = self.spark.createDataFrame([(failed == 0, failed)], "passed boolean, failed_checks long")
            self.store.write(status, "build_status")
            self._built.add("build_status")
            self.store.flush()
        return report

    def build(self) -> BuildResult:
        """The whole chain, then the quality report. The table is published either way; the
        result and a ``ChecksFailed`` warning tell the caller about failed checks."""
        # Each layer is built from the one before it.
        self.unified()
        self.branded()
        location = self.mart_location()
        self.quality()
        status = self.store.read("build_status").first()
        if not status.passed:
            warnings.warn(f"{status.failed_checks} checks failed on the tables under {location}", ChecksFailed, stacklevel=2)
        return BuildResult(location, status.passed, status.failed_checks)


_PIPELINES: dict[tuple[str, str, str], SpotsPipeline] = {}


def pipeline_for(spark: SparkSession, folder: str, fresh: bool = False, loaded: bool | None = None) -> SpotsPipeline:
    """The pipeline over the raw tables in ``folder``.

    Its layers live in a build folder named by a fingerprint of the input files, so
    a later job, in this application or another one, reuses the layers built from
    the same inputs, and changed inputs get a build of their own. ``fresh=True``
    builds every layer again. ``state_root`` (by input folder only) holds what must
    survive input changes: landing tables, journals, stream checkpoints.

    ``loaded=True`` adds the deliveries that ``ingest_deliveries`` has loaded to the raw
    feeds. By default the session's setting ``spotwise.loaded_deliveries`` decides.
    """
    session.configure(spark)
    paths = FeedPaths.in_folder(folder)
    state_root = session.dataset_root(spark, folder)
    if loaded is None:
        loaded = spark.conf.get(session.LOADED_CONF, "false") == "true"
    landing = f"{state_root}/landing" if loaded else None
    inputs = [paths.feed_brasil, paths.feed_mexico, paths.ref_canales, paths.ref_marcas]
    fingerprint = session.input_fingerprint(spark, inputs + ([f"{landing}/runs"] if landing else []))
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), fingerprint)
    if fresh or key not in _PIPELINES:
        store = TableStore(spark, f"{state_root}/builds/{fingerprint}")
        _PIPELINES[key] = SpotsPipeline(spark, paths, store, reuse=not fresh, state_root=state_root, landing=landing)
    return _PIPELINES[key]
