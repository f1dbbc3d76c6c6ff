"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(``feed_brasil``, ``feed_mexico``, ``feed_lines``, ``ref_canales``, ``ref_marcas`` as
Parquet) and returns its result as a DataFrame.

Layer jobs build (or reuse, within one Spark application) the materialised pipeline
and return the written layer. Dashboard and analysis jobs read the written mart, as
a dashboard would, instead of recomputing the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.functions.dayparts import DAY
from spotwise.functions.media import CABLE
from spotwise.operators import audits, breaks, changes, cost_model, cube, enrich, invoices, metrics, outliers, quality
from spotwise.operators import restatements, staging, suggestions, unify
from spotwise.plans.incremental import IncrementalMart
from spotwise.plans.pipeline import MARKETS, SpotsPipeline, pipeline_for
from spotwise.sources import ingest, mart_io
from spotwise.sources.feeds import scan_invoices
from spotwise.sources.tables import TableStore
from spotwise.streaming import feeds as streams
from spotwise.streaming import retractions

# -- pipeline layers -----------------------------------------------------------------


def build_spots_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer and the published table, then run the quality report."""
    pipe = pipeline_for(spark, folder, fresh=True)
    pipe.build()
    return pipe.mart()


def refresh_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delivery not yet merged into the incrementally kept spot table,
    oldest first, and return the table."""
    pipe = _pipe(spark, folder)
    return IncrementalMart(spark, pipe.paths, f"{pipe.state_root}/incremental").refresh()


def _pipe(spark: SparkSession, folder: str) -> SpotsPipeline:
    return pipeline_for(spark, folder)


def stage_brasil(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).staged("BRASIL")


def stage_mexico(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).staged("MEXICO")


def unify_markets(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).unified()


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).reconciled()


def assign_dayparts(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).dayparted()


def impute_costs(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).costed()


def normalize_channels(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).channeled()


def normalize_brands(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).branded()


def audit_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).cycle().select("mercado", "previous", "newest", "first_date")


def cost_means_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).cost_means()


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the audit cycle that staging set aside because their air date or time
    text is no real value, with the raw text and the reason."""
    pipe = _pipe(spark, folder)
    parts = []
    for market in MARKETS:
        rows = pipe.quarantine(market)
        raw_time = (
            F.concat_ws(" ", F.col("fecha"), F.col("hora")) if market == "BRASIL" else F.col("hora_gmt")
        )
        parts.append(
            rows.select(
                "mercado", "archivo_fuente", raw_time.alias("raw_air_time"), "canal_raw", "marca_raw",
                "reject_reason", "updated_at",
            )
        )
    return parts[0].unionByName(parts[1])


def imputation_levels(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return enrich.imputation_levels(pipe.dayparted(), pipe.cost_means())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).quality()


def failing_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Published spots that break an assertion of the table, with the assertions they
    break. The build warns its caller with ``ChecksFailed`` when there are any."""
    pipe = _pipe(spark, folder)
    pipe.build()
    return quality.failing_rows(pipe.mart(), quality.CHECKS["build_spots_mart"])


def build_spots_history(spark: SparkSession, folder: str) -> DataFrame:
    """The spot table for every air day ever delivered."""
    return _pipe(spark, folder).history()


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).mart()


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.valid_spots(_mart(spark, folder))


# -- dashboard -----------------------------------------------------------------------


def dashboard_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scorecards(_valid(spark, folder))


def scorecards_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scorecards(_valid(spark, folder), by=["mercado"])


def filtered_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """One saved selection: Brazilian cable in primetime, valid and retracted, 16-30 s."""
    selected = metrics.filter_spots(
        _mart(spark, folder), market="BRASIL", medium=CABLE, daypart="Primetime", validity="all", bucket=2
    )
    return metrics.scorecards(selected)


def dashboard_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard for one saved selection: cable, valid and retracted."""
    return metrics.dashboard(metrics.filter_spots(_mart(spark, folder), medium=CABLE, validity="all"))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Every selection of the dashboard's filters, answered from the stored summary."""
    pipe = _pipe(spark, folder)
    if not pipe.store.exists("dashboard_summary"):
        pipe.store.write(cube.dashboard_summary(pipe.mart()), "dashboard_summary")
        pipe.store.flush()
    return cube.every_selection(pipe.store.read("dashboard_summary"))


def ad_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return breaks.ad_breaks(_valid(spark, folder))


def creative_rotation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.creative_rotation(metrics.valid_spots(build_spots_history(spark, folder)))


def false_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.false_positive_rate(_mart(spark, folder))


def provider_audit(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.false_positive_rate(_mart(spark, folder), by=["mercado", "archivo_fuente"])


def retraction_by_channel_group(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.false_positive_rate(_mart(spark, folder), by=["mercado", "grupo_canal"])


def spend_by_market_daypart(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.spend_by(_valid(spark, folder), ["mercado", "segmento_horario"])


def daily_spend_by_medium(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.spend_by(_valid(spark, folder), ["fecha_emision", "medio"])


def medium_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.medium_mix(_valid(spark, folder))


def duration_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duration_mix(_valid(spark, folder))


def duration_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duration_cumulative(_valid(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_volume(_valid(spark, folder))


def hourly_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_heatmap(_valid(spark, folder))


def top_brands_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_members(_valid(spark, folder), "marca_comercial", by_spend=True)


def top_sectors_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_members(_valid(spark, folder), "sector", by_spend=True)


def top_channels_by_spots(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_members(_valid(spark, folder), "canal_normalizado", by_spend=False)


def top_channel_groups(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_members(_valid(spark, folder), "grupo_canal", by_spend=False)


def top_brands_per_market(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_brands_per_market(_valid(spark, folder))


def real_vs_estimated_spend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.real_vs_estimated_spend(_valid(spark, folder))


def approx_distinct_brands(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_distinct_brands(_valid(spark, folder))


def approx_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.heavy_channels(_valid(spark, folder))


def price_per_second_trend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.price_per_second(_valid(spark, folder))


def brand_share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.share_of_voice(_valid(spark, folder))


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.period_summary(_valid(spark, folder))


# -- concentration and unit cost -----------------------------------------------------


def sector_spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.concentration(_valid(spark, folder), "sector", by_spend=True)


def brand_spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.concentration(_valid(spark, folder), "marca_comercial", by_spend=True)


def channel_group_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.concentration(_valid(spark, folder), "grupo_canal", by_spend=False)


def unit_cost_by_medium(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unit_cost_by_medium(_valid(spark, folder))


def unit_cost_by_daypart(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unit_cost_profile(_valid(spark, folder), "segmento_horario", DAY, "ratio_to_day")


def unit_cost_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unit_cost_top_brands(_valid(spark, folder))


def cost_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cost_coverage(_valid(spark, folder))


def learned_cost_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the cost model on donor spots, store it with its training time and its
    held-out comparison with the level means, and predict every spot without a real
    cost."""
    pipe = _pipe(spark, folder)
    mart = pipe.mart()
    model, report, _ = cost_model.train_and_store(mart, f"{pipe.store.root}/models/cost_model")
    pipe.store.write(report, "cost_model_report")
    pipe.store.flush()
    return cost_model.predictions(model, mart)


def cost_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the stored cost model next to the level means, with its
    training time and where the model is stored; a model is fitted where none is."""
    pipe = _pipe(spark, folder)
    if not pipe.store.exists("cost_model_report"):
        learned_cost_imputation(spark, folder)
    return pipe.store.read("cost_model_report")


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.cost_outliers(_pipe(spark, folder).dayparted())


# -- invoices ------------------------------------------------------------------------


def price_mexico_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Mexico's spots with invoiced costs as real ones and estimates that follow from them."""
    pipe = _pipe(spark, folder)
    pipe.store.write(invoices.with_invoiced_as_real(pipe.dayparted(), scan_invoices(spark, folder)), "invoiced_spots")
    priced = pipe.store.read("invoiced_spots", schemas.DAYPARTED)
    costed = enrich.impute_costs(priced, enrich.cost_means_by_level(priced)).where(F.col("mercado") == invoices.MARKET)
    return costed.select(
        "fecha_emision", "hora_emision", "canal_raw", "marca_raw", F.coalesce("version", F.lit("")).alias("version"),
        "duracion_programada_segundos", "medio", "segmento_horario", "is_valid",
        "costo_usd_real", "costo_usd_estimado", "costo_usd_final",
    )


def market_cost_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """The factor between Mexico's invoiced costs and the estimates it borrows."""
    pipe = _pipe(spark, folder)
    costed = invoices.with_invoiced_cost(pipe.costed(), scan_invoices(spark, folder))
    pipe.store.write(costed.where("invoiced_usd IS NOT NULL").select("mercado", "invoiced_usd", "costo_usd_estimado"), "invoiced_airings")
    return invoices.price_factor(pipe.store.read("invoiced_airings"))


def check_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.check_invoices(build_spots_history(spark, folder), scan_invoices(spark, folder))


# -- provider audits -----------------------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    pipe = _pipe(spark, folder)
    return {m: pipe.raw(m) for m in MARKETS}


def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.latest_deliveries(_raw(spark, folder))


def reaudit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.reaudit_outcomes(pipe.reconciled(), pipe.cycle())


def retracted_spots(spark: SparkSession, folder: str) -> DataFrame:
    return audits.retracted_spots(_pipe(spark, folder).reconciled())


def revised_spots(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.revised_spots(pipe.unified(), pipe.cycle())


def late_reported_spots(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.late_reported_spots(pipe.unified(), pipe.cycle())


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.key_collisions(pipe.unified(), pipe.cycle())


def _every_delivery(raw: dict[str, DataFrame]) -> DataFrame:
    return unify.unify_markets(*[staging.stage(raw[m], m, n_deliveries=None, dedup=False) for m in MARKETS])


def delivery_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return audits.delivery_history_audit(_every_delivery(raw), audits.delivery_ids(raw))


def delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return audits.delivery_coverage(_every_delivery(raw), audits.delivery_ids(raw))


def retraction_claims(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.retraction_claims(pipe.reconciled(), pipe.unified(), pipe.cycle())


def restated_spot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return restatements.restated_spot_pairs(pipe.reconciled(), pipe.unified(), pipe.cycle())


def channel_outages(spark: SparkSession, folder: str) -> DataFrame:
    return breaks.channel_outages(metrics.valid_spots(build_spots_history(spark, folder)))


def validate_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per rule; the offending raw rows are written to the raw-feed quarantine."""
    pipe = _pipe(spark, folder)
    violations = audits.raw_violations(_raw(spark, folder))
    pipe.store.write(violations, "raw_feed_quarantine")
    pipe.store.flush()
    return audits.validate_raw_feeds(pipe.store.read("raw_feed_quarantine"))


def delivery_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_repeats(_raw(spark, folder))


def classify_media(spark: SparkSession, folder: str) -> DataFrame:
    return audits.classify_media(_raw(spark, folder))


def unmapped_names(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.unmapped_names(pipe.mart(), pipe.lookup("canales"), pipe.lookup("marcas"))


def dictionary_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return suggestions.dictionary_suggestions(unmapped_names(spark, folder), pipe.lookup("canales"), pipe.lookup("marcas"))


def channel_respellings(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.channel_respellings(pipe.reconciled(), pipe.lookup("canales"))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return audits.lookup_key_conflicts(pipe.lookup("canales"), pipe.lookup("marcas"))


# -- published table I/O -------------------------------------------------------------


def read_mart_days(spark: SparkSession, folder: str) -> DataFrame:
    """Air days 6 to 8 June 2025 read back from the day-partitioned table."""
    location = _pipe(spark, folder).mart_location()
    return mart_io.read_mart_days(spark, location, "2025-06-06", "2025-06-08")


def mart_catalog(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return mart_io.mart_catalog(spark, pipe.mart_location(), pipe.store.stored_schema("build_spots_mart"))


def export_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return mart_io.export_csv(pipe.mart(), pipe.store)


def mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each market's newest delivery changed in the spot table. The version without
    those deliveries is kept next to the current one."""
    pipe = _pipe(spark, folder)
    newest = {r.mercado: r.newest for r in pipe.cycle().collect()}
    store = TableStore(spark, f"{pipe.store.root}/before_newest")
    earlier = SpotsPipeline(spark, pipe.paths, store, reuse=True, before=newest)
    versions = [(earlier, earlier.history(n_deliveries=2)), (pipe, pipe.mart())]
    for version, mart in versions:
        if not version.store.exists("day_checksums"):
            version.store.write(changes.day_checksums(mart), "day_checksums")
            version.store.flush()
    days = changes.changed_days(*[version.store.read("day_checksums") for version, _ in versions])
    return changes.mart_changes(*[mart for _, mart in versions], days)


# -- loading -------------------------------------------------------------------------


def ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery files' lines of ``feed_lines`` (files loaded before are
    skipped) and return these files' accepted data lines with their fields."""
    pipe = _pipe(spark, folder)
    lines = spark.read.schema(schemas.FEED_LINES).parquet(pipe.paths.feed_lines)
    return ingest.ingest_deliveries(spark, lines, f"{pipe.state_root}/landing")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delivery files that loading rejected, with file, line number,
    reason and text (files rejected whole list every line), and lines with text in
    place of a number."""
    ingest_deliveries(spark, folder)
    return ingest.quarantine(spark, f"{_pipe(spark, folder).state_root}/landing")


def publish_incoming_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery files not loaded yet, then publish the spot table from the raw
    feeds together with every loaded delivery. Without a new file the published table is
    read again. With ``spotwise.loaded_deliveries`` set, all other jobs read it too."""
    ingest_deliveries(spark, folder)
    return pipeline_for(spark, folder, loaded=True).mart()


# -- streams -------------------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> streams.StreamLanding:
    pipe = _pipe(spark, folder)
    return streams.StreamLanding(spark, pipe.paths, f"{pipe.state_root}/stream")


def stream_spots_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read both feeds as streams into landing tables (resuming from their
    checkpoints) and publish the spot table from the landed rows."""
    landing = _landing(spark, folder)
    return streams.stream_spots_mart(landing, TableStore(spark, f"{landing.root}/tables"))


def stream_provider_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read both feeds as streams into landing tables and audit every consecutive
    pair of landed deliveries."""
    landing = _landing(spark, folder)
    return streams.stream_provider_audit(landing, f"{landing.root}/provider_audit")


def stream_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Read both feeds as streams, alert on every retracted spot as deliveries arrive, and
    return the alerts that stand."""
    landing = _landing(spark, folder)
    retractions.watch_retractions(landing, f"{landing.root}/retraction_alerts")
    return retractions.standing_alerts(spark, f"{landing.root}/retraction_alerts")
