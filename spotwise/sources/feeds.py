"""Readers for the raw feeds and the business-edited dictionaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotwise import schemas


def scan_deliveries(spark: SparkSession, path: str, market: str) -> DataFrame:
    """Every accumulated delivery of one market, read with its declared schema."""
    return spark.read.schema(schemas.FEED_SCHEMAS[market]).parquet(path)


def scan_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The current channel (``canales``) or brand (``marcas``) dictionary."""
    schema = {"canales": schemas.REF_CANALES, "marcas": schemas.REF_MARCAS}[kind]
    return spark.read.schema(schema).parquet(path)


def scan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines for airings in Mexico."""
    return spark.read.schema(schemas.INVOICES).parquet(f"{folder.rstrip('/')}/invoices_mexico.parquet")


@dataclass(frozen=True)
class FeedPaths:
    """Where one dataset's raw tables live."""

    feed_brasil: str
    feed_mexico: str
    ref_canales: str
    ref_marcas: str
    feed_lines: str

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        base = folder.rstrip("/")
        return cls(
            feed_brasil=f"{base}/feed_brasil.parquet",
            feed_mexico=f"{base}/feed_mexico.parquet",
            ref_canales=f"{base}/ref_canales.parquet",
            ref_marcas=f"{base}/ref_marcas.parquet",
            feed_lines=f"{base}/feed_lines.parquet",
        )

    def raw(self, spark: SparkSession, market: str) -> DataFrame:
        path = {"BRASIL": self.feed_brasil, "MEXICO": self.feed_mexico}[market]
        return scan_deliveries(spark, path, market)
