"""Versioned tables: every write lands in a new folder and is then registered.

A table name maps to its latest registered folder. Registrations are recorded in a
manifest by ``flush`` (a build flushes once its published table is written), so a
write that stops half-way is never visible, a rerun simply registers a new complete
version, another application finds every recorded table, and no file of an earlier
version is ever removed.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise.session import path_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("properties", T.StringType()),
    ]
)


def _version_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Tables of one dataset under ``root``; ``root/_manifest`` lists their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._known: dict[str, dict] = {}
        self._pending: list[dict] = []
        self._listed: dict[str, dict] | None = None
        self._lock = threading.Lock()

    # -- writing -------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        options: dict[str, str] | None = None,
        properties: dict | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder."""
        location = f"{self.root}/{name}/{_version_id()}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(location)
        self.register(name, location, fmt, df.schema, properties)
        return location

    def register(
        self, name: str, location: str, fmt: str, schema: T.StructType, properties: dict | None = None
    ) -> None:
        entry = {
            "table_name": name,
            "location": location,
            "format": fmt,
            "written_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            "schema_json": schema.json(),
            "properties": json.dumps(properties or {}, sort_keys=True),
        }
        with self._lock:
            self._known[name] = entry
            self._pending.append(entry)

    def flush(self) -> None:
        """Record the pending registrations. Each flush writes a folder of its own
        under the manifest, so concurrent writers never share an output folder."""
        with self._lock:
            if not self._pending:
                return
            rows = [tuple(e[f.name] for f in MANIFEST_SCHEMA.fields) for e in self._pending]
            self._pending = []
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.manifest_path}/{_version_id()}"
        )

    # -- reading -------------------------------------------------------------------
    def entry(self, name: str) -> dict | None:
        if name in self._known:
            return self._known[name]
        if self._listed is None:
            self._listed = self._latest_entries()
        entry = self._listed.get(name)
        if entry is not None:
            self._known[name] = entry
        return entry

    def _latest_entries(self) -> dict[str, dict]:
        """The latest registered version of every table (one small read)."""
        if not path_exists(self.spark, self.manifest_path):
            return {}
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(self.manifest_path)
        rows = manifest.collect()
        latest: dict[str, dict] = {}
        for row in rows:
            e = row.asDict()
            best = latest.get(e["table_name"])
            if best is None or (e["written_at"], e["location"]) > (best["written_at"], best["location"]):
                latest[e["table_name"]] = e
        return latest

    def location(self, name: str) -> str | None:
        entry = self.entry(name)
        return entry["location"] if entry else None

    def stored_schema(self, name: str) -> T.StructType | None:
        entry = self.entry(name)
        return T.StructType.fromJson(json.loads(entry["schema_json"])) if entry else None

    def read(self, name: str, schema: T.StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
        entry = self.entry(name)
        if entry is None:
            raise KeyError(f"table {name!r} has not been written under {self.root}")
        reader = self.spark.read.format(entry["format"])
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load(entry["location"])

    def exists(self, name: str) -> bool:
        return self.entry(name) is not None
