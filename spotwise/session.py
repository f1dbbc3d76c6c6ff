"""Session settings the jobs rely on, and where their tables live.

Tables and checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``spotwise.workspace`` when set), never to a
machine-local temporary folder. Only a session on a local master (one machine,
as in tests) that names no folder gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spotwise.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# "true" lets every job read the loaded delivery files together with the raw feeds.
LOADED_CONF = "spotwise.loaded_deliveries"

# Settings that keep the jobs' semantics independent of the cluster's defaults.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows are dealt finely and adaptive execution joins small partitions, so the rows a
    # task sorts do not grow with the input, whatever the session's number of partitions.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    # Lets adaptive execution coalesce the shuffle partitions of a persisted plan, so
    # a layer written from cached rows does not get one small file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Picking one row per key would otherwise sort each input split whole before the
    # shuffle, and a split of compressed files unpacks to gigabytes in one task.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above and make sure checkpoints have a shared home."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="spotwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
        root = root.rstrip("/") + "/spotwise"
    return root.rstrip("/")


def dataset_root(spark: SparkSession, input_dir: str) -> str:
    """A stable folder for the tables built from one input folder."""
    norm = input_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm))
    return f"{workspace_root(spark)}/datasets/{base}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written to ``path``; any other trouble is an error."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file to any storage that Spark reaches."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times), so
    tables built from the same inputs can be found again and changed inputs cannot
    be mistaken for them. Only file listings are read, never data."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            digest.update(f"{path}|missing\n".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update((entry + "\n").encode())
    return digest.hexdigest()[:16]
