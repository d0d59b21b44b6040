"""Session settings the library relies on, and where it may keep scratch state.

JSON readings may repeat a key inside one object; like Python's ``json`` module
the library keeps the last occurrence, which Spark's VARIANT parser does only
when ``spark.sql.variant.allowDuplicateKeys`` is on.  The setting is captured
when a parse expression is built, so :func:`configure` must run before the
DataFrames are defined.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session setting naming the folder that jobs write their outputs under.
OUTPUT_ROOT_CONF = "fleetreport.output.root"

# Settings applied by configure(); values chosen for large daily batches.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark lists the files of every streaming batch again, by default with one task for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's JSON handling and writers need."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Jobs run within give a task as many small files as make up a normal share of the input.

    Spark otherwise counts 4 MB for opening a file, so a task takes 32 of them however little they hold.
    """
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(64 * 1024))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_setting(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir``, or the folder given to ``SparkContext.setCheckpointDir``; None when neither is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's outputs, on storage the whole cluster shares.

    Taken from ``fleetreport.output.root``, else below ``spark.checkpoint.dir``.
    Only a local-mode session, where driver and executors share one machine,
    may fall back to a new temporary folder.
    """
    run = f"{purpose}-{uuid.uuid4().hex[:12]}"
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or checkpoint_setting(spark)
    if base:
        return f"{base.rstrip('/')}/fleetreport/{run}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"fleetreport-{purpose}-")
    raise RuntimeError(f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a shared folder before writing outputs")
