"""Readers for the tables the jobs consume, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetreport.session import configure

TABLES = (
    "telemetry_messages",
    "customers",
    "fleet_groups",
    "parameter_catalogue",
    "staged_lines",
    "file_notices",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table just read over all cores when it has fewer splits than the cluster has cores.

    Per-row JSON parsing is the heavy part of most jobs; a small input stored
    in few row groups would otherwise run on a few cores.  Large inputs already
    have many splits and are returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry_messages")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customers")


def fleet_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fleet_groups")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parameter_catalogue")


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_lines")


def file_notices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_notices")
