"""Intermediate tables kept on storage that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetreport.session import output_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and it gives Spark the table's true size to plan joins with.
    The folder lies below the session's ``spark.checkpoint.dir``.
    """
    path = output_root(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
