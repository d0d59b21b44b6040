"""Master-data dimensions: customers and fleet groups, narrowed to id and name.

Dimensions are usually small next to the message stream.  Spark knows their size
when it plans a join, and broadcasts those below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_names(customers: DataFrame) -> DataFrame:
    """Customers as (customer_id, custname)."""
    return customers.select("customer_id", F.col("customer_account_name").alias("custname"))


def group_names(groups: DataFrame) -> DataFrame:
    """Groups as (group_id, group_name); repeated ids stay repeated."""
    return groups.select("group_id", "group_name")


def project_dimensions(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Both master tables as (kind, id, name) rows, one per master row."""
    c = customers.select(
        F.lit("customer").alias("kind"),
        F.col("customer_id").cast("string").alias("id"),
        F.col("customer_account_name").alias("name"),
    )
    g = groups.select(F.lit("group").alias("kind"), F.col("group_id").alias("id"), F.col("group_name").alias("name"))
    return c.unionByName(g)


def customer_name_merges(customers: DataFrame) -> DataFrame:
    """Customer names held by two or more ids; their equipment shares report keys."""
    return (
        customers.where(F.col("customer_account_name").isNotNull())
        .groupBy("customer_account_name")
        .agg(
            F.count_distinct("customer_id").cast("int").alias("ids"),
            F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        )
        .where(F.col("ids") >= 2)
    )


def duplicate_group_ids(groups: DataFrame) -> DataFrame:
    """Group ids stored more than once, with their distinct names."""
    return (
        groups.groupBy("group_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.array_sort(F.collect_set("group_name")).alias("names"),
        )
        .where(F.col("copies") >= 2)
    )
