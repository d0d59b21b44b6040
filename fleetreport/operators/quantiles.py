"""Exact quantiles of groups of any size.

Equal values are counted first, which already happens before the shuffle.  The
values are then cut into slices, each from its value alone; from the rows that
each slice of a group holds follows the slice in which a quantile lies, and only that
one is sorted.  A group that holds most of all rows is thus the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How many slices there are while a value grows to e times its size: many for groups of any size, few for many small groups.
SLICES = 4096
FEW_SLICES = 4


def _slice(value: Column, slices: int) -> Column:
    """A number that never falls while ``value`` rises, NaN being the greatest value."""
    size = F.signum(value) * F.log1p(F.abs(value) * 1e6)
    number = F.when(F.isnan(value), F.lit(2**63 - 1)).otherwise(F.floor(size * slices))
    # Never null, or Spark would filter the values for one side of a join and work them out twice.
    return F.coalesce(number, F.lit(0))


def quantiles(
    values: DataFrame, keys: list[str], value: str, percents: dict[str, int], times: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Per group of ``keys``: ``rows``, ``greatest``, and one column for each entry of ``percents``.

    A quantile is the smallest value such that at least so many per cent of the
    group's values are no greater; 50 gives the middle value, or the lower of the
    two middle ones.  Null values do not count; a null key is a key like any other.

    Values that are counted already, if only in part, are not counted again: the column
    ``times`` tells how many equal values a row stands for.  The number of ``slices`` of
    each group is shuffled: where groups are small, few slices are much less than all values.
    """
    known = values.where(F.col(value).isNotNull())
    # Inside a struct null keys are equal to each other, also when joined.
    entry = [F.struct(*keys).alias("key"), F.col(value).alias("value")]
    counted = known.select(*entry, F.col(times).alias("n")) if times else known.groupBy(*entry).agg(F.count(F.lit(1)).alias("n"))
    # Dealt out once, the values of a slice stay where they are while it is counted, joined and sorted.
    sliced = counted.withColumn("slice", _slice(F.col("value"), slices)).repartition("key", "slice")

    group = Window.partitionBy("key")
    so_far = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    held = (
        sliced.groupBy("key", "slice")
        .agg(F.sum("n").alias("held"), F.max("value").alias("greatest"))
        .withColumn("upto", F.sum("held").over(so_far))
        .withColumn("rows", F.sum("held").over(group))
        .withColumn("greatest", F.max("greatest").over(group))
    )
    places = [F.struct(F.lit(name).alias("name"), F.expr(f"(rows * {p} + 99) div 100").alias("place")) for name, p in percents.items()]
    wanted = held.select("key", "slice", "rows", "greatest", "upto", (F.col("upto") - F.col("held")).alias("before"), F.inline(F.array(*places)))
    marks = wanted.where("place > before and place <= upto").select(
        "key", "slice", "rows", "greatest", "name", (F.col("place") - F.col("before")).alias("nth")
    )

    in_order = Window.partitionBy("key", "slice", "name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # Spark takes values unpacked from nested columns for few and would broadcast all of them, so the join has to be a merge.
    chosen = sliced.join(marks.hint("merge"), ["key", "slice"])
    reached = chosen.withColumn("reached", F.sum("n").over(in_order)).where("reached >= nth")
    found = [F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents]
    return reached.groupBy("key", "rows", "greatest").agg(*found).select("key.*", "rows", "greatest", *percents)
