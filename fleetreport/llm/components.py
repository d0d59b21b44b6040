"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least of ``a`` and all its ``b`` as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; a component is named after its least node.

    ``links`` has the long columns ``a`` and ``b``.  Two steps take turns until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the least of them.  The number of rows never grows, a node with very
    many links only adds to partial minima, and only row counts reach the driver.
    Null ends and links of a node to itself are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        edges = stored(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
