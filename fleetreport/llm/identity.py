"""Documents whose ids are missing or shared, told apart all the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored


def told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``: each document with an id of its own, and its given columns in ``row``.

    An id that one document has stays.  Where it is null or several rows share it, a
    hash of the id and the text takes its place, so that only copies have one id.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    marked = rows.join(stored(shared, "shared-ids"), F.col("row.doc_id") == F.col("id"), "left")
    alone = F.col("row.doc_id").isNotNull() & F.col("id").isNull()
    own = F.when(alone, F.col("row.doc_id").cast("long")).otherwise(F.xxhash64("row.doc_id", "row.text"))
    return marked.select(own.alias("doc_id"), "row.text", "row")
