"""Bounded samples of labelled documents, and the fold kept out of all training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored

FOLDS = 3
HELD_OUT_FOLD = 1
# A label's documents are drawn from so many slices side by side, so that a very common label is no single task's work.
SLICES = 32


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id, text, label`` of about ``per_label`` documents of each label value at most, none of them held out.

    ``labels`` has ``doc_id`` and the column named ``label``.  Documents are
    taken by a hash of their id, so every source is represented.  Null ids, labels
    and texts are left out, and a repeated id counts once.
    """
    order = Window.partitionBy("label", "slice").orderBy("place", "doc_id")
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .distinct()
        .withColumn("place", F.xxhash64("doc_id"))
        .withColumn("slice", F.pmod("place", F.lit(SLICES)))
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= math.ceil(per_label / SLICES))
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(stored(chosen, "labelled-ids"), "doc_id").dropDuplicates(["doc_id", "label"])


def spread_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents at most, chosen by a hash of their ids and so from everywhere."""
    place = F.xxhash64("doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return docs.where(place <= F.lit(last).cast("long"))
