"""Finds benchmark items inside training documents.

An item counts as leaked when a document holds at least ``threshold`` of the
item's five-word shingles.  Items are short and documents long, so plain MinHash
similarity says little; what matters is containment.  Of an item with n shingles
a document may lack n - ceil(threshold * n).  Any larger choice of its shingles
therefore has one that the document holds.  The choice is the item's MinHash
sketch: its shingles with the least hashes, as many as the largest item of its
size class needs.  One look-up of the documents' shingle hashes in those sketches
finds every candidate, and the candidates are then verified on the words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits of a text, everything else replaced by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, although ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _shingles(words: Column, shingle: Callable[[Column], Column]) -> Column:
    """``shingle`` of each run of five words; null for fewer words."""

    def runs(known: Column) -> Column:
        starts = F.when(F.size(known) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(known) - SHINGLE_WORDS + 1))
        return F.transform(starts, lambda i: shingle(F.slice(known, i, SHINGLE_WORDS)))

    return _bound(words, runs)


def item_sketches(items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``item_id, shingle_hash``: the MinHash sketch of each item, sized by the item's size class.

    ``items`` has ``item_id`` and ``words``.  A size class goes from one power of
    two to the next.
    """
    hashes = F.array_sort(F.array_distinct(_shingles(F.split("words", " "), F.xxhash64)))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    may_lack = largest - F.ceil(largest * threshold)
    return (
        items.select("item_id", hashes.alias("hashes"))
        .where(F.size("hashes") > 0)
        .select("item_id", F.explode(F.slice("hashes", 1, (may_lack + 1).cast("int"))).alias("shingle_hash"))
    )


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` for each benchmark item that a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are left out.  Case, punctuation and line breaks do
    not matter.  Null and empty texts, and items of fewer than five words, hold
    and match nothing.  Rows without an id are left out.  If an id is repeated,
    its best match counts, once.
    """
    items = stored(
        benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words")).distinct(), "benchmark"
    )
    words = docs.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("words"))
    sketches = stored(item_sketches(items, threshold), "benchmark-sketches")
    candidates = stored(
        words.select("doc_id", F.explode(_shingles(F.split("words", " "), F.xxhash64)).alias("shingle_hash"))
        .join(sketches, "shingle_hash")
        .select("doc_id", "item_id")
        .distinct(),
        "leak-candidates",
    )
    # With a space at either end a shingle is found only where its words are whole.
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    shingles = F.array_distinct(_shingles(F.split("words", " "), lambda run: spaced(F.array_join(run, " "))))
    texts = items.select("item_id", shingles.alias("shingles")).where("shingles is not null")
    held = _bound(spaced(F.col("words")), lambda text: F.size(F.filter("shingles", lambda s: F.contains(text, s))))
    return (
        words.join(candidates, "doc_id")
        .join(texts, "item_id")
        .select("doc_id", "item_id", (held / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
