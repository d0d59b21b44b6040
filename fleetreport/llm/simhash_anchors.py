"""Near-duplicate documents by SimHash, joined at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their lower or of their upper half.  Each half is therefore searched for
pairs at distance one.  The codewords of the [31, 26] Hamming code are the
anchors: every 31-bit word lies within one bit of exactly one of them (the
covering radius).  A fingerprint goes to every anchor within the radius plus the
threshold, two bits, so that two fingerprints that are to be linked always meet
at the anchor nearest to either.  There are at most 16 such anchors among 2^26.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.components import connected_components
from fleetreport.llm.storage import stored

CODE_BITS = 31
HALF_BITS = 32
MAX_DISTANCE = 3
SEED = 42
# Fingerprints of one anchor are compared in blocks of so many.
BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is the majority of that bit in the shingles' XXH64."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(words[i : i + shingle_words]) for i in range(len(words) - shingle_words + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``print`` of every whole text, as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long")


def _parity_columns() -> np.ndarray:
    """For each bit of a 31-bit word, the Hamming code's check value: the bit's place, counted from one."""
    return np.arange(1, CODE_BITS + 1, dtype=np.int64)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All codewords within two bits of each 31-bit word: indexes into ``words``, and the codewords.

    The syndrome of a word is the place of the one bit in which it differs from
    its nearest codeword (0: none).  Flipping two bits whose places combine to
    the syndrome gives the others.
    """
    syndrome = np.zeros(len(words), np.int64)
    for bit, check in enumerate(_parity_columns()):
        syndrome ^= ((words >> bit) & 1) * check
    nearest = np.where(syndrome > 0, words ^ (np.int64(1) << np.maximum(syndrome - 1, 0)), words)
    rows, found = [np.arange(len(words))], [nearest]
    for first in range(1, CODE_BITS + 1):
        second = syndrome ^ first
        at = np.flatnonzero((syndrome > 0) & (second > first))
        rows.append(at)
        found.append(words[at] ^ (np.int64(1) << np.int64(first - 1)) ^ (np.int64(1) << (second[at] - 1)))
    return np.concatenate(rows), np.concatenate(found)


def _replicated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for every anchor that it goes to, in either half."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for half in (0, 1):
            words = (prints >> (half * HALF_BITS)) & ((1 << CODE_BITS) - 1)
            rows, found = anchors(words)
            yield pa.RecordBatch.from_arrays([pa.array(found * 2 + half), pa.array(prints[rows])], ["anchor", "print"])


def _linked_at_anchor(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join what is close at one anchor: a spanning tree of each group, never all its pairs."""
    left, links = np.sort(prints), []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), np.int64)
            for start in range(0, len(front), BLOCK):
                part = front[start : start + BLOCK]
                for at in range(0, len(left), BLOCK):
                    close = np.bitwise_count((left[at : at + BLOCK, None] ^ part[None, :]).view(np.uint64)) <= max_distance
                    hit = close.any(axis=1) & (near[at : at + BLOCK] == 0)
                    near[at : at + BLOCK][hit] = start + 1 + close.argmax(axis=1)[hit]
            reached = near > 0
            links.extend(zip(front[near[reached] - 1].tolist(), left[reached].tolist()))
            front, left = left[reached], left[~reached]
    return links


def _compared(max_distance: int):
    """Compares the rows of each anchor; the input is sorted by anchor."""

    def at_once(anchor: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Groups of two, by far the most, without a loop; the others one by one."""
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        links = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in _linked_at_anchor(prints[s : s + n], max_distance)]
        more = np.array(links, np.int64).reshape(-1, 2)
        return np.r_[a[close], more[:, 0]], np.r_[b[close], more[:, 1]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            rows = [np.r_[old, batch.column(i).to_numpy(zero_copy_only=False)] for i, old in enumerate(kept)]
            # The last anchor may go on in the next batch.
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            kept = [r[cut:] for r in rows]
            if cut:
                a, b = at_once(rows[0][:cut], rows[1][:cut])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if len(kept[0]):
            a, b = at_once(*kept)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits (three
    at most) are linked; ``component_id`` is the least ``doc_id`` that links lead
    to.  Null, empty and blank texts have fingerprint zero and are linked like
    others.  A repeated row is returned as often as it comes.  A null ``doc_id``
    is no candidate for a component's name.  Other columns are left out.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = (
        classes.select("print")
        .mapInArrow(_replicated, "anchor long, print long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compared(max_distance), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "print")
    linked = classes.join(groups, "print")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(linked.join(first, "component").select("print", "component_id"), "fingerprint-groups")
    by_class = classes.join(named, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(by_class, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
