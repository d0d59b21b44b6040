"""Exact top-k search by inner product in a bit-sliced index.

The index holds blocks of vectors.  For each dimension and each binary digit of
the components there is one slice: a bitmap with a bit for every vector of the
block.  A query adds up the slices that its own digits call for, with bitmap
arithmetic on 64 vectors at a time, which gives the slices of all scores.  The
best rows are then read from the most significant slice downward: rows with the
digit set win over those without, as long as enough are left.  Rows still equal
after the last slice have the same score, and the least ids among them are taken.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.integer_vectors import dealt, integer_vectors, matrix, repeated_for
from fleetreport.llm.storage import stored

SCALE = 256
BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 512

INDEX = "block int, ids array<long>, low array<long>, digits int, slices binary"


def build_block(table: pa.Table) -> pa.Table:
    """The slices of one block of vectors, in the order of their ids."""
    table = table.sort_by("vec_id")
    x = matrix(table["x"]).astype(np.int64)
    low = x.min(axis=0)
    digits = int((x - low).max(initial=0)).bit_length()
    slices = np.zeros((x.shape[1], digits, -(-len(x) // 64) * 8), np.uint8)
    for digit in range(digits):
        bits = np.packbits(((x - low) >> digit & 1).astype(bool), axis=0, bitorder="little")
        slices[:, digit, : len(bits)] = bits.T
    row = {"block": table["block"][0].as_py(), "ids": table["vec_id"].to_pylist(), "low": low.tolist(), "digits": digits, "slices": slices.tobytes()}
    types = [("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("low", pa.list_(pa.int64())), ("digits", pa.int32()), ("slices", pa.binary())]
    return pa.Table.from_pylist([row], pa.schema(types))


def add_bitmaps(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Slices of the row-wise sum of all bitmaps, of which those in ``columns[i]`` count ``2**i``.

    Three bitmaps of one weight become their sum and a carry of the next weight,
    for all threes of a weight at once, until one bitmap of each weight is left.
    """
    total, carried, weight = [], [], 0
    while weight < len(columns) or carried:
        left = np.concatenate([*columns[weight : weight + 1], *carried])
        carried, weight = [], weight + 1
        while len(left) > 2:
            third = len(left) // 3
            a, b, c = left[:third], left[third : 2 * third], left[2 * third : 3 * third]
            either = a ^ b
            carried.append((a & b) | (either & c))
            left = np.concatenate([either ^ c, left[3 * third :]])
        if len(left) == 2:
            carried.append(left[:1] & left[1:])
            left = left[:1] ^ left[1:]
        total.append(left[0] if len(left) else None)
    empty = next((np.zeros_like(t) for t in total if t is not None), None)
    return [empty if t is None else t for t in total]


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(slices: list[np.ndarray], allowed: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` allowed rows with the greatest sums; of equal ones, the first rows."""
    sure, sure_count, tied = np.zeros_like(allowed), 0, allowed
    for digit in reversed(slices):
        above = tied & digit
        found = int(np.bitwise_count(above).sum())
        if sure_count + found >= count:
            tied = above
        else:
            sure, sure_count, tied = sure | above, sure_count + found, tied & ~digit
    return np.concatenate([_rows(sure), _rows(tied)[: count - sure_count]])


def search_block(index: dict, query_ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, score`` of each query's best ``count`` rows of one block, without the query's own row."""
    ids, low, digits = np.array(index["ids"]), np.array(index["low"], np.int64), index["digits"]
    slices = np.frombuffer(index["slices"], np.uint64).reshape(len(low), digits, -(-len(ids) // 64))
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for number, (own, query) in enumerate(zip(query_ids, queries[:, : len(low)].astype(np.int64))):
        # A negative weight counts the slices' complements, so that all terms are added.
        used, size = slices ^ np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None, None], np.abs(query)
        least = int((query * np.where(query < 0, low + (1 << digits) - 1, low)).sum())
        weights = int(size.max(initial=0)).bit_length()
        chosen = [size >> digit & 1 == 1 for digit in range(weights)]
        columns = [
            np.concatenate([used[chosen[i], weight - i] for i in range(max(0, weight - digits + 1), min(weight + 1, weights))])
            for weight in range(weights + digits - 1 if weights and digits else 0)
        ]
        total = add_bitmaps(columns)
        allowed, at = everyone, np.searchsorted(ids, own)
        if at < len(ids) and ids[at] == own:
            allowed = everyone.copy()
            allowed[at // 64] ^= np.uint64(1) << np.uint64(at % 64)
        rows = top_rows(total, allowed, count)
        word, bit = rows // 64, (rows % 64).astype(np.uint64)
        score = np.full(len(rows), least)
        for digit, bitmap in enumerate(total):
            score += (bitmap[word] >> bit & np.uint64(1)).astype(np.int64) << digit
        found.append((np.full(len(rows), number), rows, score))
    numbers, rows, scores = (np.concatenate(part) for part in zip(*found))
    return query_ids[numbers], ids[rows], scores


def build_index(vectors: DataFrame, rows: int) -> DataFrame:
    """One row for each block of the whole-number vectors ``vec_id, x``."""
    return dealt(vectors, math.ceil(rows / BLOCK_ROWS), "block").groupBy("block").applyInArrow(build_block, INDEX)


def top_matches(vectors: DataFrame, queries: DataFrame, count: int, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are left out.
    Each component ``x`` counts as ``floor(scale * x)``, so scores are whole numbers
    and exact.  Equal scores are ordered by ``vec_id``.  A query never matches the
    vector with its own id, and has fewer rows if there are fewer vectors.  Rows with
    a null id, a null vector, or a null or non-finite component take no part.  Of
    several rows with one id the least vector counts, and a shorter vector counts as
    ending in zeros.

    Every block of the index meets every block of queries, so the work is spread
    evenly whatever the vectors are, and only the best rows of each block go on.
    """
    rows, asked = stored(integer_vectors(vectors, scale), "whole-vectors"), stored(integer_vectors(queries, scale), "whole-queries")
    sizes = rows.count(), asked.count()
    blocks, parts = math.ceil(sizes[0] / BLOCK_ROWS), math.ceil(sizes[1] / QUERIES_AT_ONCE)
    index = stored(build_index(rows, sizes[0]), "bit-slices")

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(block) and len(part):
            found = search_block(block.to_pylist()[0], part["vec_id"].to_numpy(), matrix(part["x"], len(block["low"][0])), count)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    met = (
        repeated_for(index, parts, "part").groupBy("part", "block")
        .cogroup(repeated_for(dealt(asked, parts, "part"), blocks, "block").groupBy("part", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
