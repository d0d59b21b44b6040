"""Hard negatives: vectors of another label that are almost as close to an anchor as its own kind.

All scores are exact inner products of whole numbers, taken from tables.  Of an
anchor, every eight dimensions get a table with the sum of each subset of its eight
components.  A candidate's components are kept digit by digit: the same digit of
eight dimensions makes one byte, which says which subset has that digit set.  So the
byte finds the digit's share of the score in the table, and the shares are shifted to
their digit's place and added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.integer_vectors import dealt, highest, integer_vectors, matrix, repeated_for
from fleetreport.llm.storage import stored

SCALE = 256
GROUP = 8
CANDIDATES_AT_ONCE = 16_384
ANCHORS_AT_ONCE = 128
# Candidates scored in one go, so that their scores stay in the processor's cache.
ROWS_AT_ONCE = 1024


def pack_digits(x: np.ndarray, digits: int) -> np.ndarray:
    """For each row and each of ``digits`` binary digits, one byte for every eight dimensions.

    Negative numbers are in two's complement: their last digit counts negative.
    """
    padded = np.pad(x, ((0, 0), (0, -x.shape[1] % GROUP)))
    planes = [np.packbits((padded >> digit & 1).astype(bool), axis=1, bitorder="little") for digit in range(digits)]
    return np.stack(planes, axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and each byte, each anchor's sum of the components that the byte selects."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP))).astype(np.int64)
    groups = padded.T.reshape(-1, GROUP, len(anchors))
    tables = np.zeros((len(groups), 2**GROUP, len(anchors)), np.int64)
    for place in range(GROUP):
        tables[:, 2**place : 2 ** (place + 1)] = tables[:, : 2**place] + groups[:, place, None]
    return tables


def scores(packed: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The inner product of each packed candidate with each anchor."""
    digits = packed.shape[1]
    total = np.zeros((len(packed), tables.shape[2]), np.int64)
    for start in range(0, len(packed), ROWS_AT_ONCE):
        rows = packed[start : start + ROWS_AT_ONCE]
        for digit in range(digits):
            share = sum(table[rows[:, digit, group]] for group, table in enumerate(tables))
            share <<= digit
            total[start : start + ROWS_AT_ONCE] += -share if digit == digits - 1 else share
    return total


def _packed(rows: DataFrame, digits: int, dimensions: int) -> DataFrame:
    """``vec_id, label, packed`` of the candidates."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = pack_digits(matrix(batch["x"], dimensions), digits)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in packed])], ["vec_id", "label", "packed"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "x").mapInArrow(pack, f"vec_id long, label {label}, packed binary")


def _scored(candidates: DataFrame, anchors: DataFrame, sizes: tuple[int, int], digits: int, dimensions: int, choose: Callable, schema: str) -> DataFrame:
    """What ``choose`` takes from each block of candidates for each anchor.

    It is given an anchor's row, and the ids, labels and scores of the other
    candidates in the order of their ids, and returns columns of equal length.
    """
    blocks, parts = math.ceil(sizes[0] / CANDIDATES_AT_ONCE), math.ceil(sizes[1] / ANCHORS_AT_ONCE)

    def score(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(anchors):
            candidates = candidates.sort_by("vec_id")
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            packed = np.frombuffer(b"".join(candidates["packed"].to_pylist()), np.uint8).reshape(len(ids), digits, -1)
            by_anchor = scores(packed, subset_sums(matrix(anchors["x"], dimensions))).T.copy()
            for anchor, own in zip(anchors.drop_columns("x").to_pylist(), by_anchor):
                others = ids != anchor["vec_id"]
                found.append(choose(anchor, ids[others], labels[others], own[others]))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * len(schema.split(","))
        return pa.table({name.split()[0]: np.concatenate(column) for name, column in zip(schema.split(","), columns)})

    return (
        repeated_for(dealt(candidates, blocks, "block"), parts, "part").groupBy("part", "block")
        .cogroup(repeated_for(dealt(anchors, parts, "part"), blocks, "block").groupBy("part", "block"))
        .applyInArrow(score, schema)
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = SCALE,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has the
    ``vec_id`` of those to mine for.  Other columns are left out.  Each component
    ``x`` counts as ``floor(scale * x)``, and a score is the inner product with the
    anchor.  An anchor's positives are the ``positives`` highest-scoring others of its
    label.  For each of them the ``negatives`` highest-scoring vectors of other labels
    are returned whose score is at least ``least_percent`` and at most ``most_percent``
    of the positive's; a positive with a score below zero has none.  Equal scores are
    ordered by ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part.  Of several rows with one id the least counts, and a shorter vector counts
    as ending in zeros.

    Every block of candidates meets every block of anchors, whatever their labels, so a
    very common label is not one task's work, and only the best rows of a block go on.
    """
    rows = stored(integer_vectors(vectors, scale, "label"), "whole-vectors")
    chosen = stored(rows.join(anchors.select(F.col("vec_id").cast("long")), "vec_id", "left_semi"), "anchors")
    size = F.array_max(F.transform("x", lambda x: F.abs(x)))
    count, dimensions, largest = rows.agg(F.count("*"), F.max(F.size("x")), F.max(size)).first()
    shape = ((count, chosen.count()), (largest or 0).bit_length() + 1, dimensions or 0)
    candidates = stored(_packed(rows, *shape[1:]), "packed-vectors")

    def nearest_of_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> tuple:
        same = np.flatnonzero(labels == anchor["label"])
        best = same[highest(score[same], positives)]
        return np.full(len(best), anchor["vec_id"]), ids[best], score[best]

    def in_range(anchor: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> tuple:
        other = labels != anchor["label"]
        ids, score, found = ids[other], score[other], [(np.zeros(0, np.int64),) * 5]
        for positive in anchor["positives"]:
            least, most = -(-least_percent * positive["score"] // 100), most_percent * positive["score"] // 100
            fitting = np.flatnonzero((score >= least) & (score <= most))
            best = fitting[highest(score[fitting], negatives)]
            known = [np.full(len(best), value) for value in (anchor["vec_id"], positive["positive_id"], positive["score"])]
            found.append((*known, ids[best], score[best]))
        return tuple(np.concatenate(column) for column in zip(*found))

    near = _scored(candidates, chosen, *shape, nearest_of_label, "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    known = stored(chosen.join(near, chosen["vec_id"] == near["anchor_id"]).drop("anchor_id"), "anchors-with-positives")
    found = _scored(
        candidates, known, *shape, in_range,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
