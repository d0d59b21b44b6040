"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads characters and writes piece ids.  It is composed of

* the normaliser: a leading space where the model wants one, and ``▁`` for spaces;
* the pieces, held as a tree of prefixes, each with its weight;
* byte fallback: a character without a piece writes one id for each of its bytes.

Composing it with a text gives a lattice, whose shortest path in the tropical
semiring (weights add along a path, the least path wins) is the encoding.  For a
unigram model a piece weighs the negative of its score.  A byte-pair model has
no scores to add up: its encoding is the one path on which any two neighbouring
pieces would also be left apart if their characters stood alone.  The transducer
therefore remembers its last piece, and a forbidden neighbour weighs infinity.
These neighbour weights are worked out when first met and then kept.

No piece runs across certain places (from a letter to punctuation, for example).
There the lattice has a single state, so each part between them can be solved
alone and remembered, which is what makes whole corpora affordable.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# A worker keeps the encodings of at most this many short parts, and as many neighbour weights.
REMEMBERED = 300_000
REMEMBERED_CHARS = 48
UNKNOWN = -1
# So many documents' ids are held at a time.
ROWS_AT_ONCE = 500


class PieceTransducer:
    """The compiled transducer of one SentencePiece model file (unigram or byte-pair)."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with the identity character map and leading spaces are supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.byte_pairs = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.texts = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown_id = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        # What each id stands for when read back; control pieces stand for nothing.
        self.written = [b"" if p.type == kinds.CONTROL else p.piece.encode() for p in model.pieces]
        self.written[self.unknown_id] = model.trainer_spec.unk_surface.encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        # The tree of prefixes: a piece's id, or UNKNOWN for a prefix that is no piece itself.
        self.prefixes = {piece[:n]: UNKNOWN for piece in self.pieces for n in range(1, len(piece))} | self.pieces
        self.unknown_weight = 10.0 - min(self.scores)
        self.parts = self._part_pattern()
        self.remembered: dict[str, bytes] = {}
        self.remembered_before: dict[str, bytes] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _part_pattern(self) -> re.Pattern:
        """Splits a normalised text where no piece can run across."""
        letters = re.escape("".join(sorted({c for p in self.pieces for c in p if unicodedata.category(c)[0] in "LM"})))
        fine = re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+") if letters else None
        if fine and all(fine.fullmatch(piece) for piece in self.pieces):
            return fine
        coarse = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return coarse if all(coarse.fullmatch(piece) for piece in self.pieces) else re.compile(r"(?s:.+)")

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.dummy_prefix and text else "") + text.replace(" ", SPACE)

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merges of a short text: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            ids = [self.pieces.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((i for i, piece in enumerate(ids) if piece is not None), key=lambda i: self.scores[ids[i]], default=None)
            if best is None:
                return parts
            parts[best : best + 2] = [parts[best] + parts[best + 1]]

    def _may_follow(self, last: int, piece: int) -> bool:
        allowed = self._merged(self.texts[last] + self.texts[piece]) == [self.texts[last], self.texts[piece]]
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[last, piece] = allowed
        return allowed

    def _arcs(self, part: str, start: int) -> list[tuple[int, int]]:
        """Ends and piece ids of the arcs that leave ``start``, the longest last; an unknown character comes first."""
        arcs, prefixes = [], self.prefixes
        for end in range(start + 1, len(part) + 1):
            piece = prefixes.get(part[start:end])
            if piece is None:
                break
            if piece != UNKNOWN:
                arcs.append((end, piece))
        if not arcs or arcs[0][0] > start + 1:
            arcs.insert(0, (start + 1, UNKNOWN - ord(part[start])))
        return arcs

    def _byte_pair_path(self, part: str) -> list[int]:
        """The path without a forbidden neighbour.

        All its arcs weigh nothing, and only one such path leads to any place in
        the text, so the first that a depth-first search finds is the shortest.
        """
        size, neighbours, reached = len(part), self.neighbours, set()
        path: list[int] = []
        open_arcs = [self._arcs(part, 0)]
        while True:
            arcs, last = open_arcs[-1], path[-1] if path else UNKNOWN
            while arcs:
                end, piece = arcs.pop()
                if end in reached:
                    continue
                if last >= 0 and piece >= 0:
                    allowed = neighbours.get((last, piece))
                    if not (self._may_follow(last, piece) if allowed is None else allowed):
                        continue
                break
            else:
                open_arcs.pop()
                path.pop()
                continue
            path.append(piece)
            if end == size:
                return path
            reached.add(end)
            open_arcs.append(self._arcs(part, end))

    def _unigram_path(self, part: str) -> list[int]:
        """The lightest path by the pieces' scores, one place in the text after the other."""
        size = len(part)
        weight = [0.0] + [math.inf] * size
        came, piece_at = [0] * (size + 1), [UNKNOWN] * (size + 1)
        for start in range(size):
            for end, piece in self._arcs(part, start):
                total = weight[start] + (self.unknown_weight if piece < 0 else -self.scores[piece])
                if total < weight[end]:
                    weight[end], came[end], piece_at[end] = total, start, piece
        path, end = [], size
        while end:
            path.append(piece_at[end])
            end = came[end]
        return path[::-1]

    def shortest_path(self, part: str) -> list[int]:
        """Piece ids of the lightest path through one part; a negative number stands for a character without a piece."""
        return self._byte_pair_path(part) if self.byte_pairs else self._unigram_path(part)

    def _solve(self, part: str) -> bytes:
        """Ids of a part that was not met lately.

        A full table is set aside and what is still in use moves to the new one,
        so that frequent parts stay while rare ones are forgotten.
        """
        solved = self.remembered_before.get(part) or self._solved(part)
        if len(part) <= REMEMBERED_CHARS:
            if len(self.remembered) >= REMEMBERED // 2:
                self.remembered_before, self.remembered = self.remembered, {}
            self.remembered[part] = solved
        return solved

    def _solved(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(part):
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in chr(UNKNOWN - piece).encode())
            elif not ids or ids[-1] != self.unknown_id:
                ids.append(self.unknown_id)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as an int32 array."""
        return np.frombuffer(b"".join([self.remembered.get(p) or self._solve(p) for p in self.parts.findall(self.normalise(text))]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids: the transducer read the other way.  Broken byte sequences become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def worker_transducer(path: str) -> PieceTransducer:
    """One transducer for each Python worker; what it remembers serves all the worker's tasks."""
    return PieceTransducer(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every whole text: ``doc_id, ids, n_ids``.

    ``model`` is the path of a SentencePiece model that every worker can read.
    A null text gives null ``ids`` and 0; an empty one gives an empty array.
    Repeated rows are each encoded, and columns other than ``doc_id`` and
    ``text`` are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(model)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            found = [None if (text := value.as_py()) is None else transducer.encode(text) for value in batch.column(1)]
            sizes = np.array([0 if ids is None else len(ids) for ids in found], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int32), *(ids for ids in found if ids is not None)])
            missing = pa.array([ids is None for ids in found] + [False], pa.bool_())
            offsets = pa.array(ends, mask=np.asarray(missing))
            ids = pa.ListArray.from_arrays(offsets, pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(sizes)], ["doc_id", "ids", "n_ids"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, n_ids`` as given, and the ``text`` that the ids stand for; null ids give a null text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(model)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            lists = batch.column(1)
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            known = lists.is_valid().to_numpy(zero_copy_only=False)
            texts = [transducer.decode(ids[a:b].tolist()) if there else None for a, b, there in zip(ends, ends[1:], known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "n_ids", "text"])

    return encoded.select("doc_id", "ids", "n_ids").mapInArrow(decode, "doc_id long, ids array<int>, n_ids long, text string")
