"""Finds credentials in documents, with a random forest that removes false findings.

Whatever is assigned to a credential's name may be a secret, and so may any long run of
letters and digits; most of those are order numbers, ids or file names.  The forest judges each by its length, how its characters follow each
other, how much of it is made of ordinary words, the path of the document and the
words around it.  It is trained from labelled findings.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored

# Signed tokens have several parts with dots between them.
RUN = re.compile(r"eyJ[\w-]+(?:\.[\w-]+)+|[A-Za-z0-9+/_-]{12,}={0,2}", re.ASCII)
WORD = re.compile(r"[^\W\d_]+")
# Credential names that are followed by their value, and the value formats of some issuers.
CREDENTIAL_NAMES = ["token", "password", "passwd", "pwd", "secret", "key", "apikey", "credential", "bearer"]
# A value of any characters after a credential's name: in quotes, after "=", or after ":" if not plain letters.
ASSIGNED = re.compile(
    rf"""(?<![^\W\d_])(?:{'|'.join(CREDENTIAL_NAMES)})["']?\s*(?:"""
    r"""[:=]\s*(?:"(?P<double>[^"\s]{4,})"|'(?P<single>[^'\s]{4,})')|"""
    r"""=\s*(?P<equals>[^\s"',;=]{3,}[^\s"',;.)])|"""
    r""":\s*(?P<colon>(?=\S*[0-9!@#$%^&*])[^\s"',;]{3,}[^\s"',;.)]))""",
    re.IGNORECASE,
)
ISSUED = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_\w{30,}$|^xox[abprs]-|^sk[-_]\w{16,}|^eyJ\w+"
NEIGHBOUR_CHARS = 40
NEIGHBOUR_BUCKETS = 16
PATH_BUCKETS = 4
DICTIONARY_WORDS, DICTIONARY_LENGTH = 5000, 4
TREES, DEPTH = 30, 8
MASK = "<secret>"


class Spelling(NamedTuple):
    """Ordinary words, and the logarithm of how often one character follows another in them."""

    words: frozenset[str]
    follows: np.ndarray


def learn_spelling(docs: DataFrame) -> Spelling:
    """The most frequent words of all documents, and how the characters of all their words follow each other."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(w for w in WORD.findall((text.as_py() or "").lower()) if len(w) >= DICTIONARY_LENGTH)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "count"])

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((128, 128), np.int64)
        for batch in batches:
            for word, times in zip(*(column.to_pylist() for column in batch.columns)):
                codes = np.minimum(np.frombuffer(word.encode("utf-32-le"), np.uint32), 127)
                np.add.at(seen, (codes[:-1], codes[1:]), times)
        first, second = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (first, second, seen[first, second])], ["first", "second", "count"])

    found = docs.select("text").mapInArrow(count, "word string, count long")
    counted = stored(found.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    rows = counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    follows = np.ones((128, 128))
    pairs = counted.mapInArrow(follow, "first long, second long, count long").groupBy("first", "second").agg(F.sum("count").alias("count"))
    for row in pairs.collect():
        follows[row["first"], row["second"]] += row["count"]
    return Spelling(frozenset(row.word for row in rows), np.log(follows / follows.sum(axis=1, keepdims=True)))


def _covered(text: str, words: frozenset[str]) -> int:
    """How many characters the longest ordinary words cover, from left to right."""
    done = at = 0
    while at <= len(text) - DICTIONARY_LENGTH:
        end = next((e for e in range(min(len(text), at + 16), at + DICTIONARY_LENGTH - 1, -1) if text[at:e] in words), 0)
        done, at = done + max(0, end - at), end or at + 1
    return done


def features(candidate: str, before: str, after: str, path: str, spelling: Spelling) -> list[float]:
    """What the forest looks at."""
    size, lowered = len(candidate), candidate.lower()
    codes = np.minimum(np.frombuffer(lowered.encode("utf-32-le"), np.uint32), 127)
    kinds = ["9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-" for c in candidate]
    shares = [kinds.count(kind) / size for kind in "9aA"]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / size
    buckets = [0.0] * (2 * NEIGHBOUR_BUCKETS + PATH_BUCKETS)
    for start, count, text in (
        (0, NEIGHBOUR_BUCKETS, before),
        (NEIGHBOUR_BUCKETS, NEIGHBOUR_BUCKETS, after),
        (2 * NEIGHBOUR_BUCKETS, PATH_BUCKETS, path),
    ):
        buckets[start + zlib.crc32(text.lower().encode("utf-8", "replace")) % count] = 1.0
    transitions = float(spelling.follows[codes[:-1], codes[1:]].mean())
    named = float(before.lower() in CREDENTIAL_NAMES)
    return [float(size), *shares, changes, transitions, _covered(lowered, spelling.words) / size, named, *buckets]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Places of the values assigned to credential names, and of the long runs with a letter and a digit outside them."""
    assigned = [match.span(match.lastgroup) for match in ASSIGNED.finditer(text)]
    found, following = [], iter([*assigned, (len(text) + 1, len(text) + 1)])
    begin, end = next(following)
    for match in RUN.finditer(text):
        while end <= match.start():
            begin, end = next(following)
        if match.end() <= begin and any(map(str.isdigit, match.group())):
            found.append(match.span())
    return sorted(assigned + found)


def find_candidates(docs: DataFrame, spelling: Spelling, path: str = "source") -> DataFrame:
    """What may be a secret, with its place, neighbours and features.

    ``begin`` and ``end`` count characters from 0; ``text_print`` tells apart the
    texts of a repeated ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spelling)
    known_path = F.coalesce(F.col(path).cast("string"), F.lit("")) if path in docs.columns else F.lit("")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_print, text, source in zip(*batch.columns):
                body = text.as_py() or ""
                for begin, end in candidate_spans(body):
                    found = body[begin:end]
                    before = WORD.findall(body, max(0, begin - NEIGHBOUR_CHARS), begin)[-1:] or [""]
                    after = WORD.findall(body, end, end + NEIGHBOUR_CHARS)[:1] or [""]
                    values = features(found, before[0], after[0], source.as_py(), shared.value)
                    rows.append((doc_id.as_py(), text_print.as_py(), begin, end, found, before[0], values))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "text_print", "begin", "end", "candidate", "before", "features"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.float64())]
    schema = "doc_id long, text_print long, begin int, end int, candidate string, before string, features array<double>"
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text", known_path).mapInArrow(scan, schema)


def label_by_context(candidates: DataFrame) -> DataFrame:
    """Labelled findings where no one has reviewed any: a value right after a credential's name, or in an issuer's format, is a secret."""
    return candidates.withColumn("secret", F.lower("before").isin(CREDENTIAL_NAMES) | F.col("candidate").rlike(ISSUED))


def train_forest(findings: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from all findings, in which both values of ``secret`` weigh the same; None if all have the same value.

    ``findings`` has ``candidate``, ``features`` and ``secret``.  A string that was found often counts once, as a secret if it ever was one.
    """
    once = findings.where("secret is not null").groupBy("candidate").agg(F.max(F.struct("secret", "features")).alias("found"))
    # In a fixed order, so that the same findings give the same forest.
    distinct = stored(once.select("candidate", "found.features", "found.secret").sortWithinPartitions("candidate"), "findings")
    sizes = {row.secret: row["count"] for row in distinct.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        return None
    weight = F.when(F.col("secret"), max(sizes.values()) / sizes[True]).otherwise(max(sizes.values()) / sizes[False])
    rows = distinct.select(array_to_vector("features").alias("vector"), F.col("secret").cast("double").alias("label"), weight.alias("weight"))
    return RandomForestClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=5
    ).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", least_score: float = 0.5) -> DataFrame:
    """``doc_id, text_print, begin, end, score`` for each secret in a text.

    ``findings`` are reviewed ones, as ``find_candidates`` gives them, with
    ``secret``; without them the documents' own candidates are labelled by context.
    ``path`` names the column that says where a document comes from, if there is one.
    Null and empty texts have no secrets; each repeated row gives its own.  Where
    labels of one kind are all there are, every candidate of that kind is judged so.
    """
    candidates = stored(find_candidates(docs, learn_spelling(docs), path), "secret-candidates")
    labelled = label_by_context(candidates) if findings is None else findings
    forest = train_forest(labelled)
    places = ["doc_id", "text_print", "begin", "end"]
    if forest is None:
        only = labelled.agg(F.coalesce(F.bool_or("secret"), F.lit(False))).first()[0]
        return candidates.where(F.lit(only)).select(*places, F.lit(1.0).alias("score"))
    judged = forest.transform(candidates.select(*places, array_to_vector("features").alias("vector")))
    return judged.select(*places, vector_to_array("probability")[1].alias("score")).where(F.col("score") >= least_score)


def mask_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``<secret>``; all rows and columns stay, those without an id too."""
    spans = secrets.groupBy("doc_id", "text_print").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("secret_spans"))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring("d.text", state["at"] + 1, span["begin"] - state["at"])
        return F.struct(F.concat(state["done"], between, F.lit(MASK)).alias("done"), span["end"].alias("at"))

    masked = F.aggregate(
        "s.secret_spans", start, step, lambda state: F.concat(state["done"], F.substring("d.text", state["at"] + 1, F.length("d.text")))
    )
    same_text = (F.col("d.doc_id").cast("long").eqNullSafe(F.col("s.doc_id"))) & (F.xxhash64("d.text") == F.col("s.text_print"))
    text = F.when(F.col("s.secret_spans").isNull(), F.col("d.text")).otherwise(masked)
    columns = [text.alias(c) if c.lower() == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(spans.alias("s"), same_text, "left").select(*columns)
