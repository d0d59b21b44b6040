"""Scores texts for abuse by a learned lexicon that also catches misspelled terms.

The lexicon holds the words that labelled abusive texts use far more often than
others.  It is kept as a trie and intersected with Levenshtein automata: reading
a word moves through pairs of a trie node and the edits spent so far.  Those sets
are made deterministic as they are met, so that a word costs one look-up for each
character.  A found term counts for more beside other terms, and for less if the
nearest quotation marks around it open before and close after it.  A logistic
model turns what a text holds into its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.samples import labelled_sample
from fleetreport.llm.storage import stored

PER_LABEL = 4000
# A term occurs in this share of the abusive texts, in this many of them, and so many times as often as elsewhere.
# The share also bounds the lexicon: it holds at most 200 times as many terms as an abusive text has words.
LEAST_SHARE, LEAST_TEXTS, LEAST_RATIO = 0.005, 4, 12
# Terms of at least this length may be misspelled by one edit.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 12
THRESHOLD = 0.7
REMEMBERED_WORDS = 1_000_000
REMEMBERED_STATES = 200_000
WORD = re.compile(r"[^\W\d_]+")
# A quotation is looked for within so many characters of a term, before it and after it.
QUOTE_REACH = 200
MARKS = '"“”„«»'
OPENED = re.compile(rf"(?<!\w)[{MARKS}](?!\s)[^{MARKS}]*$")
CLOSED = re.compile(rf"[^{MARKS}]*(?<!\s)[{MARKS}]")
FEATURES = 5


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the nearest quotation marks around a place in a text are one that opens and one that closes.

    A mark opens if no letter or digit is right before it and no space right after, so an inch sign does not.
    """
    return bool(OPENED.search(text[max(0, start - QUOTE_REACH) : start]) and CLOSED.match(text[end : end + QUOTE_REACH]))


class FuzzyLexicon:
    """The lexicon's trie and its lazily determined automaton."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in sorted(weights):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepted: list[tuple[str, int] | None] = []
        self.clean: set[str] = set()
        self.found: dict[str, tuple[str, int]] = {}
        self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits); a letter left out of the word is an edit too."""
        places = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset((n, e) for n, e in places if not e or (n, 0) not in places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            hits = [
                (e, -self.weights[t], t) for n, e in key if (t := self.terms[n]) and (not e or len(t) >= FUZZY_LENGTH)
            ]
            self.accepted.append((min(hits)[2], min(hits)[0]) if hits else None)
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = following = self._state(places) if places else -1
        return following

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term within the edits it allows, and the edits."""
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state < 0:
                return None
        return self.accepted[state]

    def matches(self, words: list[str]) -> dict[str, tuple[str, int]]:
        """Those of a text's words that are terms, perhaps misspelled."""
        if len(self.clean) + len(self.found) > REMEMBERED_WORDS or len(self.states) > REMEMBERED_STATES:
            self._forget()
        distinct = set(words)
        distinct -= self.clean
        hits = {}
        for word in distinct:
            hit = self.found.get(word) or self.match(word)
            if hit:
                hits[word] = self.found[word] = hit
            else:
                self.clean.add(word)
        return hits

    def features(self, text: str | None) -> list[float]:
        """What a text holds: exact terms, misspelled ones, quoted ones, terms beside others, and their share."""
        lowered = (text or "").lower()
        words = WORD.findall(lowered)
        hits = self.matches(words)
        if not hits:
            return [0.0] * FEATURES
        exact = near = quoted = beside = 0.0
        last, n = None, 0
        for i, word in enumerate(WORD.finditer(lowered)):
            hit = hits.get(word.group())
            if not hit:
                continue
            weight, n = self.weights[hit[0]], n + 1
            if is_quoted(lowered, *word.span()):
                quoted += weight
            elif hit[1]:
                near += weight
            else:
                exact += weight
            if last is not None and i - last <= CONTEXT_WORDS:
                beside += 1
            last = i
        return [np.log1p(exact), np.log1p(near), np.log1p(quoted), np.log1p(beside), 10 * n / (len(words) + 20)]


class ToxicityModel:
    def __init__(self, weights: dict[str, float]):
        self.lexicon = FuzzyLexicon(weights)
        self.slopes, self.base = np.zeros(FEATURES), -2.0

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """Logistic regression by Newton's steps, each label with half of the weight and slopes drawn towards zero."""
        if len(set(toxic.tolist())) < 2:
            return self
        rows = np.c_[features, np.ones(len(features))]
        share = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
        slopes, drawn = np.zeros(rows.shape[1]), np.diag([1.0] * FEATURES + [0.01])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(rows @ slopes, -30, 30)))
            bend = (rows * (share * p * (1 - p))[:, None]).T @ rows + drawn
            slopes += np.linalg.solve(bend, rows.T @ (share * (toxic - p)) - drawn @ slopes)
        self.slopes, self.base = slopes[:-1], float(slopes[-1])
        return self

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.lexicon.features(text) @ self.slopes + self.base, -30, 30))))


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            words = sorted({w for w in WORD.findall(text.as_py().lower()) if len(w) > 2})
            labels = pa.array([label.as_py()] * len(words), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), labels], ["word", "label"])


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """A model learned from at most about ``per_label`` texts of each value of ``labels.toxic``, held-out ones excluded.

    Texts that are copies of each other count once.
    """
    sample = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", per_label)
    sample = stored(sample.select("text", F.col("label").cast("int").alias("label")).distinct(), "toxicity-sample")
    texts = {row.label: row.n for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    abusive, other = texts.get(1, 0), texts.get(0, 0)
    ratio = ((F.col("abusive") + 0.5) / (abusive + 1)) / ((F.col("other") + 0.5) / (other + 1))
    terms = (
        sample.mapInArrow(_distinct_words, "word string, label int")
        .groupBy("word")
        .agg(F.sum("label").alias("abusive"), F.sum(1 - F.col("label")).alias("other"))
        .where(F.col("abusive") >= max(LEAST_TEXTS, LEAST_SHARE * abusive))
        .select("word", F.log(ratio).alias("weight"))
        .where(F.col("weight") >= float(np.log(LEAST_RATIO)))
    )
    model = ToxicityModel({row.word: row.weight for row in terms.collect()})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.lexicon.features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "label"])

    rows = sample.mapInArrow(features, "features array<double>, label int").toPandas()
    if len(rows):
        model.fit(np.stack(rows["features"]), rows["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text; 1 is predicted from ``threshold`` on.

    Null and empty texts are scored like texts without a term.  Repeated rows
    stay; columns other than ``doc_id`` and ``text`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
