"""Language of whole texts by a convolutional network over bytes.

The network reads fixed-length windows of a text's UTF-8 bytes.  Filters of
several widths slide over a window, each filter's largest answer is kept, and a
softmax layer turns those into a probability for each language.  A text's score
is the mean over all its windows.  Training is plain numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetreport.llm.samples import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
BATCH = 64
EPOCHS = 12
PER_LANGUAGE = 1500
WINDOWS_PER_DOCUMENT = 5
UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script; fractions and numbers in circles are none."""
    return any(map(str.isalpha, text or ""))


def byte_windows(text: str) -> np.ndarray:
    """All windows of a text, one after the other, the last filled up with zeros."""
    data = text.encode("utf-8", "replace")
    rows = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    rows[: len(data)] = np.frombuffer(data, np.uint8)
    return rows.reshape(-1, WINDOW)


class ByteNetwork:
    """Weights of the network: a table by filter place and byte for each width, and one dense layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights.append(rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32))
        self.weights.append(np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest answer in each window and, if wanted, where it was."""
        largest, at = [], []
        for width, table in zip(WIDTHS, self.weights):
            steps = WINDOW - width + 1
            answers = np.take(table[0], windows[:, :steps], axis=0)
            for j in range(1, width):
                answers += np.take(table[j], windows[:, j : j + steps], axis=0)
            largest.append(answers.max(axis=1))
            if places:
                at.append(answers.argmax(axis=1))
        return np.maximum(np.concatenate(largest, axis=1), 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._softmax(self.pooled(windows[i : i + BATCH])[0]) for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights[-2] + self.weights[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        pooled, at = self.pooled(windows, places=True)
        error = self._softmax(pooled)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.weights[-2].T) * (pooled > 0)
        gradients, rows = [], np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            own, table = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(self.weights[k])
            for j in range(width):
                np.add.at(table[j], (windows[rows, at[k] + j], np.arange(FILTERS)[None, :]), own)
            gradients.append(table)
        return [*gradients, pooled.T @ error, error.sum(axis=0)]

    def fit(self, windows: np.ndarray, wanted: np.ndarray, seed: int = 7) -> ByteNetwork:
        """Adam over shuffled batches; the same sample always gives the same weights."""
        rng, step, rate = np.random.default_rng(seed), 0, 0.01
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for epoch in range(EPOCHS):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                step += 1
                own = order[start : start + BATCH]
                for w, g, m, v in zip(self.weights, self._gradients(windows[own], wanted[own]), mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (1 - epoch / EPOCHS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def classify(self, text: str | None) -> tuple[str, float]:
        if not has_letter(text):
            return UNDETERMINED, 0.0
        mean = self.probabilities(byte_windows(text)).mean(axis=0, dtype=np.float64)
        best = int(mean.argmax())
        return self.languages[best], min(float(mean[best]), 1.0)


def _training_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows spread over each text, the last one cut short, since short texts must be recognised too."""
    for batch in batches:
        rows, labels = [], []
        for text, label in zip(batch.column(0), batch.column(1)):
            if not has_letter(body := text.as_py()):
                continue
            windows = byte_windows(body)
            picked = windows[np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_DOCUMENT).astype(int))]
            short = windows[0].copy()
            short[8 + len(body) * 37 % 120 :] = 0
            for window in [*picked, short]:
                rows.append(window.tobytes())
                labels.append(label.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.string())], ["window", "label"])


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """A network trained on at most about ``per_language`` documents of each known ``lang``, held-out ones excluded."""
    sample = labelled_sample(docs, docs, "lang", per_language).select("text", "label")
    rows = sample.mapInArrow(_training_windows, "window binary, label string").toPandas().sort_values(["window", "label"])
    languages = sorted(rows["label"].unique())
    if not languages:
        return ByteNetwork([UNDETERMINED])
    windows = np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).fit(windows, np.searchsorted(languages, rows["label"]))


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    A text that is null or has no letter is ``und`` with score 0.  Existing
    columns of these two names are replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    kept = docs.select(*columns)
    text_at = [c.lower() for c in columns].index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.classify(text.as_py()) for text in batch.column(text_at)]
            labels, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, labels, scores], [*columns, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))
