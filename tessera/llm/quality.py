"""Score documents for quality with an additive model of how their text is written."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.additive_model import AdditiveModel, fit
from tessera.llm.texts import annotate
from tessera.llm.words import NON_SPACE, mix, split_words, text_bytes

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

# Characters whose share of a text's bytes is a feature
CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "bar": b"|",
    "line": b"\n",
    "control": bytes([*range(9), *range(14, 32), 127]),
}
FEATURES = [
    *CHARACTERS, "beyond_ascii", "log_bytes", "log_words", "word_bytes", "long_words", "short_words", "distinct_words", "most_frequent_word",
    "ends_in_letter", "capital_words", "distinct_lines", "words_in_line",
]
_NOT_NEW_LINE = np.ones(256, bool)
_NOT_NEW_LINE[0x0A] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in each text, and how often its most frequent one occurs."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, at, counts = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(len(first) - 1, np.int64)
    np.maximum.at(most, owner[at], counts)
    return np.bincount(owner[at], minlength=len(first) - 1), most


def writing_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text. Shares of an empty text are missing (NaN)."""
    data, offsets = text_bytes(texts)
    words, lines = split_words(texts, NON_SPACE), split_words(texts, _NOT_NEW_LINE)
    n_bytes, n_words, n_lines = np.diff(offsets), np.diff(words.first), np.diff(lines.first)
    columns = []
    for characters in (*CHARACTERS.values(), bytes(range(128, 256))):
        one = np.zeros(256, bool)
        one[list(characters)] = True
        columns.append(_sums(one[data], offsets) / np.where(n_bytes, n_bytes, np.nan))
    length = words.end - words.start
    distinct, most = _repeats(words.hash, words.first)
    per_word = np.where(n_words, n_words, np.nan)
    columns += [
        np.log1p(n_bytes),
        np.log1p(n_words),
        _sums(length, words.first) / per_word,
        _sums(length > 12, words.first) / per_word,
        _sums(length <= 3, words.first) / per_word,
        distinct / per_word,
        most / per_word,
        _sums(_LETTER[data[words.end - 1]], words.first) / per_word,
        _sums(_UPPER[data[words.start]], words.first) / per_word,
        _repeats(lines.hash, lines.first)[0] / np.where(n_lines, n_lines, np.nan),
        n_words / np.where(n_lines, n_lines, np.nan),
    ]
    return np.stack(columns, 1)


def _describe():
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.FixedSizeListArray.from_arrays(pa.array(writing_features(texts).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))]

    return compute


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    trainable: Column | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Learn from labelled documents what a well-written text looks like.

    Uses about ``max_rows`` documents at most, an even sample by a hash of the
    id, out of those for which ``trainable`` (a condition on the columns of
    ``labels``) holds. Labels other than 0 and 1 and null ids are passed over;
    without labels every text will score 0.5.
    """
    known = labels.where(trainable if trainable is not None else F.lit(True)).where(F.col(label).isin(0, 1))
    known = known.select(F.col(id).alias("labelled"), F.col(label).cast("int").alias("label")).distinct()
    parts = 1_000_000
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(parts)) < parts * max_rows // max(known.count(), max_rows))
    labelled = docs.select(F.col(id).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(chosen), "labelled")  # about max_rows
    features = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    sample = annotate(labelled, ["labelled", "label"], "text", _describe, features).select("row.*", "features").toPandas()
    sample = sample.sort_values(["labelled", "label"])  # rows arrive in any order; the model shouldn't depend on it
    features = np.stack(sample["features"]) if len(sample) else np.zeros((0, len(FEATURES)))
    return fit(features.astype(float), sample["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel, keep: list[str], text: str = "text") -> DataFrame:
    """How likely each document is of good quality.

    Returns the struct ``row`` with the columns ``keep`` and ``score``, from 0
    to 1. Only the text counts, and all of it. A null text scores as an empty
    one does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def begin():
        return lambda texts: [pa.array(shared.value.score(writing_features(texts)))]

    return annotate(docs, keep, text, begin, T.StructType([T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: AdditiveModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, unchanged."""
    return quality_scores(docs, model, docs.columns, text).where(F.col("score") >= threshold).select("row.*")
