"""Document quality from a linear-chain conditional random field over lines.

The field labels each line good or bad. Its features describe the line and both its neighbours:
length, kinds of characters, word lengths and repetition. Line labels for learning
are those of the line's document. A document's quality is the
share of its text in good lines: each line's probability of being good, from the
forward-backward algorithm, weighted by the line's length and calibrated by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words

#: Labelled documents used for learning: enough for some forty weights.
SAMPLE = 4000
THRESHOLD = 0.3
#: Longer documents are learned from in parts of this many lines; all lines take part.
PART_LINES = 64

_LINE_END = 10
_KINDS = {
    "upper": [chr(b).isupper() for b in range(128)] + [False] * 128,
    "digit": [chr(b).isdigit() for b in range(128)] + [False] * 128,
    "stop": [chr(b) in ".,;:?'\"()-" for b in range(256)],
    "symbol": [32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?'\"()-" for b in range(256)],
}
_KINDS = np.array(list(_KINDS.values()))


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line, each line's length in bytes, and each text's first line.

    An empty text has one empty line.
    """
    found = words.block(texts)
    data, offsets = found.data, found.offsets
    ends = np.union1d(np.flatnonzero(data == _LINE_END), offsets[1:] - 1)
    starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
    first = np.searchsorted(starts, offsets)
    length = np.maximum(ends - starts, 1).astype(np.float64)

    line = np.searchsorted(starts, found.starts, side="right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    pairs = np.unique(words.mix(found.word_hashes() + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    different = np.bincount(line[pairs], minlength=len(starts))
    kinds = [np.add.reduceat(kind[data], starts, dtype=np.float64) / length for kind in _KINDS] if len(starts) else [length] * len(_KINDS)
    own = np.stack(
        [
            *(np.sqrt(k) for k in kinds),
            kinds[0] > 0.5,
            kinds[3] > 0.04,
            np.log1p(length) / 8,
            n_words / length * 4,
            different / np.maximum(n_words, 1),
            (different < 0.6 * n_words) & (n_words > 10),
        ],
        axis=1,
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, first


class Chains:
    """Lines of many texts, ordered so that step ``t`` handles line ``t`` of all texts that have one."""

    def __init__(self, first: np.ndarray):
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        self.active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        begin = first[:-1][order]
        self.lines = np.concatenate([begin[:n] + t for t, n in enumerate(self.active)]) if len(self.active) else np.zeros(0, np.int64)
        self.edges = np.r_[0, np.cumsum(self.active)]

    def marginals(self, good: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Forward-backward: each line's label probabilities, the expected moves between labels, and the log of the norm.

        ``good`` is each line's score for label 1 over label 0, ``moves`` the 2 x 2 transition scores.
        """
        shift = np.maximum(good[self.lines], 0)
        own = np.exp(np.stack([-shift, good[self.lines] - shift], axis=1))
        step = np.exp(moves)
        ahead, scale = np.empty_like(own), np.empty(len(own))
        for t, n in enumerate(self.active):
            a, b = self.edges[t], self.edges[t + 1]
            part = own[a:b] if t == 0 else (ahead[a - self.active[t - 1] :][:n] @ step) * own[a:b]
            scale[a:b] = part.sum(axis=1)
            ahead[a:b] = part / scale[a:b, None]
        back, expected = np.ones_like(own), np.zeros((2, 2))
        for t in range(len(self.active) - 1, 0, -1):
            a, b = self.edges[t], self.edges[t + 1]
            before = a - self.active[t - 1]
            seen = own[a:b] * back[a:b] / scale[a:b, None]
            expected += (ahead[before : before + b - a].T @ seen) * step
            back[before : before + b - a] = seen @ step.T
        both = ahead * back
        result = np.empty_like(both)
        result[self.lines] = both / both.sum(axis=1, keepdims=True)
        return result, expected, float(np.log(scale).sum() + shift.sum())


@dataclass
class Model:
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float]


def _shares(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The length-weighted mean of the lines' probabilities in each text."""
    return np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _minimise(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam steps along ``gradient`` from ``start``."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 150) -> Model:
    """Learn line weights, transitions and the calibration from texts labelled 1 (good) or 0."""
    # Block by block, so that the session's memory holds little more than the features.
    blocks = [line_features(part.column(0)) for part in words.slices(pa.record_batch([texts], ["text"]), "text")]
    features, length = (np.concatenate([b[k] for b in blocks]) for k in (0, 1))
    counts = np.concatenate([np.diff(b[2]) for b in blocks])
    first = np.r_[0, np.cumsum(counts)]
    label = np.repeat(labels, counts).astype(np.int64)
    parts = np.unique(np.concatenate([first, *(np.arange(a, b, PART_LINES) for a, b in zip(first, first[1:], strict=False))]))
    chains = Chains(parts)
    inner = np.setdiff1d(np.arange(1, len(label)), parts)
    moved = np.zeros((2, 2))
    np.add.at(moved, (label[inner - 1], label[inner]), 1)
    n = features.shape[1]

    def gradient(x: np.ndarray) -> np.ndarray:
        both, expected, _ = chains.marginals(features @ x[:n], x[n:].reshape(2, 2))
        return np.r_[features.T @ (both[:, 1] - label), (expected - moved).ravel()] / len(label) + 1e-4 * x

    x = _minimise(gradient, np.zeros(n + 4), steps, 0.2)
    weights, moves = x[:n], x[n:].reshape(2, 2)
    good = Chains(first).marginals(features @ weights, moves)[0][:, 1]
    share = _shares(good, length, first)
    curve = _minimise(
        lambda c: (lambda off: np.array([off @ share, off.sum()]) / len(share))(_logistic(c[0] * share + c[1]) - labels) + 1e-4 * c,
        np.array([4.0, -2.0]), 300, 0.2,
    )
    return Model(weights, moves, (float(curve[0]), float(curve[1])))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    features, length, first = line_features(texts)
    good = Chains(first).marginals(features @ model.weights, model.moves)[0][:, 1]
    return _logistic(model.curve[0] * _shares(good, length, first) + model.curve[1])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE,
) -> Model:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows without an id or with a label other than 0 and 1 are left out; without any label
    every text scores one half.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.dropna().groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # The sample's size is fixed, so it may go to every task and come back to the session.
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").orderBy(F.xxhash64("text")).toArrow()
    if not rows.num_rows:
        return Model(np.zeros(31), np.zeros((2, 2)), (0.0, 0.0))
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, 0 to 1; higher means that a good label is likelier."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score_texts(part.column("text"), model))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text_col, words.SMALL_BLOCK_BYTES):
                yield part.filter(pa.array(score_texts(part.column(text_col), model) >= threshold))

    return docs.mapInArrow(of, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, learn_quality(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
