"""Language identification of whole texts, with spans for texts that mix languages.

Each word gets a score for every language from how often its byte triples occur in
labelled texts of that language. The word's script first rules out languages that do not use
it. The Viterbi algorithm then labels all words of a text together: each change of language
costs a fixed penalty, so that single odd words stay in their surroundings and longer passages
form spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
#: Slots for byte triples; each triple hashes to one.
SLOTS = 1 << 16
#: A language uses a script if at least this share of its words begins in it.
SCRIPT_SHARE = 0.01

#: First UTF-8 byte of each script's range; those of Latin letters come first.
SCRIPT_STARTS = {
    "latin": 0x00, "greek": 0xCD, "cyrillic": 0xD0, "armenian": 0xD4, "hebrew": 0xD7, "arabic": 0xD8,
    "syriac": 0xDC, "indic": 0xE0, "other": 0xE1, "kana": 0xE3, "han": 0xE4, "hangul": 0xEA, "rare": 0xEE,
}
_SCRIPT = np.searchsorted(list(SCRIPT_STARTS.values()), np.arange(256), side="right") - 1
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_RULED_OUT = -1e6


def _triples(found: words.Block) -> np.ndarray:
    """The slot of each byte with its two neighbours; everything but letters counts as a space."""
    data = np.where(_NO_LETTER[found.data], 0x20, found.data).astype(np.uint32)
    around = np.concatenate([[0x20], data, [0x20]]).astype(np.uint32)
    code = (around[:-2] << np.uint32(16)) | (data << np.uint32(8)) | around[2:]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


@dataclass
class Model:
    """Log-probabilities of byte triples, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count byte triples and scripts over all rows that have a text and a language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.block(part.column("text"), lower=True, separators=_NO_LETTER)
                langs = part.column("lang").dictionary_encode()
                of = langs.indices.to_numpy()
                size = SLOTS + len(SCRIPT_STARTS)
                letters = ~_NO_LETTER[found.data]
                of_byte = np.repeat(of, np.diff(found.offsets))[letters]
                counts = np.bincount(of_byte * size + _triples(found)[letters], minlength=len(langs.dictionary) * size)
                starts = SLOTS + _SCRIPT[found.data[found.starts]]
                counts += np.bincount(of[found.row_of_word()] * size + starts, minlength=len(counts))
                for lang, own in zip(langs.dictionary.to_pylist(), counts.reshape(-1, size), strict=True):
                    totals[lang] = totals.get(lang, 0) + own
        for lang, own in totals.items():
            slots = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots)), pa.array(slots.astype(np.int32)), pa.array(own[slots])], ["lang", "slot", "n"]
            )

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    # At most one row for each language and slot, however large the corpus.
    counts = rows.mapInArrow(counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), SLOTS + len(SCRIPT_STARTS)))
    table[np.searchsorted(languages, counts["lang"]), counts["slot"]] = counts["n"]
    triples, scripts = table[:, :SLOTS] + 0.5, table[:, SLOTS:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    uses |= ~uses.any(axis=0)
    log = np.log(triples / triples.sum(axis=1, keepdims=True))
    return Model(languages, log.astype(np.float32), np.where(uses.T, 0, _RULED_OUT).astype(np.float32))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on its text's best path (Viterbi), for many texts at once.

    ``scores`` has a row for each word; the words of text ``i`` are those from
    ``first[i]`` to ``first[i + 1]``. Step ``t`` handles word ``t`` of every text that has one.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin = first[:-1][order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    stays = np.ones(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int64)
    total = np.zeros((len(counts), scores.shape[1]), np.float64)
    for t, n in enumerate(active.tolist()):
        at, so_far = begin[:n] + t, total[:n]
        if t:
            top = so_far.argmax(axis=1)
            switched = (so_far[np.arange(n), top] - penalty)[:, None]
            came_from[at], stays[at] = top, so_far >= switched
            np.maximum(so_far, switched, out=so_far)
        so_far += scores[at]
    labels, now = np.zeros(len(scores), np.int64), total.argmax(axis=1) if len(total) else np.zeros(0, np.int64)
    for t in range(len(active) - 1, -1, -1):
        at = begin[: active[t]] + t
        own = now[: len(at)]
        labels[at] = own
        now[: len(at)] = np.where(stays[at, own], own, came_from[at])
    return labels


def _identify(texts: pa.Array, model: Model, penalty: float) -> list[pa.Array]:
    """Language, score and spans of each text."""
    found = words.block(texts, lower=True, separators=_NO_LETTER)
    sizes, row = found.ends - found.starts, found.row_of_word()
    slots, scores = _triples(found), model.scripts[_SCRIPT[found.data[found.starts]]]
    if len(row):
        edges = np.stack([found.starts, found.ends], axis=1).ravel()
        for k, triples in enumerate(model.triples):
            scores[:, k] += np.add.reduceat(triples[slots], edges)[::2]
    labels = best_labels(scores, found.first, penalty)
    share = np.bincount(row * len(model.languages) + labels, sizes, found.rows * len(model.languages)).reshape(found.rows, -1)
    best, total = share.argmax(axis=1), share.sum(axis=1)

    known = total > 0
    ascii_letters = np.add.reduceat(np.r_[(found.data < 128) & ~_NO_LETTER[found.data], False], found.offsets[:-1]) if found.rows else []
    for i in np.flatnonzero(known & (np.asarray(ascii_letters) == 0)):
        known[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    names = np.array([*model.languages, UNDETERMINED], object)
    change = np.flatnonzero(np.r_[True, (np.diff(labels) != 0) | (np.diff(row) != 0)][: len(row)])
    change = change[known[row[change]]]
    until = np.minimum(np.r_[change[1:], len(row)], found.first[row[change] + 1])
    spans = pa.StructArray.from_arrays(
        [pa.array(change - found.first[row[change]]), pa.array(until - found.first[row[change]]), pa.array(names[labels[change]], pa.string())],
        ["start", "end", "lang"],
    )
    offsets = np.searchsorted(row[change], np.arange(found.rows + 1)).astype(np.int32)
    score = np.where(known, share[np.arange(found.rows), best] / np.maximum(total, 1), 0.0)
    return [
        pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
        pa.array(score),
        pa.ListArray.from_arrays(pa.array(offsets), spans),
    ]


def identify_languages(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``(id, lang_pred, score, spans)`` for every row.

    ``lang_pred`` is the language of most letters and ``score`` its share of them;
    ``spans`` are ranges of words in one language. Texts that are null or have
    no letter are undetermined, as all are if the model has no language.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                columns = [part.column("id"), *_identify(part.column("text"), model, penalty)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "spans"])

    spans = "array<struct<start: long, end: long, lang: string>>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if not model.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, lang_pred string, score double, spans {spans}").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
