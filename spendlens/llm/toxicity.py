"""Toxicity of whole texts by a weighted lexicon of words and word beginnings.

Texts are folded first, so that disguised spellings meet the lexicon: letters that look like Latin ones
and digits or signs in place of letters become one common form. An Aho-Corasick automaton then finds all
terms in one pass. Terms inside an exception phrase do not count. The weights found are set against the
text's length: one rude word in a note weighs more than one in a book.

The lexicon is learned from labelled texts. A word counts once for each document that uses it between neighbours
with which no earlier document used it, so neither copies nor repetition make words look toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.stored import stored

#: Labelled documents used for learning, chosen by a hash of their ids.
SAMPLE = 8000
THRESHOLD = 0.7
#: Letters of a word beginning in the lexicon; shorter words are terms only as a whole.
STEM = (4, 12)
#: Terms are this many times as frequent in toxic documents as in others, at least.
RATIO = 4.0
#: Log-likelihood ratio that a term has to reach, so that chance brings hardly any among a million candidates.
EVIDENCE = 20.0
#: Candidates looked at, best evidence first.
CANDIDATES = 20_000
#: Clean documents that use a two-word phrase, and no toxic one, for it to be an exception.
EXCEPTION_DOCUMENTS = 5

#: Cyrillic and Greek letters and the Latin ones that they look like.
LOOKALIKES = {"авекмнорстухіјѕ": "abekmhopctyxijs", "αβειкνορτυχ": "abeiknoptyx"}
#: Digits and signs written for letters. The digit 1 stands for i and for l, so these become one.
SUBSTITUTES = {"0134578@$l": "oieastbasi"}
_WIDE = {0xFF01 + k: 0x21 + k for k in range(94)}
_FOLDED = {k: v for pair in (LOOKALIKES | SUBSTITUTES).items() for k, v in str.maketrans(*pair).items()}
_WORD = re.compile(r"\w+")


def fold(text: str) -> list[str]:
    """The words of a text in their common form."""
    # Wide letters and signs first become plain ones, which may themselves stand for others.
    if not text.isascii():
        text = text.translate(_WIDE)
    return _WORD.findall(text.lower().translate(_FOLDED))


@dataclass
class Model:
    """Terms with their weights, exception phrases, and the curve from both weights found and length to a score.

    A term that ends in a space is a whole word, any other one the beginning of words.
    """

    terms: dict[str, float]
    exceptions: list[str]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        found.add_word("\n", (0, 0.0, ()))
        for term, weight in self.terms.items():
            found.add_word(f" {term}", (len(term) + 1, weight, ()))
        for phrase in self.exceptions:
            starts = tuple(m.start() for m in re.finditer(" ", f" {phrase}"))
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0, starts))
        found.make_automaton()
        return found


def find_terms(folded: list[str], automaton: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
    """``(start, end, weight)`` of all terms outside exception phrases, as places in the folded text."""
    hits, excused = [], set()
    for last, (size, weight, starts) in automaton.iter(f" {' '.join(folded)} "):
        # The text has one space in front, as every pattern has.
        start = last - size + 1
        if starts:
            excused.update(start + s for s in starts)
        else:
            hits.append((start, start + size, weight))
    return [h for h in hits if h[0] not in excused]


def _weigh(texts: pa.Array, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the weights found in each text, and its number of words."""
    folded = [fold(t or "") for t in texts.to_pylist()]
    weight = np.array([sum(h[2] for h in find_terms(f, automaton)) for f in folded], np.float64)
    return weight, np.array([len(f) for f in folded], np.int64)


def _uses(texts: DataFrame, model: Model | None = None) -> DataFrame:
    """``(label, doc, word, around)``: each word of labelled texts, with a hash of its neighbours, once a text.

    With a ``model`` the words are the two-word phrases around its terms.
    """

    def seen(folded: list[str]) -> Iterator[tuple[str, tuple]]:
        if model is None:
            yield from zip(folded[2:-2], zip(folded[1:], folded[3:], strict=False), strict=False)
            return
        terms = {w for w in set(folded) if any(s in model.terms for s in (f"{w} ", *(w[:n] for n in range(STEM[0], STEM[1] + 1))))}
        for i, word in enumerate(folded):
            for at in (i - 1, i) if word in terms else ():
                yield f"{folded[at]} {folded[at + 1]}", (folded[at - 1], folded[at + 2])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                rows = []
                for label, doc, text in zip(*(part.column(c).to_pylist() for c in ("label", "doc", "text")), strict=True):
                    folded = ["", "", *fold(text), "", ""]
                    rows += [(label, doc, word, zlib.crc32(" ".join(around).encode())) for word, around in set(seen(folded))]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names, types = ["label", "doc", "word", "around"], [pa.int32(), pa.int64(), pa.string(), pa.int64()]
    found = texts.select("label", "doc", "text").mapInArrow(of, "label int, doc long, word string, around long")
    return found.groupBy("word", "around", "label").agg(F.min("doc").alias("doc"))


def _starts(word: str = "word") -> Column:
    """The word as a whole, with a space at its end, and its beginnings."""
    least, most = STEM
    sizes = F.when(F.length(word) >= least, F.sequence(F.lit(least), F.least(F.length(word), F.lit(most))))
    return F.concat(F.array(F.concat(word, F.lit(" "))), F.coalesce(F.transform(sizes, lambda n: F.substring(word, F.lit(1), n)), F.array()))


def _terms(texts: DataFrame) -> dict[str, float]:
    """Terms and weights, from how many toxic and clean documents use each word anew."""
    uses = stored(_uses(texts).select("label", "doc", "word").distinct().groupBy("word", "label").agg(F.count("*").alias("n")), "word-uses")
    total = {r["label"]: r["n"] for r in uses.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(total) < 2:
        return {}
    toxic, clean = F.sum(F.col("n") * F.col("label")), F.sum(F.col("n") * (1 - F.col("label")))
    counts = uses.select("label", "n", F.explode(_starts()).alias("term")).groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
    share = total[1] / (total[0] + total[1])
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (both * expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    weight = F.log(((F.col("toxic") + 0.5) / total[1]) / ((F.col("clean") + 0.5) / total[0]))
    chosen = counts.select("term", evidence.alias("evidence"), weight.alias("weight")).filter(
        (F.col("evidence") >= EVIDENCE) & (F.col("weight") >= float(np.log(RATIO)))
    )
    whole = F.endswith("term", F.lit(" "))
    terms: dict[str, float] = {}
    for r in chosen.orderBy(F.desc("evidence"), whole, F.desc(F.length("term")), "term").limit(CANDIDATES).collect():
        # A term whose beginning is a term, or that is itself the beginning of one, adds nothing new.
        if not any(r["term"].startswith(t) or t.startswith(r["term"]) for t in terms):
            terms[r["term"]] = r["weight"]
    return terms


def _exceptions(texts: DataFrame, model: Model) -> list[str]:
    """Two-word phrases around terms that clean documents use in several surroundings, and no toxic document does."""
    uses = _uses(texts, model).groupBy("word").agg(F.max("label").alias("toxic"), F.count_distinct("doc").alias("n"))
    found = uses.filter((F.col("toxic") == 0) & (F.col("n") >= EXCEPTION_DOCUMENTS) & (F.trim("word") == F.col("word")))
    return [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(CANDIDATES).collect()]


def _curve(weight: np.ndarray, n_words: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the logarithms of weight and length, by Newton's method."""
    x = np.stack([np.log1p(weight), np.log1p(n_words), np.ones(len(label))], axis=1)
    c, keep = np.zeros(3), np.diag([0.01, 0.01, 0.001]) * len(label) ** 0.5
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
        c -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - label) + keep @ c)
    return tuple(map(float, c))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE
) -> Model:
    """Learn terms, exceptions and the score's curve from at most ``sample`` labelled documents.

    Rows without an id or with a label other than 0 and 1 are left out. Without labels of both kinds every text scores 0.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.dropna().groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # The sample's size is fixed, so it may go to every task.
    texts = stored(texts.join(F.broadcast(chosen), "id").select("label", "text").withColumn("doc", F.monotonically_increasing_id()), "labelled")
    model = Model(_terms(texts), [], (0.0, 0.0, -30.0))
    if not model.terms:
        return model
    model.exceptions = _exceptions(texts, model)
    found = weigh(texts, model, "label").toPandas()
    model.curve = _curve(*(found[c].to_numpy() for c in ("weight", "n_words", "label")))
    return model


def weigh(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, weight, n_words)`` for every row: the weights of all terms found, and the length; null texts are empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = map(pa.array, _weigh(part.column("text"), automaton))
                yield pa.RecordBatch.from_arrays([part.column("id"), *found], ["id", "weight", "n_words"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of, f"id {rows.schema['id'].dataType.simpleString()}, weight double, n_words long").withColumnRenamed("id", id_col)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, weight, n_words)`` for every row; scores are from 0 to 1, higher for toxic texts."""
    slope, length, base = model.curve
    logit = F.log1p("weight") * slope + F.log1p("n_words") * length + base
    return weigh(docs, model, id_col, text_col).select(id_col, (1 / (1 + F.exp(-logit))).alias("score"), "weight", "n_words")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "weight", "n_words")
