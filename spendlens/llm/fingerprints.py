"""Document fingerprints: wide SimHashes whose distance tells how much two texts share.

Terms are pairs of neighbouring words (A-Z lower-cased), weighted by their
length in bytes, so that chains of short function words count little. Every bit of a
term's hash votes for or against the fingerprint's bit. A text with one word has that
word as its term; one without words has an all-zero fingerprint.

:func:`search` finds the fingerprints within a chosen number of bits of given
ones by permuted block tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.simhash import majority, set_votes
from spendlens.llm.stored import stored

BITS = 256
_LANES = BITS // 64


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """One row of 64-bit integers for each text."""
    found = words.block(texts, lower=True)
    counts = found.counts()
    hashes = found.word_hashes()
    pairs, alone = found.windows(2), found.first[:-1][counts == 1]
    sizes = found.ends - found.starts
    terms = np.concatenate([words.window_hashes(hashes, pairs, 2), hashes[alone]])
    weights = np.concatenate([sizes[pairs] + sizes[pairs + 1], sizes[alone]]).astype(np.float64)
    rows = np.searchsorted(found.first, np.concatenate([pairs, alone]), side="right") - 1
    totals = np.bincount(rows, weights, found.rows)
    lanes = [majority(set_votes(words.mix(terms + np.uint64(k)), rows, found.rows, weights), totals) for k in range(_LANES)]
    return np.hstack(lanes)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of two texts' term weights as their fingerprints tell it: 1 for equal ones, about 0 for unrelated texts."""
    differing = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * differing / BITS), 0, 1)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row; fingerprints are lowercase hex text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), _hex(fingerprint_texts(part.column("text")))], names)

    names = [id_col, "fingerprint"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, fingerprint string")


def _chunks(col: str) -> list[Column]:
    """A fingerprint column as integers of 32 bits."""
    return [F.conv(F.substr(col, F.lit(i + 1), F.lit(8)), 16, 10).cast("long") for i in range(0, BITS // 4, 8)]


def search(queries: DataFrame, prints: DataFrame, radius: int, spare: int = 1) -> DataFrame:
    """``(query, match, differing)``: all different fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; repeated ones count once, so that
    a group of copies is one entry. The hex digits are cut into ``radius + spare``
    blocks. Two fingerprints within the radius agree on at least ``spare`` of them, so there
    is a table for every choice of that many blocks, keyed by their content. More
    spare blocks mean more tables with longer keys, hence fewer false candidates.
    """
    digits, n = BITS // 4, radius + spare
    if not 0 < n <= digits:
        raise ValueError(f"radius and spare blocks must make 1 to {digits} blocks")
    cuts = [digits * i // n for i in range(n + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        block = lambda i: F.substr("fingerprint", F.lit(cuts[i] + 1), F.lit(cuts[i + 1] - cuts[i]))
        keys = [F.struct(F.lit(k).alias("table"), F.concat(*map(block, chosen)).alias("key")) for k, chosen in enumerate(combinations(range(n), spare))]
        one = df.select("fingerprint").where("fingerprint is not null").distinct()
        return one.select(F.col("fingerprint").alias(name), F.inline(F.array(*keys)))

    differing = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_chunks("query"), _chunks("match"), strict=True)), F.lit(0))
    pairs = tables(queries, "query").join(tables(prints, "match"), ["table", "key"])
    pairs = pairs.filter((F.col("query") != F.col("match")) & (differing <= radius))
    return pairs.select("query", "match").distinct().withColumn("differing", differing)


def _compared(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    halves = [len(t) // 2 for t in texts]
    edited = [t[: len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves, strict=True)]
    own, changed, after = (fingerprint_texts(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        _hex(own),
        _hex(changed),
        pa.array(_likeness(own, changed)),
        pa.array(_likeness(own, after)),
    ]


_RESULT = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}
_RESULT_DDL = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to a half-replaced text, for every row.

    The last half of each text gives way to as much of the next text's beginning, in
    descending order of the integer ids (rows with equal ids by text, null ids last, and
    the first row follows the last). ``near_edited`` is the likeness of a text to its edited
    version, ``near_next`` to the next text.

    Rows are sorted by ranges of ids and compared with their successors as they stream
    by. Only the first and last row of each range are set aside and paired afterwards.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edge(row, place):
            nothing = [pa.nulls(1, kind) for kind in _RESULT.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0]], pa.int64()), *nothing[1:], pa.array([row[1]], pa.string()), pa.array([place], pa.int32())], names
            )

        held = None
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, texts = part.column("id").to_pylist(), part.column("text").to_pylist()
                if held is None:
                    yield edge((ids[0], texts[0]), 0)
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                if len(ids) > 1:
                    done = _compared(ids[:-1], texts[:-1], texts[1:])
                    yield pa.RecordBatch.from_arrays([*done, pa.nulls(len(ids) - 1, pa.string()), pa.nulls(len(ids) - 1, pa.int32())], names)
        if held is not None:
            yield edge(held, 1)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                columns = (part.column(c).to_pylist() for c in ("doc_id", "text", "following"))
                yield pa.RecordBatch.from_arrays(_compared(*columns), list(_RESULT))

    names = [*_RESULT, "text", "place"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = F.desc_nulls_last("id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = rows.repartitionByRange(parts, order).sortWithinPartitions(order, "text")
    streamed = stored(streamed.mapInArrow(neighbours, f"{_RESULT_DDL}, text string, place int"), "neighbours")
    # Two rows for each range of ids: few enough for one ordered pass.
    edges = Window.orderBy(F.desc_nulls_last("doc_id"), "text", "place")
    everything = edges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = streamed.filter("place is not null").select(
        "doc_id", "text", "place", F.coalesce(F.lead("text").over(edges), F.first("text").over(everything)).alias("following")
    )
    last = ends.filter("place = 1").select("doc_id", "text", "following").mapInArrow(pairs, _RESULT_DDL)
    done = streamed.filter("place is null").select(*_RESULT).union(last)
    return done.withColumnRenamed("doc_id", id_col)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and of its half-replaced text."""
    return edit_stability(spark.read.parquet(f"{sf_dir}/documents.parquet"))
