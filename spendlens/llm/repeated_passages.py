"""Substring deduplication: remove passages that also stand in a document with a smaller id.

A passage is a window of consecutive words. Comparing every window of a corpus with all
others is dear, and most windows occur once, so windows grow level by level:
only those repeated at one length are extended to twice that length, until
none is left or the wanted length is reached. Longer windows would remove nothing more.

On the first level, of half the wanted length or less, only the window with the smallest hash among
those inside each wanted window is counted. Equal passages choose equal windows, so
nothing is missed, and about a quarter of the windows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.stored import stored

WINDOW = 13


def _lengths(window: int) -> list[int]:
    """Window lengths from the first level to the wanted one, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > 8 or (len(lengths) == 1 and window > 1):
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _choices(found: words.Block, hashes: np.ndarray, starts: np.ndarray, length: int, inner: int) -> np.ndarray:
    """For the window of ``length`` words at each of ``starts``, the smallest hash of ``inner`` words inside it."""
    all_inner = np.full(len(hashes) + length, np.iinfo(np.uint64).max, np.uint64)
    places = found.windows(inner)
    all_inner[places] = words.window_hashes(hashes, places, inner)
    smallest = all_inner[starts]
    for k in range(1, length - inner + 1):
        smallest = np.minimum(smallest, all_inner[starts + k])
    return smallest


def _lists(part: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row each belongs to; null lists are empty."""
    lists = part.column(name)
    counts = np.array([0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()], np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(counts)), counts)


def _both(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    return words.mix(value.astype(np.uint64) + words.mix(row.astype(np.uint64) + np.uint64(1)))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Rows that repeat an id are told apart by their texts.
    return rows.withColumn("row", F.xxhash64("id", "text"))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(row, starts)``: word positions where a window starts that also stands in a text with a smaller id.

    ``row`` is the hash of a row's id and text.
    """
    rows = _rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    first, *longer = _lengths(window)
    reach = longer[0] if longer else first

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.block(part.column("text"))
                starts = found.windows(reach)
                hashes = _choices(found, found.word_hashes(), starts, reach, first)
                row = np.searchsorted(found.first, starts, side="right") - 1
                new = np.flatnonzero(np.r_[True, (np.diff(hashes) != 0) | (np.diff(row) != 0)][: len(starts)])
                at = pa.array(row[new])
                columns = [pa.array(hashes[new].view(np.int64)), part.column("id").take(at), part.column("row").take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "id", "row"])

    seeds = rows.mapInArrow(chosen, f"hash long, id {kind}, row long")
    shared = seeds.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    shared = stored(shared.select("hash"), "seeds")
    alive = seeds.select("hash", "row").join(shared, "hash").groupBy("row").agg(F.collect_set("hash").alias("alive"))
    alive = stored(alive, "alive")

    shorter = None
    for length in longer or [first]:

        def extended(batches, length=length, shorter=shorter) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text"):
                    found = words.block(part.column("text"))
                    own, starts = found.word_hashes(), found.windows(length)
                    row = np.searchsorted(found.first, starts, side="right") - 1
                    values, of = _lists(part, "alive")
                    known = _both(of, values)
                    if shorter is None:
                        keep = np.isin(_both(row, _choices(found, own, starts, length, first)), known)
                    else:
                        place = starts - found.first[row]
                        keep = np.isin(_both(row, place), known) & np.isin(_both(row, place + length - shorter), known)
                    starts, row = starts[keep], row[keep]
                    at = pa.array(row)
                    columns = [
                        pa.array(words.window_hashes(own, starts, length).view(np.int64)),
                        part.column("id").take(at),
                        part.column("row").take(at),
                        pa.array((starts - found.first[row]).astype(np.int32)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["hash", "id", "row", "start"])

        windows = rows.join(alive, "row").select("id", "row", "text", "alive")
        windows = stored(windows.mapInArrow(extended, f"hash long, id {kind}, row long, start int"), "windows")
        extent = windows.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
        # Until the last level, the text with the smallest id must stay for comparison.
        repeated = F.col("least") < F.col("id") if length == window else F.lit(True)
        kept = windows.join(extent.select("hash", "least"), "hash").filter(repeated)
        alive = stored(kept.groupBy("row").agg(F.collect_set("start").alias("alive")), "alive")
        shorter = length
    return alive.withColumnRenamed("alive", "starts")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, text)`` for every row; ``text`` has the words left, joined by one space.

    A word goes if it lies in a window that also stands in a row with a smaller id. Null
    texts have no words; rows with equal or null ids do not affect one another.
    """
    starts = repeated_windows(docs, id_col, text_col, window)
    rows = _rows(docs, id_col, text_col)

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.block(part.column("text"))
                places, row = _lists(part, "starts")
                at = places.astype(np.int64) + found.first[row]
                depth = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + window, -1)
                keep = np.cumsum(depth)[:-1] == 0
                texts = kept_text(found, keep)
                removed = np.add.reduceat(np.r_[~keep, False], found.first[:-1], dtype=np.int64) * (found.counts() > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found.counts()), pa.array(removed), texts], ["id", "n_words", "n_removed", "text"]
                )

    kind = rows.schema["id"].dataType.simpleString()
    every = rows.join(starts, "row", "left").select("id", "text", "starts")
    return every.mapInArrow(left, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def kept_text(found: words.Block, keep: np.ndarray) -> pa.Array:
    """The texts of a block made of the words to keep, joined by one space."""
    data, ends = found.spaced()
    sizes = found.ends - found.starts + 1
    stay = np.repeat(keep, sizes)
    row = found.row_of_word()[keep]
    last = np.flatnonzero(np.diff(row, append=-1))
    stay[ends[np.flatnonzero(keep)[last]]] = False
    length = np.bincount(row, sizes[keep], found.rows).astype(np.int64)
    length[row[last]] -= 1
    offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
    return pa.StringArray.from_buffers(found.rows, pa.py_buffer(offsets), pa.py_buffer(data[stay]))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once passages of 13 words known from smaller ids are gone."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
