"""Benchmark decontamination: texts that hold most of a test item, in whatever order.

Words are lower-cased (A-Z) runs of letters and digits. A few consecutive words that a text and a
test item share are a seed. Items that shared seeds could cover well enough are compared with the text by greedy
string tiling: the longest match is marked first, then the longest among what is left,
so that no word is used twice. Running Karp-Rabin hashes find each match, so repeated words cost no more than
others. An item counts as leaked if the marked words make up enough
of it; a passage whose sentences were reordered is still covered by its sentences.

Items shorter than a seed are leaked where all their words stand together. Leave out items of one or two
words that ordinary texts hold too. Test items are handled in blocks of limited size, each sent to all tasks, so
that any number of items works; every block reads the texts once. Null texts hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words

SEED_WORDS = 5
COVERAGE = 0.8
#: Text of the test items sent to the tasks at once.
BLOCK_BYTES = 32 << 20


class Items:
    """Seeds of some test items: for every seed length their hashes in order, and where they start."""

    def __init__(self, ids: pa.Array, texts: pa.Array, seed_words: int):
        found = words.block(texts, lower=True, separators=words.PUNCTUATION)
        self.ids, self.sizes, self.words, self.first = ids, found.counts(), found.word_hashes(), found.first
        self.item, self.seed_words = found.row_of_word(), seed_words
        self.seeds: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.likely = np.zeros(1 << 22, bool)
        for length in range(1, seed_words + 1):
            starts = found.windows(length)
            if length < seed_words:
                starts = starts[self.sizes[self.item[starts]] == length]
            if len(starts):
                hashes = words.window_hashes(self.words, starts, length)
                order = np.argsort(hashes, kind="stable")
                self.seeds.append((length, hashes[order], starts[order]))
                self.likely[self._slot(hashes)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.likely) - 1)).astype(np.int64)

    def candidates(self, found: words.Block, own: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Each text and item whose shared seeds hold enough of the item's words."""
        for length, seeds, places in self.seeds:
            starts = found.windows(length)
            hashes = words.window_hashes(own, starts, length)
            kept = self.likely[self._slot(hashes)]
            hashes, starts = hashes[kept], starts[kept]
            low, high = (np.searchsorted(seeds, hashes, side=side) for side in ("left", "right"))
            shared = high > low
            row = np.searchsorted(found.first, starts[shared], side="right") - 1
            # A seed counts once a text, however often it stands there.
            once, at = np.unique(row * len(seeds) + low[shared], return_index=True)
            times = (high - low)[shared][at]
            row, there = np.repeat(once // len(seeds), times), places[words.places(once % len(seeds), times)]
            order = np.lexsort((there, row))
            row, there = row[order], there[order]
            item = self.item[there]
            new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(item) != 0)][: len(row)])
            if len(new):
                covered = np.minimum(np.diff(there, append=0), length)
                covered[np.r_[new[1:], len(row)] - 1] = length
                enough = np.add.reduceat(covered, new) >= coverage * self.sizes[item[new]]
                yield from zip(row[new[enough]].tolist(), item[new[enough]].tolist(), strict=True)


def _shared_run(text: np.ndarray, item: np.ndarray, free: list[np.ndarray], length: int) -> tuple[int, int] | None:
    """Where ``length`` unmarked words of a text and an item are equal; None if they are nowhere."""
    found = []
    for side, unmarked in zip((text, item), free, strict=True):
        marked = np.r_[0, np.cumsum(~unmarked)]
        starts = np.flatnonzero(marked[length:] == marked[:-length])
        found.append((starts, words.window_hashes(side, starts, length)))
    (here, own), (there, wanted) = found
    if not len(here) or not len(there):
        return None
    order = np.argsort(wanted, kind="stable")
    at = np.searchsorted(wanted[order], own, side="right") - 1
    same = np.flatnonzero((at >= 0) & (wanted[order[at]] == own))
    if not len(same):
        return None
    here, there = here[same], there[order[at[same]]]
    first = np.argmin(here - there)
    return int(here[first]), int(there[first])


def tiled_words(text: np.ndarray, item: np.ndarray, seed_words: int) -> int:
    """How many words of an item greedy string tiling marks, given the word hashes of a text and the item."""
    free, marked, longest = [np.ones(len(text), bool), np.ones(len(item), bool)], 0, min(len(text), len(item))
    while True:
        # A shared run of some length holds shared runs of all smaller ones.
        low, high, match = seed_words, longest, None
        while low <= high:
            length = (low + high) // 2
            found = _shared_run(text, item, free, length)
            if found:
                low, match, longest = length + 1, found, length
            else:
                high = length - 1
        if match is None:
            return marked
        for unmarked, start in zip(free, match, strict=True):
            unmarked[start : start + longest] = False
        marked += longest


def leaks(texts: pa.Array, items: Items, coverage: float) -> list[tuple[int, int, int]]:
    """``(text, item, marked words)`` for every item that a text covers well enough."""
    found = words.block(texts, lower=True, separators=words.PUNCTUATION)
    own, result = found.word_hashes(), []
    for row, item in items.candidates(found, own, coverage):
        text, wanted = (side[first[k] : first[k + 1]] for side, first, k in ((own, found.first, row), (items.words, items.first, item)))
        marked = tiled_words(text, wanted, min(items.seed_words, len(wanted)))
        if marked >= coverage * len(wanted):
            result.append((row, item, marked))
    return result


def _blocks(tests: DataFrame, id_col: str, text_col: str, seed_words: int) -> Iterator[Items]:
    """The test items in blocks of about :data:`BLOCK_BYTES`; repeated rows count once."""
    rows = tests.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    for k in range(n):
        one = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).toArrow()
        yield Items(*(one[c].combine_chunks() for c in ("id", "text")), seed_words)


def benchmark_leaks(
    docs: DataFrame,
    tests: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    test_id_col: str = "item_id",
    test_text_col: str = "text",
    seed_words: int = SEED_WORDS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """A row for each text and test item it holds: both ids, the item's words, those found, and their share."""
    names = [id_col, test_id_col, "item_words", "matched_words", "coverage"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), tests.schema[test_id_col].dataType.simpleString()
    ddl = f"id {kinds[0]}, item {kinds[1]}, item_words long, matched_words long, coverage double"

    def found_by(items: Items):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text", words.SMALL_BLOCK_BYTES):
                    found = leaks(part.column("text"), items, coverage)
                    if found:
                        row, item, marked = map(list, zip(*found, strict=True))
                        sizes = [int(items.sizes[i]) for i in item]
                        ids = part.column("id").take(pa.array(row))
                        share = [m / n for m, n in zip(marked, sizes, strict=True)]
                        columns = [ids, items.ids.take(pa.array(item)), *map(pa.array, (sizes, marked, share))]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "item", *names[2:]])

        return of

    result = None
    for items in _blocks(tests, test_id_col, test_text_col, seed_words):
        one = rows.mapInArrow(found_by(items), ddl)
        result = one if result is None else result.union(one)
    return result.toDF(*names)


def without_leaks(
    docs: DataFrame,
    tests: DataFrame,
    text_col: str = "text",
    test_id_col: str = "item_id",
    test_text_col: str = "text",
    seed_words: int = SEED_WORDS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """The rows of ``docs`` that hold no test item, unchanged."""

    def clean(items: Items):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, text_col, words.SMALL_BLOCK_BYTES):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, _, _ in leaks(part.column(text_col), items, coverage)]] = False
                    yield part.filter(pa.array(keep))

        return of

    for items in _blocks(tests, test_id_col, test_text_col, seed_words):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def document_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
