"""Alignment of two tokenizers: which ids of one cover the same text as which ids of the other.

Both tokenizers cut the same bytes. The ends that their tokens have in common cut both id lists
into groups that cover equal text; every id of a group is linked with every id of its other side. A
dictionary from end to token index for each side gives the common ends, and their order the groups.

Dictionaries are arrays over a block of texts, so numpy aligns thousands of texts at once. How many documents hold
a pair of ids linked is counted over the whole corpus by Spark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.stored import stored
from spendlens.llm.vocabularies import token_ranks

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers of this family part a text before they join bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two words; no token reaches over it.
_BETWEEN_WORDS = re.compile(r"(?<=[\w!-~]) (?!\Z)")
#: Pairs of ids whose counts every task may hold; more meet the documents in a shuffled join.
BROADCAST_PAIRS = 1_000_000
#: Text bytes aligned at once, half of what simpler operators take, as each token needs several numbers.
BLOCK_BYTES = words.BLOCK_BYTES // 2
#: Links listed at once; more are listed and counted part by part.
PART_LINKS = 500_000


@dataclass
class Vocabulary:
    """A tokenizer: the ids of texts that each begin after a space, and each id's bytes.

    No token has a space after another character.
    """

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens], np.int64)


def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file whose ids follow the order of its merges. Strings of special tokens are plain text."""
    ranks = token_ranks(path)
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], tokens)


def pieces(path: str) -> Vocabulary:
    """A SentencePiece model that puts a space before a text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    token = lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), [token(i) for i in range(model.get_piece_size())])


@dataclass
class Side:
    """One tokenizer's ids for a block of texts; those of text ``i`` are from ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    first: np.ndarray
    cuts: np.ndarray | None = None

    def end_to_index(self, sizes: np.ndarray) -> np.ndarray:
        """For every byte of the block, the token that ends there, or -1."""
        ends = np.cumsum(sizes[self.ids])
        found = np.full(int(ends[-1]) + 1 if len(ends) else 1, -1, np.int32)
        found[ends] = np.arange(len(ends), dtype=np.int32)
        return found


def _encoded(texts: list[str], a: Vocabulary, b: Vocabulary) -> tuple[Side, Side]:
    """Both tokenizers' ids; none for texts that one of them does not give back byte for byte.

    Each different word of the block is encoded once, as neither tokenizer joins characters over a single space.
    """
    known: dict[str, int] = {}
    parts = [np.array([known.setdefault(w, len(known)) for w in _BETWEEN_WORDS.split(t)] if t else [], np.int64) for t in texts]
    right, encoded = np.ones(len(known), bool), []
    for vocabulary in (a, b):
        ids = vocabulary.encode(list(known))
        right &= np.array([b"".join(map(vocabulary.tokens.__getitem__, i)) == f" {w}".encode() for i, w in zip(ids, known, strict=True)], bool)
        encoded.append(ids)
    parts = [p if right[p].all() else p[:0] for p in parts]
    word = np.concatenate([np.zeros(0, np.int64), *parts])
    first = np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)]
    sides = []
    for ids in encoded:
        sizes = np.array([len(i) for i in ids], np.int64)
        flat = np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())
        place = words.places((np.cumsum(sizes) - sizes)[word], sizes[word])
        sides.append(Side(flat[place], np.r_[0, np.cumsum(sizes[word])][first]))
    return sides[0], sides[1]


def _labels(size: int) -> pa.Array:
    """Every id as text, before a comma, before a bar, before a semicolon, and at the end."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in (",", "|", ";", "")], pa.large_string())


def _group_texts(a: Side, b: Side, group_first: np.ndarray, labels: pa.Array) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for every text: the ids of each group, those of ``a`` first."""
    n_a, n_b = np.diff(a.cuts), np.diff(b.cuts)
    marked = np.zeros(len(a.ids) + len(b.ids), np.int64)
    marked[np.arange(len(a.ids)) + np.repeat(b.cuts[:-1], n_a)] = a.ids * 4
    marked[np.arange(len(b.ids)) + np.repeat(a.cuts[1:], n_b)] = b.ids * 4
    marked[a.cuts[1:] + b.cuts[:-1] - 1] += 1
    marked[a.cuts[1:] + b.cuts[1:] - 1] += 2
    first = a.first + b.first
    marked[first[1:][np.diff(group_first) > 0] - 1] += 1
    joined = labels.take(pa.array(marked))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(joined) + 1][first]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.tobytes()), data])


def _links(a: Side, b: Side, group_row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's pairs begin, the different pairs of linked ids (``a`` in the upper half), and how often each is linked."""
    n_b = np.diff(b.cuts)
    edges = np.r_[0, np.cumsum(np.diff(a.cuts) * n_b)]
    keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row_bits = np.uint64(32)
    for at in range(0, int(edges[-1]), PART_LINKS):
        link = np.arange(at, min(at + PART_LINKS, int(edges[-1])))
        group = np.searchsorted(edges, link, side="right") - 1
        nth = link - edges[group]
        pair = (a.ids[a.cuts[group] + nth // n_b[group]] << 16) | b.ids[b.cuts[group] + nth % n_b[group]]
        found, counts = np.unique((group_row[group].astype(np.uint64) << row_bits) | pair.astype(np.uint64), return_counts=True)
        keys, where = np.unique(np.r_[keys, found], return_inverse=True)
        times = np.bincount(where, np.r_[times, counts], len(keys)).astype(np.int64)
    first = np.searchsorted(keys >> row_bits, np.arange(rows + 1, dtype=np.uint64))
    return first, (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), times


def _aligned(texts: list[str], a: Vocabulary, b: Vocabulary, sizes: tuple[np.ndarray, np.ndarray], labels: pa.Array) -> list[pa.Array]:
    """Counts, groups and linked pairs of each text."""
    left, right = _encoded(texts, a, b)
    index_a, index_b = (side.end_to_index(size) for side, size in zip((left, right), sizes, strict=True))
    common = np.flatnonzero((index_a >= 0) & (index_b >= 0))
    left.cuts, right.cuts = (np.r_[0, index[common].astype(np.int64) + 1] for index in (index_a, index_b))
    del index_a, index_b
    group_first = np.searchsorted(left.cuts, left.first)
    group_row = np.repeat(np.arange(len(texts)), np.diff(group_first))
    first, pairs, times = _links(left, right, group_row, len(texts))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
    n_links = np.diff(np.r_[0, np.cumsum(times)][first])
    counts = [np.diff(left.first), np.diff(right.first), np.diff(group_first), n_links]
    return [*map(pa.array, counts), _group_texts(left, right, group_first, labels).cast(pa.string()), lists(pairs), lists(times)]


def align(
    docs: DataFrame, a: Callable[[], Vocabulary], b: Callable[[], Vocabulary], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, pairs, times)`` for every row.

    ``a`` and ``b`` make the vocabularies inside each task; the ids of ``b`` are below 65,536. ``groups``
    lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the different linked pairs, ``a``'s id times
    65,536 plus ``b``'s, and ``times`` how often each is linked. Texts that are null, empty or not given
    back byte for byte by both tokenizers have no tokens.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = a(), b()
        sizes = one.sizes(), other.sizes()
        labels = _labels(max(map(len, sizes)))
        for batch in batches:
            for part in words.slices(batch, "text", BLOCK_BYTES):
                columns = _aligned([t or "" for t in part.column("text").to_pylist()], one, other, sizes, labels)
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ddl = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return rows.mapInArrow(of, ddl).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: in how many rows a pair is linked, and whether no pair with the same id of ``a`` has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 16)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align on every document, and how usual its links are.

    The environment variable ``TOKENIZER_DIR`` names the folder of both tokenizer files.
    """
    folder = os.environ["TOKENIZER_DIR"]
    a, b = os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECES_FILE)
    found = align(spark.read.parquet(f"{sf_dir}/documents.parquet"), lambda: byte_level(a), lambda: pieces(b))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), *own[:-1], digest, "pairs", "times"), "alignments")
    counts = stored(pair_counts(found), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = found.select("row", *own, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", *own, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    summed = links.groupBy("row", *own).agg(
        total(F.when(F.col("best"), F.col("times"))).alias("n_best"), total(F.col("times") * F.col("n")).alias("count_sum")
    )
    return summed.select(*own[:-1], "n_best", "count_sum", "groups_sha256")
