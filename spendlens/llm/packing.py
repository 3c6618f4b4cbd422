"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces; nothing else is split. Pieces are
dealt to partitions at random, and each partition packs its own by best-fit decreasing: the
longest piece first, into the fullest sequence that has room. Lower bounds from dual-feasible
functions certify partitions that cannot do with fewer sequences. The others release their emptiest
sequences; these partitions exchange the released pieces and pack them again, as long as that saves sequences.

Only lengths take part in packing. The token ids are stored once and meet their places at the end.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import text as words
from spendlens.llm.stored import stored
from spendlens.llm.vocabularies import token_ranks

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces that one partition packs at once.
PART_PIECES = 50_000
#: Ends every word in the form that the merges take.
_WORD_END = b"\0"
#: Words tokenized in one call; the library's results take about a kilobyte a word.
CALL_WORDS = 5_000


class Encoder:
    """Ids of whole texts by a tokenizer that lower-cases words and never joins characters over white space.

    Each different word of some texts is encoded once. Words of letters alone, most of all, go through
    the tokenizer's merges directly; all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ranks = token_ranks(path, _WORD_END)
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for token, i in ranks.items() if token.endswith(_WORD_END) and token != _WORD_END]] = True

    def _encode_words(self, known: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in any order, and where each word's begin and how many they are."""
        simple = [_letters(w) for w in known]
        direct = np.array([i for i, s in enumerate(simple) if s], np.int64)
        ids = np.array(self.merges.encode_ordinary(" ".join(filter(None, simple))), np.uint32)
        n_parts = np.array([s.count(" ") + 1 for s in simple if s], np.int64)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum(n_parts) - 1]
        starts, sizes = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        starts[direct], sizes[direct] = np.r_[0, ends][:-1], np.diff(ends, prepend=0)
        others = [i for i, s in enumerate(simple) if not s]
        flat, end = [ids], len(ids)
        for at in range(0, len(others), CALL_WORDS):
            some = others[at : at + CALL_WORDS]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([known[i] for i in some], add_special_tokens=False), strict=True):
                own = np.array(e.ids, np.uint32)
                flat.append(own)
                starts[i], sizes[i] = end, len(own)
                end += len(own)
        return np.concatenate(flat), starts, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts; those of text ``i`` are from ``first[i]`` to ``first[i + 1]``."""
        known: dict[str, int] = {}
        parts = [np.array([known.setdefault(w, len(known)) for w in t.replace("\n", " ").split(" ")], np.int64) for t in texts]
        word = np.concatenate([np.zeros(0, np.int64), *parts])
        flat, starts, sizes = self._encode_words(list(known))
        ends = np.r_[0, np.cumsum(sizes[word])]
        return flat[words.places(starts[word], sizes[word])], ends[np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)]]


def _letters(word: str) -> str:
    """A word of letters in the form that the tokenizer's merges take, also with a full stop or comma after it; else nothing."""
    body, tail = (word[:-1], f" {word[-1]}\0") if word[-1:] in (".", ",") else (word, "")
    if not body.isascii():
        # Lower-casing a final sigma depends on its surroundings.
        body = "" if "Σ" in body else unicodedata.normalize("NFC", body)
    body = body.lower()
    return f"{body}\0{tail}" if body.isalpha() else ""


def pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """``(id, piece, start, length, ids)``: every document's ids and one end id, cut at ``capacity``.

    A null text is an empty one, which has the end id alone. ``ids`` holds a piece's ids
    as unsigned little-endian 32-bit integers.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_BLOCK_BYTES):
                ids, first = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                sizes = np.diff(first) + 1
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                offsets = (4 * np.r_[0, np.cumsum(length)]).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [part.column("id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length)), cut]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, piece int, start long, length long, ids binary")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins: the best bound of a family of dual-feasible functions.

    For a threshold k, items longer than ``capacity - k`` count as full bins and
    items shorter than k as nothing; k = 0 gives the plain sum.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number = np.r_[0, np.cumsum(counts)]
    total = np.r_[0, np.cumsum(counts * np.arange(capacity + 1))]
    k = np.arange(capacity // 2 + 1)
    long = number[-1] - number[capacity - k + 1]
    middle = total[capacity - k + 1] - total[k]
    return int((long - (-middle // capacity)).max(initial=0))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each item; each goes to the bin with the least room that suffices."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def released_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """The emptiest bins of a packing that may have too many; none if its bound certifies it."""
    room = capacity - np.bincount(bins, lengths).astype(np.int64)
    gap = len(room) - lower_bound(lengths, capacity)
    if not gap:
        return np.zeros(0, np.int64)
    emptiest = np.argsort(-room, kind="stable")
    enough = int(np.searchsorted(np.cumsum(room[emptiest]), (gap + 1) * capacity)) + 1
    emptiest = emptiest[:enough]
    return emptiest[room[emptiest] > 0]


def pack(items: DataFrame, length_col: str = "length", capacity: int = CAPACITY, part_pieces: int = PART_PIECES) -> DataFrame:
    """``items`` with a ``sequence_id`` and an ``offset``: gapless from 0 in each sequence.

    Lengths are from 1 to ``capacity``. A sequence's id has no meaning beyond telling it from others.
    """
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)

    def packed_by(turn: int):
        def of(table: pa.Table) -> pa.Table:
            lengths = table[length_col].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            open_bins = np.isin(bins, released_bins(lengths, bins, capacity))
            first = (turn << 56) | (table["packing part"][0].as_py() << 32)
            table = table.drop_columns(["packing part"])
            for name, values in (("sequence_id", bins + first), ("offset", offsets), ("packing open", open_bins)):
                table = table.append_column(name, pa.array(values))
            return table

        return of

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        n = rows.count() // part_pieces + 1
        parts = rows.withColumn("packing part", F.floor(F.rand(turn) * n).cast("int")).groupBy("packing part")
        return stored(parts.applyInArrow(packed_by(turn), f"{kind}, sequence_id long, offset long, `packing open` boolean"), "packed")

    sequences = lambda rows: rows.select("sequence_id").distinct().count()
    result, turn = packed(items, 0), 0
    done, waiting = result.filter("not `packing open`"), result.filter("`packing open`")
    while before := sequences(waiting):
        turn += 1
        again = packed(waiting.drop("sequence_id", "offset", "packing open"), turn)
        if sequences(again) >= before:
            break
        done, waiting = done.union(again.filter("not `packing open`")), again.filter("`packing open`")
    return done.union(waiting).drop("packing open")


def packed_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their token ids and their place in a sequence.

    The ``ids`` of a sequence's pieces, joined in the order of ``offset``, are the sequence.
    """
    cut = stored(pieces(docs, tokenizer_path, id_col, text_col).withColumn("key", F.monotonically_increasing_id()), "pieces")
    places = pack(cut.select("key", "length")).select("key", "sequence_id", "offset")
    return cut.join(places, "key").drop("key").withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids.

    The environment variable ``TOKENIZER_DIR`` names the folder of the tokenizer file.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
