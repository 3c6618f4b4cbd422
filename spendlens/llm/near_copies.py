"""Near-copies of texts: SimHash fingerprints within a few bits of one another.

**Fingerprints.** Words are lower-cased (A-Z) and joined into shingles of a few
words; a bit is set if over half of the shingles' XXH64 hashes have it set. A
text with fewer words is one shingle; one with none has fingerprint zero.

**Links.** Fingerprints link if they differ in at most ``max_bits`` bits. They are
cut into ``max_bits // 2 + 1`` segments, so that two linked ones agree in some
segment up to one bit. Each segment is indexed once for every bit left out
(a deletion variant); equal variants are joined and the whole fingerprints
compared.

**Large groups.** Equal fingerprints are one node. Nodes that share a variant are
first linked to the most frequent one among them, which joins most of a large
group by one link a node. After that only links between different components are
taken, so that no group is expanded into all its pairs, yet none is left apart.

**Joins of variants.** Spark takes a table of variants to be about as small as the
fingerprints it comes from, though it has 64 times as many rows. These joins ask for
a merge join, since a broadcast would gather all variants on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.components import components
from spendlens.llm.simhash import majority, set_votes
from spendlens.llm.stored import stored

WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64


def shingle_hashes(part: words.Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the block's texts, and the text each belongs to."""
    spaced, ends = part.spaced()
    starts = ends - (part.ends - part.starts)
    counts = part.counts()
    first = np.concatenate([part.windows(length), part.first[:-1][(counts > 0) & (counts < length)]])
    first.sort()
    row = np.searchsorted(part.first, first, side="right") - 1
    last = np.minimum(first + length, part.first[row + 1]) - 1
    data = spaced.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)),
        np.uint64,
        len(first),
    )
    return hashes, row


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WORDS) -> DataFrame:
    """``(id, fingerprint)``, one row per input row; the fingerprint is a 64-bit integer."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_BLOCK_BYTES):
                found = words.block(part.column("text"), lower=True)
                hashes, row = shingle_hashes(found, length)
                votes = set_votes(hashes, row, found.rows)
                prints = majority(votes, np.bincount(row, minlength=found.rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(prints[:, 0].view(np.int64))], ["id", "fingerprint"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, fingerprint long")


def _segments(max_bits: int) -> list[int]:
    """First bit of each segment, and the end of the last."""
    n = max_bits // 2 + 1
    return [BITS * k // n for k in range(n + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for every bit of each fingerprint: that bit's segment without the bit."""
    cuts = _segments(max_bits)
    masks = [_signed(((1 << b) - (1 << a)) & ~(1 << i)) for a, b in zip(cuts, cuts[1:], strict=False) for i in range(a, b)]
    mask = F.element_at(F.array(*map(F.lit, masks)), F.col("bit") + 1)
    every = prints.select("*", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    return every.withColumn("rest", F.col("print").bitwiseAND(mask))


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits into their components.

    ``prints`` has distinct fingerprints ``print`` and their number of texts ``n``.
    """
    index = _variants(prints, max_bits)
    hubs = index.groupBy("bit", "rest").agg(F.max(F.struct("n", "print"))["print"].alias("hub"), F.count("*").alias("members"))
    near = _apart("print", "hub")
    to_hubs = index.hint("merge").join(hubs.filter("members > 1"), ["bit", "rest"]).filter((near > 0) & (near <= max_bits))
    to_hubs = stored(to_hubs.select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct(), "links")

    grouped = prints.select("print").join(components(to_hubs).toDF("print", "root"), "print", "left")
    grouped = stored(grouped.select("print", F.coalesce("root", "print").alias("root")), "groups")
    side = lambda name: _variants(grouped, max_bits).select("bit", "rest", F.col("print").alias(name), F.col("root").alias(f"{name}_root"))
    across = side("a").hint("merge").join(side("b"), ["bit", "rest"]).filter((F.col("a_root") < F.col("b_root")) & (_apart("a", "b") <= max_bits))
    return to_hubs.union(across.select("a", "b").distinct())


def _grouped(rows: DataFrame, choice: Column, max_bits: int) -> DataFrame:
    """``(print, root, least)``: each fingerprint's component, and the smallest ``choice`` among its rows."""
    prints = stored(rows.groupBy("print").agg(F.count("*").alias("n"), F.min(choice).alias("least")), "prints")
    roots = components(links(prints.select("print", "n"), max_bits))
    return prints.join(roots.toDF("print", "root"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included; equal fingerprints are always linked. Null ids only
    become a component's id if it has no other.
    """
    rows = stored(fingerprints(docs, id_col, text_col, length).toDF("id", "print"), "fingerprints")
    grouped = _grouped(rows, F.col("id"), max_bits)
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(least, "root").select("print", "component_id"), "components")
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` from each component, unchanged: the one with the smallest id.

    A row with a null id stays only if its component has no other id. Among rows that
    repeat an id any one may stay.
    """
    # Rows are told apart by a number of their own, since ids and whole rows may repeat.
    numbered = stored(docs.select(F.struct("*").alias("whole"), F.monotonically_increasing_id().alias("row")), "rows")
    whole = F.col("whole")
    texts = numbered.select(F.struct(whole[id_col].alias("id"), "row").alias("id"), whole[text_col].alias("text"))
    rows = stored(fingerprints(texts, "id", "text", length).toDF("id", "print"), "fingerprints")
    order = F.struct(F.col("id.id").isNull().alias("unnamed"), F.col("id.id").alias("id"), F.col("id.row").alias("row"))
    kept = _grouped(rows, order, max_bits).groupBy("root").agg(F.min("least")["row"].alias("row")).select("row")
    return numbered.join(kept, "row", "left_semi").select("whole.*")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, up to 4 bits apart."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
