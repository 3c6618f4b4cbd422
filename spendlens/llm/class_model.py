"""Language-model scores from Brown's class-based bigrams.

A text's words (A-Z lower-cased, split at white space) and one end form its tokens. Every training word has a
class. A token's probability is that of its class after the previous token's class, times that of the word
within its class.

**Classes** come from exchange clustering in two steps. The most frequent words move, one at a time, to whichever
class makes the bigrams of classes likeliest, until no word moves. Every other training word then
takes the class under which its frequent neighbours, counted over the whole corpus, are likeliest.

**Words.** Counts are exact for every word. A fixed number of frequent words goes to all tasks with their
classes; occurrences of rarer ones are joined with the table of all words. What precedes a token counts by its class
too, but rarer and unseen words share one class there, :data:`RARE`.

**Unseen words.** An absolute discount leaves room in every class. Unseen words share it evenly; their number
is Chao's estimate from the words seen once and twice, and at least the number of different words seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words
from spendlens.llm.stored import stored

#: Classes of tokens; the first is that of a text's end, the second that of rare words before a token.
CLASSES = 32
END, RARE = 0, 1
#: Words whose classes are exchanged one at a time.
FREQUENT_WORDS = 2000
#: Words sent to all tasks, 17 bytes each.
COMMON_WORDS = 500_000
_PRIOR = 0.1


@dataclass
class Lexicon:
    """Counts and classes of some words, found by hash."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Lexicon:
        hashes = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], table["n"].to_numpy()[order], table["class"].to_numpy()[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count and class: 0 and :data:`RARE` for other words."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), RARE)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.classes[at], RARE).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, words.Block]]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            yield part, words.block(part.column("text"), lower=True)


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _with_ends(found: words.Block, classes: np.ndarray) -> np.ndarray:
    """The classes of each text's words and its end, after an end in front of all."""
    return np.r_[END, np.insert(classes, found.first[1:], END)]


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").alias("text"))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: the hash and number of occurrences of every word."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches):
            hashes, n = np.unique(found.word_hashes(), return_counts=True)
            yield _batch(word=hashes.view(np.int64), n=n)

    return _texts(docs, text_col).mapInArrow(of, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_bigrams(docs: DataFrame, known: Lexicon, size: int, every_word: DataFrame | None = None, text_col: str = "text") -> np.ndarray:
    """How often each class follows each other one, for classes below ``size``.

    Words that ``known`` lacks count as :data:`RARE`; with ``every_word``, only where they precede a token.
    """
    join = every_word is not None

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, found in _blocks(batches):
            hashes = found.word_hashes()
            path = _with_ends(found, known.find(hashes)[1])
            pairs = path[:-1] * size + path[1:]
            if join:
                rare = path[1:] == RARE
                word = np.insert(hashes, found.first[1:], 0)[rare]
                yield _batch(pair=pairs[rare], word=word.view(np.int64), n=np.ones(len(word), np.int64))
                pairs = pairs[~rare]
            total += np.bincount(pairs, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield _batch(pair=pairs, word=pa.nulls(len(pairs), pa.int64()), n=total[pairs])

    rows = _texts(docs, text_col).mapInArrow(of, "pair long, word long, n long")
    if join:
        # Summed first, so that few rows without a word meet in one task.
        rows = rows.groupBy("pair", "word").agg(F.sum("n").alias("n")).join(every_word.select("word", "class"), "word", "left")
        rows = rows.select((F.col("pair") + F.coalesce(F.col("class") - RARE, F.lit(0))).alias("pair"), "n")
    # At most size * size rows, whatever the size of the corpus.
    found = rows.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size * size)
    total[found["pair"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(size, size)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, exchanged until none moves; units 0 and 1 keep classes 0 and 1 for themselves."""
    size = len(bigrams)
    frequency = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    by_frequency = np.argsort(-frequency[2:], kind="stable") + 2
    own = np.arange(size)
    own[by_frequency] = np.arange(size - 2) % (classes - 2) + 2
    member = np.eye(classes)[own]
    between = member.T @ bigrams @ member
    h = lambda x: x * np.log(np.maximum(x, 1))
    moved = True
    while moved:
        moved = False
        for u in by_frequency:
            k, itself = own[u], bigrams[u, u]
            after, before = np.bincount(own, bigrams[u], classes), np.bincount(own, bigrams[:, u], classes)
            after[k] -= itself
            before[k] -= itself
            between[k] -= after
            between[:, k] -= before
            between[k, k] -= itself
            # The word still precedes and follows others, whichever class it takes.
            rows, columns = between.sum(axis=1) + before, between.sum(axis=0) + after
            old = h(between)
            gain = (h(between + after) - old).sum(axis=1) + (h(between + before[:, None]) - old).sum(axis=0)
            corner = np.diag(between)
            gain += h(corner + after + before + itself) + h(corner) - h(corner + after) - h(corner + before)
            gain -= h(rows + after.sum() + itself) - h(rows) + h(columns + before.sum() + itself) - h(columns)
            gain[:2] = -np.inf
            best = int(gain.argmax())
            # Rounding errors must not move a word to and fro.
            if gain[best] <= gain[k] + 1e-9 * (1 + old.sum()):
                best = k
            between[best] += after
            between[:, best] += before
            between[best, best] += itself
            moved |= best != k
            own[u] = best
    return own


def class_fit(between: np.ndarray) -> np.ndarray:
    """Log-likelihood of an occurrence, by the classes before and after it (row ``before * classes + after``) and its own."""
    classes = len(between)
    smooth = np.log(between + _PRIOR)
    sizes = np.log((between.sum(axis=0) + _PRIOR * classes) * (between.sum(axis=1) + _PRIOR * classes))
    fit = smooth[:, None, :] + smooth.T[None, :, :] - sizes
    fit[:, :, between.sum(axis=0) == 0] = -np.inf
    fit[:, :, :2] = -np.inf
    return fit.reshape(classes * classes, classes)


def word_classes(docs: DataFrame, counts: DataFrame, frequent_words: int = FREQUENT_WORDS, text_col: str = "text") -> DataFrame:
    """``(word, n, class)`` for every word of ``docs``, whose :func:`word_counts` are ``counts``."""
    top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    units = Lexicon.of(top.append_column("class", pa.array(np.arange(top.num_rows) + 2)))
    bigrams = class_bigrams(docs, units, top.num_rows + 2, text_col=text_col)
    own = exchange_classes(bigrams)
    member = np.eye(CLASSES)[own]
    fit = class_fit(member.T @ bigrams @ member)
    frequent = Lexicon(units.hashes, units.counts, own[units.classes])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches):
            hashes = found.word_hashes()
            path = _with_ends(found, frequent.find(hashes)[1])
            at = np.flatnonzero(path == RARE)
            word = np.insert(hashes, found.first[1:], 0)[at - 1]
            context = path[at - 1] * CLASSES + path[at + 1]
            _, one, n = np.unique(word + words.mix(context.astype(np.uint64)), return_index=True, return_counts=True)
            yield _batch(word=word[one].view(np.int64), context=context[one].astype(np.int32), n=n)

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                found = part.column("contexts")
                each, sizes = found.flatten(), np.diff(found.offsets.to_numpy())
                n = each.field("n").to_numpy()
                starts = np.cumsum(sizes) - sizes
                total = np.add.reduceat(fit[each.field("context").to_numpy()] * n[:, None], starts)
                yield _batch(word=part.column("word"), n=np.add.reduceat(n, starts), **{"class": total.argmax(axis=1).astype(np.int32)})

    rows = _texts(docs, text_col).mapInArrow(contexts, "word long, context int, n long")
    # At most CLASSES * CLASSES contexts a word, whatever the size of the corpus.
    rows = rows.groupBy("word", "context").agg(F.sum("n").alias("n"))
    others = rows.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts")).mapInArrow(likeliest, "word long, n long, class int")
    table = _batch(word=frequent.hashes.view(np.int64), n=frequent.counts, **{"class": frequent.classes.astype(np.int32)})
    return others.union(docs.sparkSession.createDataFrame(pa.Table.from_batches([table])))


def _common(lexicon: DataFrame, most: int) -> Lexicon:
    """The most frequent words, down to a count that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(lexicon.groupBy(step.alias("step")).count().collect(), reverse=True)
    within = [s.step for s, total in zip(sizes, np.cumsum([s["count"] for s in sizes]), strict=True) if total <= most]
    return Lexicon.of(lexicon.filter(step >= min(within)).toArrow() if within else lexicon.limit(0).toArrow())


def class_model_scores(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = FREQUENT_WORDS,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Scores of every row of ``docs`` by a model learned from ``training``, as log10 probabilities.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``. ``n_known`` counts
    tokens seen in training; ``base_score`` uses their counts alone, each plus one. A null text is an empty one.
    """
    counts = stored(word_counts(training, text_col), "words")
    lexicon = stored(word_classes(training, counts, frequent_words, text_col), "classes")
    common = _common(lexicon, common_words)
    moves = class_bigrams(training, common, CLASSES, lexicon, text_col)
    ends = int(moves[:, END].sum())

    n, once, twice = F.col("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    found = lexicon.groupBy("class").agg(F.sum(n).alias("n"), F.count("*").alias("types"), once.alias("once"), twice.alias("twice")).toArrow()
    sizes = np.zeros((4, CLASSES))
    sizes[:, found["class"].to_numpy()] = [found[c].to_numpy() for c in ("n", "types", "once", "twice")]
    n_words, n_types, once, twice = map(int, sizes.sum(axis=1))
    tokens, types = n_words + ends, n_types + (ends > 0)
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)

    # Nothing moves to the class of rare words, and a class without words leaves all its room to unseen ones.
    moves += _PRIOR
    moves[:, RARE] = 0
    moves /= moves.sum(axis=1, keepdims=True)
    room = np.where(sizes[0] > 0, discount * sizes[1] / np.maximum(sizes[0], 1), 1.0)
    room[END] = 0
    unseen = np.log10(moves @ room / max(once**2 / (2 * max(twice, 1)), n_types, 1))
    # By the class before a token and its own: what to add to log10(count - discount); for unseen words, all there is.
    steps = np.log10(np.maximum(moves, 1e-300)) - np.log10(np.maximum(sizes[0], 1))
    steps[:, RARE] = unseen
    end_base = float(np.log10(ends + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in _blocks(batches):
            hashes, row = text.word_hashes(), text.row_of_word()
            n, own = common.find(hashes)
            path = _with_ends(text, own)
            before = np.delete(path[:-1], text.first[1:] + np.arange(text.rows))
            last = path[text.first[1:] + np.arange(text.rows)]
            known = n > 0
            sums = lambda x, row=row, text=text: np.bincount(row, x, text.rows)
            log = np.where(known, np.log10(np.maximum(n - discount, 1e-9)) + steps[before, own], 0)
            empty = pa.nulls(text.rows, pa.int64())
            yield _batch(
                row=part.column("row"), id=part.column("id"), word=empty, before=empty, n=empty,
                n_tokens=text.counts() + 1, n_known=sums(known).astype(np.int64) + (ends > 0),
                base=sums(np.log10(n + 1)) + end_base, model=sums(log) + steps[last, END],
            )
            # Rarer words: one row for each word of a text after each class.
            rare = np.flatnonzero(~known)
            key = hashes[rare] + words.mix((row[rare] * CLASSES + before[rare]).astype(np.uint64))
            _, one, times = np.unique(key, return_index=True, return_counts=True)
            at = rare[one]
            zero, of = np.zeros(len(at)), pa.array(row[at])
            yield _batch(
                row=part.column("row").take(of), id=pa.nulls(len(at), part.column("id").type), word=hashes[at].view(np.int64),
                before=before[at], n=times, n_tokens=zero.astype(np.int64), n_known=zero.astype(np.int64), base=zero, model=zero,
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ddl = f"row long, id {kind}, word long, before long, n long, n_tokens long, n_known long, base double, model double"
    parts = stored(rows.mapInArrow(scored, ddl), "scored")

    # CLASSES * CLASSES rows.
    table = _batch(before=np.repeat(np.arange(CLASSES), CLASSES), own=np.tile(np.arange(CLASSES), CLASSES), step=steps.ravel())
    table = F.broadcast(docs.sparkSession.createDataFrame(pa.Table.from_batches([table])))
    times, count = F.col("times"), F.col("n")
    rare = parts.filter("word is not null").select("row", "word", "before", F.col("n").alias("times"))
    rare = rare.join(lexicon, "word", "left").withColumn("own", F.coalesce(F.col("class").cast("long"), F.lit(RARE)))
    rare = rare.join(table, ["before", "own"]).select(
        "row",
        F.lit(None).cast(kind).alias("id"),
        F.lit(0).cast("long").alias("n_tokens"),
        F.when(count.isNotNull(), times).otherwise(0).alias("n_known"),
        (times * F.log10(F.coalesce(count, F.lit(0)) + 1)).alias("base"),
        (times * (F.col("step") + F.when(count.isNotNull(), F.log10(count - discount)).otherwise(0))).alias("model"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "model")]
    total = parts.filter("word is null").select(*rare.columns).union(rare).groupBy("row").agg(F.max("id").alias(id_col), *sums)
    return total.select(
        id_col,
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        F.col("model").alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = class_model_scores(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
