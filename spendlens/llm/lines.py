"""Line deduplication: remove lines that stand earlier in the corpus, equal or with a few edits.

Different lines within ``max_edits`` edits are found by a segment-partition join. Each line is
cut into one segment more than edits are allowed, so that two close lines share
at least one of the shorter line's segments unchanged. Segments are indexed by line length and
number; a longer or equal line looks up only those substrings of its own that can be that segment, given where
edits may have moved it. Letter counts rule out most chance matches inside the
join, and a bit-parallel edit distance limited to a narrow band decides the rest. Lines with different
numbers say different things and are never close.

Everything here is a DataFrame expression; no Python runs on the executors. Lines are known by
their 64-bit hash and length until texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.stored import stored

MAX_EDITS = 2
#: Shorter lines are too common to tell copies by, and stay.
MIN_CHARS = 20
#: Letters counted to rule out lines that differ too much: the frequent ones, then the others.
LETTERS = "entirsaodlhucmp"
OTHER_LETTERS = "gbfywkvxzjq"
#: What is left out to compare the numbers of two lines: all but digits, and digits inside a word.
NOT_NUMBERS = r"(?<=\p{L})[0-9]+(?=\p{L})|[^0-9]+"
#: Size of the filter that spares texts no candidate needs from being shuffled: at most 4 MB.
FILTER_WORDS = 1 << 18


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Rows that repeat an id are told apart by their texts.
    return rows.withColumn("row", F.xxhash64("id", "text"))


def _lines(rows: DataFrame) -> DataFrame:
    """``(row, id, pos, line, key, size)`` for every line of every text."""
    split = rows.select("row", "id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return split.withColumn("size", F.length("line")).withColumn("key", F.xxhash64("line", "size"))


def _packed(numbers: list[Column]) -> Column:
    """Up to 16 numbers modulo 16, four bits each."""
    return sum((F.shiftleft(n.cast("long").bitwiseAND(F.lit(15)), 4 * k) for k, n in enumerate(numbers)), F.lit(0).cast("long"))


def _letters(letters: str) -> list[Column]:
    """How often each letter stands in a line."""
    return [F.octet_length("line") - F.octet_length(F.replace("line", F.lit(c), F.lit(""))) for c in letters]


def _more(a: str, b: str, k: int) -> Column:
    """By how much number ``k`` of ``b`` exceeds that of ``a``, from -8 to 7; exact for close lines, never too large for others."""
    number = lambda counts: F.shiftright(counts, 4 * k).bitwiseAND(F.lit(15))
    return (number(b) - number(a) + 8).bitwiseAND(F.lit(15)) - 8


def _segment(size: Column, k: int, parts: int) -> tuple[Column, Column]:
    """Start and length of segment ``k`` of a line with ``size`` characters."""
    start = F.floor(size * k / parts).cast("int")
    return start, F.floor(size * (k + 1) / parts).cast("int") - start


def _indexed(max_edits: int) -> Column:
    """Keys of a line's own segments."""
    keys = []
    for k in range(max_edits + 1):
        start, length = _segment(F.col("size"), k, max_edits + 1)
        keys.append(F.xxhash64(F.col("size"), F.lit(k), F.substr("line", start + 1, length)))
    return F.array(*keys)


def _probed(max_edits: int) -> Column:
    """Keys of the substrings that may be a segment of a line up to ``max_edits`` shorter.

    With ``k`` segments before it and ``max_edits - k`` after it, a segment moves by at most ``k``
    places from the left end and by at most ``max_edits - k`` from the right end; otherwise another segment matches too.
    """
    keys = []
    for shorter in range(max_edits + 1):
        size = F.col("size") - shorter
        for k in range(max_edits + 1):
            start, length = _segment(size, k, max_edits + 1)
            rest = max_edits - k
            for move in range(max(-k, shorter - rest), min(k, shorter + rest) + 1):
                keys.append(F.xxhash64(size, F.lit(k), F.substr("line", start + 1 + move, length)))
    return F.array_distinct(F.array(*keys))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two texts are at most ``max_edits`` insertions, deletions and replacements apart.

    One bit stands for each position in the second text that is at most ``max_edits``
    away from the current one in the first; one such word for every number of edits so far.
    """
    width = 2 * max_edits + 1
    band = (1 << width) - 1
    start = [((2 << e) - 1) << max_edits & band for e in range(max_edits + 1)]

    def equal(chars: Column, at: Column) -> Column:
        here, there = F.get(chars["a"], at), (F.get(chars["b"], at + (k - max_edits)) for k in range(width))
        return sum((F.when(t == here, F.lit(1 << k)).otherwise(F.lit(0)) for k, t in enumerate(there)), F.lit(0))

    def step(state: Column, equal: Column) -> Column:
        following: list[Column] = []
        for e in range(max_edits + 1):
            now = state[f"e{e}"].bitwiseAND(equal)
            if e:
                before = state[f"e{e - 1}"]
                inserted = F.shiftleft(following[-1], 1).bitwiseAND(F.lit(band))
                now = now.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(inserted)
            following.append(now)
        return F.struct(*(f.alias(f"e{e}") for e, f in enumerate(following)))

    def step_if_alive(chars: Column, state: Column, at: Column) -> Column:
        # Once no place in the band is within reach, none will be: the rest of the line costs next to nothing.
        after = F.transform(F.array(equal(chars, at)), lambda same: step(state, same))[0]
        return F.when(state[f"e{max_edits}"] == 0, state).otherwise(after)

    first = F.struct(*(F.lit(s).alias(f"e{e}") for e, s in enumerate(start)))
    steps = F.when(F.length(a) > 0, F.sequence(F.lit(0), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    # As an array's element the characters are split once, not at every step.
    chars = F.array(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")))
    last = F.transform(chars, lambda c: F.aggregate(steps, first, lambda state, at: step_if_alive(c, state, at)))[0][f"e{max_edits}"]
    apart = F.length(b) - F.length(a)
    end = F.call_function("shiftright", last, F.greatest(apart + max_edits, F.lit(0)))
    return (F.abs(apart) <= max_edits) & (end.bitwiseAND(F.lit(1)) == 1)


def _maybe_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``keys``.

    A bit table of fixed size goes to all tasks. The fuller it is, the more other rows pass; none of the wanted ones is lost.
    """
    word, bit = F.pmod("key", F.lit(FILTER_WORDS)), F.shiftright("key", 32).bitwiseAND(F.lit(63)).cast("int")
    bits = keys.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    found = rows.join(F.broadcast(bits), word == F.col("word"))
    return found.filter(F.call_function("shiftright", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1).drop("word", "bits")


def close_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(a, b)``: keys of all pairs of different lines with equal numbers at most ``max_edits`` edits apart, each pair once."""
    once = lines.select("key", _packed([F.col("size"), *_letters(LETTERS)]).alias("counts"), _packed(_letters(OTHER_LETTERS)).alias("others"), _indexed(max_edits).alias("own"), _probed(max_edits).alias("probes"))
    once = stored(once.dropDuplicates(["key"]), "segments")
    entry = lambda name, keys: once.select(
        F.col("key").alias(name), F.col("counts").alias(f"{name}_counts"), F.col("others").alias(f"{name}_others"), F.explode(keys).alias("segment")
    )
    pairs = entry("a", "own").join(entry("b", "probes"), "segment")
    # One edit changes at most two of the numbers, by one each.
    more = [_more("a_counts", "b_counts", k) for k in range(len(LETTERS) + 1)]
    rest = [_more("a_others", "b_others", k) for k in range(len(OTHER_LETTERS))]
    possible = sum(map(F.abs, more + rest), F.lit(0)) <= 2 * max_edits
    ordered = (more[0] > 0) | ((more[0] == 0) & (F.col("a") < F.col("b")))
    pairs = stored(pairs.filter(ordered & possible).select("a", "b").distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = _maybe_among(lines.select("key", "line"), wanted).join(wanted, "key")
    texts = stored(texts.dropDuplicates(["key"]), "texts")
    pairs = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
    # Comparing is much work for few bytes, so spread it evenly over the tasks.
    spread = pairs.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbers = lambda line: F.regexp_replace(line, NOT_NUMBERS, "")
    close = spread.filter((numbers("a_line") == numbers("b_line")) & within_edits(F.col("a_line"), F.col("b_line"), max_edits))
    return stored(close.select("a", "b"), "close")


def known_lines(rows: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(row, known)``: for each text with lines to remove, whether each of its lines is one."""
    lines = _lines(rows)
    long = F.col("size") >= min_chars
    close = close_lines(lines.filter(long), max_edits)
    places = stored(lines.select("row", "id", "pos", "key", long.alias("long")), "places")
    firsts = stored(places.filter("long").groupBy("key").agg(F.min(F.struct("id", "row", "pos")).alias("first")), "firsts")
    first_of = lambda name: firsts.select(F.col("key").alias(name), F.col("first").alias(f"{name}_first"))
    later = close.join(first_of("a"), "a").join(first_of("b"), "b")
    later = later.select(F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b")).alias("key"))
    firsts = firsts.join(later.distinct().withColumn("close", F.lit(True)), "key", "left")

    repeated = F.col("close") | (F.struct("id", "row", "pos") != F.col("first"))
    known = places.join(firsts, "key", "left").select("row", "pos", F.coalesce(F.col("long") & repeated, F.lit(False)).alias("known"))
    # Rows that are equal in id and text share their places.
    found = known.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("pos", "known")))["known"].alias("known"), F.bool_or("known").alias("any"))
    return stored(found.filter("any").select("row", "known"), "known")


def without_known_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with known lines removed from the text, and two more columns at the end.

    A line is known if an equal one, or one at most ``max_edits`` edits away, stands before it in the
    order of ids, repeated ids' texts and lines, and has the same numbers. The new columns ``lines`` and ``removed lines`` count a text's lines.
    Null texts stay null and have none. Of rows equal in id and text each keeps the lines of the first.
    """
    known = known_lines(_rows(docs, id_col, text_col), max_edits, min_chars).toDF("known row", "known lines")
    joined = docs.join(known, F.xxhash64(docs[id_col], docs[text_col].cast("string")) == known["known row"], "left")
    all_lines, flags = F.split(docs[text_col], "\n"), known["known lines"]
    kept = F.when(flags.isNull(), docs[text_col]).otherwise(F.array_join(F.filter(all_lines, lambda _, at: ~F.get(flags, at)), "\n"))
    columns = [kept.alias(c) if c == text_col else docs[c] for c in docs.columns]
    removed = F.coalesce(F.size(F.filter(flags, lambda f: f)), F.lit(0))
    return joined.select(*columns, F.coalesce(F.size(all_lines), F.lit(0)).alias("lines"), F.greatest(removed, F.lit(0)).alias("removed lines"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines known from earlier documents or lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_known_lines(docs).toDF("doc_id", "text", "n_lines", "n_removed")
