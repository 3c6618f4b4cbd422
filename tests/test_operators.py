"""Operators against brute force on small rows built here, hot keys and odd values included."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import product

from spendlens.functions import (
    calendar_date,
    click_uid,
    event_time,
    is_discounted,
    money,
    money_or_zero,
    whole_number,
)
from spendlens.operators.frequent import frequent_values
from spendlens.operators.pairs import repeat_rows, sliced_count_join, value_counts
from spendlens.operators.tokens import positioned_tokens, tokens
from spendlens.sources import drop_header_rows


def test_money_reading(spark):
    texts = ["12.50", " 5.00", "-0.00", "1e3", "1.2345675", "NaN", "Infinity", "n/a", "-",
             "1,000.00", "", None, "1e12", "999999999999.99", "bad"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", money("v").alias("m"), money_or_zero("v").alias("z"), is_discounted("v").alias("d")
    ).collect()
    got = {r["v"]: (r["m"], r["z"], r["d"]) for r in rows}
    q = Decimal("0.000001")
    assert got["12.50"][0] == Decimal("12.5").quantize(q)
    assert got[" 5.00"][0] == Decimal(5)
    assert got["-0.00"] == (Decimal(0).quantize(q), Decimal(0).quantize(q), False)
    assert got["1e3"][0] == Decimal(1000)
    assert got["1.2345675"][0] == Decimal("1.234568")
    assert got["999999999999.99"][0] == Decimal("999999999999.99")
    for bad in ["NaN", "Infinity", "n/a", "-", "1,000.00", "", "1e12", "bad"]:
        assert got[bad] == (None, Decimal(0).quantize(q), False), bad
    assert got[None] == (None, Decimal(0).quantize(q), False)


def test_times_dates_and_numbers(spark):
    df = spark.createDataFrame(
        [("2023-08-01 10:11:12", "2021-05-22", " 27 "), ("2023-02-30 00:00:00", "2021/05/22", "27.5"),
         ("2023-08-01", "2021-05/22", "unknown"), ("2023-08-01T10:11:12", "", "")],
        "t string, d string, n string",
    )
    rows = df.select(event_time("t").alias("t"), calendar_date("d").alias("d"), whole_number("n").alias("n")).collect()
    assert str(rows[0]["t"]) == "2023-08-01 10:11:12" and rows[0]["n"] == 27
    assert rows[1]["t"] is None and str(rows[1]["d"]) == "2021-05-22" and rows[1]["n"] is None
    assert rows[2]["t"] is None and rows[2]["d"] is None and rows[2]["n"] is None
    assert rows[3]["t"] is None and rows[3]["d"] is None


def test_click_uid_and_tokens(spark):
    # Made-up click lines: quotes, empty pieces, an emoji, a decomposed accent and spaces.
    lines = ['7', '1,"3,4",x', ',,', 'ab,\U0001F600,é,  ,AB', '']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(click_uid("line")).collect()] == ['7', '1', '', 'ab', '']
    got = Counter(r["token"] for r in tokens(df).collect())
    assert got == Counter(['"3', '4"', 'ab', 'é', '  ', 'AB'])
    pos = Counter((r["position"], r["token"]) for r in positioned_tokens(df).collect())
    assert pos[(4, "AB")] == 1 and pos[(1, '"3')] == 1


def test_header_rows_dropped_null_safely(spark):
    df = spark.createDataFrame(
        [("uid", "price"), ("uid", None), (None, None), ("1", "price")], "uid string, price string"
    )
    assert drop_header_rows(df).count() == 3
    assert drop_header_rows(df, columnar=False).count() == 3


def test_pair_expansion_matches_brute_force(spark):
    # One hot key with many rows and values, plus odd rows: null values and a key on one side only.
    left_rows = [("hot", str(i % 7)) for i in range(60)] + [("k1", "1"), ("k1", "1"), ("k2", None), ("solo", "5")]
    right_rows = [("hot", str(i % 4)) for i in range(25)] + [("k1", "9"), ("k2", "2"), ("k2", "2")]
    left = spark.createDataFrame(left_rows, "k string, lv string")
    right = spark.createDataFrame(right_rows, "k string, rv string")
    joined = sliced_count_join(value_counts(left, "k", "lv"), value_counts(right, "k", "rv"), "k", "lv", "rv", slice_values=3)
    got = Counter(tuple(r) for r in repeat_rows(joined, "pairs", chunk_rows=7).collect())
    want = Counter((lk, lv, rv) for (lk, lv), (rk, rv) in product(left_rows, right_rows) if lk == rk)
    assert got == want


def test_repeat_rows_exact_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10), ("d", 23)], "k string, n long")
    got = Counter(r["k"] for r in repeat_rows(df, "n", chunk_rows=4).collect())
    assert got == Counter({"b": 1, "c": 10, "d": 23})


def test_frequent_values_against_exact_counts(spark):
    # A hot value holding a third of the rows, a borderline one, and a long tail.
    values = ["hot"] * 300 + ["warm"] * 40 + [f"t{i}" for i in range(600)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    got = {r["v"]: r["count"] for r in frequent_values(df, "v", 0.03).collect()}
    total = len([v for v in values if v is not None])
    exact = Counter(v for v in values if v is not None)
    assert got == {v: c for v, c in exact.items() if c >= 0.03 * total}
    assert "hot" in got and "warm" in got


def test_utf8_repair_matches_standard_replacement(spark):
    from spendlens.sources import utf8_text

    # Deliberately corrupted bytes, made up for the test: truncated, overlong and surrogate sequences.
    cases = [b"ab\xffcd", b"\xe2\x82", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80",
             b"ok\xe9t\xe9", b"\x80\x80", "é😀".encode(), b""]
    df = spark.createDataFrame([(bytearray(c),) for c in cases] + [(None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [c.decode("utf-8", errors="replace") for c in cases] + [None]


def test_money_type_is_a_parameter(spark):
    from pyspark.sql import types as T

    row = spark.createDataFrame([("1234567890123.456",)], "v string").select(
        money("v").alias("default"), money("v", T.DecimalType(22, 3)).alias("wide")
    ).first()
    assert row["default"] is None
    assert row["wide"] == Decimal("1234567890123.456")


def test_salted_join_splits_either_side(spark):
    # Made-up count tables: one key hot on the left, another hot on the right, plus ordinary keys.
    left_rows = [("L", str(i)) for i in range(40)] + [("R", "x")] + [(f"k{i}", "1") for i in range(10)]
    right_rows = [("L", "a"), ("L", "b")] + [("R", str(i)) for i in range(50)] + [(f"k{i}", "2") for i in range(10)]
    left = value_counts(spark.createDataFrame(left_rows, "k string, lv string"), "k", "lv")
    right = value_counts(spark.createDataFrame(right_rows, "k string, rv string"), "k", "rv")
    got = Counter(tuple(r) for r in repeat_rows(
        sliced_count_join(left, right, "k", "lv", "rv", slice_values=2), "pairs", chunk_rows=3).collect())
    want = Counter((lk, lv, rv) for (lk, lv), (rk, rv) in product(left_rows, right_rows) if lk == rk)
    assert got == want
