"""Tables stored as folders, appended files, and files that cannot be read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators.pairs import sliced_count_join
from spendlens.sources import read_positional_csv
from spendlens.streaming.changelog import current_view

PURCHASES = "uid string, buy_time string, price string, qty string, cate_id string, discount string"


def test_batch_and_stream_read_folders_and_appended_files(spark, tmp_path):
    row = lambda uid, price: (uid, "2023-08-01 10:00:00", price, "1", "3", "0")
    write = lambda name, *rows: spark.createDataFrame(rows, PURCHASES).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    write("purchase_records", row("a", "1.00"), row("b", "2.00"))
    write("purchase_records-2", row("a", "5.00"))
    write("purchase_records_old", row("a", "100.00"))
    batch, stream = (f(spark, str(tmp_path)).collect() for f in (jobs.spend_totals, jobs.streaming_spend_totals))
    totals = lambda rows: {r["uid"]: float(r["spend_total"]) for r in rows}
    assert totals(batch) == totals(stream) == {"a": 6.0, "b": 2.0}


def test_damaged_change_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert current_view(spark, f"{tmp_path}/none", ["uid"], "uid string, n long").count() == 0
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        current_view(spark, f"{tmp_path}/log", ["uid"], "uid string, n long").count()


def test_short_first_line_keeps_later_fields(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a\nb,2,3,4\n")
    rows = read_positional_csv(spark, f"{tmp_path}/rows.csv", ("x", "y", "z")).collect()
    assert sorted(tuple(r) for r in rows) == [("a", None, None), ("b", "2", "3")]


def test_sliced_join_is_exact(spark):
    left = spark.range(300).select((F.col("id") % 2).alias("k"), F.col("id").alias("lv"), F.lit(2).alias("n"))
    right = spark.range(50).select(F.lit(1).cast("long").alias("k"), F.col("id").alias("rv"), F.lit(3).alias("n"))
    found = sliced_count_join(left, right, "k", "lv", "rv", slice_values=7)
    assert found.count() == found.distinct().count() == 150 * 50
    assert found.agg(F.sum("pairs")).first()[0] == 150 * 50 * 6
