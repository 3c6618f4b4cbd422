"""Text, CSV and Parquet inputs give the same answers; writers round-trip exactly."""

from __future__ import annotations

import os
import tempfile

from spendlens.plans import clicks, lending
from spendlens.sinks import format_line, write_lines
from spendlens.sources import (
    LOAN_COLUMNS,
    PURCHASE_COLUMNS,
    DataFolder,
    drop_header_rows,
    read_export,
    read_lines,
    read_positional_csv,
)
from tests.helpers import spark_bag


def test_csv_exports_give_the_parquet_answer(spark, small):
    work = tempfile.mkdtemp(prefix="spendlens-csv-")
    for name in ("purchase_records", "loan_records"):
        # Keep padding spaces: uids are exact text.
        small.table(name).write.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(os.path.join(work, name))
    purchases = drop_header_rows(
        read_export(spark, os.path.join(work, "purchase_records"), PURCHASE_COLUMNS, "csv"), columnar=False
    )
    loans = drop_header_rows(
        read_export(spark, os.path.join(work, "loan_records"), LOAN_COLUMNS, "csv"), columnar=False
    )
    # CSV cannot tell an empty field from a missing one, so compare on the readable totals.
    assert spark_bag(lending.spend_exceeds_loan(loans, purchases)) == spark_bag(
        lending.spend_exceeds_loan(small.loans(), small.purchases())
    )


def test_text_lines_give_the_table_answer(spark, small):
    work = tempfile.mkdtemp(prefix="spendlens-text-")
    path = os.path.join(work, "clicks")
    small.click_lines().write.text(path)
    from_text = read_lines(spark, path)
    assert spark_bag(clicks.click_token_frequency(from_text)) == spark_bag(
        clicks.click_token_frequency(small.click_lines())
    )


def test_positional_csv(spark):
    work = tempfile.mkdtemp(prefix="spendlens-pos-")
    path = os.path.join(work, "loans.csv")
    # Made-up loan lines: a short line and a line with an extra field.
    with open(path, "w") as f:
        f.write("1,2023-08-01 00:00:00,120.00,3\n2,2023-08-02 00:00:00\n3,2023-08-03 00:00:00,5,1,extra\n")
    rows = read_positional_csv(spark, path, LOAN_COLUMNS).orderBy("uid").collect()
    assert [r["loan_amount"] for r in rows] == ["120.00", None, "5"]
    assert list(rows[0].asDict()) == list(LOAN_COLUMNS)


def test_lines_writer(spark):
    work = tempfile.mkdtemp(prefix="spendlens-lines-")
    df = spark.createDataFrame([("aa", 2), ("b c", 1)], "token string, n long")
    write_lines(df, os.path.join(work, "out"), format_line("%s - %s", "token", "n"))
    got = sorted(r["value"] for r in spark.read.text(os.path.join(work, "out")).collect())
    assert got == ["aa - 2", "b c - 1"]


def test_folder_reads_every_table(spark, small):
    assert isinstance(small, DataFolder)
    for df in (small.profiles(), small.purchases(), small.loans(), small.click_lines(), small.click_messages(), small.labels()):
        assert df.count() > 0


def test_folder_layout_gives_the_same_answers(spark, small):
    from spendlens.sources import TABLE_NAMES
    from spendlens.streaming import totals as running

    work = tempfile.mkdtemp(prefix="spendlens-folders-")
    for name in TABLE_NAMES:
        small.table(name).repartition(3).write.parquet(os.path.join(work, name))
    folders = DataFolder(spark, work, layout="folder")
    assert spark_bag(lending.spend_exceeds_loan(folders.loans(), folders.purchases())) == spark_bag(
        lending.spend_exceeds_loan(small.loans(), small.purchases())
    )
    where = running.RunningTable(os.path.join(work, "_running"))
    running.drain(running.running_loan_totals(folders.stream("loan_records", running.LOAN_SCHEMA, 1)), where)
    assert spark_bag(running.loan_totals_view(spark, where)) == spark_bag(lending.loan_totals(small.loans()))
    assert folders.message_source().read(spark).count() == small.click_messages().count()
