"""Jobs survive failed task attempts: retried tasks reproduce the same rows."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import json, sys
    sys.path.insert(0, sys.argv[1])
    sys.path.insert(0, sys.argv[2])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("WARN")
    from test_skew import skewed_tables
    from spendlens.plans import lending, segments

    # A fault made up for the test: the first attempt of every task in an odd partition fails.
    @F.udf(T.StringType())
    def flaky(uid):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 1:
            raise RuntimeError("injected task failure")
        return uid

    users, purchases, loans = skewed_tables(spark, hot_purchases=2000, hot_loans=300)
    purchases = purchases.repartition(4).withColumn("uid", flaky("uid"))
    pairs = segments.purchase_loan_pairs(users, purchases, loans, slice_values=3, chunk_rows=5000).count()
    totals = {r["uid"]: str(r["spend_total"]) for r in lending.spend_totals(purchases).collect()}
    print(json.dumps({"pairs": pairs, "hot_total": totals["hot"]}))
    """
)


def test_results_survive_task_retries(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "retry.py"
    script.write_text(SCRIPT)
    out = subprocess.run(
        [sys.executable, str(script), root, os.path.join(root, "tests")],
        capture_output=True, text=True, timeout=600, check=True,
    )
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert "injected task failure" in out.stderr
    p = {"hot": 2000, **{str(i): 0 for i in range(200)}}
    for i in range(2000, 6000):
        p[str(i % 200)] += 1
    l = {"hot": 300, **{str(i): 0 for i in range(200)}}
    for i in range(300, 900):
        l[str(i % 200)] += 1
    assert result["pairs"] == sum(p[u] * l[u] for u in p)
    assert float(result["hot_total"]) == sum(i % 97 for i in range(2000))
