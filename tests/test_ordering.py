"""Predecessor lookup across chunks equals a per-key lag."""

import random

from pyspark.sql import functions as F
from lendwise.operators.ordering import previous_in_order, running_in_order
from lendwise.sources.tables import read_table


def test_previous_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        # One key holds most rows, so it spans several chunks.
        key = "HOT" if rnd.random() < 0.6 else f"K{rnd.randrange(200)}"
        rows.append((key, rnd.randrange(1000), i, f"s{rnd.randrange(5)}"))
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    out = previous_in_order(df, "k", ["t", "id"], ["v"], F.floor(F.col("t") / 100)).collect()
    expected = {}
    by_key = {}
    for r in sorted(rows, key=lambda x: (x[0], x[1], x[2])):
        prev = by_key.get(r[0])
        expected[r[2]] = (prev is not None, prev)
        by_key[r[0]] = r[3]
    assert len(out) == len(rows)
    for r in out:
        assert (r["has_prev"], r["prev_v"]) == expected[r["id"]]


def test_totals_match_brute_force_with_hot_and_missing_keys(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice(["HOT", "HOT", None, "A", "B"]), rnd.choice([None, *range(60)]), i, rnd.randrange(-3, 9)) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v int")
    out = running_in_order(df, "k", ["t"], {"total": ("sum", "v"), "top": ("max", "v")}, F.floor(F.col("t") / 10)).collect()
    assert len(out) == len(rows)
    for r in out:
        # Rows without a key are a group, a missing time comes first, and ties count.
        upto = [v for k, t, _, v in rows if k == r["k"] and (t is None or r["t"] is not None and t <= r["t"])]
        assert (r["total"], r["top"]) == (sum(upto), max(upto))
    before = previous_in_order(df, "k", ["t", "id"], ["v"], F.floor(F.col("t") / 10)).collect()
    for r in before:
        earlier = [(t is not None, t or 0, i, v) for k, t, i, v in rows if k == r["k"] is not None and (t is not None, t or 0, i) < (r["t"] is not None, r["t"] or 0, r["id"])]
        assert (r["has_prev"], r["prev_v"]) == ((True, max(earlier)[3]) if earlier else (False, None))


def test_rows_and_their_chunks_are_read_in_one_pass(spark):
    df = spark.createDataFrame([("A", 1, 2), ("A", 20, 3)], "k string, t int, v int")
    chunk = F.floor(F.col("t") / 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is reused before it runs
    try:
        for out in (previous_in_order(df, "k", ["t"], ["v"], chunk), running_in_order(df, "k", ["t"], {"total": ("sum", "v")}, chunk)):
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Scan ExistingRDD") == 1 and plan.count("ReusedExchange") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
