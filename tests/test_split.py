"""The split is a pure function of the seed and the key."""

import hashlib

from lendwise.operators.split import assign_split


def python_bucket(key, seed=42):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def test_bucket_matches_md5_definition(spark):
    keys = [f"L{i}" for i in range(200)] + ["ÄÖ-ünicode", ""]
    df = assign_split(spark.createDataFrame([(k,) for k in keys], "ListingKey string"))
    for r in df.collect():
        b = python_bucket(r["ListingKey"])
        assert r["bucket"] == b
        assert r["split"] == ("train" if b < 8000 else "validation" if b < 9000 else "test")


def test_split_ignores_partitioning_and_seed_changes_it(spark):
    df = spark.range(5000).selectExpr("concat('K', id) AS ListingKey")
    a = {r[0]: r[1] for r in assign_split(df).select("ListingKey", "split").collect()}
    b = {r[0]: r[1] for r in assign_split(df.repartition(7)).select("ListingKey", "split").collect()}
    c = {r[0]: r[1] for r in assign_split(df, seed=7).select("ListingKey", "split").collect()}
    assert a == b
    assert a != c
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.77 < share < 0.83
