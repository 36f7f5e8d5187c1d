import random

import pytest
from plain import base_dir, shingles, similar_texts, table
from pyspark.sql import functions as F

from lendwise.llm import blocks, jobs
from lendwise.llm.components import connected_components
from lendwise.llm.near_texts import keep_first_copies, near_duplicates


def test_whole_table_agrees_with_all_pairs(spark):
    docs = {row["doc_id"]: row["text"] for row in table("sf0.001", "documents")}
    expected = similar_texts(docs, 3, 85)
    found = {row["doc_id"]: row for row in jobs.near_documents(spark, base_dir("sf0.001")).collect()}
    assert {i: row["component_id"] for i, row in found.items()} == expected
    assert {i: row["n_shingles"] for i, row in found.items()} == {i: len(shingles(text, 3)) for i, text in docs.items()}
    assert all(row["kept"] == (row["component_id"] == i) for i, row in found.items())


def test_edited_copies_and_odd_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts, n = {}, 0
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([6, 40, 200, 900]))
        for _ in range(6):  # each copy changes a few words more
            texts[n] = " ".join(words)
            n += 1
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts |= {1000: None, 1001: "", 1002: " \t\n", 1003: "one two", 1004: "ONE\ttwo", 1005: "one", 1006: "é" * 50_000, 1007: "É" * 50_000, 1008: "a " * 200_000}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for width, percent in ((5, 80), (3, 85)):
        found = {row["doc_id"]: row["component_id"] for row in near_duplicates(df, width, percent).collect()}
        assert found == similar_texts(texts, width, percent)


def test_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 8)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i:])) for i in range(60)] + [(100 + i, " ".join(words)) for i in range(50)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row["component_id"] for row in found.collect()} == {0}


def test_first_copies_stay_with_all_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "c"), (1, text, "a"), (1, text, "a"), (2, None, "b"), (None, text, "n"), (None, text, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id string")
    left = keep_first_copies(docs)
    assert left.columns == docs.columns
    assert sorted((row["doc_id"] or 0, row["dropped_id"]) for row in left.collect()) == [(0, "n"), (0, "n"), (1, "a"), (2, "b")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).collect() == []
    assert keep_first_copies(none).collect() == []


def test_odd_rows_all_return(spark):
    result = jobs.near_documents(spark, base_dir("odd"))
    assert result.count() == len(table("odd", "documents"))
    assert result.where("doc_id IS NOT NULL AND (kept IS NULL OR component_id IS NULL)").isEmpty()


@pytest.mark.parametrize("length", [2, 3, 40])
def test_components_of_a_path(spark, length):
    edges = spark.range(length).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["component"]) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, length + 1)}
