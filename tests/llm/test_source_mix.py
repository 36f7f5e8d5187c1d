import re
from collections import defaultdict

import pytest
from plain import base_dir, table

from lendwise.llm import jobs
from lendwise.llm.source_mix import MixRule, mix_sources, mixed_documents


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share by weight; sources above their limit stop there, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, stopped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in stopped)
        free = [s for s in order if s not in stopped]
        level = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in stopped else weight[s] * level for s in order}
        stopped |= over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mix_of_a_table(spark, scale):
    docs = table(scale, "documents")
    sizes: dict = defaultdict(int)
    for doc in docs:
        sizes[doc["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
    expected = targets(sizes)
    rows = jobs.source_mixture(spark, base_dir(scale)).collect()
    assert len(rows) == len(docs)
    source = {doc["doc_id"]: doc["source"] for doc in docs if scale != "odd"}
    taken: dict = defaultdict(int)
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        if source:
            own = source[row["doc_id"]]
            assert row["source_size"] == sizes[own]
            assert row["target"] == pytest.approx(expected[own])
            taken[own] += row["taken"]
    for own, total in taken.items():
        assert total == pytest.approx(expected[own], rel=0.01, abs=300)
    again = jobs.source_mixture(spark, base_dir(scale)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_blank_sources_and_clashing_columns(spark):
    rows = [(1, "a b c d", "x", 9, 9), (2, None, "x", 9, 9), (3, "", None, 9, 9), (4, "word " * 50, None, 9, 9), (5, "e f", "", 9, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, times int")
    mixed = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    assert {i: r["size"] for i, r in mixed.items()} == {1: 4, 2: 0, 3: 0, 4: 50, 5: 2}
    assert {i: r["target"] for i, r in mixed.items()} == pytest.approx({1: 8, 2: 8, 3: 72, 4: 72, 5: 4})
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).collect() == []
    assert mixed_documents(docs.limit(0)).collect() == []
    assert mix_sources(docs.where("size = 1 OR doc_id = 2"), MixRule(most=3)).first()["taken"] == 0


def test_mixed_documents_follow_the_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "abc"[min(i % 10, 2)]) for i in range(6000)]
    sizes: dict = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    taken: dict = defaultdict(int)
    for row in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[row["source"]] += len(row["text"].split())
    for source, target in targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.06)


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    sizes = {"a": 400_000, "b": 400_000, "c": 9, "d": 25, "e": 60, "f": 300}
    rows = [(f"{source}{i}", "w " * (size // parts), source) for source, size in sizes.items() for parts in [1 if size < 100 else 100] for i in range(parts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    taken: dict = defaultdict(int)
    for row in mix_sources(docs).collect():
        taken[row["doc_id"][0]] += row["taken"]
    for source, target in targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.01), source


@pytest.mark.parametrize("size", [3, 700])
def test_whole_documents_meet_a_low_target(spark, size):
    rows = [(i, "w " * (size + i % 3), "abc"[min(i % 10, 2)]) for i in range(900)]
    sizes: dict = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    taken: dict = defaultdict(int)
    for row in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), MixRule((3, 3, 1), 0.5)).collect():
        taken[row["source"]] += len(row["text"].split())
    for source, target in targets(sizes, (3, 3, 1), 0.5).items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=2 * size), source


def test_long_documents_of_a_low_target_are_not_all_lost(spark):
    rows = [(i, "w " * 50_000, "a") for i in range(30)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), MixRule(share=0.33)).count()
    assert 9 <= mixed <= 11
