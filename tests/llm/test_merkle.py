"""Proofs against trees built one node at a time."""

from hashlib import sha256

import pytest
from plain import base_dir, table
from pyspark.sql import functions as F

from lendwise.llm import merkle
from lendwise.llm.jobs import document_proofs
from lendwise.llm.merkle import folded_root, merkle_proofs, siblings


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(leaves):
    """The root, and the siblings of every leaf on its way up."""
    level, beside, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    beside[leaf] += [level[j] for j in run if j != i]
        level, under = [h(*[level[i] for i in run]) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return level[0], beside


def plain_proofs(rows):
    """{(group, order, leaf): (subroot, root, siblings)} of (group, order, leaf) rows."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = {group: grown([leaf for _, leaf in own]) for group, own in groups.items()}
    root, above = grown([subroot for subroot, _ in trees.values()])
    found = {}
    for (group, own), higher in zip(groups.items(), above, strict=True):
        subroot, beside = trees[group]
        for (order, leaf), lower in zip(own, beside, strict=True):
            found.setdefault((group, order, leaf), []).append((subroot, root, h(*lower, *higher)))
    return found


@pytest.mark.parametrize("digits", [1, 3])
def test_trees_of_all_shapes(spark, digits, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", digits)
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "c": 256, "d": 257, "é": 4100, "Z": 2, "z\U0001f600": 33, "z￿": 15} | {f"s{i}": 1 for i in range(9)}
    rows = [(group, i if i else None, h(str(group), str(i))) for group, n in sizes.items() for i in range(n)]
    rows += [("b", 5, h("tie")), ("b", 5, h("b", "5"))]
    given = spark.createDataFrame(rows, "group string, place bigint, leaf string")
    proofs = merkle_proofs(given, "leaf", "group", "place", keep=["group", "place"])
    found = proofs.select("group", "place", "leaf", "subroot", "root", F.sha2(F.array_join(siblings("proof"), "").cast("binary"), 256), folded_root("leaf", "proof")).collect()
    plain = plain_proofs(rows)
    assert len(found) == len(rows)
    for group, place, leaf, subroot, root, proof, folded in found:
        assert (subroot, root, proof) in plain[group, place, leaf]
        assert folded == root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    def leaf(doc, text):
        values = [doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text]
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    docs = table(scale, "documents")
    plain = plain_proofs([(d["source"], d["doc_id"], leaf(d, d["text"])) for d in docs])
    given = spark.read.parquet(f"{base_dir(scale)}/documents.parquet").withColumn("seen", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = document_proofs(given, "seen").collect()
    assert len(found) == len(docs)
    by_leaf = {leaf(d, d["text"]): d for d in docs}
    for r in found:
        doc = by_leaf[r.leaf]
        assert r.doc_id == doc["doc_id"] and (r.subroot, r.root, r.proof_sha256) in plain[doc["source"], r.doc_id, r.leaf]
        changed = doc["text"] is not None and r.doc_id is not None and r.doc_id % 3 == 0 and doc["text"].upper() != doc["text"]
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_no_rows(spark):
    assert merkle_proofs(spark.createDataFrame([], "g string, i int, leaf string"), "leaf", "g", "i", keep=["i"]).collect() == []
