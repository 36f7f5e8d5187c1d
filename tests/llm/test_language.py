"""Languages on held-out texts, and best sequences against all sequences."""

from itertools import product

import numpy as np
import pytest
from plain import base_dir, table

from lendwise.llm import language
from lendwise.llm.jobs import document_languages
from lendwise.llm.language import best_sequence, fit_languages, label_languages


def test_best_sequences():
    draw = np.random.default_rng(3)
    for _ in range(60):
        sizes = draw.integers(0, 6, 5)
        scores = draw.integers(-4, 5, (sizes.sum(), 3)).astype(np.float32) + draw.random((sizes.sum(), 3), np.float32) / 8
        found, at = best_sequence(scores, sizes, 2.5), 0
        for size in sizes:
            own = scores[at : at + size]

            def worth(ways):
                return sum(own[i, way] for i, way in enumerate(ways)) - 2.5 * sum(a != b for a, b in zip(ways, ways[1:]))

            assert size == 0 or tuple(found[at : at + size]) == max(product(range(3), repeat=int(size)), key=worth)
            at += size


@pytest.fixture(scope="module")
def model(spark):
    own = [("ru", "Это простой текст на русском языке, который мы читаем вместе."), ("el", "Αυτό είναι ένα απλό κείμενο στα ελληνικά."), ("zh", "这是一个简单的中文文本" * 9)]
    docs = spark.read.parquet(f"{base_dir('sf0.001')}/documents.parquet").select("text", "lang")
    return fit_languages(docs.unionByName(spark.createDataFrame(own, "lang string, text string")))


def test_mixed_and_odd_texts(spark, model, monkeypatch):
    by_lang = {}
    for doc in table("sf0.001", "documents"):
        by_lang.setdefault(doc["lang"], doc["text"]) if len(doc["text"] or "") > 900 else None
    first, second = (by_lang[lang].replace("\n", " ")[:800] for lang in ("de", "es"))
    texts = [None, "", "12 + 3 = 15!", f"{first}\n{second}", "Привет, язык", "\U0001f600 Αυτό", "中文文本" * 50_000, "x", "́", first]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "id int, text string, lang string")
    found = [r.language for r in label_languages(docs, model).orderBy("id").collect()]
    assert [found[i].asDict() for i in (0, 1, 2)] == [{"lang": "und", "score": 0.0, "spans": []}] * 3
    spans = found[3].spans
    assert [s.lang for s in spans] == ["de", "es"] and abs(spans[0].end - 800) < 40 and spans[-1].end <= len(texts[3])
    assert [found[i].lang for i in (4, 5, 6, 9)] == ["ru", "el", "zh", "de"]
    assert found[5].spans == [(2, 6, "el")]
    assert found[6].score == 1.0 and found[6].spans == [(0, 200_000, "zh")]
    monkeypatch.setattr(language, "_SCORES_AT_ONCE", 100)
    assert [r.language for r in label_languages(docs, model).orderBy("id").collect()] == found


def test_no_rows_and_no_labels(spark, model):
    docs = spark.createDataFrame([("a b", None)], "text string, lang string")
    assert label_languages(docs.where("false"), model).collect() == []
    assert label_languages(docs, fit_languages(docs)).first().language.lang == "und"


def test_held_out_documents(spark):
    labels = {d["doc_id"]: d["lang"] for d in table("sf0.01", "documents")}
    found = document_languages(spark, base_dir("sf0.01")).collect()
    assert len(found) == len(labels)
    unseen = [r.lang_pred == labels[r.doc_id] for r in found if r.held_out and labels[r.doc_id]]
    assert len(unseen) > 200 and np.mean(unseen) > 0.98
