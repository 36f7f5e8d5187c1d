import random

import pyarrow as pa
import pytest
from plain import base_dir, table
from pyspark.sql import functions as F

from lendwise.llm import jobs
from lendwise.llm.quality import Classifier, fit_classifier, score_quality
from lendwise.sources.tables import read_table


def test_held_out_labels(spark):
    docs, labels = (read_table(spark, base_dir("sf0.1"), name) for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = score_quality(docs, fit_classifier(docs, labels.where(~held)), "source", "lang")
    rows = scored.join(labels.where(held), "doc_id").select(labels["quality"].alias("good"), scored["quality.keep"].alias("keep")).collect()
    rows = [r for r in rows if r["good"] is not None]
    assert len(rows) > 100
    good = [r for r in rows if r["good"] == 1]
    bad = [r for r in rows if r["good"] == 0]
    assert sum(r["keep"] for r in good) >= 0.9 * len(good)
    assert sum(not r["keep"] for r in bad) >= 0.8 * len(bad)


PROSE = """The committee met on Tuesday to discuss the new bridge, which has been closed since the spring. Engineers found
that two of its supports had moved, and that repairs would take until the end of next year. Until then, buses will use the old road."""
TABLE = "\n\n| Year | Visitors |\n| --- | --- |\n| 2021 | 4,100 |\n| 2022 | 5,300 |\n\n"
CODE = """def mean(values):
    total = 0.0
    for value in values:
        total += value
    return total / len(values) if values else None
"""


def test_ordinary_texts_are_not_rejected(spark):
    docs, labels = (read_table(spark, base_dir("sf0.1"), name) for name in ("documents", "labels"))
    odds = fit_classifier(docs, labels).log_odds(pa.array([PROSE, PROSE + TABLE + PROSE, CODE, None, " "]))
    assert all(odds[:3] > 0) and list(odds[3:]) == [0, 0], odds


def test_content_decides(spark):
    """Texts made up for the test: of each form, some are informative and some sell."""
    draw = random.Random(1)
    topics = "river bridge council engineer library school winter report garden museum history measure".split()
    offers = "buy cheap discount winner casino pills free click offer bonus prize deal".split()

    def text(words):
        picked = [draw.choice(words + ["the", "a", "of", "and"]) for _ in range(40)]
        form = draw.choice(["prose", "table", "code"])
        if form == "table":
            return "".join(f"| {a} | {b} |\n" for a, b in zip(picked[::2], picked[1::2]))
        return " ".join(picked) + "." if form == "prose" else "\n".join(f"{a} = get('{b}') # {b}" for a, b in zip(picked[::2], picked[1::2]))

    rows = [(i, text(topics if i % 2 else offers), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odds = fit_classifier(docs.drop("quality"), docs.where("doc_id < 400")).log_odds(pa.array([r[1] for r in rows[400:]]))
    assert sum((o > 0) == bool(r[2]) for o, r in zip(odds, rows[400:])) >= 190


def test_small_sites_shrink_toward_the_whole(spark):
    rows = [(f"big{i % 2}", "en", "good text , here . and more words") if i % 2 else (f"big{i % 2}", "en", "|||| #### |||| $$$$ ||||") for i in range(400)]
    rows += [("tiny", "en", "|||| #### |||| $$$$ ||||")]
    docs = spark.createDataFrame(rows, "source string, lang string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    labels = docs.select("doc_id", F.when(F.col("text").startswith("good"), 1).otherwise(0).alias("quality"))
    found = {r["source"]: r["quality"]["host"] for r in score_quality(docs, fit_classifier(docs, labels), "source", "lang").dropDuplicates(["source"]).collect()}
    assert found["big0"] < found["tiny"] < found["big1"]


def test_odd_rows(spark):
    docs, labels = read_table(spark, base_dir("odd"), "documents"), read_table(spark, base_dir("odd"), "labels")
    result = jobs.document_quality(spark, base_dir("odd"))
    assert result.count() == len(table("odd", "documents"))
    assert result.where("keep IS NULL").isEmpty()
    clashing = docs.withColumns({"host_share": F.lit(1), "site_host": F.lit(2), "path_share": F.lit(3), "odds": F.lit(4), "_odds": F.lit(5), "half": F.lit(6), "label": F.lit(7), "body": F.lit(8)})
    judged = score_quality(clashing, fit_classifier(docs, labels), "source", "lang")
    assert judged.columns == [*clashing.columns, "quality"]
    assert judged.count() == docs.count()
    assert score_quality(docs.limit(0), fit_classifier(docs, labels.limit(0)), "source", "lang").collect() == []


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "en"), (2, None, None, None)], "doc_id long, text string, source string, lang string")
    classifier = fit_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert isinstance(classifier, Classifier)
    assert [r["quality"]["probability"] for r in score_quality(docs, classifier, "source", "lang").collect()] == pytest.approx([0.5, 0.5])
