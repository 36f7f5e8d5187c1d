"""Boosted trees beside the selected linear model."""

import random

import pytest
from pyspark.sql import functions as F

from lendwise.operators import ranking as R
from lendwise.operators.trees import fit_trees, score_with_trees
from lendwise.plans import model_jobs as M
from lendwise.spec import FEATURES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def banded(spark):
    """Loans that are bad exactly if the credit score is from 700 to 740."""
    draw = random.Random(5)
    rows = []
    for _ in range(3000):
        x = [draw.random() for _ in FEATURES]
        x[FEATURES.index("credit_score")] = score = float(draw.randrange(500, 900, 20))
        rows.append((*x, float(not 700 <= score <= 740), draw.choice(["train"] * 8 + ["validation", "test"])))
    return spark.createDataFrame(rows, [*FEATURES, "label", "split"])


def test_finds_a_band_and_ignores_test_labels(spark, banded):
    test = banded.where("split = 'test'")
    scored = score_with_trees(test, fit_trees(banded))
    assert set(scored.columns) == {*banded.columns, "p"}
    area = R.area_under_roc(R.threshold_counts(scored.withColumn("model_id", F.lit(1)))).first()["area_under_roc"]
    assert area > 0.95
    flipped = banded.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    again = score_with_trees(test, fit_trees(flipped))
    key = ["credit_score", "loan_amount"]
    assert [r["p"] for r in scored.orderBy(*key).collect()] == pytest.approx([r["p"] for r in again.orderBy(*key).collect()])


def test_without_validation_rows(banded):
    scored = score_with_trees(banded.where("split = 'test'"), fit_trees(banded.where("split <> 'validation'"), trees=3))
    assert scored.where("p < 0 or p > 1 or p is null").isEmpty()


def test_beside_the_linear_model(spark, scratch_dir):
    base = data_dir("sf0.01")
    scores = M.nonlinear_challenger(spark, base, f"{scratch_dir}/run")
    linear = M.score_test_split(spark, base)
    columns = ["ListingKey", "source_file", "label"]
    got = sorted(scores.select(*columns, "linear_p").collect())
    want = sorted(linear.select(*columns, "p").collect())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1e-6)
    metrics = {r["model"]: r for r in spark.read.parquet(f"{scratch_dir}/run/test_metrics").collect()}
    assert metrics["challenger_p"]["log_loss"] <= 1.01 * metrics["linear_p"]["log_loss"]
