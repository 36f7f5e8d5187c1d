"""Exact ranking metrics against brute force and the tie example."""

import random

import pytest
from pyspark.sql import functions as F

from lendwise.operators import ranking as R
from lendwise.plans.score_jobs import approx_area_under_pr, approx_area_under_roc, scorecard_evaluation

TIES = [(0.9, 1.0), (0.9, 0.0), (0.7, 1.0), (0.4, 0.0), (0.2, 1.0)]


def scored(spark, rows, groups=1):
    data = [(g, p, y) for g in range(groups) for p, y in rows]
    return spark.createDataFrame(data, "model_id bigint, p double, label double")


def test_tie_example(spark):
    counts = R.threshold_counts(scored(spark, TIES))
    aupr = R.area_under_pr(counts).first()["area_under_pr"]
    assert aupr == pytest.approx(0.627778, abs=1e-6)
    roc = sorted(R.roc_points(counts).collect(), key=lambda r: r["point"])
    assert [(r["fpr"], r["tpr"]) for r in roc] == [
        (0.0, 0.0), (0.5, 1 / 3), (0.5, 2 / 3), (1.0, 2 / 3), (1.0, 1.0), (1.0, 1.0)
    ]
    tc = sorted(counts.collect(), key=lambda r: -r["threshold"])
    assert [(r["tp"], r["fp"]) for r in tc] == [(1, 1), (2, 1), (2, 2), (3, 2)]


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def brute_aupr(rows):
    thresholds = sorted({p for p, _ in rows}, reverse=True)
    P = sum(y for _, y in rows)
    area, r0, p0 = 0.0, 0.0, 1.0
    for t in thresholds:
        tp = sum(1 for p, y in rows if p >= t and y == 1)
        fp = sum(1 for p, y in rows if p >= t and y == 0)
        r, pr = tp / P, tp / (tp + fp)
        area += (r - r0) * (pr + p0) / 2
        r0, p0 = r, pr
    return area


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_brute_force_with_small_buckets(spark, seed):
    rnd = random.Random(seed)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.7)) for _ in range(300)]
    rows += [(0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    df = scored(spark, rows, groups=2)
    # Few buckets force running sums to cross bucket borders.
    counts = R.threshold_counts(df, buckets=7)
    auc = {r[0]: r[1] for r in R.area_under_roc(counts).collect()}
    aupr = {r[0]: r[1] for r in R.area_under_pr(counts).collect()}
    for g in (0, 1):
        assert auc[g] == pytest.approx(brute_auc(rows), rel=1e-12)
        assert aupr[g] == pytest.approx(brute_aupr(rows), rel=1e-12)
    points = counts.filter("model_id = 0").orderBy(F.desc("threshold")).collect()
    assert [r["point"] for r in points] == list(range(1, len(points) + 1))
    assert all(a["tp"] <= b["tp"] and a["fp"] <= b["fp"] for a, b in zip(points, points[1:]))


def test_one_class_gives_nulls(spark):
    counts = R.threshold_counts(scored(spark, [(0.3, 1.0), (0.5, 1.0)]))
    assert R.area_under_roc(counts).first()["area_under_roc"] is None
    assert R.area_under_pr(counts).first()["area_under_pr"] == pytest.approx(1.0)
    counts = R.threshold_counts(scored(spark, [(0.3, 0.0), (0.5, 0.0)]))
    assert R.area_under_pr(counts).first()["area_under_pr"] is None


def test_ks_and_cutoff(spark):
    counts = R.threshold_counts(scored(spark, TIES))
    ks = R.ks_statistic(counts).first()
    assert ks["ks"] == pytest.approx(2 / 3 - 1 / 2) and ks["threshold"] == 0.7
    cut = R.cutoff_for_precision(counts, 0.6).first()
    assert cut["threshold"] == 0.2 and cut["precision"] == pytest.approx(0.6)
    none = R.cutoff_for_precision(counts, 0.99).first()
    assert none["threshold"] is None


def test_binned_metrics_close_to_exact(spark):
    rnd = random.Random(9)
    rows = [(round(rnd.random() ** 0.5, 4), float(rnd.random() < 0.8)) for _ in range(3000)]
    df = scored(spark, rows)
    exact = R.area_under_roc(R.threshold_counts(df)).first()[1]
    approx = R.area_under_roc(R.binned_counts(df, ["model_id"])).first()[1]
    assert abs(exact - approx) < 0.005
    exact_pr = R.area_under_pr(R.threshold_counts(df)).first()[1]
    approx_pr = R.area_under_pr(R.binned_counts(df, ["model_id"])).first()[1]
    assert abs(exact_pr - approx_pr) < 0.01


def test_ks_takes_the_largest_of_tied_scores(spark):
    # The gap is 3/10 at scores 0.9 and 0.5, but 0.8 - 0.5 > 0.3 in doubles.
    rows = [(0.9, 1.0)] * 3 + [(0.5, 1.0)] * 5 + [(0.5, 0.0)] * 5 + [(0.1, 1.0)] * 2 + [(0.1, 0.0)] * 5
    assert R.ks_statistic(R.threshold_counts(scored(spark, rows))).first()["threshold"] == 0.9


def test_evaluation_of_one_class_has_no_area(spark, scratch_dir):
    rows = [(1, 0.3, 1.0), (1, 0.5, 1.0), (2, 0.3, 0.0), (2, 0.5, 1.0)]
    spark.createDataFrame(rows, "model_id bigint, p double, label double").write.parquet(f"{scratch_dir}/score_outcomes.parquet")
    found = {r["model_id"]: r["area_under_pr"] for r in scorecard_evaluation(spark, scratch_dir).collect()}
    assert found == {1: None, 2: 1.0}


def test_approximate_areas_of_packed_scores(spark, tmp_path):
    """Scores within 0.0002 of each other, one good loan in twenty."""
    draw = random.Random(5)
    rows = [(1, 0.5 + 0.0001 * (draw.random() + (i % 20 == 0) * draw.random()), float(i % 20 == 0)) for i in range(20_000)]
    rows += [(2, 0.4, 1.0), (2, 0.6, 1.0), (3, None, 1.0), (3, 0.2, 0.0), (3, 0.3, None), (3, 0.3, 1.0)]
    table = spark.createDataFrame(rows, "model_id bigint, p double, label double")
    table.write.parquet(str(tmp_path / "score_outcomes.parquet"))
    exact = R.threshold_counts(table.where("model_id = 1"))
    auc = {r["model_id"]: r for r in approx_area_under_roc(spark, str(tmp_path)).collect()}
    aupr = {r["model_id"]: r for r in approx_area_under_pr(spark, str(tmp_path)).collect()}
    assert {m: r["n_rows"] for m, r in auc.items()} == {m: r["n_rows"] for m, r in aupr.items()} == {1: 20_000, 3: 2}
    assert auc[1]["area_under_roc"] == pytest.approx(R.area_under_roc(exact).first()["area_under_roc"], abs=0.005)
    assert aupr[1]["area_under_pr"] == pytest.approx(R.area_under_pr(exact).first()["area_under_pr"], abs=0.01)
    assert auc[3]["area_under_roc"] == 1.0
