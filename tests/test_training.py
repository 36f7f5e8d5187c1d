"""Fits against an independent Newton solution of the same objective."""

import numpy as np
import pytest
from lendwise.plans import inputs
from lendwise.plans import model_jobs as M
from lendwise.spec import FEATURES
from tests.conftest import data_dir

BASE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def train_arrays(spark):
    pdf = inputs.valid_split(spark, BASE).filter("split = 'train'").select("label", *FEATURES).toPandas()
    X = pdf[list(FEATURES)].to_numpy()
    y = pdf["label"].to_numpy()
    return X, y, X.std(axis=0, ddof=1)


def newton_ridge(X, y, s, lam, steps=30):
    """Minimise mean log loss + lam/2 * |w_scaled|^2 in scaled coordinates."""
    Z = X / s
    w = np.zeros(Z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-Z @ w))
        g = Z.T @ (p - y) / len(y) + lam * w
        H = (Z.T * (p * (1 - p))) @ Z / len(y) + lam * np.eye(len(w))
        w -= np.linalg.solve(H, g)
    return w


@pytest.mark.parametrize("lam", [1e-6, 1e-3])
def test_ridge_matches_newton(spark, train_arrays, lam):
    X, y, s = train_arrays
    want = newton_ridge(X, y, s, lam)
    got = {r["position"]: r for r in M.train_logistic_l2(spark, BASE, reg_param=lam).collect()}
    for j in range(10):
        assert got[j]["feature"] == FEATURES[j]
        assert got[j]["scaled_weight"] == pytest.approx(want[j], rel=1e-3, abs=1e-6)
        assert got[j]["weight"] * s[j] == pytest.approx(got[j]["scaled_weight"], rel=1e-12)


def test_lasso_optimality(spark, train_arrays):
    X, y, s = train_arrays
    lam = 1e-2
    rows = {r["position"]: r for r in M.train_logistic_l1(spark, BASE, reg_param=lam).collect()}
    v = np.array([rows[j]["scaled_weight"] for j in range(10)])
    Z = X / s
    p = 1 / (1 + np.exp(-Z @ v))
    grad = Z.T @ (p - y) / len(y)
    zeros = [j for j in range(10) if rows[j]["is_zero"]]
    assert zeros, "a lasso this strong leaves some features out"
    for j in range(10):
        if rows[j]["is_zero"]:
            assert rows[j]["weight"] == 0.0
            assert abs(grad[j]) <= lam * (1 + 1e-3)
        else:
            assert grad[j] + lam * np.sign(v[j]) == pytest.approx(0.0, abs=1e-5)


def test_report_has_every_section(spark):
    rows = M.risk_model_report(spark, BASE).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"counts", "base", "grid", "selected", "weights", "test"}
    counts = {r["metric"]: r["value"] for r in rows if r["section"] == "counts"}
    assert counts["valid"] + counts["not_numeric"] + counts["non_finite"] + counts["missing_key"] == counts["data_rows"]
    assert counts["train"] + counts["validation"] + counts["test"] == counts["valid"]


def test_backtest_knows_only_earlier_years(spark):
    draw = np.random.default_rng(2)
    X = draw.normal(1, 1, (1200, 10))
    X[:, 3] = 0
    years = draw.integers(2019, 2023, 1200)
    y = (draw.random(1200) < 1 / (1 + np.exp(-X @ draw.normal(0, 1, 10)))).astype(float)
    y[years == 2019] = 1.0  # no fit on 2019 alone

    def run(labels):
        rows = [(int(t), float(label), *map(float, x)) for t, label, x in zip(years, labels, X)]
        schema = "year int, label double, " + ", ".join(f"{f} double" for f in FEATURES)
        return {r.year: r for r in M.backtest_by_year(spark.createDataFrame(rows, schema)).collect()}

    found = run(y)
    assert sorted(found) == [2021, 2022]
    for year, r in found.items():
        train, test, used = years < year, years == year, [j for j in range(10) if j != 3]
        s = X[train].std(axis=0, ddof=1)[used]
        p = 1 / (1 + np.exp(-(X[test][:, used] / s) @ newton_ridge(X[train][:, used], y[train], s, 1e-3)))
        own, rate = y[test], y[train].mean()
        pairs = p[own == 1][:, None] - p[own == 0]
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        assert r.log_loss == pytest.approx(-np.mean(own * np.log(p) + (1 - own) * np.log(1 - p)), rel=1e-4)
        assert r.baseline_log_loss == pytest.approx(-np.mean(own * np.log(rate) + (1 - own) * np.log(1 - rate)))
        assert r.area_under_roc == pytest.approx(np.mean((pairs > 0) + (pairs == 0) / 2), rel=1e-4)
    changed = run(np.where(years == 2022, 1 - y, y))
    assert changed[2021] == found[2021] and changed[2022] != found[2022]
