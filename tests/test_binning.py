"""Feature ranges against every possible choice of cuts."""

import math
import random
from itertools import combinations, pairwise

import pytest

from lendwise.operators.binning import feature_bins


def plain_bins(rows, max_bins):
    """[(upper, rows, good rate)] of the best choice among all."""
    values = sorted(x for x, _ in rows)
    n = len(rows)
    possible = sorted({next(v for v in values if 20 * sum(w <= v for w in values) >= k * n) for k in range(1, 20)} - {values[-1]})
    best = None
    for count in range(max_bins):
        for cuts in combinations(possible, count):
            edges = [-math.inf, *cuts, math.inf]
            bins = [[y for x, y in rows if a < x <= b] for a, b in pairwise(edges)]
            rates = [sum(b) / len(b) for b in bins]
            steps = [b - a for a, b in pairwise(rates)]
            if not (all(s > 1e-12 for s in steps) or all(s < -1e-12 for s in steps)):
                continue
            loss = -sum(len(b) * sum(q * math.log(q) for q in (r, 1 - r) if q) for b, r in zip(bins, rates)) / n
            if best is None or loss < best[0] - 1e-12:
                best = (loss, [(*own, len(b), r) for own, b, r in zip([*[(c,) for c in cuts], (None,)], bins, rates)])
    return best[1]


@pytest.mark.parametrize("max_bins", [1, 3, 5])
def test_against_every_choice(spark, max_bins):
    draw = random.Random(max_bins)
    rows = []
    for _ in range(130):
        x = draw.choice([draw.randint(-3, 9), 4, 4])
        rows.append((float(x), draw.random(), 7.0, -float(x) if draw.random() < 0.8 else 0.0, float(draw.random() < 0.3 + 0.05 * x)))
    names = ["ties", "noise", "same", "falling"]
    table = spark.createDataFrame(rows, [*names, "label"]).repartition(5)
    found = feature_bins(table, names, max_bins).collect()
    for i, name in enumerate(names):
        own = [(r["upper"], r["n_rows"], pytest.approx(r["good_rate"])) for r in found if r["feature"] == name]
        assert plain_bins([(r[i], r[4]) for r in rows], max_bins) == own, name
    assert [r["bin"] for r in found if r["feature"] == "same"] == [1]


def test_evidence_and_one_sided_labels(spark):
    rows = [(float(i), float(i >= 5 or i == 2)) for i in range(10)]
    low, high = feature_bins(spark.createDataFrame(rows, ["x", "label"]), ["x"], 2).collect()
    assert (low["upper"], low["n_rows"], high["upper"], high["good_rate"]) == (4.0, 5, None, 1.0)
    assert low["weight_of_evidence"] == pytest.approx(math.log((1 / 6) / (4 / 4)))
    assert high["weight_of_evidence"] is None
    good = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], ["x", "label"])
    assert [tuple(r) for r in feature_bins(good, ["x"]).collect()] == [("x", 1, None, 2, 1.0, None)]
    assert feature_bins(good.limit(0), ["x"]).collect() == []
