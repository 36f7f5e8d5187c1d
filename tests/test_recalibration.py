"""Rising maps against the max-min formula."""

import random

import pytest

from lendwise.operators import isotonic
from lendwise.operators.isotonic import rising_map


def plain_map(rows):
    """{p: (rows, good rate, value)} of one scorecard."""
    scores = sorted({p for p, _ in rows})
    at = {p: [y for q, y in rows if q == p] for p in scores}

    def mean(a, b):
        own = [y for p in scores[a : b + 1] for y in at[p]]
        return sum(own) / len(own)

    n = len(scores)
    return {
        scores[i]: (len(at[scores[i]]), mean(i, i), max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)))
        for i in range(n)
    }


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_against_formula(spark, partitions):
    draw = random.Random(4)
    cards = {
        1: [(0.2, 0.0), (0.4, 1.0), (0.6, 0.0), (0.8, 1.0)],
        2: [(round(draw.random(), 2), float(draw.random() < 0.5)) for _ in range(150)],
        3: [(p, float(draw.random() < p)) for p in (round(draw.random(), 2) for _ in range(150))],
        4: [(i / 40, float(i < 20)) for i in range(40)],  # falls all the way: one block over all ranges
        5: [(0.5, 1.0)],
    }
    rows = [(card, p, y) for card, own in cards.items() for p, y in own]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rising_map(spark.createDataFrame(rows, "model_id bigint, p double, label double")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == sum(len({p for p, _ in own}) for own in cards.values())
    plain = {card: plain_map(own) for card, own in cards.items()}
    for r in found:
        assert (r.n_rows, r.good_rate, r.calibrated_p) == pytest.approx(plain[r.model_id][r.p])


def test_merging_takes_equal_means_together():
    assert isotonic.merged_blocks([1, 2, 1, 1], [0, 1, 0, 1]) == [1, 2, 1]
    assert isotonic.merged_blocks([1, 1, 2], [0, 1, 2]) == [1, 2]


def test_no_scores(spark):
    assert rising_map(spark.createDataFrame([], "model_id bigint, p double, label double")).collect() == []
