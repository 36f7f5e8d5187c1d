"""Cutting a feature into the few ranges that separate good from bad loans best.

Exact quantiles give each feature a small table of possible cuts, with the rows
and good loans up to each.  A dynamic program over that table, at most 19 cuts
however many rows there are, then chooses the ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ordering import running_in_order
from lendwise.session import written

#: Equal parts of the rows that possible cuts lie between.
QUANTILES = 20


def quantile_cuts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Possible cuts of each feature of ``rows`` (the features and ``label``).

    Per feature, the smallest values with at least k/20 of the rows at or below
    them, and the maximum: feature, value, n_below and good_below (rows and good
    loans up to the value, itself included), n_all.  Rows are counted per value
    before the shuffle, and running totals are taken within ranges of values.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("pair")
    counts = rows.select("label", pairs).groupBy("pair.feature", "pair.value").agg(
        F.count("*").alias("n"), F.sum("label").cast("bigint").alias("good")
    )
    # Written, as the ranges may be cut elsewhere when computed again.
    ranges = written(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "feature-values")
    totals = {"n_below": ("sum", "n"), "good_below": ("sum", "good")}
    running = running_in_order(ranges, "feature", ["value"], totals, F.col("part"))
    joined = running.join(F.broadcast(ranges.groupBy("feature").agg(F.sum("n").alias("n_all"))), "feature")
    passed = F.expr(f"({QUANTILES} * n_below) div n_all > ({QUANTILES} * (n_below - n)) div n_all")
    return joined.where(passed).select("feature", "value", "n_below", "good_below", "n_all")


def best_bins(below: Sequence[tuple[int, int]], max_bins: int) -> list[int]:
    """Which cuts end the best bins, as places in ``below``, the last included.

    ``below`` has the rows and good loans up to each possible cut, the last of
    them all.  The good rate strictly rises from bin to bin, or strictly falls.
    The bins whose rates predict the labels with the least log loss win; ties
    go to fewer bins, then to the smaller first differing cut.
    """
    edges = [(0, 0), *below]
    total = edges[-1][0]

    def bin_of(a: int, b: int) -> tuple[int, int, float]:
        n, good = edges[b][0] - edges[a][0], edges[b][1] - edges[a][1]
        return n, good, -sum(part * math.log(part / n) for part in (good, n - good) if part) / total

    last = len(below)
    bins = {(a, b): bin_of(a, b) for b in range(1, last + 1) for a in range(b)}
    found = []
    for sign in (1, -1):
        # Best way to end in each bin, with as many bins as the step says.
        ways = {(0, b): (bins[0, b][2], (b,)) for b in range(1, last + 1)}
        for count in range(1, max_bins + 1):
            found += [(_rounded(loss), count, cuts) for (_, b), (loss, cuts) in ways.items() if b == last]
            longer: dict[tuple[int, int], tuple[float, tuple[int, ...]]] = {}
            for (a, b), (loss, cuts) in ways.items():
                n, good, _ = bins[a, b]
                for c in range(b + 1, last + 1):
                    next_n, next_good, next_loss = bins[b, c]
                    if sign * (next_good * n - good * next_n) > 0:
                        way = (loss + next_loss, (*cuts, c))
                        if (b, c) not in longer or _order(way) < _order(longer[b, c]):
                            longer[b, c] = way
            ways = longer
    return [cut - 1 for cut in min(found)[2]]


def _rounded(loss: float) -> float:
    """Equal sums in another order count as ties."""
    return round(loss, 13)


def _order(way: tuple[float, tuple[int, ...]]) -> tuple[float, tuple[int, ...]]:
    return _rounded(way[0]), way[1]


def feature_bins(rows: DataFrame, features: Sequence[str], max_bins: int = 5) -> DataFrame:
    """The best ranges of every feature, numbered from 1 by rising value.

    ``upper`` is a bin's upper cut, which lies in it, and null for the last.
    ``weight_of_evidence`` is the logarithm of the bin's share of good loans
    over its share of bad ones, null if it lacks either.  Without rows there
    are no bins.
    """
    if max_bins < 1:
        raise ValueError("a feature needs at least one bin")
    cuts = quantile_cuts(rows, features).orderBy("feature", "value").collect()
    out = []
    for feature in features:
        own = [row for row in cuts if row["feature"] == feature]
        if not own:
            continue
        chosen = [own[i] for i in best_bins([(row["n_below"], row["good_below"]) for row in own], max_bins)]
        all_good = own[-1]["good_below"]
        all_bad = own[-1]["n_all"] - all_good
        ends = [(0, 0), *((row["n_below"], row["good_below"]) for row in chosen)]
        for number, ((n_from, good_from), (n_to, good_to)) in enumerate(pairwise(ends), 1):
            n, good = n_to - n_from, good_to - good_from
            evidence = math.log(good / all_good) - math.log((n - good) / all_bad) if 0 < good < n else None
            upper = chosen[number - 1]["value"] if number < len(chosen) else None
            out.append((feature, number, upper, n, good / n, evidence))
    schema = "feature string, bin int, upper double, n_rows bigint, good_rate double, weight_of_evidence double"
    return rows.sparkSession.createDataFrame(out, schema)
