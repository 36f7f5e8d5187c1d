"""Filling gaps in loan records, so that incomplete ones can be scored too."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.features import finite, safe_ratio
from lendwise.operators.binning import quantile_cuts
from lendwise.spec import DEFAULT_SPEC, FILE, LoanSpec


def typical_values(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """The median of each feature of ``rows`` (the features and ``label``): the
    smallest value with at least half the rows at or below it.  Exact, from
    counts per value, so repeats count; without rows, 0."""
    halves = quantile_cuts(rows, features).where("2 * n_below >= n_all").groupBy("feature").agg(F.min("value").alias("value"))
    return dict.fromkeys(features, 0.0) | {row["feature"]: row["value"] for row in halves.collect()}


def fill_gaps(tagged: DataFrame, typical: Mapping[str, float], spec: LoanSpec = DEFAULT_SPEC) -> DataFrame:
    """``tagged`` records with every numeric feature that is null or not finite,
    and an amount of 0, replaced by its typical value, and the ratio taken anew.

    ``filled`` names the replaced features in feature order, the ratio only if
    the values in place give no finite one.  Complete records stay as they are.
    """
    numeric = [n.feature for n in spec.numerics]
    lacks = {f: ~finite(f) for f in numeric}
    lacks[spec.ratio_denominator] |= F.col(spec.ratio_denominator) == 0.0
    ratio = spec.ratio_feature
    found = tagged.withColumn("_gaps", F.array(*[F.when(lacks[f], F.lit(f)) for f in numeric]))
    found = found.withColumns({f: F.when(F.array_contains(F.array_compact("_gaps"), f), F.lit(typical[f])).otherwise(F.col(f)) for f in numeric})
    found = found.withColumn(ratio, safe_ratio(spec.ratio_numerator, spec.ratio_denominator))
    gaps = F.array_compact(F.concat("_gaps", F.array(F.when(~finite(ratio), F.lit(ratio)))))
    found = found.withColumn("filled", F.array_intersect(F.array(*[F.lit(f) for f in spec.features]), gaps))
    return found.withColumn(ratio, F.when(finite(ratio), F.col(ratio)).otherwise(F.lit(typical[ratio]))).drop("_gaps")


def incomplete_only(filled: DataFrame, spec: LoanSpec = DEFAULT_SPEC) -> DataFrame:
    """One record per (listing, file) that has no valid one: that with the fewest
    replaced features, ties to the greatest feature tuple.

    Records without a key are left out.  One grouping, combined before the
    shuffle, both finds the best record and whether a valid one exists.
    """
    features = [F.col(f) for f in spec.features]
    rejected = F.col("reject_reason").isNotNull()
    candidate = F.when(rejected, F.struct((-F.size("filled")).alias("_kept"), *features, F.col("filled")))
    best = filled.where(F.col(spec.key).isNotNull()).groupBy(spec.key, FILE).agg(F.max(candidate).alias("_x"), F.every(rejected).alias("_incomplete"))
    return best.where("_incomplete").select(spec.key, FILE, *[F.col(f"_x.{f}") for f in spec.features], "_x.filled")
