"""Exact and approximate ranking metrics over scored rows.

Every exact metric here comes from one table: per group (a scorecard, or a
scorecard and month, state, ...) and distinct score, the good and bad rows
at that score and the running counts at or above it.

Running sums in score order are the only global step.  A window over a whole
group would pull every distinct score of a scorecard into one task, so the
sums are taken in two levels instead: scores are cut into fixed buckets, a
window runs within each (group, bucket), and a small table of bucket totals
gives each bucket's offset.  The result equals the global running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.losses import clipped_log_loss
from lendwise.operators.joins import join_on_groups

# Buckets used to split the running sums of scores in [0, 1].  Only buckets
# that hold a score appear, so the bucket-totals table has at most this many
# rows per group; with 2^16 buckets even 10^10 distinct scores leave about
# 10^5 per bucket window.
RANK_BUCKETS = 1 << 16
# Score bins used by the approximate metrics.
APPROX_BINS = 2048


def usable(df: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    """Rows with a score and a 0/1 outcome; label 1.0 is a good loan."""
    return df.filter(F.col(p).isNotNull() & F.col(label).isin(0.0, 1.0))


def _bucket(p: Column, buckets: int) -> Column:
    # Monotone in p; scores outside [0, 1] fall in the edge buckets (NaN, the
    # greatest double in Spark's order, in the top one).  Clipped as a double
    # before the integer cast so no score can overflow it.
    scaled = F.least(F.greatest(p * F.lit(float(buckets)), F.lit(0.0)), F.lit(float(buckets - 1)))
    return F.floor(scaled).cast("int")


def threshold_counts(
    scored: DataFrame,
    groups: Sequence[str] = ("model_id",),
    p: str = "p",
    label: str = "label",
    buckets: int = RANK_BUCKETS,
) -> DataFrame:
    """Per group and distinct score: n_pos, n_neg at that score; tp, fp at or
    above it; point, its 1-based rank from the top; and the group totals
    n_pos_total, n_neg_total and n_thresholds.

    ``scored`` must already be restricted to usable rows.
    """
    groups = list(groups)
    per_score = (
        scored.groupBy(*groups, F.col(p).alias("threshold"))
        .agg(
            F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("n_pos"),
            F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).cast("bigint").alias("n_neg"),
        )
        .withColumn("bucket", _bucket(F.col("threshold"), buckets))
    )
    in_bucket = Window.partitionBy(*groups, "bucket").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = per_score.select(
        *groups,
        "bucket",
        "threshold",
        "n_pos",
        "n_neg",
        F.sum("n_pos").over(in_bucket).alias("tp_in"),
        F.sum("n_neg").over(in_bucket).alias("fp_in"),
        F.row_number().over(in_bucket).alias("k_in"),
    )
    totals = per_score.groupBy(*groups, "bucket").agg(
        F.sum("n_pos").alias("b_pos"), F.sum("n_neg").alias("b_neg"), F.count("*").alias("b_k")
    )
    higher = Window.partitionBy(*groups).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "bucket",
        F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("off_neg"),
        F.coalesce(F.sum("b_k").over(higher), F.lit(0)).alias("off_k"),
        F.sum("b_pos").over(whole).cast("bigint").alias("n_pos_total"),
        F.sum("b_neg").over(whole).cast("bigint").alias("n_neg_total"),
        F.sum("b_k").over(whole).cast("bigint").alias("n_thresholds"),
    )
    joined = join_on_groups(local, offsets, [*groups, "bucket"])
    return joined.select(
        *groups,
        "threshold",
        "n_pos",
        "n_neg",
        (F.col("off_pos") + F.col("tp_in")).cast("bigint").alias("tp"),
        (F.col("off_neg") + F.col("fp_in")).cast("bigint").alias("fp"),
        (F.col("off_k") + F.col("k_in")).cast("int").alias("point"),
        "n_pos_total",
        "n_neg_total",
        "n_thresholds",
    )


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def roc_points(counts: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """ROC curve: (0, 0), one point per distinct score, then (1, 1)."""
    def row(point: Column, threshold: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(point.cast("int").alias("point"), threshold.cast("double").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))

    own = row(F.col("point"), F.col("threshold"), _rate(F.col("fp"), F.col("n_neg_total")), _rate(F.col("tp"), F.col("n_pos_total")))
    start = row(F.lit(0), F.lit(None), F.lit(0.0), F.lit(0.0))
    end = row(F.col("n_thresholds") + 1, F.lit(None), F.lit(1.0), F.lit(1.0))
    # The first and the last score bring the end points with them.
    at_start, at_end = F.col("point") == 1, F.col("point") == F.col("n_thresholds")
    points = F.when(at_start & at_end, F.array(start, own, end)).when(at_start, F.array(start, own)).when(at_end, F.array(own, end)).otherwise(F.array(own))
    return counts.select(*groups, F.inline(points))


def pr_points(counts: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Precision and recall at every distinct score, no end points."""
    return counts.select(
        *groups,
        "threshold",
        _rate(F.col("tp"), F.col("n_pos_total")).alias("recall"),
        _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def pr_trapezoid(counts: DataFrame) -> Column:
    """Per-row trapezoid of the PR curve, starting at recall 0, precision 1.

    The previous point's counts are this point's minus its own rows, so no
    ordering between rows is needed.
    """
    tp, fp = F.col("tp"), F.col("fp")
    tp0, fp0 = tp - F.col("n_pos"), fp - F.col("n_neg")
    prec = tp.cast("double") / (tp + fp).cast("double")
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0.cast("double") / (tp0 + fp0).cast("double"))
    d_recall = F.col("n_pos").cast("double") / F.col("n_pos_total").cast("double")
    return F.when(F.col("n_pos_total") > 0, d_recall * (prec + prec0) / F.lit(2.0))


def roc_pair_term() -> Column:
    """Per-row share of correctly ordered (positive, negative) pairs, ties half."""
    below = F.col("n_neg_total") - F.col("fp")
    return F.col("n_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("n_neg").cast("double"))


def area_under_pr(counts: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Exact, unbinned area under the PR curve per group; null without positives."""
    return counts.groupBy(*groups).agg(
        F.when(F.max("n_pos_total") > 0, F.sum(pr_trapezoid(counts))).alias("area_under_pr")
    )


def area_under_roc(counts: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Exact area under ROC per group (ties count one half); null when a class is absent."""
    pairs = F.max("n_pos_total").cast("double") * F.max("n_neg_total").cast("double")
    return counts.groupBy(*groups).agg(
        F.when(pairs > 0, F.sum(roc_pair_term()) / pairs).alias("area_under_roc")
    )


def ks_statistic(counts: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Largest tpr - fpr and the largest score attaining it, per group with both classes."""
    tpr = F.col("tp").cast("double") / F.col("n_pos_total").cast("double")
    fpr = F.col("fp").cast("double") / F.col("n_neg_total").cast("double")
    # tpr - fpr times both totals, exactly, so that equal gaps tie.
    tp, fp, pos, neg = (F.col(c).cast("decimal(19,0)") for c in ("tp", "fp", "n_pos_total", "n_neg_total"))
    gap = tp * neg - fp * pos
    best = (
        counts.filter((F.col("n_pos_total") > 0) & (F.col("n_neg_total") > 0))
        .groupBy(*groups)
        .agg(F.max(F.struct(gap.alias("gap"), F.col("threshold"), (tpr - fpr).alias("ks"), tpr.alias("tpr"), fpr.alias("fpr"))).alias("b"))
    )
    return best.select(*groups, "b.ks", "b.threshold", "b.tpr", "b.fpr")


def cutoff_for_precision(counts: DataFrame, target: float, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Lowest score whose approved rows (p >= score) reach the target precision."""
    groups = list(groups)
    prec = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    recall = _rate(F.col("tp"), F.col("n_pos_total"))
    approval = (F.col("tp") + F.col("fp")).cast("double") / (F.col("n_pos_total") + F.col("n_neg_total")).cast("double")
    qualifying = counts.filter(prec >= F.lit(float(target))).groupBy(*groups).agg(
        F.min(F.struct(F.col("threshold"), prec.alias("precision"), recall.alias("recall"), approval.alias("approval_rate"))).alias("c")
    )
    every = counts.select(*groups).distinct()
    return join_on_groups(every, qualifying, groups, "left").select(
        *groups,
        F.lit(float(target)).alias("target"),
        F.col("c.threshold").alias("threshold"),
        F.col("c.precision").alias("precision"),
        F.col("c.recall").alias("recall"),
        F.col("c.approval_rate").alias("approval_rate"),
    )


def summary_and_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: n_rows, mean_p, good_rate, mean_log_loss and area_under_roc,
    all from one per-score counts table."""
    counts = threshold_counts(scored, groups)
    pairs = F.max("n_pos_total").cast("double") * F.max("n_neg_total").cast("double")
    n = (F.col("n_pos") + F.col("n_neg")).cast("double")
    t = F.col("threshold")
    loss = F.col("n_pos").cast("double") * clipped_log_loss(t, F.lit(1.0)) + F.col(
        "n_neg"
    ).cast("double") * clipped_log_loss(t, F.lit(0.0))
    agg = counts.groupBy(*groups).agg(
        F.sum(n).alias("_n"),
        F.sum(n * t).alias("_sp"),
        F.sum("n_pos").alias("_pos"),
        F.sum(loss).alias("_loss"),
        F.when(pairs > 0, F.sum(roc_pair_term()) / pairs).alias("area_under_roc"),
    )
    return agg.select(
        *groups,
        F.col("_n").cast("bigint").alias("n_rows"),
        (F.col("_sp") / F.col("_n")).alias("mean_p"),
        (F.col("_pos") / F.col("_n")).alias("good_rate"),
        (F.col("_loss") / F.col("_n")).alias("mean_log_loss"),
        "area_under_roc",
    )


def binned_counts(scored: DataFrame, groups: Sequence[str], p: str = "p", label: str = "label", bins: int = APPROX_BINS) -> DataFrame:
    """Scores cut at approximate quantiles of each class's scores in a group.

    Each bin acts as one tied score and holds about 2 / ``bins`` of either
    class at most (besides true ties), however closely the scores lie, so the
    counts table has at most ``bins`` rows per group and the running sums need
    one small window per group.  ``bins`` is a power of two.
    """
    groups = list(groups)
    levels = [2 * i / bins for i in range(1, bins // 2)]

    def cuts(value: float) -> Column:
        return F.coalesce(F.percentile_approx(F.when(F.col(label) == value, F.col(p)), levels, 5 * bins), F.array())

    bounds = scored.groupBy(*groups).agg(F.array_sort(F.concat(cuts(1.0), cuts(0.0))).alias("_cuts"))
    # Binary search for the number of cuts at or below the score.
    steps = F.array(*[F.lit(bins >> i) for i in range(1, bins.bit_length())])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= F.col(p), at + step).otherwise(at))
    per_bin = join_on_groups(scored, bounds, groups).groupBy(*groups, found.alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("n_pos"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).cast("bigint").alias("n_neg"),
    )
    down = Window.partitionBy(*groups).orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    return per_bin.select(
        *groups,
        "threshold",
        "n_pos",
        "n_neg",
        F.sum("n_pos").over(down).alias("tp"),
        F.sum("n_neg").over(down).alias("fp"),
        F.sum("n_pos").over(whole).alias("n_pos_total"),
        F.sum("n_neg").over(whole).alias("n_neg_total"),
    )


def _interval(sums: DataFrame, keys: Sequence[str], z: float = 1.959964) -> DataFrame:
    """Area and confidence interval from the placements' sums (n, sum and sum of
    squares of good loans in n1, s1, q1; of bad loans in n0, s0, q0)."""
    def spread(i: int) -> Column:
        n, s, q = F.col(f"n{i}"), F.col(f"s{i}"), F.col(f"q{i}")
        return F.when(n >= 2, F.greatest(F.lit(0.0), q - s * s / n) / (n - 1) / n)

    estimate, error = F.when((F.col("n1") > 0) & (F.col("n0") > 0), F.col("s1") / F.col("n1")), F.sqrt(spread(1) + spread(0))
    return sums.select(*keys, F.col("n1").alias("n_good"), F.col("n0").alias("n_bad"), estimate.alias("estimate"), error.alias("std_error")).select(
        "*", (F.col("estimate") - z * F.col("std_error")).alias("low"), (F.col("estimate") + z * F.col("std_error")).alias("high")
    )


def _sums(placed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of placements ``v1`` of ``n_pos`` good and ``v0`` of ``n_neg`` bad loans a row."""
    def total(n: str, v: Column | None, name: str) -> Column:
        value = F.col(n) if v is None else F.coalesce(F.col(n) * v, F.lit(0.0))
        return F.sum(value).alias(name)

    parts = [total(n, v, f"{name}{i}") for i, n in ((1, "n_pos"), (0, "n_neg")) for name, v in (("n", None), ("s", F.col(f"v{i}")), ("q", F.col(f"v{i}") * F.col(f"v{i}")))]
    return placed.groupBy(*keys).agg(*parts)


def placements(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per distinct score, the share of bad loans that a good loan there ranks
    above (v1) and of good loans that rank above a bad one there (v0), ties half."""
    above_bad = F.col("n_neg_total") - F.col("fp") + F.col("n_neg") / 2
    below_good = F.col("tp") - F.col("n_pos") / 2
    return counts.select(*groups, F.col("threshold").alias("p"), "n_pos", "n_neg", _rate(above_bad, F.col("n_neg_total")).alias("v1"), _rate(below_good, F.col("n_pos_total")).alias("v0"))


def auc_intervals(scored: DataFrame, groups: Sequence[str] = ("model_id",)) -> DataFrame:
    """Area under ROC per group with its standard error and 95% interval, from
    the variance of the loans' placements: n_good, n_bad, estimate, std_error,
    low and high.  Loans of equal score are counted, never compared in pairs."""
    return _interval(_sums(placements(threshold_counts(scored, groups), groups), groups), groups)


def auc_difference_intervals(common: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The same for the difference of two scores of the same loans (``p_a``,
    ``p_b`` and ``label``): the variance is that of each loan's difference, so
    what both scores share does not blur the comparison."""
    good, bad = (F.count(F.when(F.col("label") == y, 1)) for y in (1.0, 0.0))
    joint = common.groupBy(*groups, "p_a", "p_b").agg(good.alias("n_pos"), bad.alias("n_neg"))
    for side in "ab":
        counts = threshold_counts(common, groups, p=f"p_{side}")
        own = placements(counts, groups).select(*groups, F.col("p").alias(f"p_{side}"), F.col("v1").alias(f"{side}1"), F.col("v0").alias(f"{side}0"))
        joint = join_on_groups(joint, own, [*groups, f"p_{side}"])
    placed = joint.withColumn("v1", F.col("a1") - F.col("b1")).withColumn("v0", F.col("a0") - F.col("b0"))
    return _interval(_sums(placed, groups), groups)
