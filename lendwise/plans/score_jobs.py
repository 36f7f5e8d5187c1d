"""Jobs that score loans with published scorecards and evaluate recorded
scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.features import finite, loan_label, parse_number
from lendwise.functions.losses import clipped_log_loss
from lendwise.operators import ranking as R
from lendwise.operators.gaps import fill_gaps, incomplete_only, typical_values
from lendwise.operators.isotonic import rising_map
from lendwise.operators.listings import current_columns
from lendwise.operators.scoring import load_scorecards, one_per_file, score_all, score_reasons
from lendwise.plans import inputs
from lendwise.session import new_output_dir, written
from lendwise.spec import DEFAULT_SEED, DEFAULT_SPEC, FEATURES, FILE, KEY

SCORE_QUANTILE_LEVELS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


# --- scoring loan records -------------------------------------------------

def score_valid_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct valid (listing, file) scored by every scorecard."""
    cards = load_scorecards(inputs.scorecard_weights(spark, base_dir))
    return score_all(one_per_file(inputs.valid(spark, base_dir)), cards, keep=[KEY, FILE])


def batch_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write p of a good loan per valid (listing, file) and scorecard to
    ``out_dir``, and return the written table."""
    out_dir = out_dir or new_output_dir(spark, "batch_scoring")
    score_valid_loans(spark, base_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def score_incomplete_loans(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score the (listing, file) pairs that have no valid record, with the median
    of the training split in place of each missing or unreadable input.

    ``filled`` names the replaced features.  With :func:`batch_scoring`, every
    listing in every file has one score per scorecard.
    """
    cards = load_scorecards(inputs.scorecard_weights(spark, base_dir))
    train = inputs.valid_split(spark, base_dir, seed).where("split = 'train'")
    typical = typical_values(train, [feature for feature, _ in DEFAULT_SPEC.check_order])
    rows = incomplete_only(fill_gaps(inputs.tagged(spark, base_dir), typical))
    return score_all(rows, cards, keep=[KEY, FILE, "filled"]).select(KEY, FILE, "model_id", "p", "filled")


def score_reason_codes(spark: SparkSession, base_dir: str, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Why each loan's score is low: up to ``k`` features that lower it most
    against the average loan of the training split."""
    cards = load_scorecards(inputs.scorecard_weights(spark, base_dir))
    train = inputs.valid_split(spark, base_dir, seed).where("split = 'train'")
    means = train.agg(*[F.coalesce(F.mean(f), F.lit(0.0)) for f in FEATURES]).first()
    return score_reasons(one_per_file(inputs.valid(spark, base_dir)), cards, means, k)


def score_loans(spark: SparkSession, base_dir: str, model_id: int = 101, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each valid row (repeats kept) scored by one scorecard, with label and split."""
    cards = load_scorecards(inputs.scorecard_weights(spark, base_dir))
    chosen = {m: w for m, w in cards.items() if m == model_id}
    rows = inputs.valid_split(spark, base_dir, seed)
    scored = score_all(rows, chosen, keep=[KEY, FILE, "split", "label"])
    return scored.select(KEY, FILE, "split", "p", "label")


def mean_log_loss(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean clipped log loss of every scorecard on each split, in one pass."""
    cards = load_scorecards(inputs.scorecard_weights(spark, base_dir))
    rows = inputs.valid_split(spark, base_dir, seed)
    scored = score_all(rows, cards, keep=["split", "label"])
    return scored.groupBy("model_id", "split").agg(
        F.count("*").alias("n_rows"), F.avg(clipped_log_loss("p", "label")).alias("mean_log_loss")
    )


# --- recorded scores and outcomes -----------------------------------------

def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.usable(inputs.score_outcomes(spark, base_dir))


def row_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped cross-entropy of each recorded score."""
    return inputs.score_outcomes(spark, base_dir).select(
        "score_id", "model_id", clipped_log_loss("p", "label").alias("loss")
    )


def threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard and distinct score: rows at it and running counts above it."""
    return R.threshold_counts(_usable(spark, base_dir)).select(
        "model_id", "threshold", "n_pos", "n_neg", "tp", "fp"
    )


def area_under_pr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under each scorecard's precision-recall curve."""
    return R.area_under_pr(R.threshold_counts(_usable(spark, base_dir)))


def area_under_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under each scorecard's ROC curve, ties half."""
    return R.area_under_roc(R.threshold_counts(_usable(spark, base_dir)))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points per scorecard, one per distinct score plus both ends."""
    return R.roc_points(R.threshold_counts(_usable(spark, base_dir))).select(
        "model_id", "point", "threshold", "fpr", "tpr"
    )


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall per scorecard at every distinct score."""
    return R.pr_points(R.threshold_counts(_usable(spark, base_dir)))


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest gap between true and false positive rates per scorecard."""
    return R.ks_statistic(R.threshold_counts(_usable(spark, base_dir)))


def cutoff_for_precision(spark: SparkSession, base_dir: str, target: float = 0.9) -> DataFrame:
    """Lowest cut-off whose approved loans reach the target good share."""
    return R.cutoff_for_precision(R.threshold_counts(_usable(spark, base_dir)), target)


def scorecard_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard: rows, mean log loss, good rate and area under PR (null
    unless both outcomes occur)."""
    rows = inputs.score_outcomes(spark, base_dir).filter(F.col("p").isNotNull() & F.col("label").isNotNull())
    summary = rows.groupBy("model_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("label").alias("good_rate"),
        F.avg(clipped_log_loss("p", "label")).alias("mean_log_loss"),
    )
    aupr = R.area_under_pr(R.threshold_counts(R.usable(rows)))
    return summary.join(aupr, "model_id", "left").select(
        "model_id", "n_rows", "good_rate", "mean_log_loss",
        F.when((F.col("good_rate") > 0) & (F.col("good_rate") < 1), F.col("area_under_pr")).alias("area_under_pr"),
    )


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score beside observed good rate per scorecard and tenth of the range."""
    # floor(10 p) puts every k/10 in bin k (k/10 * 10 >= k holds for all
    # k in 0..10 in doubles); p = 1 goes to bin 9.
    b = F.least(F.greatest(F.floor(F.col("p") * F.lit(10.0)), F.lit(0)), F.lit(9)).cast("int")
    return (
        _usable(spark, base_dir)
        .groupBy("model_id", b.alias("bin"))
        .agg(F.count("*").alias("n_rows"), F.avg("p").alias("mean_p"), F.avg("label").alias("good_rate"))
        .select(
            "model_id",
            "bin",
            (F.col("bin") / F.lit(10.0)).alias("lower"),
            ((F.col("bin") + 1) / F.lit(10.0)).alias("upper"),
            "n_rows",
            "mean_p",
            "good_rate",
        )
    )


def threshold_confusion(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts per scorecard at one cut-off (p >= cut-off is approved)."""
    approved = F.col("p") >= F.lit(float(threshold))
    good = F.col("label") == 1.0

    def n(cond):
        return F.count(F.when(cond, 1))

    agg = _usable(spark, base_dir).groupBy("model_id").agg(
        F.count("*").alias("n_rows"),
        n(good & approved).alias("tp"),
        n(~good & approved).alias("fp"),
        n(~good & ~approved).alias("tn"),
        n(good & ~approved).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        "model_id",
        F.lit(float(threshold)).alias("threshold"),
        "n_rows",
        "tp",
        "fp",
        "tn",
        "fn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        ((tp + tn) / F.col("n_rows").cast("double")).alias("accuracy"),
    )


def monthly_scorecard_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard and month of scoring: volume, mean score, good rate,
    log loss and area under ROC, all from one per-score counts table."""
    rows = _usable(spark, base_dir).withColumn("month", F.trunc(F.to_date("scored_at"), "month"))
    return R.summary_and_auc(rows, ["model_id", "month"]).select(
        "model_id", "month", "n_rows", "mean_p", "good_rate", "mean_log_loss", "area_under_roc"
    )


def performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard and borrower state (from each listing's current extract
    row): volume, good rate, mean score and area under ROC."""
    states = current_columns(inputs.extracts(spark, base_dir), ["BorrowerState"])
    rows = _usable(spark, base_dir).join(states, KEY, "inner")
    return R.summary_and_auc(rows, ["model_id", "BorrowerState"]).select(
        "model_id", "BorrowerState", "n_rows", "good_rate", "mean_p", "area_under_roc"
    )


def _latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scorecard's latest usable score of every listing."""
    newest = F.max(F.struct("scored_at", "score_id", "p", "label")).alias("s")
    return _usable(spark, base_dir).groupBy("model_id", KEY).agg(newest).select("model_id", KEY, "s.p", "s.label")


def _common_listings(latest: DataFrame) -> DataFrame:
    """Listings that two scorecards scored with the same outcome.

    A listing has at most one row per scorecard, so the pairing is an equi-join
    on the listing, bounded by the number of scorecards.
    """
    a = latest.select(F.col("model_id").alias("model_a"), KEY, F.col("p").alias("p_a"), F.col("label").alias("y_a"))
    b = latest.select(F.col("model_id").alias("model_b"), KEY, F.col("p").alias("p_b"), F.col("label").alias("y_b"))
    return a.join(b, KEY).filter((F.col("model_a") < F.col("model_b")) & (F.col("y_a") == F.col("y_b")))


def scorecard_auc_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sure each scorecard's area under ROC is, and each difference between
    two scorecards on the listings both scored."""
    latest = written(_latest_scores(spark, base_dir), "latest-scores")
    single = R.auc_intervals(latest).select(F.col("model_id").alias("model_a"), F.lit(None).cast("bigint").alias("model_b"), "*").drop("model_id")
    common = _common_listings(latest).select("model_a", "model_b", "p_a", "p_b", F.col("y_a").alias("label"))
    return single.unionByName(R.auc_difference_intervals(common, ["model_a", "model_b"]))


def champion_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of scorecards compared on the listings both scored."""
    common = _common_listings(_latest_scores(spark, base_dir))
    pairs = ["model_a", "model_b"]
    long = common.select(*pairs, F.lit("a").alias("side"), F.col("p_a").alias("p"), F.col("y_a").alias("label")).unionByName(
        common.select(*pairs, F.lit("b").alias("side"), F.col("p_b").alias("p"), F.col("y_a").alias("label"))
    )
    groups = [*pairs, "side"]
    per_side = R.summary_and_auc(long, groups).select(
        *groups, F.col("n_rows").alias("n"), F.col("mean_log_loss").alias("ll"), "area_under_roc"
    )
    wide = per_side.groupBy(*pairs).agg(
        F.max(F.when(F.col("side") == "a", F.col("n"))).alias("n_listings"),
        F.max(F.when(F.col("side") == "a", F.col("area_under_roc"))).alias("auc_a"),
        F.max(F.when(F.col("side") == "b", F.col("area_under_roc"))).alias("auc_b"),
        F.max(F.when(F.col("side") == "a", F.col("ll"))).alias("log_loss_a"),
        F.max(F.when(F.col("side") == "b", F.col("ll"))).alias("log_loss_b"),
    )
    return wide.select(*pairs, F.col("n_listings").cast("bigint"), "auc_a", "auc_b", "log_loss_a", "log_loss_b")


def recalibrate_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard and recorded score, the good-loan probability that fits
    the outcomes best while never falling as the score rises."""
    return rising_map(_usable(spark, base_dir))


def expected_loss_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard and origination quarter: lent money, how much of it its
    newest scores expect to go bad, and how much has."""
    latest = F.max(F.struct("scored_at", "score_id", "p"))["p"].alias("p")
    scores = inputs.score_outcomes(spark, base_dir).where("p is not null").groupBy("model_id", KEY).agg(latest)
    current = current_columns(inputs.extracts(spark, base_dir), ["LoanStatus", "LoanOriginalAmount", "LoanOriginationQuarter"])
    loans = current.select(KEY, "LoanOriginationQuarter", parse_number("LoanOriginalAmount").alias("amount"), loan_label("LoanStatus").alias("good"))
    amount = F.col("amount")
    return scores.join(loans.where(finite("amount")), KEY).groupBy("model_id", "LoanOriginationQuarter").agg(
        F.count("*").alias("n_loans"),
        F.sum(amount).alias("total_amount"),
        F.sum((1 - F.col("p")) * amount).alias("expected_bad_amount"),
        F.sum(F.when(F.col("good") == 0.0, amount).otherwise(0.0)).alias("actual_bad_amount"),
    )


# --- approximate dashboards -------------------------------------------------

def _binned_with_both_classes(spark: SparkSession, base_dir: str, bins: int) -> DataFrame:
    counts = R.binned_counts(_usable(spark, base_dir), ["model_id"], bins=bins)
    both = counts.filter((F.col("n_pos_total") > 0) & (F.col("n_neg_total") > 0))
    return both.withColumn("n_rows", F.col("n_pos_total") + F.col("n_neg_total"))


def approx_area_under_roc(spark: SparkSession, base_dir: str, bins: int = R.APPROX_BINS) -> DataFrame:
    """Area under ROC from scores cut at quantiles: one small table per
    scorecard, no sort of the scores."""
    return R.area_under_roc(_binned_with_both_classes(spark, base_dir, bins), ["model_id", "n_rows"])


def approx_area_under_pr(spark: SparkSession, base_dir: str, bins: int = R.APPROX_BINS) -> DataFrame:
    """Area under PR from scores cut at quantiles."""
    return R.area_under_pr(_binned_with_both_classes(spark, base_dir, bins), ["model_id", "n_rows"])


def approx_score_quantiles(
    spark: SparkSession, base_dir: str, levels=SCORE_QUANTILE_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Approximate score quantiles per scorecard (rank error 1/accuracy)."""
    rows = inputs.score_outcomes(spark, base_dir).filter(F.col("p").isNotNull())
    agg = rows.groupBy("model_id").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("p", list(levels), accuracy).alias("values"),
    )
    lv = F.array(*[F.lit(float(q)) for q in levels])
    return agg.select(
        "model_id", "n_rows", F.inline(F.arrays_zip(lv.alias("q"), F.col("values").alias("value")))
    ).select("model_id", "q", "n_rows", "value")


PSI_BINS = 10
PSI_FLOOR = 1e-4


def population_stability(spark: SparkSession, base_dir: str, bins: int = PSI_BINS) -> DataFrame:
    """Score drift per scorecard and month: the population stability index
    of the month's score distribution against the scorecard's first month.

    Scores (label ignored, null scores left out) fall in ``bins`` equal-width
    bins over [0, 1]; with shares a (month) and e (first month), floored at
    1e-4 so empty bins stay finite, PSI = sum (a - e) ln(a / e).  The first
    month has PSI 0.  Everything is aggregated to (scorecard, month, bin)
    before any join, so the joined tables are tiny.
    """
    rows = inputs.score_outcomes(spark, base_dir).filter(F.col("p").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("p") * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy("model_id", F.trunc(F.to_date("scored_at"), "month").alias("month"), b.alias("bin")).agg(
        F.count("*").alias("n")
    )
    months = per_bin.groupBy("model_id", "month").agg(F.sum("n").alias("n_rows"))
    first = months.groupBy("model_id").agg(F.min("month").alias("first_month"))
    base = per_bin.join(first, "model_id").filter(F.col("month") == F.col("first_month")).join(
        months.withColumnRenamed("month", "first_month").withColumnRenamed("n_rows", "base_rows"), ["model_id", "first_month"]
    ).select("model_id", "bin", (F.col("n") / F.col("base_rows")).alias("e"))
    grid = months.join(first, "model_id").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    shares = (
        grid.join(per_bin, ["model_id", "month", "bin"], "left")
        .join(base, ["model_id", "bin"], "left")
        .select(
            "model_id", "month", "first_month", "n_rows",
            F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("n_rows"), F.lit(PSI_FLOOR)).alias("a"),
            F.greatest(F.coalesce(F.col("e"), F.lit(0.0)), F.lit(PSI_FLOOR)).alias("e"),
        )
    )
    return shares.groupBy("model_id", "month", "first_month", "n_rows").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi")
    ).select("model_id", "month", "n_rows", "first_month", "psi")
