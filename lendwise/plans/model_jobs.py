"""Model fitting jobs: single fits, the tuning grid, selection, the training
run that publishes weights, and the full report.

Fits use the train split of the valid loans; the validation split chooses
among candidate cells; the test split is touched only after the choice.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.losses import clipped_log_loss, sigmoid
from lendwise.operators import ranking as R
from lendwise.operators import training as T
from lendwise.operators.binning import feature_bins
from lendwise.operators.listings import current_state
from lendwise.operators.validation import NON_FINITE, NOT_NUMERIC, MISSING_KEY, header_condition, tag_parse_outcome, drop_header_rows, valid_rows
from lendwise.operators.split import assign_split
from lendwise.operators.trees import fit_trees, score_with_trees
from lendwise.plans import inputs
from lendwise.session import new_output_dir, written
from lendwise.spec import DEFAULT_SEED, FEATURES, FILE, KEY

FEATURE_QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)
REGULARIZATION_PATH = (0.1, 0.03, 0.01, 0.003, 0.001, 0.0001)
FITTED_ROLES = ("base", "candidate")
# The year of an origination quarter such as "Q3 2023".
ORIGINATION_QUARTER = r"^Q[1-4] ([0-9]{4})$"


def _train(spark: SparkSession, base_dir: str, seed: int) -> DataFrame:
    return inputs.valid_split(spark, base_dir, seed).filter(F.col("split") == "train")


def _weights_frame(spark: SparkSession, fitted: Sequence[T.FittedCell], with_zero: bool = False) -> DataFrame:
    rows = []
    for f in fitted:
        for pos, (name, w, sw) in enumerate(zip(FEATURES, f.weights, f.scaled_weights, strict=True)):
            row = [f.cell.cell_id, f.cell.reg_param, pos, name, w, sw]
            if with_zero:
                row.append(w == 0.0)
            rows.append(tuple(row))
    schema = "cell_id bigint, reg_param double, position int, feature string, weight double, scaled_weight double"
    if with_zero:
        schema += ", is_zero boolean"
    return spark.createDataFrame(rows, schema)


def _single_fit(spark, base_dir, penalty, reg_param, max_iter, seed) -> T.FittedCell:
    cell = T.Cell(0, "single", penalty, reg_param, max_iter)
    return T.fit_cells(_train(spark, base_dir, seed), [cell])[0]


def train_logistic_l2(
    spark: SparkSession, base_dir: str, reg_param: float = 1e-6, max_iter: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Ridge-penalised fit on the training split: weights in feature order."""
    fitted = _single_fit(spark, base_dir, "l2", reg_param, max_iter, seed)
    return _weights_frame(spark, [fitted]).select("position", "feature", "weight", "scaled_weight")


def train_logistic_l1(
    spark: SparkSession, base_dir: str, reg_param: float = 1e-2, max_iter: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Lasso-penalised fit on the training split; weak features get exactly 0."""
    fitted = _single_fit(spark, base_dir, "l1", reg_param, max_iter, seed)
    return _weights_frame(spark, [fitted], with_zero=True).select(
        "position", "feature", "weight", "scaled_weight", "is_zero"
    )


def regularization_path(
    spark: SparkSession, base_dir: str, reg_params: Sequence[float] = REGULARIZATION_PATH,
    max_iter: int = 100, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Lasso fits over decreasing penalties, showing when features enter."""
    cells = [T.Cell(i, "path", "l1", float(r), max_iter) for i, r in enumerate(reg_params)]
    fitted = T.fit_cells(_train(spark, base_dir, seed), cells)
    df = _weights_frame(spark, fitted, with_zero=True)
    nonzero = df.groupBy("reg_param").agg(F.count(F.when(~F.col("is_zero"), 1)).cast("int").alias("n_nonzero"))
    return df.join(nonzero, "reg_param").select(
        "reg_param", "position", "feature", "weight", "scaled_weight", "is_zero", "n_nonzero"
    )


@dataclass
class GridResult:
    rows: DataFrame  # valid rows with split
    fitted: list[T.FittedCell]
    losses: dict[tuple[int, str], tuple[int, float]]  # (cell_id, split) -> (n_rows, loss)

    def loss(self, cell_id: int, split: str) -> float | None:
        v = self.losses.get((cell_id, split))
        return None if v is None else v[1]

    def by_id(self, cell_id: int) -> T.FittedCell:
        return next(f for f in self.fitted if f.cell.cell_id == cell_id)

    def winner(self) -> T.FittedCell:
        candidates = {f.cell.cell_id: self.loss(f.cell.cell_id, "validation") for f in self.fitted if f.cell.role == "candidate"}
        return self.by_id(T.select_winner(candidates))


def run_grid(
    spark: SparkSession, base_dir: str, roles: Sequence[str] | None = None, seed: int = DEFAULT_SEED,
    splits: Sequence[str] = ("train", "validation"),
) -> GridResult:
    """Fit the grid's cells on train and measure every fit on ``splits`` in one pass."""
    cells = T.read_cells(inputs.tuning_grid(spark, base_dir), roles)
    # Parsed once, for the fits, the losses and whatever reads the result's rows.
    rows = written(inputs.valid_split(spark, base_dir, seed), "training-rows")
    fitted = T.fit_cells(rows.filter(F.col("split") == "train"), cells)
    losses: dict[tuple[int, str], tuple[int, float]] = {}
    if fitted and splits:
        measured = T.losses_by_split(
            rows.filter(F.col("split").isin(list(splits))), {f.cell.cell_id: f.weights for f in fitted}
        ).collect()
        losses = {(int(r["key"]), r["split"]): (int(r["n_rows"]), r["mean_log_loss"]) for r in measured}
    return GridResult(rows, fitted, losses)


def grid_search(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training and validation log loss of one fit per tuning-grid cell."""
    g = run_grid(spark, base_dir, seed=seed)
    data = [
        (f.cell.cell_id, f.cell.role, f.cell.penalty, f.cell.reg_param, g.loss(f.cell.cell_id, "train"), g.loss(f.cell.cell_id, "validation"))
        for f in g.fitted
    ]
    return spark.createDataFrame(
        data, "cell_id bigint, role string, penalty string, reg_param double, train_log_loss double, validation_log_loss double"
    )


def model_weights(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Coefficients of every grid fit in feature order."""
    g = run_grid(spark, base_dir, seed=seed, splits=())
    return _weights_frame(spark, g.fitted).select("cell_id", "position", "feature", "weight", "scaled_weight")


def base_model_losses(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train and validation loss of the base cell(s)."""
    g = run_grid(spark, base_dir, roles=("base",), seed=seed)
    data = [
        (cid, split, n, loss) for (cid, split), (n, loss) in sorted(g.losses.items())
    ]
    return spark.createDataFrame(data, "cell_id bigint, split string, n_rows bigint, mean_log_loss double")


def _test_scores(g: GridResult, winner: T.FittedCell) -> DataFrame:
    return g.rows.filter(F.col("split") == "test").select(
        KEY, FILE, T.score_with(winner.weights).alias("p"), "label"
    )


def select_best_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The candidate with the lowest validation loss and its test loss."""
    g = run_grid(spark, base_dir, roles=("candidate",), seed=seed, splits=("validation", "test"))
    w = g.winner()
    cid = w.cell.cell_id
    return spark.createDataFrame(
        [(cid, w.cell.reg_param, g.loss(cid, "validation"), g.loss(cid, "test"))],
        "cell_id bigint, reg_param double, validation_log_loss double, test_log_loss double",
    )


def score_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every test row scored by the selected model."""
    g = run_grid(spark, base_dir, roles=("candidate",), seed=seed, splits=("validation",))
    return _test_scores(g, g.winner())


def nonlinear_challenger(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every test row scored by the selected linear model and by boosted trees.

    Writes the scores and, beside them as ``test_metrics``, the log loss and the
    area under the precision-recall curve of both models.
    """
    out_dir = out_dir or new_output_dir(spark, "nonlinear_challenger")
    g = run_grid(spark, base_dir, roles=("candidate",), seed=seed, splits=("validation",))
    test = g.rows.where("split = 'test'").withColumn("linear_p", T.score_with(g.winner().weights))
    scores = score_with_trees(test, fit_trees(g.rows, seed=seed), "challenger_p")
    scores.select(KEY, FILE, "label", "linear_p", "challenger_p").write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    compare_scores(scores, ["linear_p", "challenger_p"]).coalesce(1).write.parquet(f"{out_dir}/test_metrics")
    return scores


def compare_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """(model, log_loss, area_under_pr) of each column of scores, against ``label``."""
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("p")) for m in models]))
    rows = scores.select("label", each)
    losses = rows.groupBy("model").agg(F.avg(clipped_log_loss("p", "label")).alias("log_loss"))
    return losses.join(R.area_under_pr(R.threshold_counts(R.usable(rows), ["model"]), ["model"]), "model", "left")


# --- profiles of the training split ---------------------------------------

def employment_log_odds(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Good-loan log-odds of employed and not-employed training rows."""
    agg = _train(spark, base_dir, seed).groupBy("is_employed").agg(
        F.count("*").alias("n_rows"), F.avg("label").alias("good_rate")
    )
    r = F.col("good_rate")
    return agg.select(
        "is_employed", "n_rows", "good_rate",
        F.when((r > 0) & (r < 1), F.log(r / (F.lit(1.0) - r))).alias("log_odds"),
    )


def _per_feature(spark: SparkSession, cols: dict[str, list], schema: str) -> DataFrame:
    return spark.createDataFrame(list(zip(*cols.values(), strict=True)), schema)


def feature_statistics(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Count, mean, sample std, min and max of each feature on train (one pass)."""
    train = _train(spark, base_dir, seed)
    stats = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"), F.lit(f).alias("feature"),
                F.mean(f).alias("mean"), F.stddev_samp(f).alias("stddev"),
                F.min(f).alias("min"), F.max(f).alias("max"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return train.agg(F.count("*").alias("n_rows"), stats.alias("s")).select("n_rows", F.inline("s")).select(
        "position", "feature", "n_rows", "mean",
        F.when(F.col("n_rows") >= 2, F.col("stddev")).alias("stddev"), "min", "max",
    )


def feature_binning(spark: SparkSession, base_dir: str, max_bins: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """The few ranges of each feature that separate good from bad training
    loans best, with steadily rising or falling risk: a points scorecard's basis."""
    return feature_bins(_train(spark, base_dir, seed), FEATURES, max_bins)


def approx_feature_quantiles(
    spark: SparkSession, base_dir: str, levels: Sequence[float] = FEATURE_QUANTILE_LEVELS,
    accuracy: int = 10000, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate quantiles of each feature on train, one pass for all."""
    train = _train(spark, base_dir, seed)
    lv = F.array(*[F.lit(float(q)) for q in levels])
    per = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                     F.percentile_approx(f, list(levels), accuracy).alias("values"))
            for i, f in enumerate(FEATURES)
        ]
    )
    exploded = train.agg(F.count("*").alias("n_rows"), per.alias("s")).select("n_rows", F.inline("s"))
    return exploded.select(
        "position", "feature", "n_rows", F.inline(F.arrays_zip(lv.alias("q"), F.col("values").alias("value")))
    ).select("position", "feature", "q", "n_rows", "value")


def feature_correlations(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pearson correlation of every pair among label and features (one pass)."""
    names = ["label", *FEATURES]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    train = _train(spark, base_dir, seed)
    per = F.array(
        *[F.struct(F.lit(a).alias("variable_a"), F.lit(b).alias("variable_b"), F.corr(a, b).alias("c")) for a, b in pairs]
    )
    out = train.agg(F.count("*").alias("n_rows"), per.alias("s")).select("n_rows", F.inline("s"))
    c = F.col("c")
    return out.select(
        "variable_a", "variable_b", "n_rows", F.when(c.isNotNull() & ~F.isnan(c), c).alias("correlation")
    )


# --- testing on later loans -------------------------------------------------

def walk_forward_backtest(spark: SparkSession, base_dir: str, reg_param: float = 1e-3, max_iter: int = 100) -> DataFrame:
    """For each origination year, fit on the loans of all earlier years and
    measure loss and ranking on that year's."""
    current = current_state(inputs.extracts(spark, base_dir))
    valid = valid_rows(tag_parse_outcome(current, keep=("LoanOriginationQuarter",)))
    year = F.regexp_extract("LoanOriginationQuarter", ORIGINATION_QUARTER, 1)
    rows = written(valid.where(year != "").select(year.cast("int").alias("year"), "label", *FEATURES), "walk-forward")
    return backtest_by_year(rows, reg_param, max_iter)


def backtest_by_year(rows: DataFrame, reg_param: float = 1e-3, max_iter: int = 100) -> DataFrame:
    """The same for examples (year, label and the features), which are read
    once per fit.  A year is left out if the earlier ones lack either label."""
    spark = rows.sparkSession
    counts = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("year").collect()
    cell = T.Cell(0, "backtest", "l2", reg_param, max_iter)
    weights, known, n_train, good = {}, [], 0, 0.0
    for year, n, year_good in counts:
        if 0 < good < n_train:
            weights[year] = T.fit_cells(rows.where(F.col("year") < year), [cell])[0].weights
            rate, share = good / n_train, year_good / n
            known.append((year, n_train, -(share * math.log(rate) + (1 - share) * math.log(1 - rate))))
        n_train, good = n_train + n, good + year_good
    fitted = spark.createDataFrame(known, "year int, n_train bigint, baseline_log_loss double")
    own = F.get(F.from_json(F.lit(json.dumps([weights])), "array<map<string,array<double>>>"), F.lit(0))[F.col("year").cast("string")]
    margin = sum((F.get("_w", i) * F.col(f) for i, f in enumerate(FEATURES)), F.lit(0.0))
    scored = rows.withColumn("_w", own).where("_w is not null").select("year", sigmoid(margin).alias("p"), "label")
    return R.summary_and_auc(scored, ["year"]).join(F.broadcast(fitted), "year").select(
        "year", "n_train", F.col("n_rows").alias("n_test"), F.col("mean_log_loss").alias("log_loss"), "baseline_log_loss", "area_under_roc"
    )


# --- the training run ------------------------------------------------------

@dataclass
class TrainingRun:
    grid: GridResult
    winner: T.FittedCell
    test_loss: float
    test_area_under_pr: float | None
    output_dir: str | None


def _test_area_under_pr(scores: DataFrame) -> float | None:
    counts = R.threshold_counts(R.usable(scores.withColumn("g", F.lit(0))), ["g"])
    row = R.area_under_pr(counts, ["g"]).first()
    return None if row is None else row["area_under_pr"]


def run_training(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED, write: bool = True
) -> TrainingRun:
    """Split, fit base and candidate cells, select on validation, evaluate on
    test, and (when ``write``) store every artifact under ``out_dir``:
    ``splits``, ``cell_losses``, ``weights`` and ``test_metrics``."""
    g = run_grid(spark, base_dir, roles=FITTED_ROLES, seed=seed, splits=("train", "validation", "test"))
    winner = g.winner()
    cid = winner.cell.cell_id
    test_loss = g.loss(cid, "test")
    aupr = _test_area_under_pr(_test_scores(g, winner))
    if write:
        out_dir = out_dir or new_output_dir(spark, "model_training_run")
        g.rows.select(KEY, FILE, "bucket", "split").write.mode("overwrite").parquet(f"{out_dir}/splits")
        losses = [
            (f.cell.cell_id, f.cell.role, f.cell.penalty, f.cell.reg_param, g.loss(f.cell.cell_id, "train"), g.loss(f.cell.cell_id, "validation"))
            for f in g.fitted
        ]
        spark.createDataFrame(
            losses, "cell_id bigint, role string, penalty string, reg_param double, train_log_loss double, validation_log_loss double"
        ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/cell_losses")
        _weights_frame(spark, [winner]).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/weights")
        spark.createDataFrame(
            [(cid, test_loss, aupr)], "cell_id bigint, test_log_loss double, test_area_under_pr double"
        ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/test_metrics")
    return TrainingRun(g, winner, test_loss, aupr, out_dir if write else None)


def model_training_run(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the training job and return the selected model's weights."""
    run = run_training(spark, base_dir, out_dir, seed)
    return _weights_frame(spark, [run.winner]).select("cell_id", "position", "feature", "weight")


def publish_scorecard(
    spark: SparkSession, base_dir: str, model_name: str = "trained_latest", out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append the selected model to the published scorecards as a new model_id.

    Writes the extended scorecard table and, beside it, the selected cell and
    its validation loss.
    """
    out_dir = out_dir or new_output_dir(spark, "publish_scorecard")
    run = run_training(spark, base_dir, f"{out_dir}/training", seed)
    existing = inputs.scorecard_weights(spark, base_dir)
    top = existing.agg(F.max("model_id").alias("m")).first()["m"]
    new_id = (int(top) if top is not None else 0) + 1
    new_rows = spark.createDataFrame(
        [(new_id, model_name, i, f, w) for i, (f, w) in enumerate(zip(FEATURES, run.winner.weights, strict=True))],
        "model_id bigint, model_name string, position int, feature string, weight double",
    )
    extended = existing.select("model_id", "model_name", "position", "feature", "weight").unionByName(new_rows)
    extended.write.mode("overwrite").parquet(f"{out_dir}/scorecard_weights")
    spark.createDataFrame(
        [(new_id, model_name, run.winner.cell.cell_id, run.grid.loss(run.winner.cell.cell_id, "validation"))],
        "model_id bigint, model_name string, cell_id bigint, validation_log_loss double",
    ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/selection")
    return spark.read.parquet(f"{out_dir}/scorecard_weights")


def risk_model_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole job as one (section, metric, value) table."""
    run = run_training(spark, base_dir, out_dir, seed)
    raw = inputs.extracts(spark, base_dir)
    tagged = assign_split(tag_parse_outcome(drop_header_rows(raw)), seed)
    is_valid = F.col("reject_reason").isNull()
    counts = raw.select(header_condition().alias("h")).agg(
        F.count(F.when(~F.col("h"), 1)).alias("data_rows"), F.count(F.when(F.col("h"), 1)).alias("header_rows")
    ).first()
    outcome = tagged.agg(
        F.count(F.when(is_valid, 1)).alias("valid"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in (NOT_NUMERIC, NON_FINITE, MISSING_KEY)],
        *[F.count(F.when(is_valid & (F.col("split") == s), 1)).alias(s) for s in ("train", "validation", "test")],
    ).first()
    g, w = run.grid, run.winner
    cid = w.cell.cell_id
    rows: list[tuple[str, str, float | None]] = []
    rows += [("counts", k, float(counts[k])) for k in ("data_rows", "header_rows")]
    rows += [("counts", k, float(outcome[k])) for k in ("valid", NOT_NUMERIC, NON_FINITE, MISSING_KEY, "train", "validation", "test")]
    base = sorted(f.cell.cell_id for f in g.fitted if f.cell.role == "base")
    if base:
        rows += [("base", "train_log_loss", g.loss(base[0], "train")), ("base", "validation_log_loss", g.loss(base[0], "validation"))]
    rows += [("grid", f"cell_{f.cell.cell_id}", g.loss(f.cell.cell_id, "validation")) for f in g.fitted if f.cell.role == "candidate"]
    rows += [
        ("selected", "cell_id", float(cid)),
        ("selected", "reg_param", w.cell.reg_param),
        ("selected", "validation_log_loss", g.loss(cid, "validation")),
        ("selected", "test_log_loss", run.test_loss),
    ]
    rows += [("weights", f, wt) for f, wt in zip(FEATURES, w.weights, strict=True)]
    rows.append(("test", "area_under_pr", run.test_area_under_pr))
    return spark.createDataFrame(rows, "section string, metric string, value double")
