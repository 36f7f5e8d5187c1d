"""Jobs over raw loan extracts: reading, validation, labels, features, split,
previews and data-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.features import loan_label as label_expr
from lendwise.functions.losses import clipped_log_loss
from lendwise.operators import validation as V
from lendwise.operators.split import SPLITS, assign_split
from lendwise.plans import inputs
from lendwise.spec import DEFAULT_SEED, DEFAULT_SPEC, FEATURES, FILE, KEY, RAW_COLUMNS

OUTCOME_COLUMNS = [KEY, FILE, "label", *FEATURES]


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows without the header lines left inside concatenated files."""
    return inputs.data_rows(spark, base_dir)


def select_model_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key and ten model inputs bound by name; fails naming absent ones."""
    raw = inputs.extracts(spark, base_dir)
    V.require_columns(raw, DEFAULT_SPEC.input_columns)
    return V.select_model_columns(V.drop_header_rows(raw))


def tag_parse_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data row with label, features and its validation outcome."""
    return inputs.tagged(spark, base_dir)


def valid_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows that passed validation, as labelled examples."""
    return inputs.valid(spark, base_dir)


def rejected_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows that failed validation: key, file, reason, failing column."""
    return V.rejected_rows(inputs.tagged(spark, base_dir))


def loan_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good (1.0) or bad (0.0) per data row, from the exact status text."""
    return inputs.data_rows(spark, base_dir).select(KEY, FILE, "LoanStatus", label_expr("LoanStatus").alias("label"))


def indicator_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Homeowner and employed flags per data row."""
    exprs = V.feature_columns()
    return inputs.data_rows(spark, base_dir).select(
        KEY, FILE, *[exprs[i.feature].alias(i.feature) for i in DEFAULT_SPEC.indicators]
    )


def numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven numeric inputs parsed as doubles, null when not a number."""
    exprs = V.feature_columns()
    return inputs.data_rows(spark, base_dir).select(
        KEY, FILE, *[exprs[n.feature].alias(n.feature) for n in DEFAULT_SPEC.numerics]
    )


def income_to_amount_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly income over loan amount; null when undefined."""
    return inputs.tagged(spark, base_dir).select(KEY, FILE, "income_to_amount")


def feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid examples with their ten features packed in model order."""
    return inputs.valid(spark, base_dir).select(
        KEY, FILE, "label", F.array(*[F.col(f) for f in FEATURES]).alias("features")
    )


def split_loans(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train / validation / test by a seeded hash of the key."""
    return assign_split(inputs.valid(spark, base_dir), seed).select(KEY, FILE, "bucket", "split")


def valid_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of valid data rows."""
    return inputs.valid(spark, base_dir).agg(F.count("*").alias("n_valid"))


def _all_splits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def split_counts(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid rows per split; every split shows, 0 when empty."""
    counts = inputs.valid_split(spark, base_dir, seed).groupBy("split").agg(F.count("*").alias("n_rows"))
    return _all_splits(spark).join(counts, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def good_loan_rate(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Share of good loans per split."""
    return (
        inputs.valid_split(spark, base_dir, seed)
        .groupBy("split")
        .agg(F.count("*").alias("n_rows"), F.avg("label").alias("good_rate"))
    )


def baseline_log_loss(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Loss of always predicting the split's own good-loan rate.

    The mean of the row loss with p = r over a split whose labels average r
    is -(r ln q + (1 - r) ln(1 - q)), so one aggregate suffices.
    """
    rates = good_loan_rate(spark, base_dir, seed)
    return rates.select(
        "split", "good_rate", clipped_log_loss(F.col("good_rate"), F.col("good_rate")).alias("baseline_log_loss")
    )


def _ranked_preview(df: DataFrame, n: int) -> DataFrame:
    # Top-n by key then file: each task keeps its own n best rows and only
    # those are merged, so this never sorts the whole table.
    top = df.orderBy(F.col(KEY).asc_nulls_last(), F.col(FILE).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(KEY).asc_nulls_last(), F.col(FILE).asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w))


def preview_raw(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first n data rows by key and file, all columns, with rank."""
    rows = inputs.data_rows(spark, base_dir)
    return _ranked_preview(rows, n).select("rank", *RAW_COLUMNS)


def preview_examples(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first n valid examples by key and file, shown as Good or Bad."""
    rows = inputs.valid(spark, base_dir)
    ranked = _ranked_preview(rows, n)
    return ranked.select(
        "rank",
        KEY,
        FILE,
        F.when(F.col("label") == 1.0, F.lit("Good")).otherwise(F.lit("Bad")).alias("outcome"),
        "label",
        *FEATURES,
    )


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per file, reason and failing column."""
    return (
        V.rejected_rows(inputs.tagged(spark, base_dir))
        .groupBy(FILE, "reject_reason", "reject_column")
        .agg(F.count("*").alias("n_rows"))
    )


def ingest_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract file: data rows, header lines, valid and rejected rows,
    distinct listings and exact repeats.

    One scan feeds one chain of groupings: identical rows (nulls equal) with
    their multiplicity, so repeats collapse map-side and each distinct row
    is parsed once; then per (file, listing), so a hot listing is combined
    before its shuffle; then per file.
    """
    raw = inputs.extracts(spark, base_dir).select(*RAW_COLUMNS)
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("_c")).withColumn("_h", V.header_condition())
    tagged = V.tag_parse_outcome(rows, keep=(FILE, "_c", "_h"))
    data = ~F.col("_h")
    valid = data & F.col("reject_reason").isNull()
    rejected = data & F.col("reject_reason").isNotNull()

    def total(cond, value=F.col("_c")):
        return F.sum(F.when(cond, value).otherwise(0))

    per_key = tagged.groupBy(FILE, KEY).agg(
        total(data).alias("data_rows"),
        total(data, F.lit(1)).alias("distinct_rows"),
        total(F.col("_h")).alias("header_rows"),
        total(valid).alias("valid_rows"),
        total(rejected).alias("rejected_rows"),
    )
    counted = ["data_rows", "distinct_rows", "header_rows", "valid_rows", "rejected_rows"]
    is_listing = F.col(KEY).isNotNull() & (F.col("data_rows") > 0)
    out = per_key.groupBy(FILE).agg(
        *[F.sum(c).alias(c) for c in counted],
        F.count(F.when(is_listing, 1)).alias("distinct_keys"),
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        FILE,
        z("data_rows").alias("data_rows"),
        z("header_rows").alias("header_rows"),
        z("valid_rows").alias("valid_rows"),
        z("rejected_rows").alias("rejected_rows"),
        z("distinct_keys").alias("distinct_keys"),
        (z("data_rows") - z("distinct_rows")).alias("repeated_rows"),
    )


def status_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw status text with its frequency and label."""
    return (
        inputs.data_rows(spark, base_dir)
        .groupBy("LoanStatus")
        .agg(F.count("*").alias("n_rows"))
        .select("LoanStatus", "n_rows", label_expr("LoanStatus").alias("label"))
    )


def state_good_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, good-loan rate and mean loan amount per borrower state.

    The hot state is handled by the aggregation's map-side partial stage:
    each task sends one partial row per state, whatever the skew.
    """
    return (
        inputs.valid(spark, base_dir, keep=(FILE, "BorrowerState"))
        .groupBy("BorrowerState")
        .agg(F.count("*").alias("n_rows"), F.avg("label").alias("good_rate"), F.avg("loan_amount").alias("mean_loan_amount"))
    )


def approx_distinct_members(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Data rows and approximate distinct borrowers (HyperLogLog++) per state."""
    return (
        inputs.data_rows(spark, base_dir)
        .groupBy("BorrowerState")
        .agg(F.count("*").alias("n_rows"), F.approx_count_distinct("MemberKey", rsd).alias("n_members"))
    )


def keyless_random_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid rows split 0.8 / 0.1 / 0.1 by a seeded uniform draw per row.

    This mirrors an unkeyed random split: versions of one listing may land in
    different splits, and the draw depends on the input's partitioning.
    """
    from lendwise.operators.split import random_split_column

    return random_split_column(inputs.valid(spark, base_dir), seed=seed).select(KEY, FILE, "label", "split")
