"""Jobs over listing history and the status feed, computed over whole tables.

The streaming versions in :mod:`lendwise.streaming` maintain the same
results incrementally; these batch forms are their definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.features import loan_label
from lendwise.operators import events as E
from lendwise.operators.borrowers import history_at_application
from lendwise.operators.listings import current_columns, current_state, listing_versions, merge_states, version_changes
from lendwise.operators.outcomes import with_outcomes
from lendwise.operators.vintages import loss_curve, matured_labels, month_ends, roll_rates_by_vintage, survival_curve
from lendwise.plans import inputs
from lendwise.session import new_output_dir
from lendwise.spec import FILE, KEY
from lendwise.streaming.sinks import batch_path, read_batches, write_batch

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def upsert_extracts(raw: DataFrame, table_dir: str) -> None:
    """Merge the extract files in ``raw`` into the current-state table.

    Files applied before (by ``source_file``, always applied whole) are left
    out, and an older extract never replaces a newer one, so files may come in
    any order and repeatedly.  Each upsert stores a new version of the table;
    the list of its files is written last and makes it count, so one that
    fails half-way leaves the table as it was.
    """
    spark = raw.sparkSession
    applied = read_batches(spark, f"{table_dir}/files", f"{FILE} string")
    version = applied.agg(F.max("batch_id")).first()[0]
    done = applied.select(F.col(FILE).alias("_applied"))
    fresh = raw.join(done, F.col(FILE).eqNullSafe(F.col("_applied")), "left_anti")
    files = fresh.select(FILE).distinct()
    if version is not None and files.isEmpty():
        return
    state = current_state(fresh)
    if version is not None:
        state = merge_states(read_current_state(spark, table_dir), state)
    following = 0 if version is None else version + 1
    write_batch(state, f"{table_dir}/state", following)
    write_batch(files, f"{table_dir}/files", following)


def read_current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version that :func:`upsert_extracts` completed."""
    version = read_batches(spark, f"{table_dir}/files").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(batch_path(f"{table_dir}/state", version))


def current_loan_state(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert all extracts into the table at ``table_dir``: one current row
    per listing, the newest extract winning."""
    table_dir = table_dir or new_output_dir(spark, "current_loan_state")
    upsert_extracts(inputs.extracts(spark, base_dir), table_dir)
    return read_current_state(spark, table_dir)


def listing_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest and newest status of listings seen in several extracts."""
    return version_changes(inputs.extracts(spark, base_dir))


def vintage_good_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good-loan rate per origination quarter over current listing rows."""
    cur = current_columns(inputs.extracts(spark, base_dir), ["LoanStatus", "LoanOriginationQuarter"])
    return (
        cur.groupBy("LoanOriginationQuarter")
        .agg(F.count("*").alias("n_listings"), F.sum(loan_label("LoanStatus")).cast("bigint").alias("n_good"))
        .withColumn("good_rate", F.col("n_good") / F.col("n_listings"))
    )


def status_event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per status event from its first delivery, with delivery count."""
    return E.first_deliveries(inputs.status_events(spark, base_dir))


def loan_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reported status per listing from the status feed."""
    return E.latest_status(E.first_deliveries(inputs.status_events(spark, base_dir)))


def status_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and listings per day of effect and status."""
    return E.daily_counts(E.first_deliveries(inputs.status_events(spark, base_dir)))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-rate matrix of consecutive statuses per listing."""
    return E.transition_counts(inputs.status_events(spark, base_dir))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and re-delivered events per month of effect."""
    return E.late_event_report(inputs.status_events(spark, base_dir))


def status_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Status of every listing as known at a past moment."""
    return E.status_as_of(inputs.status_events(spark, base_dir), as_of)


def extract_event_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of extract and feed on good/bad, per label pair."""
    cur = current_columns(inputs.extracts(spark, base_dir), ["LoanStatus"]).select(
        KEY, loan_label("LoanStatus").alias("extract_label")
    )
    feed = loan_status_upsert(spark, base_dir).select(KEY, loan_label("LoanStatus").alias("event_label"))
    return cur.join(feed, KEY).groupBy("extract_label", "event_label").agg(F.count("*").alias("n_listings"))


def roll_rate_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-rate matrix of the status feed per origination quarter of the
    listing's current extract row."""
    cur = current_columns(inputs.extracts(spark, base_dir), ["LoanOriginationQuarter"])
    return roll_rates_by_vintage(inputs.status_events(spark, base_dir), cur)


def delinquency_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative charge-off/default rate per origination quarter by months
    since origination."""
    cur = current_columns(inputs.extracts(spark, base_dir), ["LoanOriginationDate", "LoanOriginationQuarter"])
    return loss_curve(inputs.status_events(spark, base_dir), cur)


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every listing with its period of validity, so that any
    past month can be reproduced."""
    return listing_versions(inputs.extracts(spark, base_dir))


def borrower_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing, its borrower's earlier listings and how many of them were
    known to be bad when it was made, without later knowledge."""
    current = current_columns(inputs.extracts(spark, base_dir), ["ListingCreationDate", "MemberKey"])
    return history_at_application(current, inputs.status_events(spark, base_dir))


def score_outcome_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded scores, with the feed's latest status as the outcome where none
    was recorded."""
    reported = loan_status_upsert(spark, base_dir).select(KEY, loan_label("LoanStatus").alias("feed_label"))
    return with_outcomes(inputs.score_outcomes(spark, base_dir), reported, KEY)


def default_survival(spark: SparkSession, base_dir: str, end: str = "2026-06-30") -> DataFrame:
    """Per credit score, the share of loans that survive each day since
    origination without loss, as observed up to ``end``."""
    columns = ["LoanStatus", "ClosedDate", "CreditScoreRangeLower", "LoanOriginationDate"]
    return survival_curve(inputs.status_events(spark, base_dir), current_columns(inputs.extracts(spark, base_dir), columns), end)


def matured_loan_labels(spark: SparkSession, base_dir: str, window: int = 365, end: str = "2026-06-30") -> DataFrame:
    """Labels of loans old enough to be judged, by their first ``window`` days,
    so that young loans don't pass as good in training."""
    raw = inputs.extracts(spark, base_dir)
    return matured_labels(inputs.status_events(spark, base_dir), raw, current_columns(raw, ["LoanOriginationDate"]), window, end)


def month_end_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans and lent money per status at every month end, and how many loans
    came and went since the month before."""
    return month_ends(inputs.status_events(spark, base_dir), current_columns(inputs.extracts(spark, base_dir), ["LoanOriginalAmount"]))
