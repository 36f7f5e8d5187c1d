"""Loan vintages: the status feed read by each listing's origination quarter.

A vintage is the LoanOriginationQuarter of a listing's current extract row.
Both operators first reduce the feed per listing (a listing's transitions to
at most one row per status pair, its charge-off to one earliest time), so
the join with the current rows is one row per listing on each side however
active a listing is, and the final grouping is by quarter, a small domain
that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.features import finite, loan_label, parse_number
from lendwise.operators.events import first_deliveries, transitions
from lendwise.operators.listings import keyed_data_rows
from lendwise.session import written
from lendwise.spec import KEY

QUARTER = "LoanOriginationQuarter"

# Statuses that end a loan as a loss: charged off or defaulted.
LOSS_STATUSES = ("Chargedoff", "Defaulted")

# A date, optionally followed by a time of day with optional fraction digits.
DATE_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def origination_date(text: str | Column = "LoanOriginationDate") -> Column:
    """Calendar date of an origination date text, or null when the whole
    text (surrounding blanks aside) is not a valid date with optional time."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    day = F.regexp_extract(c, DATE_TEXT_PATTERN, 1)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def whole_months(later: Column, earlier: Column) -> Column:
    """Complete calendar months from ``earlier`` to ``later`` (dates): the
    month difference, less one when the day of month is not yet reached."""
    months = (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    return months - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)


def roll_rates_by_vintage(events: DataFrame, current: DataFrame) -> DataFrame:
    """Status transition counts per origination quarter.

    One row per (LoanOriginationQuarter, from_status, to_status):
    n_transitions, n_listings (distinct listings with that move) and
    roll_rate, the share of the quarter's moves out of from_status that go
    to to_status.  The quarter is null for listings without an extract row
    and for a null quarter text.
    """
    per_listing = transitions(events).groupBy(KEY, "from_status", "to_status").agg(F.count("*").alias("n"))
    vintage = current.select(KEY, QUARTER)
    counts = (
        per_listing.join(vintage, KEY, "left")
        .groupBy(QUARTER, "from_status", "to_status")
        .agg(F.sum("n").alias("n_transitions"), F.count("*").alias("n_listings"))
    )
    out_of = Window.partitionBy(QUARTER, "from_status")
    return counts.select(
        QUARTER,
        "from_status",
        "to_status",
        F.col("n_transitions").cast("bigint"),
        F.col("n_listings").cast("bigint"),
        (F.col("n_transitions") / F.sum("n_transitions").over(out_of)).alias("roll_rate"),
    )


def loss_curve(events: DataFrame, current: DataFrame, loss_statuses: Iterable[str] = LOSS_STATUSES) -> DataFrame:
    """Cumulative share of each origination quarter's listings that reached a
    loss status in the feed, by complete months since origination.

    The cohort of a quarter is its current listings with a valid origination
    date.  A listing's loss month is the whole months from origination to its
    earliest event (first delivery) with a loss status, counted as 0 when
    that event is dated before origination.  Each quarter has one row per
    month from 0 to its latest loss month (just 0 when none):
    n_listings, n_new_losses in that month, n_losses up to and including it,
    and loss_rate = n_losses / n_listings.
    """
    first_loss = (
        first_deliveries(events)
        .filter(F.col("LoanStatus").isin(list(loss_statuses)))
        .groupBy(KEY)
        .agg(F.min("event_time").alias("first_loss_time"))
    )
    cohort = current.select(KEY, QUARTER, origination_date().alias("_orig")).filter(F.col("_orig").isNotNull())
    lost = F.col("first_loss_time").isNotNull()
    months = F.when(lost, F.greatest(F.lit(0), whole_months(F.to_date("first_loss_time"), F.col("_orig"))))
    placed = cohort.join(first_loss, KEY, "left").select(QUARTER, months.alias("months_since_origination"))

    sizes = placed.groupBy(QUARTER).agg(
        F.count("*").alias("n_listings"),
        F.coalesce(F.max("months_since_origination"), F.lit(0)).alias("_last"),
    )
    new_losses = (
        placed.filter(F.col("months_since_origination").isNotNull())
        .groupBy(QUARTER, "months_since_origination")
        .agg(F.count("*").alias("n_new_losses"))
    )
    # One row per quarter and month: quarters times months, a small table.
    grid = sizes.select(
        QUARTER, "n_listings", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("months_since_origination")
    )
    found = new_losses.select(
        F.col(QUARTER).alias("_q"), F.col("months_since_origination").alias("_m"), "n_new_losses"
    )
    joined = grid.join(
        found, F.col(QUARTER).eqNullSafe(F.col("_q")) & (F.col("months_since_origination") == F.col("_m")), "left"
    ).select(QUARTER, "months_since_origination", "n_listings", F.coalesce("n_new_losses", F.lit(0)).alias("n_new"))
    so_far = Window.partitionBy(QUARTER).orderBy("months_since_origination").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_losses = F.sum("n_new").over(so_far)
    return joined.select(
        QUARTER,
        F.col("months_since_origination").cast("int"),
        F.col("n_listings").cast("bigint"),
        F.col("n_new").cast("bigint").alias("n_new_losses"),
        n_losses.cast("bigint").alias("n_losses"),
        (n_losses / F.col("n_listings")).alias("loss_rate"),
    )


#: Statuses that end a loan without a loss.
CLOSED_STATUSES = ("Completed", "Cancelled")


def _leading_date(text: str) -> Column:
    return F.try_to_date(F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd")


def survival_curve(events: DataFrame, current: DataFrame, end: str) -> DataFrame:
    """Share of loans that survive each day since origination without loss, per
    credit score (Kaplan-Meier).

    A loan counts as at risk only while it was observed: until its loss, until
    it was closed, or until ``end``.  Its end is the earliest one reported by
    the feed's first deliveries or by its current row (dated by ClosedDate); of
    a loss and a closure on one day the loss counts.  One row per credit score
    and day with a loss: n_at_risk, n_losses and survival.  Scores that are no
    finite number are one null group.
    """
    last = F.lit(end).cast("date")

    def ending(status: str, day: Column) -> Column:
        kind = F.when(F.col(status).isin(*LOSS_STATUSES), 0).when(F.col(status).isin(*CLOSED_STATUSES), 1)
        return F.when(kind.isNotNull() & (day <= last), F.struct(day.alias("day"), kind.alias("kind")))

    reported = first_deliveries(events).select(KEY, ending("LoanStatus", F.to_date("event_time")).alias("end")).where("end is not null")
    first_end = reported.groupBy(KEY).agg(F.min("end").alias("fed"))
    score = parse_number("CreditScoreRangeLower")
    loans = current.select(
        KEY, F.when(finite(score), score).alias("credit_score"), _leading_date("LoanOriginationDate").alias("start"), ending("LoanStatus", _leading_date("ClosedDate")).alias("own")
    ).where(F.col("start") <= last)
    ended = loans.join(first_end, KEY, "left").withColumn("end", F.least("own", "fed"))
    lived = F.greatest(F.lit(0), F.date_diff(F.coalesce("end.day", last), "start")).alias("day")
    per_day = ended.groupBy("credit_score", lived).agg(F.count("*").alias("n"), F.count(F.when(F.col("end.kind") == 0, 1)).alias("n_losses"))
    # A row per score and day: a calendar's length, however many loans there are.
    own = Window.partitionBy("credit_score").orderBy(F.desc("day"))
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(own)).where("n_losses > 0")
    so_far = Window.partitionBy("credit_score").orderBy("day")
    survival = F.product(1 - F.col("n_losses") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("credit_score", "day", "n_at_risk", "n_losses", survival.alias("survival"))


def matured_labels(events: DataFrame, raw: DataFrame, current: DataFrame, window: int, end: str) -> DataFrame:
    """Labels of the loans that are at least ``window`` days old at ``end``, by
    what happened in those days.

    A loan turns bad on the earliest date of a bad status, by the feed's first
    deliveries or by the ClosedDate of any of its extract rows.  ``label`` is
    0.0 if that lies within its window, else 1.0, and ``first_bad_date`` is then
    null.  A later recovery changes nothing.  Younger loans, and those without a
    readable origination date, are left out.
    """
    bad = F.col("LoanStatus").isNotNull() & (loan_label("LoanStatus") == 0.0)
    reported = first_deliveries(events).where(bad).select(KEY, F.to_date("event_time").alias("day"))
    closed = keyed_data_rows(raw).where(bad).select(KEY, _leading_date("ClosedDate").alias("day"))
    first_bad = reported.unionByName(closed).groupBy(KEY).agg(F.min("day").alias("day"))
    loans = current.select(KEY, _leading_date("LoanOriginationDate").alias("start_date"))
    matured = loans.where(F.date_add("start_date", window) <= F.lit(end).cast("date"))
    within = F.when(F.col("day") < F.date_add("start_date", window), F.col("day"))
    return matured.join(first_bad, KEY, "left").select(
        KEY, "start_date", F.when(within.isNull(), 1.0).otherwise(0.0).alias("label"), within.alias("first_bad_date")
    )


def month_ends(events: DataFrame, current: DataFrame) -> DataFrame:
    """The loan book at every month end, per status.

    A listing has the status of its latest event up to then, and none before its
    first.  One row per month and status that a listing has, or had a month
    before: n_listings, total_amount (current loan amounts, 0 where there is no
    finite one), n_entered and n_left since the month before.

    Listings are reduced to spells in one status, and these to one row per
    status, first and last month, before they are laid out over the months.
    """
    month = F.trunc("event_time", "month").cast("date")
    latest = F.max(F.struct("event_time", "event_id", "LoanStatus"))["LoanStatus"].alias("LoanStatus")
    per_month = first_deliveries(events).where("LoanStatus is not null").groupBy(KEY, month.alias("month")).agg(latest)
    per_month = written(per_month, "month-ends")
    final = F.lit(per_month.agg(F.max("month")).first()[0]).cast("date")
    in_time = Window.partitionBy(KEY).orderBy("month")
    before = F.lag("LoanStatus").over(in_time)
    starts = per_month.withColumn("changed", before.isNull() | (before != F.col("LoanStatus"))).where("changed")
    spells = starts.select(KEY, "LoanStatus", F.col("month").alias("entered"), F.lead("month").over(in_time).alias("left"))
    amount = parse_number("LoanOriginalAmount")
    amounts = current.select(KEY, F.when(finite(amount), amount).alias("amount"))
    alike = spells.join(amounts, KEY, "left").groupBy("LoanStatus", "entered", "left").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )
    months = F.explode(F.sequence("entered", F.coalesce("left", final), F.expr("interval 1 month"))).alias("month")
    gone = F.coalesce(F.col("month") == F.col("left"), F.lit(False))
    return alike.select("*", months).groupBy("month", "LoanStatus").agg(
        F.sum(F.when(gone, 0).otherwise(F.col("n"))).alias("n_listings"),
        F.sum(F.when(gone, 0.0).otherwise(F.col("amount"))).alias("total_amount"),
        F.sum(F.when(F.col("month") == F.col("entered"), F.col("n")).otherwise(0)).alias("n_entered"),
        F.sum(F.when(gone, F.col("n")).otherwise(0)).alias("n_left"),
    )
