"""What a lender knew of a borrower when the borrower applied.

Two clocks run: a loan's status takes effect at one time and is reported at
another, and an application may use neither a status that lay ahead nor one that
was still on its way.  Every earlier listing is therefore turned into the moments
at which it became known as bad, or as good again, and one pass over a borrower's
moments in time order keeps the counts.  No two listings are ever paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.features import loan_label
from lendwise.operators.events import first_deliveries
from lendwise.operators.ordering import previous_in_order, running_in_order
from lendwise.session import written
from lendwise.spec import KEY

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

#: Order of what happens at one moment: reports count for an application at the
#: same time, other listings of that time do not.
_REPORT, _APPLY, _OPEN = 0, 1, 2


def listing_moment(text: str | Column = "ListingCreationDate") -> Column:
    """A listing's time to the microsecond; null for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_PATTERN), F.substring(c, 1, 26).try_cast("timestamp_ntz"))


def known_turns(events: DataFrame) -> DataFrame:
    """When each listing came to be known as bad (turn 1) or good again (-1):
    ListingKey, known_at, turn."""
    reported = first_deliveries(events).where("LoanStatus is not null").select(
        KEY, F.greatest("event_time", "ingest_time").alias("known_at"), F.struct("event_time", "event_id", "LoanStatus").alias("status")
    )
    per_time = reported.groupBy(KEY, "known_at").agg(F.max("status").alias("status"))
    month = F.trunc("known_at", "month")
    latest = running_in_order(per_time, KEY, ["known_at"], {"latest": ("max", "status")}, month)
    bad = latest.select(KEY, "known_at", (1 - loan_label("latest.LoanStatus")).cast("int").alias("bad"))
    changes = previous_in_order(bad, KEY, ["known_at"], ["bad"], month)
    turns = changes.select(KEY, "known_at", (F.col("bad") - F.coalesce("prev_bad", F.lit(0))).alias("turn")).where("turn <> 0")
    return written(turns, "borrowers")  # few rows, and readers plan none of the steps above again


def history_at_application(current: DataFrame, events: DataFrame) -> DataFrame:
    """Per listing, its borrower's earlier listings and how many of them were
    known to be bad by then.

    ``current`` has one row per listing with MemberKey and ListingCreationDate;
    ``events`` is the status feed.  Both counts are null if the listing has no
    borrower or no readable time.
    """
    listings = written(current.select(KEY, "MemberKey", listing_moment().alias("moment")), "borrowers")
    placed = F.col("MemberKey").isNotNull() & F.col("moment").isNotNull()
    dated = listings.where(placed)
    none = F.lit(None).cast("string")

    def entry(at: Column, kind: Column, key: Column, opened: int, turned: Column) -> Column:
        return F.struct(at.alias("at"), kind.cast("int").alias("kind"), key.alias(KEY), F.lit(opened).alias("opened"), turned.cast("int").alias("turned"))

    moment, known = F.col("moment"), F.col("known_at")
    own = F.array(entry(moment, F.lit(_APPLY), F.col(KEY), 0, F.lit(0)), entry(moment, F.lit(_OPEN), none, 1, F.lit(0)))
    # What was known before the listing opened counts from its opening.
    late = known > moment
    turns = dated.join(known_turns(events), KEY).select(
        "MemberKey", entry(F.greatest(known, moment), F.when(late, _REPORT).otherwise(_OPEN), none, 0, F.col("turn")).alias("e")
    )
    steps = dated.select("MemberKey", F.explode(own).alias("e")).unionByName(turns).select("MemberKey", "e.*")
    # The key adds nothing to the order of the totals, but with it every reader
    # of the steps needs the same columns, so that they are made only once.
    counted = running_in_order(steps, "MemberKey", ["at", "kind", KEY], {"n_prior": ("sum", "opened"), "n_prior_bad": ("sum", "turned")}, F.trunc("at", "month"))
    found = counted.where(F.col("kind") == _APPLY).select(KEY, "n_prior", "n_prior_bad")
    unplaced = listings.where(~placed).select(KEY, F.lit(None).cast("bigint").alias("n_prior"), F.lit(None).cast("bigint").alias("n_prior_bad"))
    return found.unionByName(unplaced)
