"""Borrower history against a plain look at every pair of listings."""

import datetime as dt
import random

from lendwise.operators.borrowers import history_at_application
from lendwise.spec import GOOD_STATUSES

START = dt.datetime(2024, 1, 1)


def plain_history(listings, events):
    first = {}
    for e in sorted(events, key=lambda e: e[3]):
        first.setdefault(e[0], e)
    found = {}
    for key, member, moment in listings:
        if member is None or moment is None:
            found[key] = (None, None)
            continue
        prior = [k for k, m, t in listings if m == member and t is not None and t < moment]
        bad = 0
        for own in prior:
            known = [(e[2], e[0], e[4]) for e in first.values() if e[1] == own and e[4] and e[2] <= moment and e[3] <= moment]
            bad += bool(known) and max(known)[2] not in GOOD_STATUSES
        found[key] = (len(prior), bad)
    return found


def test_against_all_pairs(spark):
    draw = random.Random(9)
    def day(n):
        return START + dt.timedelta(days=n)

    # One borrower has most listings; times collide, and some statuses precede their listing.
    listings = [(f"L{i}", draw.choice(["busy", "busy", "busy", "other", None]), day(draw.randint(0, 200)) if draw.random() < 0.95 else None) for i in range(150)]
    events = []
    for i in range(700):
        effect = draw.randint(-20, 220)
        arrival = effect + draw.choice([0, 0, 3, 45])
        event = (i, f"L{draw.randint(0, 160)}", day(effect), day(arrival), draw.choice(["Current", "Chargedoff", "Completed", "Defaulted", None]))
        events.append(event)
        if draw.random() < 0.1:
            events.append((*event[:3], day(arrival + 5), "Current"))  # delivered again with other content
    current = spark.createDataFrame([(k, m, str(t) + ".000000999" if t else draw.choice([None, "soon"])) for k, m, t in listings], "ListingKey string, MemberKey string, ListingCreationDate string")
    feed = spark.createDataFrame([(*e, 0) for e in events], "event_id bigint, ListingKey string, event_time timestamp_ntz, ingest_time timestamp_ntz, LoanStatus string, days_past_due int")
    found = {r.ListingKey: (r.n_prior, r.n_prior_bad) for r in history_at_application(current, feed).collect()}
    plain = plain_history(listings, events)
    assert found == plain
    assert sum(bad or 0 for _, bad in plain.values()) > 500


def test_steps_of_borrowers_are_made_once(spark):
    current = spark.createDataFrame([("L1", "M", "2024-01-01 00:00:00"), ("L2", "M", "2024-03-01 00:00:00")], "ListingKey string, MemberKey string, ListingCreationDate string")
    feed = spark.createDataFrame([(1, "L1", START, START, "Defaulted", 0)], "event_id bigint, ListingKey string, event_time timestamp_ntz, ingest_time timestamp_ntz, LoanStatus string, days_past_due int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is reused before it runs
    try:
        found = history_at_application(current, feed)
        # The written listings are read for their own steps, for their turns and
        # for those without a place in time, the turns themselves once.
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 4
        assert sorted(map(tuple, found.collect())) == [("L1", 0, 0), ("L2", 1, 1)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
