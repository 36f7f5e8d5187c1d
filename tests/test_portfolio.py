"""Matured labels and the month-end book against a plain look at each loan."""

import datetime as dt
import random

from lendwise.operators.vintages import matured_labels, month_ends
from lendwise.spec import GOOD_STATUSES

EVENTS = "event_id bigint, ListingKey string, event_time timestamp_ntz, ingest_time timestamp_ntz, LoanStatus string, days_past_due int"
STATUSES = ["Current", "Defaulted", "Completed", "Late", None]


def feed(draw, loans, n):
    events = []
    for i in range(n):
        moment = dt.datetime(2023, 11, 5) + dt.timedelta(days=draw.choice([draw.randint(0, 60), draw.randint(150, 400)]), hours=draw.randint(0, 23))
        events.append((i, f"L{draw.randrange(loans)}", moment, moment + dt.timedelta(days=draw.randint(0, 60)), draw.choice(STATUSES), 0))
        if draw.random() < 0.2:  # delivered again, later
            events.append((*events[-1][:3], events[-1][3] + dt.timedelta(days=1), "Current", 0))
    return events


def first_ones(events):
    kept = {}
    for e in sorted(events, key=lambda e: e[3]):
        kept.setdefault(e[0], e)
    return [e for e in kept.values() if e[4] is not None]


def test_month_ends(spark):
    draw = random.Random(3)
    events = feed(draw, 25, 160)
    amounts = {f"L{i}": draw.choice(["1000", "250.5", "NaN", "x", None]) for i in range(20)}
    current = spark.createDataFrame(list(amounts.items()), "ListingKey string, LoanOriginalAmount string")
    found = {(r["month"], r["LoanStatus"]): tuple(r)[2:] for r in month_ends(spark.createDataFrame(events, EVENTS), current).collect()}
    kept = first_ones(events)
    month = min(e[2] for e in kept).date().replace(day=1)
    before, expected = {}, {}
    while month <= max(e[2] for e in kept).date():
        following = (month + dt.timedelta(days=32)).replace(day=1)
        now = {}
        for e in sorted(kept, key=lambda e: (e[2], e[0])):
            if e[2].date() < following:
                now[e[1]] = e[4]
        for status in {*now.values(), *before.values()}:
            own, earlier = ({k for k, s in book.items() if s == status} for book in (now, before))
            money = sum(float(amounts[k]) for k in own if amounts.get(k) in ("1000", "250.5"))
            expected[month, status] = (len(own), money, len(own - earlier), len(earlier - own))
        before, month = now, following
    assert found == expected


def test_matured_labels(spark):
    draw = random.Random(5)
    events = feed(draw, 60, 100)
    loans = [(f"L{i}", draw.choice(["2023-11-01 00:00:00", "2024-03-09", "2024-12-01", "soon", None])) for i in range(60)]
    raw = [(k, s, draw.choice(["2024-02-02 10:00:00", "2025-02-01", None, "?"]), f"extract_2024_{m:02d}.csv") for m, s in ((1, "Current"), (2, "Defaulted")) for k, _ in loans if draw.random() < 0.3]
    result = matured_labels(
        spark.createDataFrame(events, EVENTS), spark.createDataFrame(raw, "ListingKey string, LoanStatus string, ClosedDate string, source_file string"),
        spark.createDataFrame(loans, "ListingKey string, LoanOriginationDate string"), 90, "2024-07-01",
    )
    expected = set()
    for key, text in loans:
        if text is None or text == "soon" or text > "2024-04-02":
            continue
        start = dt.date.fromisoformat(text[:10])
        days = [e[2].date() for e in first_ones(events) if e[1] == key and e[4] not in GOOD_STATUSES]
        days += [dt.date.fromisoformat(r[2][:10]) for r in raw if r[0] == key and r[1] not in GOOD_STATUSES and r[2] not in (None, "?")]
        bad = min((d for d in days if d < start + dt.timedelta(days=90)), default=None)
        expected.add((key, start, float(bad is None), bad))
    assert {tuple(r) for r in result.collect()} == expected and len(expected) > 20
