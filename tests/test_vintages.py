"""Vintage roll rates and loss curves against hand-counted small inputs."""

import datetime as dt

from lendwise.operators.vintages import loss_curve, roll_rates_by_vintage

EVENTS = "event_id string, ListingKey string, event_time timestamp_ntz, ingest_time timestamp_ntz, LoanStatus string, days_past_due int"
CURRENT = "ListingKey string, LoanOriginationQuarter string, LoanOriginationDate string"


def t(y, m, d):
    return dt.datetime(y, m, d, 12, 0)


def _events(spark):
    rows = [
        # A: Current -> Late -> Chargedoff; the loss event is delivered twice,
        # the later copy carries another status and must not count.
        ("a1", "A", t(2020, 1, 5), t(2020, 1, 6), "Current", 0),
        ("a2", "A", t(2020, 3, 5), t(2020, 3, 6), "Late", 40),
        ("a3", "A", t(2020, 4, 20), t(2020, 4, 21), "Chargedoff", 120),
        ("a3", "A", t(2020, 4, 20), t(2020, 5, 1), "Current", 0),
        # B: Current -> Current, same event_time broken by event_id.
        ("b2", "B", t(2020, 2, 1), t(2020, 2, 2), "Current", 0),
        ("b1", "B", t(2020, 2, 1), t(2020, 2, 2), "Current", 0),
        # C: defaulted before its recorded origination date -> month 0.
        ("c1", "C", t(2019, 12, 1), t(2019, 12, 2), "Defaulted", 200),
        # D: no extract row at all; a null status is skipped.
        ("d1", "D", t(2020, 1, 1), t(2020, 1, 2), "Current", 0),
        ("d2", "D", t(2020, 1, 9), t(2020, 1, 10), None, None),
        ("d3", "D", t(2020, 2, 1), t(2020, 2, 2), "Late", 10),
    ]
    return spark.createDataFrame(rows, EVENTS)


def _current(spark):
    rows = [
        ("A", "Q1 2020", "2020-01-31 00:00:00"),
        ("B", "Q1 2020", " 2020-02-01 "),
        ("C", "Q4 2019", "2020-01-15"),
        # E: unparseable date text, left out of the loss cohort.
        ("E", "Q4 2019", "2020-13-01"),
        ("F", None, "2020-01-01"),
    ]
    return spark.createDataFrame(rows, CURRENT)


def test_roll_rates_count_consecutive_moves(spark):
    out = {
        (r["LoanOriginationQuarter"], r["from_status"], r["to_status"]): (r["n_transitions"], r["n_listings"], r["roll_rate"])
        for r in roll_rates_by_vintage(_events(spark), _current(spark)).collect()
    }
    assert out == {
        ("Q1 2020", "Current", "Late"): (1, 1, 0.5),
        ("Q1 2020", "Late", "Chargedoff"): (1, 1, 1.0),
        ("Q1 2020", "Current", "Current"): (1, 1, 0.5),
        (None, "Current", "Late"): (1, 1, 1.0),
    }


def test_loss_curve_is_cumulative_from_month_zero(spark):
    rows = loss_curve(_events(spark), _current(spark)).orderBy("LoanOriginationQuarter", "months_since_origination").collect()
    got = [
        (r["LoanOriginationQuarter"], r["months_since_origination"], r["n_listings"], r["n_new_losses"], r["n_losses"], r["loss_rate"])
        for r in rows
    ]
    assert got == [
        (None, 0, 1, 0, 0, 0.0),
        ("Q1 2020", 0, 2, 0, 0, 0.0),
        ("Q1 2020", 1, 2, 0, 0, 0.0),
        # 2020-01-31 to 2020-04-20: two whole months (day 20 < day 31).
        ("Q1 2020", 2, 2, 1, 1, 0.5),
        ("Q4 2019", 0, 1, 1, 1, 1.0),
    ]
