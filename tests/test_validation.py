"""Labels, features and validation outcomes on small hand-built records."""

import math

import pytest

from lendwise.functions.features import parse_number
from lendwise.operators.validation import (
    drop_header_rows, rejected_rows, select_model_columns, tag_parse_outcome, valid_rows,
)
from lendwise.plans import extract_jobs, ingest
from lendwise.spec import RAW_COLUMNS

BASE = {
    "ListingKey": "K0", "LoanStatus": "Current", "IsBorrowerHomeowner": "False", "EmploymentStatus": "Employed",
    "EmploymentStatusDuration": "44", "LoanOriginalAmount": "10000", "AmountDelinquent": ".000000",
    "DelinquenciesLast7Years": "0", "CreditScoreRangeLower": "680", "StatedMonthlyIncome": "6125.000000",
    "DebtToIncomeRatio": ".180000", "source_file": "listings_2024-01_p000.csv",
}


def frame(spark, rows):
    full = [{c: r.get(c, BASE.get(c)) for c in RAW_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


def one(spark, **change):
    return tag_parse_outcome(frame(spark, [{**BASE, **change}])).first()


def test_golden_record_a(spark):
    # Record A of the captured run: a self-employed homeowner, completed loan.
    r = one(spark, LoanStatus="Completed", IsBorrowerHomeowner="True", EmploymentStatus="Self-employed",
            EmploymentStatusDuration="2", LoanOriginalAmount="9425", AmountDelinquent="472.000000",
            DelinquenciesLast7Years="4", CreditScoreRangeLower="640", StatedMonthlyIncome="3083.333333",
            DebtToIncomeRatio=".170000")
    assert r["reject_reason"] is None
    assert r["label"] == 1.0 and r["is_homeowner"] == 1.0 and r["is_employed"] == 0.0
    assert r["employment_duration"] == 2.0 and r["amount_delinquent"] == 472.0
    assert r["income_to_amount"] == pytest.approx(0.3271441202122016, rel=1e-15)
    assert r["debt_to_income"] == 0.17


def test_golden_record_b(spark):
    r = one(spark)
    assert r["reject_reason"] is None
    assert (r["label"], r["is_homeowner"], r["is_employed"]) == (1.0, 0.0, 1.0)
    assert r["income_to_amount"] == pytest.approx(0.6125)


def test_golden_record_c_is_not_numeric(spark):
    r = one(spark, LoanStatus="Completed", EmploymentStatus="Not available", EmploymentStatusDuration=None,
            AmountDelinquent=None, LoanOriginalAmount="3001")
    assert (r["reject_reason"], r["reject_column"]) == ("not_numeric", "EmploymentStatusDuration")


@pytest.mark.parametrize("status,label", [
    ("Cancelled", 1.0), ("FinalPaymentInProgress", 1.0), ("", 0.0), (None, 0.0),
    ("current", 0.0), (" Completed", 0.0), ("Defaulted", 0.0),
])
def test_label_is_exact(spark, status, label):
    r = one(spark, LoanStatus=status)
    assert r["label"] == label and r["reject_reason"] is None


@pytest.mark.parametrize("value,flag", [("True", 1.0), ("true", 0.0), (None, 0.0), ("", 0.0)])
def test_homeowner_flag(spark, value, flag):
    assert one(spark, IsBorrowerHomeowner=value)["is_homeowner"] == flag


@pytest.mark.parametrize("text,value", [
    (".170000", 0.17), ("5.", 5.0), ("1e2", 100.0), (" 12 ", 12.0), ("\t7\n", 7.0), ("-3", -3.0), ("+2.5E-1", 0.25),
    ("N/A", None), ("1,000.00", None), ("", None), (None, None), ("abc", None), ("1.2.3", None), ("--1", None),
])
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "x string").select(parse_number("x").alias("v")).first()["v"]
    assert got == value


@pytest.mark.parametrize("text", ["NaN", "Infinity", "-Infinity"])
def test_parse_special_values(spark, text):
    got = spark.createDataFrame([(text,)], "x string").select(parse_number("x").alias("v")).first()["v"]
    assert math.isnan(got) or math.isinf(got)


@pytest.mark.parametrize("change,reason,column", [
    ({"ListingKey": None}, "missing_key", None),
    ({"ListingKey": None, "LoanOriginalAmount": "N/A"}, "missing_key", None),
    ({"LoanOriginalAmount": "1,000"}, "not_numeric", "LoanOriginalAmount"),
    ({"DebtToIncomeRatio": "N/A", "StatedMonthlyIncome": ""}, "not_numeric", "StatedMonthlyIncome"),
    ({"DebtToIncomeRatio": "N/A", "LoanOriginalAmount": "0"}, "not_numeric", "DebtToIncomeRatio"),
    ({"LoanOriginalAmount": "0"}, "non_finite", "income_to_amount"),
    ({"LoanOriginalAmount": "NaN"}, "non_finite", "LoanOriginalAmount"),
    ({"StatedMonthlyIncome": "Infinity"}, "non_finite", "StatedMonthlyIncome"),
    ({"DebtToIncomeRatio": "Infinity", "LoanOriginalAmount": "0"}, "non_finite", "income_to_amount"),
    ({"DebtToIncomeRatio": "-Infinity"}, "non_finite", "DebtToIncomeRatio"),
    ({"StatedMonthlyIncome": "0"}, None, None),
    ({"EmploymentStatusDuration": "1e3"}, None, None),
])
def test_reject_reasons(spark, change, reason, column):
    r = one(spark, **change)
    assert (r["reject_reason"], r["reject_column"]) == (reason, column)


def test_header_rows_dropped_null_safe(spark):
    header = {c: c for c in RAW_COLUMNS}
    header["source_file"] = "listings_2024-01_p000.csv"
    df = frame(spark, [BASE, header, {**BASE, "ListingKey": None}, {**BASE, "ListingKey": "listingkey"}])
    kept = drop_header_rows(df).select("ListingKey").collect()
    assert sorted((r[0] is None, r[0] or "") for r in kept) == [(False, "K0"), (False, "listingkey"), (True, "")]


def test_valid_and_rejected_partition_the_data_rows(spark):
    rows = [BASE, {**BASE, "LoanOriginalAmount": "0"}, {**BASE, "ListingKey": None}, BASE]
    tagged = tag_parse_outcome(frame(spark, rows))
    assert valid_rows(tagged).count() == 2
    assert rejected_rows(tagged).count() == 2


def test_missing_columns_named(spark):
    df = frame(spark, [BASE]).drop("LoanStatus", "DebtToIncomeRatio")
    with pytest.raises(ValueError, match="LoanStatus, DebtToIncomeRatio"):
        select_model_columns(df)


def test_column_order_does_not_matter(spark):
    df = frame(spark, [BASE, {**BASE, "ListingKey": "K1", "LoanOriginalAmount": "0"}])
    shuffled = df.select(*reversed(df.columns))
    a = sorted(tag_parse_outcome(df).collect())
    b = sorted(tag_parse_outcome(shuffled).collect())
    assert a == b


def test_repeats_are_kept(spark):
    df = frame(spark, [BASE, BASE, BASE])
    assert valid_rows(tag_parse_outcome(df)).count() == 3


def test_ingest_writes_tables_and_counts(spark, scratch_dir):
    from lendwise.plans.ingest import run_ingest

    header = {c: c for c in RAW_COLUMNS}
    rows = [BASE, BASE, {**BASE, "LoanOriginalAmount": "0"}, header, {**BASE, "ListingKey": None}]
    out = f"{scratch_dir}/ingest"
    result = run_ingest(frame(spark, rows), out)
    assert (result.data_rows, result.header_rows, result.valid_rows, result.rejected_rows) == (4, 1, 2, 2)
    counts = spark.read.parquet(f"{out}/counts").first()
    assert tuple(counts) == (4, 1, 2, 2)
    reasons = sorted(r["reject_reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["missing_key", "non_finite"]


def test_special_values_between_any_white_space(spark):
    df = spark.createDataFrame([("\tNaN",), ("NaN\n",), (" \r-Infinity",), ("\tnan",), ("\t12 ",)], "t string")
    assert [str(r[0]) for r in df.select(parse_number("t")).collect()] == ["nan", "nan", "-inf", "None", "12.0"]


def test_every_absent_column_is_named(spark, scratch_dir):
    raw = spark.createDataFrame([("x", "f")], "Occupation string, source_file string")
    raw.write.parquet(f"{scratch_dir}/loan_extracts.parquet")
    for job in (extract_jobs.select_model_columns, ingest.loan_ingest):
        with pytest.raises(ValueError, match="ListingKey.*LoanStatus"):
            job(spark, scratch_dir)
