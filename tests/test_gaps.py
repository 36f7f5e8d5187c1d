"""Scores of incomplete loan records."""

import math

import pytest

from lendwise.operators.gaps import fill_gaps, incomplete_only, typical_values
from lendwise.operators.validation import tag_parse_outcome
from lendwise.plans import score_jobs as S
from lendwise.spec import DEFAULT_SPEC
from tests.conftest import data_dir

TYPICAL = {
    "employment_duration": 50.0, "loan_amount": 4000.0, "amount_delinquent": 0.0, "delinquencies_7y": 1.0,
    "credit_score": 700.0, "monthly_income": 2000.0, "income_to_amount": 0.25, "debt_to_income": 0.2,
}


def record(key, file, duration="10", amount="1000", income="500", debt="0.1"):
    return (key, "Current", "True", "Employed", duration, amount, "0", "0", "640", income, debt, file)


@pytest.fixture(scope="module")
def chosen(spark):
    rows = [
        record("income", "a", income=None), record("zero", "a", amount="0"),
        record("both", "a", amount="N/A", debt="NaN"),
        record("overflow", "a", amount="1e-200", income="1e200"),
        # A valid record in the same file wins; one in another file does not.
        record("valid", "a"), record("valid", "a", income="?"), record("valid", "b", income="?"),
        # Fewest gaps first, then the greatest features.
        record("several", "a", duration="x", income="x"), record("several", "a", duration="8", income="x"),
        record("several", "a", duration="9", income="x"), record("several", "a", duration="9", income="x"),
        record(None, "a", income="x"),
    ]
    columns = [DEFAULT_SPEC.key, DEFAULT_SPEC.status_column, "IsBorrowerHomeowner", "EmploymentStatus", "EmploymentStatusDuration",
               "LoanOriginalAmount", "AmountDelinquent", "DelinquenciesLast7Years", "CreditScoreRangeLower", "StatedMonthlyIncome", "DebtToIncomeRatio", "source_file"]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).repartition(3)
    found = incomplete_only(fill_gaps(tag_parse_outcome(table), TYPICAL)).collect()
    assert len(found) == len({(r["ListingKey"], r["source_file"]) for r in found})
    return {(r["ListingKey"], r["source_file"]): r for r in found}


def test_which_records_are_scored(chosen):
    assert set(chosen) == {("income", "a"), ("zero", "a"), ("both", "a"), ("overflow", "a"), ("valid", "b"), ("several", "a")}
    assert chosen["several", "a"]["employment_duration"] == 9.0


@pytest.mark.parametrize("key, filled, changed", [
    ("income", ["monthly_income"], {"monthly_income": 2000.0, "income_to_amount": 2.0}),
    ("zero", ["loan_amount"], {"loan_amount": 4000.0, "income_to_amount": 0.125}),
    ("both", ["loan_amount", "debt_to_income"], {"loan_amount": 4000.0, "debt_to_income": 0.2}),
    ("overflow", ["income_to_amount"], {"income_to_amount": 0.25, "monthly_income": 1e200}),
])
def test_filled_values(chosen, key, filled, changed):
    row = chosen[key, "a"]
    assert row["filled"] == filled
    assert {f: row[f] for f in changed} == changed


def test_typical_value_is_the_lower_median(spark):
    rows = spark.createDataFrame([(x, 7.0, 1.0) for x in (3.0, 1.0, 2.0, 9.0, 1.0, 4.0)], "x double, y double, label double")
    assert typical_values(rows, ["x", "y"]) == {"x": 2.0, "y": 7.0}
    assert typical_values(rows.where("x > 100"), ["x"]) == {"x": 0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_listing_has_one_score(spark, scale):
    base = data_dir(scale)
    keys = ["ListingKey", "source_file", "model_id"]
    scored = S.score_valid_loans(spark, base).select(*keys, "p").union(S.score_incomplete_loans(spark, base).select(*keys, "p")).collect()
    pairs = S.inputs.data_rows(spark, base).where("ListingKey IS NOT NULL").select(*keys[:2]).distinct().count()
    cards = S.inputs.scorecard_weights(spark, base).select("model_id").distinct().count()
    assert len(scored) == len({tuple(r[:3]) for r in scored}) == pairs * cards
    assert all(math.isfinite(r["p"]) for r in scored)
