"""Reading a few columns of the current row picks the same values as the
whole current row."""

import random

import pytest
from pyspark.sql import functions as F

from lendwise.operators.listings import current_columns, current_state, listing_versions, version_changes
from lendwise.plans.state_jobs import read_current_state, upsert_extracts
from lendwise.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "ListingKey string, LoanStatus string, BorrowerState string, Occupation string, source_file string"


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select("ListingKey", *cols).collect()), key=repr)


def test_prefix_keeps_the_winner_of_a_tie_in_one_file(spark):
    rows = [
        # Two different rows of A in the newest file: the greater LoanStatus wins,
        # and its BorrowerState comes with it even though Occupation differs.
        ("A", "Current", "TX", "Pilot", "listings_2020-02_a.csv"),
        ("A", "Completed", "CA", "Clerk", "listings_2020-02_a.csv"),
        ("A", "Late", "NY", "Nurse", "listings_2020-01_a.csv"),
        # B ties on the first columns; only a later column separates the rows.
        ("B", "Current", "WA", "Zookeeper", "listings_2020-03_a.csv"),
        ("B", "Current", "WA", "Actor", "listings_2020-03_a.csv"),
        ("ListingKey", "LoanStatus", "BorrowerState", "Occupation", "listings_2020-03_a.csv"),
        (None, "Current", "OR", "Baker", "listings_2020-03_a.csv"),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    got = _rows(current_columns(raw, ["BorrowerState"]), ["BorrowerState"])
    assert got == [("A", "TX"), ("B", "WA")]
    assert got == _rows(current_state(raw), ["BorrowerState"])


def test_columns_of_the_current_row_take_one_shuffle(spark):
    rows = [("A", "Current", "TX", "Pilot", None), ("A", "Late", "CA", "Clerk", None), ("A", "Late", "CA", "Clerk", "f"), ("B", None, None, None, None)]
    raw = spark.createDataFrame(rows, SCHEMA)
    current = current_columns(raw, ["BorrowerState"])
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert _rows(current, ["BorrowerState"]) == [("A", "CA"), ("B", None)]
    assert _rows(current_state(raw), ["n_extracts"]) == [("A", 2), ("B", 1)]


def test_unknown_column_fails_at_once(spark):
    raw = spark.createDataFrame([("A", "Current", "TX", "Pilot", "f")], SCHEMA)
    with pytest.raises(ValueError, match="Nope"):
        current_columns(raw, ["Nope"])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "cols", [["LoanStatus"], ["BorrowerState"], ["LoanOriginationDate", "LoanOriginationQuarter"]]
)
def test_matches_whole_row_on_tables(spark, scale, cols):
    raw = read_table(spark, data_dir(scale), "loan_extracts")
    assert _rows(current_columns(raw, cols), cols) == _rows(current_state(raw), cols)


def test_upserts_in_any_order_give_the_same_table(spark, scratch_dir):
    raw = read_table(spark, data_dir("odd"), "loan_extracts")
    expected = sorted(map(str, current_state(raw).collect()))
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    rnd = random.Random(3)
    for run in range(2):
        rnd.shuffle(files)
        parts = [files[i::3] for i in range(3)]
        for part in (parts[0], parts[1], parts[0], parts[2] + parts[1]):
            upsert_extracts(raw.where(F.col("source_file").isin(part)), f"{scratch_dir}/{run}")
        assert sorted(map(str, read_current_state(spark, f"{scratch_dir}/{run}").collect())) == expected


def test_changes_follow_the_row_that_wins(spark):
    rows = [("A", "1", "Late", "listings_2020-01_a.csv"), ("A", "2", "Current", "listings_2020-02_a.csv"), ("A", "1", "Zeta", "listings_2020-02_a.csv")]
    raw = spark.createDataFrame(rows, "ListingKey string, ListingNumber string, LoanStatus string, source_file string")
    assert version_changes(raw).first()["latest_status"] == "Current"


def test_versions_of_a_listing(spark):
    rows = [
        ("A", "Current", "x", "listings_2024-01_a.csv"),
        ("A", "Current", "x", "listings_2024-01_a.csv"),
        ("A", "Late", "x", "listings_2024-01_b.csv"),  # the later file of the month counts
        ("A", "Late", "x", "listings_2024-03_a.csv"),
        ("A", "Current", None, "listings_2024-04_a.csv"),
        ("A", "Late", "x", "listings_2024-06_a.csv"),
        ("B", None, None, "listings_2024-02_a.csv"),
        ("B", None, None, "listings_2024-05_a.csv"),
        ("ListingKey", "LoanStatus", "Term", "listings_2024-05_a.csv"),
    ]
    versions = listing_versions(spark.createDataFrame(rows, "ListingKey string, LoanStatus string, Term string, source_file string"))
    found = sorted((r[0], str(r.valid_from), r[1], r[2], r.valid_to and str(r.valid_to)) for r in versions.collect())
    assert found == [
        ("A", "2024-01-01", "Late", "x", "2024-04-01"),
        ("A", "2024-04-01", "Current", None, "2024-06-01"),
        ("A", "2024-06-01", "Late", "x", None),
        ("B", "2024-02-01", None, None, None),
    ]
