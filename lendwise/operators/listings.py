"""One current row per listing from monthly extracts, and version history.

Every step here is an aggregation with a map-side partial stage, so a
listing repeated in many files (or one very hot key) never gathers its raw
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.features import loan_label
from lendwise.operators.validation import drop_header_rows
from lendwise.spec import FILE, KEY

# Extract files are named listings_YYYY-MM_<suffix>.csv.
EXTRACT_MONTH_PATTERN = r"^listings_([0-9]{4}-[0-9]{2})_"


def extract_month(file_col: str | Column = FILE) -> Column:
    """YYYY-MM of an extract file name; empty text (oldest) when it does not match."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, EXTRACT_MONTH_PATTERN, 1)


def keyed_data_rows(raw: DataFrame) -> DataFrame:
    """Data rows (headers dropped) that have a key."""
    return drop_header_rows(raw).filter(F.col(KEY).isNotNull())


def current_state(raw: DataFrame, count_extracts: bool = True) -> DataFrame:
    """One row per listing: all columns of the row from the newest extract
    (month from the file name, then the larger file name), plus n_extracts
    unless ``count_extracts`` is off, which saves a shuffle of the rows.

    Applying files in any order, or twice, gives the same table: the result
    depends only on the set of (listing, file) rows.
    """
    cols = [c for c in raw.columns]
    rest = [c for c in cols if c not in (KEY, FILE)]
    per_file = keyed_data_rows(raw).select(KEY, FILE, F.struct(*rest).alias("r"))
    if count_extracts:
        # A listing's rows in one file collapse here, so that rows count files.
        per_file = per_file.groupBy(KEY, FILE).agg(F.max("r").alias("r"))
    newest = per_file.groupBy(KEY).agg(
        F.max(F.struct(extract_month(FILE).alias("_month"), F.col(FILE).alias("_file"), F.col("r"))).alias("n"),
        F.count("*").alias("n_extracts"),
    )
    return newest.select(
        *[
            F.col(KEY) if c == KEY else F.col("n._file").alias(FILE) if c == FILE else F.col(f"n.r.{c}").alias(c)
            for c in cols
        ],
        *[F.col("n_extracts").cast("bigint")] * count_extracts,
    )


def merge_states(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Two results of :func:`current_state` over different files as one."""
    rest = [c for c in stored.columns if c not in (KEY, FILE, "n_extracts")]
    row = F.struct(extract_month(FILE).alias("_month"), F.col(FILE).alias("_file"), F.struct(*rest).alias("r"))
    merged = stored.unionByName(changes).groupBy(KEY).agg(F.max(row).alias("n"), F.sum("n_extracts").alias("n_extracts"))
    named = {KEY: F.col(KEY), FILE: F.col("n._file").alias(FILE), "n_extracts": F.col("n_extracts")}
    return merged.select(*[named[c] if c in named else F.col(f"n.r.{c}").alias(c) for c in stored.columns])


def current_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The key and ``columns`` of each listing's current row (as chosen by
    :func:`current_state`), reading only the columns up to the last of them
    in export order.

    The current row is the greatest (month, file, row) tuple, and tuples
    compare column by column, so cutting every tuple after a column keeps
    the winner's values up to that column: later columns never decide them.
    """
    order = [c for c in raw.columns if c != FILE]
    missing = [c for c in columns if c not in order]
    if missing:
        raise ValueError(f"extract columns not found: {missing}")
    last = max(order.index(c) for c in columns)
    keep = order[: last + 1] if KEY in order[: last + 1] else [KEY, *order[: last + 1]]
    return current_state(raw.select(*keep, FILE), count_extracts=False).select(KEY, *[c for c in columns if c != KEY])


def version_changes(raw: DataFrame, status: str = "LoanStatus") -> DataFrame:
    """Listings in at least two extract files, with their oldest and newest status."""
    order = [c for c in raw.columns if c not in (KEY, FILE)]
    row = F.struct(*order[: order.index(status) + 1])  # the file's row that current_state keeps
    per_file = keyed_data_rows(raw).groupBy(KEY, FILE).agg(F.max(row)[status].alias("s"))
    order = F.struct(extract_month(FILE).alias("m"), F.col(FILE).alias("f"), F.col("s"))
    agg = per_file.groupBy(KEY).agg(
        F.count("*").alias("n_extracts"), F.min(order).alias("o"), F.max(order).alias("n")
    )
    first_label = loan_label(F.col("o.s"))
    latest_label = loan_label(F.col("n.s"))
    return agg.filter(F.col("n_extracts") >= 2).select(
        KEY,
        F.col("n_extracts").cast("bigint"),
        F.col("o.s").alias("first_status"),
        F.col("n.s").alias("latest_status"),
        first_label.alias("first_label"),
        latest_label.alias("latest_label"),
        (first_label != latest_label).alias("changed"),
    )


def listing_versions(raw: DataFrame) -> DataFrame:
    """The history of every listing: one row per unchanged version, with the
    columns of the extracts (without the file), ``valid_from``, the first day
    of its first month, and ``valid_to``, that of the next version.

    A listing's row of a month is the one that :func:`current_state` keeps from
    that month's files.  A version starts where any column differs from the
    month before in which the listing occurs, so a value that returns starts
    a new one, and a month without the listing ends nothing.  A listing has at
    most a row per calendar month, however often its files are delivered.
    """
    rest = [c for c in raw.columns if c not in (KEY, FILE)]
    per_file = keyed_data_rows(raw).groupBy(KEY, FILE).agg(F.max(F.struct(*rest)).alias("r"))
    monthly = per_file.groupBy(KEY, extract_month().alias("_month")).agg(F.max(F.struct(F.col(FILE), F.col("r"))).alias("n"))
    in_time = Window.partitionBy(KEY).orderBy("_month")
    compared = monthly.select(KEY, "_month", F.col("n.r").alias("r"), F.lag("n.r").over(in_time).alias("before"))
    starts = compared.where(F.col("before").isNull() | ~F.col("r").eqNullSafe(F.col("before")))
    first_day = F.try_to_date(F.concat("_month", F.lit("-01")), "yyyy-MM-dd")
    dated = starts.select(KEY, "r", first_day.alias("valid_from"), F.lead(first_day).over(in_time).alias("valid_to"))
    return dated.select(*[KEY if c == KEY else F.col(f"r.{c}").alias(c) for c in raw.columns if c != FILE], "valid_from", "valid_to")
