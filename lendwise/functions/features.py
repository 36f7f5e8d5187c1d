"""Label and feature expressions for raw loan text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.spec import GOOD_STATUSES

# The special values that parse, spelled exactly (surrounding white space aside).
SPECIAL_VALUES = r"^[\x00-\x20]*(NaN|[+-]?Infinity)[\x00-\x20]*$"

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loan_label(status: str | Column, good: Iterable[str] = GOOD_STATUSES) -> Column:
    """1.0 when the status text is exactly one of the good statuses, else 0.0.

    Null and unknown statuses are bad loans, never errors.
    """
    return F.when(_col(status).isin(list(good)), F.lit(1.0)).otherwise(F.lit(0.0))


def indicator(column: str | Column, value: str) -> Column:
    """1.0 on an exact, case-sensitive match, else 0.0 (null included)."""
    return F.when(_col(column) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))


def parse_number(text: str | Column) -> Column:
    """Parse decimal text as a double; null when it is not a number.

    Surrounding white space is ignored.  Thousands separators, 'N/A' and any
    other text give null rather than an error, so one bad field never stops a
    job.  'NaN' and 'Infinity' (signed) parse to those values only when
    spelled exactly; a number too large for a double parses to infinity.

    The cast decides the common case; the text is inspected only when the
    result is not finite, which keeps the expression cheap even where the
    optimizer repeats it inside filters.
    """
    text = _col(text)
    value = text.try_cast("double")
    spelled = text.rlike(SPECIAL_VALUES) | text.rlike("[0-9]")
    return F.when(finite(value) | (value.isNotNull() & spelled), value)


def finite(c: str | Column) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, or null when either side is null or not
    finite, or the denominator is zero."""
    n, d = _col(numerator), _col(denominator)
    return F.when(finite(n) & finite(d) & (d != F.lit(0.0)), F.try_divide(n, d))
