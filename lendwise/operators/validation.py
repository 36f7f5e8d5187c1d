"""Header removal, column binding and record validation.

A record is never allowed to stop a job: every data row gets exactly one
outcome, either valid (a labelled example with ten finite features) or
rejected with a reason and the first failing column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.features import finite, indicator, loan_label, parse_number, safe_ratio
from lendwise.spec import DEFAULT_SPEC, FILE, LoanSpec

MISSING_KEY = "missing_key"
NOT_NUMERIC = "not_numeric"
NON_FINITE = "non_finite"
REJECT_REASONS = (MISSING_KEY, NOT_NUMERIC, NON_FINITE)


def header_condition(key: str = DEFAULT_SPEC.key) -> Column:
    """True for a header line left in the data: its key column holds the key's
    own name.  Null-safe, so a null key is never a header."""
    return F.col(key).eqNullSafe(F.lit(key))


def drop_header_rows(df: DataFrame, key: str = DEFAULT_SPEC.key) -> DataFrame:
    """Every row except header lines, unchanged; repeats are kept."""
    return df.filter(~header_condition(key))


def require_columns(df: DataFrame, columns) -> None:
    """Fail at once, naming every required column that is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"required input columns are missing: {', '.join(missing)}")


def select_model_columns(df: DataFrame, spec: LoanSpec = DEFAULT_SPEC) -> DataFrame:
    """The key and model inputs bound by exact name; other columns dropped."""
    cols = spec.input_columns
    require_columns(df, cols)
    return df.select(*cols)


def feature_columns(spec: LoanSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Label and parsed features as expressions over raw text columns.

    A numeric feature is null where its text failed to parse.
    """
    exprs: dict[str, Column] = {"label": loan_label(spec.status_column, spec.good_statuses)}
    for ind in spec.indicators:
        exprs[ind.feature] = indicator(ind.column, ind.value)
    for num in spec.numerics:
        exprs[num.feature] = parse_number(num.column)
    return exprs


def tag_parse_outcome(
    df: DataFrame,
    spec: LoanSpec = DEFAULT_SPEC,
    keep: tuple[str, ...] = (FILE,),
) -> DataFrame:
    """One row per input row with label, ten features, reject_reason and
    reject_column.

    Reasons, in priority order: ``missing_key`` (null key), ``not_numeric``
    (a numeric input failed to parse), ``non_finite`` (a feature is NaN or
    infinite, or the ratio is undefined).  reject_column is the first failing
    item in :attr:`LoanSpec.check_order`.  Valid rows have both null.

    ``keep`` names input columns carried through unchanged.
    """
    require_columns(df, spec.input_columns + tuple(keep))
    parsed = feature_columns(spec)
    base = df.select(
        F.col(spec.key),
        *[F.col(c) for c in keep if c != spec.key],
        *[e.alias(name) for name, e in parsed.items()],
    )
    base = base.withColumn(
        spec.ratio_feature, safe_ratio(spec.ratio_numerator, spec.ratio_denominator)
    )

    numeric_features = {n.feature for n in spec.numerics}
    not_numeric = [
        (F.col(f).isNull(), col) for f, col in spec.check_order if f in numeric_features
    ]
    non_finite = [(~finite(F.col(f)), col) for f, col in spec.check_order]

    def first_failing(checks):
        expr = None
        for cond, name in checks:
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    missing_key = F.col(spec.key).isNull()
    any_not_numeric = F.lit(False)
    for cond, _ in not_numeric:
        any_not_numeric = any_not_numeric | cond
    any_non_finite = F.lit(False)
    for cond, _ in non_finite:
        any_non_finite = any_non_finite | cond

    reason = (
        F.when(missing_key, F.lit(MISSING_KEY))
        .when(any_not_numeric, F.lit(NOT_NUMERIC))
        .when(any_non_finite, F.lit(NON_FINITE))
    )
    column = (
        F.when(missing_key, F.lit(None).cast("string"))
        .when(any_not_numeric, first_failing(not_numeric))
        .when(any_non_finite, first_failing(non_finite))
    )
    ordered = [spec.key, *[c for c in keep if c != spec.key], "label", *spec.features]
    # The outcome comes out of a one-row generator over the parsed columns.
    # A filter on it (valid or rejected rows) then stays above the generator
    # instead of being pushed down into the parsing projection, where the
    # optimizer would repeat every parse expression inside the predicate.
    outcome = F.inline(F.array(F.struct(reason.alias("reject_reason"), column.alias("reject_column"))))
    return base.select(*ordered, outcome)


def valid_rows(tagged: DataFrame, spec: LoanSpec = DEFAULT_SPEC) -> DataFrame:
    """Tagged rows that passed validation, without the outcome columns."""
    return tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason", "reject_column")


def rejected_rows(tagged: DataFrame, spec: LoanSpec = DEFAULT_SPEC) -> DataFrame:
    """Tagged rows that failed, as key, file, reason and failing column."""
    return tagged.filter(F.col("reject_reason").isNotNull()).select(
        spec.key, FILE, "reject_reason", "reject_column"
    )


def valid_examples(
    raw: DataFrame, spec: LoanSpec = DEFAULT_SPEC, keep: tuple[str, ...] = (FILE,)
) -> DataFrame:
    """Raw extract rows to valid labelled examples in one narrow stage."""
    return valid_rows(tag_parse_outcome(drop_header_rows(raw, spec.key), spec, keep), spec)
