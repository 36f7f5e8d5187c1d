"""Reference SQL (DuckDB dialect) stating what the extract jobs return.

Each constant is one statement over views named like the input tables; the
test suite runs it beside the Spark job and compares the rows.
"""

from lendwise.spec import EXTRACT_COLUMNS

_GOOD = "('Current', 'Completed', 'FinalPaymentInProgress', 'Cancelled')"
_NUM_RE = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def _num(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_NUM_RE}') "
        f"THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def _fin(col: str) -> str:
    return f"coalesce(isfinite({col}), false)"


RAW_COLS = ", ".join(EXTRACT_COLUMNS) + ", source_file"

DATA_ROWS_CTE = "data AS (SELECT * FROM loan_extracts WHERE ListingKey IS DISTINCT FROM 'ListingKey')"

PARSED_CTE = f"""parsed AS (
  SELECT ListingKey, source_file, BorrowerState, LoanStatus,
    CASE WHEN LoanStatus IN {_GOOD} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
    CASE WHEN IsBorrowerHomeowner = 'True' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_homeowner,
    CASE WHEN EmploymentStatus = 'Employed' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_employed,
    {_num('EmploymentStatusDuration')} AS employment_duration,
    {_num('LoanOriginalAmount')} AS loan_amount,
    {_num('AmountDelinquent')} AS amount_delinquent,
    {_num('DelinquenciesLast7Years')} AS delinquencies_7y,
    {_num('CreditScoreRangeLower')} AS credit_score,
    {_num('StatedMonthlyIncome')} AS monthly_income,
    {_num('DebtToIncomeRatio')} AS debt_to_income
  FROM data),
ratio AS (
  SELECT *, CASE WHEN {_fin('monthly_income')} AND {_fin('loan_amount')} AND loan_amount <> 0
                 THEN monthly_income / loan_amount END AS income_to_amount
  FROM parsed),
tagged AS (
  SELECT *,
    CASE WHEN ListingKey IS NULL THEN 'missing_key'
         WHEN employment_duration IS NULL OR loan_amount IS NULL OR amount_delinquent IS NULL
              OR delinquencies_7y IS NULL OR credit_score IS NULL OR monthly_income IS NULL
              OR debt_to_income IS NULL THEN 'not_numeric'
         WHEN NOT ({_fin('employment_duration')} AND {_fin('loan_amount')} AND {_fin('amount_delinquent')}
              AND {_fin('delinquencies_7y')} AND {_fin('credit_score')} AND {_fin('monthly_income')}
              AND {_fin('income_to_amount')} AND {_fin('debt_to_income')}) THEN 'non_finite' END AS reject_reason,
    CASE WHEN ListingKey IS NULL THEN NULL
         WHEN employment_duration IS NULL THEN 'EmploymentStatusDuration'
         WHEN loan_amount IS NULL THEN 'LoanOriginalAmount'
         WHEN amount_delinquent IS NULL THEN 'AmountDelinquent'
         WHEN delinquencies_7y IS NULL THEN 'DelinquenciesLast7Years'
         WHEN credit_score IS NULL THEN 'CreditScoreRangeLower'
         WHEN monthly_income IS NULL THEN 'StatedMonthlyIncome'
         WHEN debt_to_income IS NULL THEN 'DebtToIncomeRatio'
         WHEN NOT {_fin('employment_duration')} THEN 'EmploymentStatusDuration'
         WHEN NOT {_fin('loan_amount')} THEN 'LoanOriginalAmount'
         WHEN NOT {_fin('amount_delinquent')} THEN 'AmountDelinquent'
         WHEN NOT {_fin('delinquencies_7y')} THEN 'DelinquenciesLast7Years'
         WHEN NOT {_fin('credit_score')} THEN 'CreditScoreRangeLower'
         WHEN NOT {_fin('monthly_income')} THEN 'StatedMonthlyIncome'
         WHEN NOT {_fin('income_to_amount')} THEN 'income_to_amount'
         WHEN NOT {_fin('debt_to_income')} THEN 'DebtToIncomeRatio' END AS reject_column
  FROM ratio),
valid AS (SELECT * FROM tagged WHERE reject_reason IS NULL),
split AS (
  SELECT *, CASE WHEN bucket < 8000 THEN 'train' WHEN bucket < 9000 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, CAST(CAST('0x' || substr(md5('42:' || ListingKey), 1, 8) AS BIGINT) % 10000 AS INTEGER) AS bucket
        FROM valid))"""

FEATURE_LIST = (
    "is_homeowner, is_employed, employment_duration, loan_amount, amount_delinquent, "
    "delinquencies_7y, credit_score, monthly_income, income_to_amount, debt_to_income"
)
WITH_TAGGED = f"WITH {DATA_ROWS_CTE},\n{PARSED_CTE}\n"

DROP_HEADER_ROWS_SQL = f"WITH {DATA_ROWS_CTE} SELECT {RAW_COLS} FROM data"

SELECT_MODEL_COLUMNS_SQL = (
    f"WITH {DATA_ROWS_CTE} SELECT ListingKey, LoanStatus, IsBorrowerHomeowner, EmploymentStatus, "
    "EmploymentStatusDuration, LoanOriginalAmount, AmountDelinquent, DelinquenciesLast7Years, "
    "CreditScoreRangeLower, StatedMonthlyIncome, DebtToIncomeRatio FROM data"
)

TAG_PARSE_OUTCOME_SQL = WITH_TAGGED + (
    f"SELECT ListingKey, source_file, label, {FEATURE_LIST}, reject_reason, reject_column FROM tagged"
)
VALID_LOANS_SQL = WITH_TAGGED + f"SELECT ListingKey, source_file, label, {FEATURE_LIST} FROM valid"
REJECTED_LOANS_SQL = WITH_TAGGED + (
    "SELECT ListingKey, source_file, reject_reason, reject_column FROM tagged WHERE reject_reason IS NOT NULL"
)
LOAN_LABEL_SQL = WITH_TAGGED + "SELECT ListingKey, source_file, LoanStatus, label FROM tagged"
INDICATOR_FEATURES_SQL = WITH_TAGGED + "SELECT ListingKey, source_file, is_homeowner, is_employed FROM tagged"
NUMERIC_FEATURES_SQL = WITH_TAGGED + (
    "SELECT ListingKey, source_file, employment_duration, loan_amount, amount_delinquent, delinquencies_7y, "
    "credit_score, monthly_income, debt_to_income FROM tagged"
)
INCOME_TO_AMOUNT_RATIO_SQL = WITH_TAGGED + "SELECT ListingKey, source_file, income_to_amount FROM tagged"
FEATURE_VECTOR_SQL = WITH_TAGGED + (
    f"SELECT ListingKey, source_file, label, [{FEATURE_LIST}] AS features FROM valid"
)
SPLIT_LOANS_SQL = WITH_TAGGED + "SELECT ListingKey, source_file, bucket, split FROM split"
VALID_COUNT_SQL = WITH_TAGGED + "SELECT count(*) AS n_valid FROM valid"
SPLIT_COUNTS_SQL = WITH_TAGGED + (
    "SELECT s.split, count(x.split) AS n_rows FROM (VALUES ('train'), ('validation'), ('test')) s(split) "
    "LEFT JOIN split x ON x.split = s.split GROUP BY s.split"
)
GOOD_LOAN_RATE_SQL = WITH_TAGGED + "SELECT split, count(*) AS n_rows, avg(label) AS good_rate FROM split GROUP BY split"
BASELINE_LOG_LOSS_SQL = WITH_TAGGED + """, r AS (SELECT split, avg(label) AS good_rate FROM split GROUP BY split)
SELECT split, good_rate,
  -(good_rate * ln(least(greatest(good_rate, 1e-15), 1 - 1e-15))
    + (1 - good_rate) * ln(1 - least(greatest(good_rate, 1e-15), 1 - 1e-15))) AS baseline_log_loss
FROM r"""
PREVIEW_RAW_SQL = f"""WITH {DATA_ROWS_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ListingKey COLLATE "C" NULLS LAST, source_file COLLATE "C" NULLS LAST) AS INTEGER) AS rank,
         {RAW_COLS} FROM data) WHERE rank <= 3"""
PREVIEW_EXAMPLES_SQL = WITH_TAGGED + f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ListingKey COLLATE "C", source_file COLLATE "C") AS INTEGER) AS rank,
         ListingKey, source_file, CASE WHEN label = 1.0 THEN 'Good' ELSE 'Bad' END AS outcome, label, {FEATURE_LIST}
  FROM valid) WHERE rank <= 3"""
REJECT_SUMMARY_SQL = WITH_TAGGED + (
    "SELECT source_file, reject_reason, reject_column, count(*) AS n_rows FROM tagged "
    "WHERE reject_reason IS NOT NULL GROUP BY ALL"
)
INGEST_FILE_AUDIT_SQL = WITH_TAGGED + f""", files AS (SELECT DISTINCT source_file FROM loan_extracts),
h AS (SELECT source_file, count(*) AS header_rows FROM loan_extracts WHERE ListingKey = 'ListingKey' GROUP BY ALL),
o AS (SELECT source_file, count(*) AS data_rows, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_rows,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
             count(DISTINCT ListingKey) AS distinct_keys FROM tagged GROUP BY ALL),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT {RAW_COLS} FROM data) GROUP BY ALL)
SELECT f.source_file, coalesce(data_rows, 0) AS data_rows, coalesce(header_rows, 0) AS header_rows,
       coalesce(valid_rows, 0) AS valid_rows, coalesce(rejected_rows, 0) AS rejected_rows,
       coalesce(distinct_keys, 0) AS distinct_keys, coalesce(data_rows, 0) - coalesce(distinct_rows, 0) AS repeated_rows
FROM files f LEFT JOIN o ON o.source_file IS NOT DISTINCT FROM f.source_file
LEFT JOIN h ON h.source_file IS NOT DISTINCT FROM f.source_file
LEFT JOIN d ON d.source_file IS NOT DISTINCT FROM f.source_file"""
STATUS_VOCABULARY_SQL = WITH_TAGGED + "SELECT LoanStatus, count(*) AS n_rows, any_value(label) AS label FROM tagged GROUP BY LoanStatus"
STATE_GOOD_RATES_SQL = WITH_TAGGED + (
    "SELECT BorrowerState, count(*) AS n_rows, avg(label) AS good_rate, avg(loan_amount) AS mean_loan_amount "
    "FROM valid GROUP BY BorrowerState"
)
LOAN_INGEST_SQL = VALID_LOANS_SQL
EMPLOYMENT_LOG_ODDS_SQL = WITH_TAGGED + """, g AS (SELECT is_employed, count(*) AS n_rows, avg(label) AS good_rate
  FROM split WHERE split = 'train' GROUP BY is_employed)
SELECT is_employed, n_rows, good_rate,
       CASE WHEN good_rate > 0 AND good_rate < 1 THEN ln(good_rate / (1 - good_rate)) END AS log_odds FROM g"""
FEATURE_STATISTICS_SQL = WITH_TAGGED + ", t AS (SELECT * FROM split WHERE split = 'train')\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f}' AS feature, count(*) AS n_rows, avg({f}) AS mean, "
    f"CASE WHEN count(*) >= 2 THEN stddev_samp({f}) END AS stddev, min({f}) AS min, max({f}) AS max FROM t"
    for i, f in enumerate(FEATURE_LIST.split(", "))
)
_VARS = ["label", *FEATURE_LIST.split(", ")]
FEATURE_CORRELATIONS_SQL = WITH_TAGGED + ", t AS (SELECT * FROM split WHERE split = 'train')\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_rows, "
    f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS correlation FROM t"
    for i, a in enumerate(_VARS) for b in _VARS[i + 1:]
)
