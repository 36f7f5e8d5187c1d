"""Reference SQL (DuckDB dialect) stating what the listing-state and
status-feed jobs return."""

from lendwise.plans.extract_sql import DATA_ROWS_CTE, RAW_COLS, _num
from lendwise.plans.score_sql import USABLE_CTE, _rank_sum_auc
from lendwise.spec import EXTRACT_COLUMNS

_GOOD = "('Current', 'Completed', 'FinalPaymentInProgress', 'Cancelled')"
_MONTH = "regexp_extract(source_file, '^listings_([0-9]{4}-[0-9]{2})_', 1)"

# Rows of one listing in one file that differ: the greatest row (column by
# column, null lowest) is kept, as the job does.
_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in EXTRACT_COLUMNS[1:])

CURRENT_CTE = f"""{DATA_ROWS_CTE},
keyed AS (SELECT DISTINCT {RAW_COLS} FROM data WHERE ListingKey IS NOT NULL),
versions AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY {_MONTH} DESC, source_file DESC, {_ROW_ORDER}) AS rn,
                    count(DISTINCT source_file) OVER (PARTITION BY ListingKey) AS n_extracts FROM keyed),
cur AS (SELECT {RAW_COLS}, n_extracts FROM versions WHERE rn = 1)"""

CURRENT_LOAN_STATE_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

LISTING_VERSION_CHANGES_SQL = f"""WITH {DATA_ROWS_CTE},
kf AS (SELECT ListingKey, source_file, LoanStatus AS s FROM data WHERE ListingKey IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY ListingKey, source_file ORDER BY {_ROW_ORDER}) = 1),
o AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY {_MONTH}, source_file) AS first_rn,
             row_number() OVER (PARTITION BY ListingKey ORDER BY {_MONTH} DESC, source_file DESC) AS last_rn,
             count(*) OVER (PARTITION BY ListingKey) AS n FROM kf),
x AS (SELECT ListingKey, any_value(n) AS n_extracts, max(s) FILTER (WHERE first_rn = 1) AS first_status,
             max(s) FILTER (WHERE last_rn = 1) AS latest_status FROM o WHERE n >= 2 GROUP BY ListingKey)
SELECT ListingKey, n_extracts, first_status, latest_status,
  CASE WHEN first_status IN {_GOOD} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS first_label,
  CASE WHEN latest_status IN {_GOOD} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS latest_label,
  (first_status IN {_GOOD}) IS DISTINCT FROM (latest_status IN {_GOOD})
    AND coalesce(first_status IN {_GOOD}, false) <> coalesce(latest_status IN {_GOOD}, false) AS changed
FROM x"""

VINTAGE_GOOD_RATES_SQL = f"""WITH {CURRENT_CTE},
v AS (SELECT LoanOriginationQuarter, count(*) AS n_listings,
             CAST(count(*) FILTER (WHERE LoanStatus IN {_GOOD}) AS BIGINT) AS n_good FROM cur GROUP BY ALL)
SELECT LoanOriginationQuarter, n_listings, n_good, n_good / n_listings AS good_rate FROM v"""

FIRST_CTE = """first AS (
  SELECT event_id, ListingKey, event_time, ingest_time, LoanStatus, days_past_due, n_deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn,
           count(*) OVER (PARTITION BY event_id) AS n_deliveries
    FROM loan_status_events) WHERE rn = 1)"""

STATUS_EVENT_DEDUP_SQL = f"WITH {FIRST_CTE} SELECT * FROM first"

LATEST_CTE = FIRST_CTE + """,
latest AS (
  SELECT ListingKey, LoanStatus, event_time, event_id, days_past_due, n_events FROM (
    SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY event_time DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY ListingKey) AS n_events
    FROM first WHERE LoanStatus IS NOT NULL) WHERE rn = 1)"""

LOAN_STATUS_UPSERT_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

STATUS_DAILY_COUNTS_SQL = f"""WITH {FIRST_CTE}
SELECT CAST(event_time AS DATE) AS day, LoanStatus, count(*) AS n_events, count(DISTINCT ListingKey) AS n_listings
FROM first GROUP BY ALL"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH {FIRST_CTE},
seq AS (SELECT ListingKey, LoanStatus AS to_status,
               lag(LoanStatus) OVER (PARTITION BY ListingKey ORDER BY event_time, event_id) AS from_status,
               row_number() OVER (PARTITION BY ListingKey ORDER BY event_time, event_id) AS rn
        FROM first WHERE LoanStatus IS NOT NULL)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT ListingKey) AS n_listings
FROM seq WHERE rn > 1 GROUP BY ALL"""

LATE_EVENT_REPORT_SQL = f"""WITH {FIRST_CTE},
d AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
             epoch_us(ingest_time) - epoch_us(event_time) AS delay_us, n_deliveries FROM first)
SELECT month, count(*) AS n_events, count(*) FILTER (WHERE delay_us > 86400000000) AS n_late,
       count(*) FILTER (WHERE n_deliveries > 1) AS n_redelivered,
       CAST(max(floor(delay_us / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY month"""

STATUS_AS_OF_SQL = f"""WITH {FIRST_CTE}
SELECT ListingKey, LoanStatus, event_time, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY event_time DESC, event_id DESC) AS rn FROM first
  WHERE ingest_time <= TIMESTAMP '2025-01-01 00:00:00' AND event_time <= TIMESTAMP '2025-01-01 00:00:00'
    AND LoanStatus IS NOT NULL) WHERE rn = 1"""

EXTRACT_EVENT_RECONCILIATION_SQL = f"""WITH {CURRENT_CTE}, {LATEST_CTE}
SELECT CASE WHEN cur.LoanStatus IN {_GOOD} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS extract_label,
       CASE WHEN latest.LoanStatus IN {_GOOD} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS event_label,
       count(*) AS n_listings
FROM cur JOIN latest ON cur.ListingKey = latest.ListingKey GROUP BY ALL"""

_LOSS = "-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))"

PERFORMANCE_BY_STATE_SQL = f"""WITH {CURRENT_CTE}, {USABLE_CTE},
us AS (SELECT u.*, cur.BorrowerState FROM u JOIN cur ON u.ListingKey = cur.ListingKey),
{_rank_sum_auc('model_id, BorrowerState', 'us')},
m AS (SELECT model_id, BorrowerState, count(*) AS n_rows, avg(label) AS good_rate, avg(p) AS mean_p FROM us GROUP BY ALL)
SELECT m.model_id, m.BorrowerState, n_rows, good_rate, mean_p, area_under_roc
FROM m JOIN auc_v ON m.model_id = auc_v.model_id AND m.BorrowerState IS NOT DISTINCT FROM auc_v.BorrowerState"""

ROLL_RATE_BY_VINTAGE_SQL = f"""WITH {CURRENT_CTE}, {FIRST_CTE},
seq AS (SELECT ListingKey, LoanStatus AS to_status,
               lag(LoanStatus) OVER (PARTITION BY ListingKey ORDER BY event_time, event_id) AS from_status,
               row_number() OVER (PARTITION BY ListingKey ORDER BY event_time, event_id) AS rn
        FROM first WHERE LoanStatus IS NOT NULL),
c AS (SELECT cur.LoanOriginationQuarter, from_status, to_status, count(*) AS n_transitions,
             count(DISTINCT seq.ListingKey) AS n_listings
      FROM seq LEFT JOIN cur ON seq.ListingKey = cur.ListingKey WHERE rn > 1 GROUP BY ALL)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY LoanOriginationQuarter, from_status) AS roll_rate FROM c"""

DELINQUENCY_CURVE_SQL = f"""WITH {CURRENT_CTE}, {FIRST_CTE},
loss AS (SELECT ListingKey, min(event_time) AS t FROM first WHERE LoanStatus IN ('Chargedoff', 'Defaulted') GROUP BY ALL),
cohort AS (SELECT ListingKey, LoanOriginationQuarter, CAST(try_strptime(substr(trim(LoanOriginationDate), 1, 10), '%Y-%m-%d') AS DATE) AS o
           FROM cur WHERE regexp_full_match(trim(LoanOriginationDate), '(\\d{{4}}-\\d{{2}}-\\d{{2}})( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?')),
placed AS (SELECT LoanOriginationQuarter,
                  CASE WHEN loss.t IS NOT NULL THEN greatest(0,
                    (year(loss.t) - year(o)) * 12 + month(loss.t) - month(o) - CASE WHEN day(loss.t) < day(o) THEN 1 ELSE 0 END) END AS m
           FROM cohort LEFT JOIN loss ON cohort.ListingKey = loss.ListingKey WHERE o IS NOT NULL),
sizes AS (SELECT LoanOriginationQuarter, count(*) AS n_listings, coalesce(max(m), 0) AS last FROM placed GROUP BY ALL),
grid AS (SELECT LoanOriginationQuarter, n_listings, unnest(range(0, last + 1)) AS m FROM sizes),
news AS (SELECT LoanOriginationQuarter, m, count(*) AS n FROM placed WHERE m IS NOT NULL GROUP BY ALL),
j AS (SELECT grid.LoanOriginationQuarter, CAST(grid.m AS INTEGER) AS months_since_origination, n_listings,
             coalesce(news.n, 0) AS n_new_losses
      FROM grid LEFT JOIN news ON grid.LoanOriginationQuarter IS NOT DISTINCT FROM news.LoanOriginationQuarter AND grid.m = news.m)
SELECT *, CAST(sum(n_new_losses) OVER (PARTITION BY LoanOriginationQuarter ORDER BY months_since_origination) AS BIGINT) AS n_losses,
       sum(n_new_losses) OVER (PARTITION BY LoanOriginationQuarter ORDER BY months_since_origination) / n_listings AS loss_rate
FROM j"""

_VERSION_COLUMNS = ", ".join(EXTRACT_COLUMNS)
LISTING_HISTORY_SQL = f"""WITH {DATA_ROWS_CTE},
monthly AS (SELECT *, {_MONTH} AS month FROM data WHERE ListingKey IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ListingKey, {_MONTH} ORDER BY source_file DESC, {_ROW_ORDER}) = 1),
compared AS (SELECT *, row({_VERSION_COLUMNS})::VARCHAR AS own,
                    lag(row({_VERSION_COLUMNS})::VARCHAR) OVER (PARTITION BY ListingKey ORDER BY month) AS before FROM monthly),
starts AS (SELECT {_VERSION_COLUMNS}, CAST(month || '-01' AS DATE) AS valid_from FROM compared WHERE own IS DISTINCT FROM before)
SELECT *, lead(valid_from) OVER (PARTITION BY ListingKey ORDER BY valid_from) AS valid_to FROM starts"""

BORROWER_HISTORY_FEATURES_SQL = f"""WITH {CURRENT_CTE}, {FIRST_CTE},
l AS (SELECT ListingKey, MemberKey, CASE WHEN regexp_full_match(ListingCreationDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')
        THEN TRY_CAST(ListingCreationDate[:26] AS TIMESTAMP) END AS moment FROM cur),
pairs AS (SELECT a.ListingKey, b.ListingKey AS prior, a.moment FROM l a JOIN l b ON a.MemberKey = b.MemberKey AND b.moment < a.moment),
known AS (SELECT pairs.ListingKey, prior, arg_max(LoanStatus, row(event_time, event_id)) AS status
          FROM pairs LEFT JOIN first ON first.ListingKey = prior AND event_time <= moment AND ingest_time <= moment AND LoanStatus IS NOT NULL
          GROUP BY ALL),
n AS (SELECT ListingKey, count(*) AS n_prior, count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN {_GOOD}) AS n_prior_bad FROM known GROUP BY ALL)
SELECT l.ListingKey, CASE WHEN MemberKey IS NOT NULL AND moment IS NOT NULL THEN coalesce(n_prior, 0) END AS n_prior,
       CASE WHEN MemberKey IS NOT NULL AND moment IS NOT NULL THEN coalesce(n_prior_bad, 0) END AS n_prior_bad
FROM l LEFT JOIN n USING (ListingKey)"""

SCORE_OUTCOME_BACKFILL_SQL = f"""WITH {LATEST_CTE}
SELECT score_id, model_id, s.ListingKey, scored_at, p,
       CASE WHEN label IS NOT NULL THEN label WHEN LoanStatus IS NOT NULL THEN (LoanStatus IN {_GOOD})::INT::DOUBLE END AS label,
       CASE WHEN label IS NOT NULL THEN 'recorded' WHEN LoanStatus IS NOT NULL THEN 'feed' END AS label_source
FROM score_outcomes s LEFT JOIN latest ON s.ListingKey = latest.ListingKey"""

EXPECTED_LOSS_BY_VINTAGE_SQL = f"""WITH {CURRENT_CTE},
s AS (SELECT model_id, ListingKey, p FROM score_outcomes WHERE p IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY model_id, ListingKey ORDER BY scored_at DESC, score_id DESC) = 1),
l AS (SELECT ListingKey, LoanOriginationQuarter, coalesce(LoanStatus IN {_GOOD}, false) AS good, {_num('LoanOriginalAmount')} AS amount FROM cur)
SELECT model_id, LoanOriginationQuarter, count(*) AS n_loans, sum(amount) AS total_amount, sum((1 - p) * amount) AS expected_bad_amount,
       coalesce(sum(amount) FILTER (WHERE NOT good), 0) AS actual_bad_amount
FROM s JOIN l USING (ListingKey) WHERE isfinite(amount) GROUP BY ALL"""

_ENDING = "CASE WHEN LoanStatus IN ('Chargedoff', 'Defaulted') THEN 0 WHEN LoanStatus IN ('Completed', 'Cancelled') THEN 1 END"
DEFAULT_SURVIVAL_SQL = f"""WITH {CURRENT_CTE}, {FIRST_CTE},
ends AS (SELECT ListingKey, CAST(event_time AS DATE) AS day, {_ENDING} AS kind FROM first
         UNION ALL SELECT ListingKey, TRY_CAST(ClosedDate[:10] AS DATE), {_ENDING} FROM cur),
e AS (SELECT ListingKey, day, kind FROM ends WHERE kind IS NOT NULL AND day <= DATE '2026-06-30'
      QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY day, kind) = 1),
l AS (SELECT CASE WHEN isfinite({_num('CreditScoreRangeLower')}) THEN {_num('CreditScoreRangeLower')} END AS credit_score, coalesce(kind = 0, false) AS lost,
             greatest(0, coalesce(day, DATE '2026-06-30') - TRY_CAST(LoanOriginationDate[:10] AS DATE)) AS lived
      FROM cur LEFT JOIN e USING (ListingKey) WHERE TRY_CAST(LoanOriginationDate[:10] AS DATE) <= DATE '2026-06-30'),
d AS (SELECT credit_score, lived AS day, count(*) AS n_losses FROM l WHERE lost GROUP BY ALL),
r AS (SELECT d.credit_score, day, count(*) AS n_at_risk, any_value(n_losses) AS n_losses
      FROM d JOIN l ON l.credit_score IS NOT DISTINCT FROM d.credit_score AND lived >= day GROUP BY ALL)
SELECT credit_score, CAST(day AS INTEGER) AS day, n_at_risk, n_losses, product(1 - n_losses / n_at_risk) OVER (PARTITION BY credit_score ORDER BY day) AS survival FROM r"""
