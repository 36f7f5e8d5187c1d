"""Reference SQL (DuckDB dialect) stating what the scoring and evaluation
jobs return.  Areas under ROC are stated as rank sums, independently of the
running-count formulation the jobs use."""

from lendwise.plans.extract_sql import FEATURE_LIST, WITH_TAGGED

_CLIP = "least(greatest(p, 1e-15), 1 - 1e-15)"
LOSS = f"CASE WHEN p IS NOT NULL AND label IS NOT NULL THEN -(label * ln({_CLIP}) + (1 - label) * ln(1 - {_CLIP})) END"

USABLE_CTE = "u AS (SELECT * FROM score_outcomes WHERE p IS NOT NULL AND label IN (0.0, 1.0))"

_CARDS = """cards AS (
  SELECT model_id,
    coalesce(max(weight) FILTER (WHERE position = 0), 0) AS w0, coalesce(max(weight) FILTER (WHERE position = 1), 0) AS w1,
    coalesce(max(weight) FILTER (WHERE position = 2), 0) AS w2, coalesce(max(weight) FILTER (WHERE position = 3), 0) AS w3,
    coalesce(max(weight) FILTER (WHERE position = 4), 0) AS w4, coalesce(max(weight) FILTER (WHERE position = 5), 0) AS w5,
    coalesce(max(weight) FILTER (WHERE position = 6), 0) AS w6, coalesce(max(weight) FILTER (WHERE position = 7), 0) AS w7,
    coalesce(max(weight) FILTER (WHERE position = 8), 0) AS w8, coalesce(max(weight) FILTER (WHERE position = 9), 0) AS w9
  FROM scorecard_weights GROUP BY model_id)"""
_MARGIN = (
    "w0 * is_homeowner + w1 * is_employed + w2 * employment_duration + w3 * loan_amount + w4 * amount_delinquent"
    " + w5 * delinquencies_7y + w6 * credit_score + w7 * monthly_income + w8 * income_to_amount + w9 * debt_to_income"
)
_SCORED = f"""{_CARDS},
scored AS (SELECT s.*, c.model_id, 1 / (1 + exp(-({_MARGIN}))) AS p FROM split s CROSS JOIN cards c)"""

# Valid rows of one listing in one file that differ: the greatest feature
# tuple is scored, as the job does.
_ONE_PER_FILE = """one AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ListingKey, source_file ORDER BY is_homeowner DESC, is_employed DESC,
    employment_duration DESC, loan_amount DESC, amount_delinquent DESC, delinquencies_7y DESC, credit_score DESC,
    monthly_income DESC, income_to_amount DESC, debt_to_income DESC) AS one_rn FROM split) WHERE one_rn = 1)"""
BATCH_SCORING_SQL = WITH_TAGGED + f""", {_ONE_PER_FILE}, {_CARDS}
SELECT ListingKey, source_file, c.model_id, 1 / (1 + exp(-({_MARGIN}))) AS p FROM one CROSS JOIN cards c"""
SCORE_LOANS_SQL = WITH_TAGGED + f""", {_SCORED}
SELECT ListingKey, source_file, split, p, label FROM scored WHERE model_id = 101"""
MEAN_LOG_LOSS_SQL = WITH_TAGGED + f""", {_SCORED}
SELECT model_id, split, count(*) AS n_rows, avg({LOSS}) AS mean_log_loss FROM scored GROUP BY ALL"""

ROW_LOG_LOSS_SQL = f"SELECT score_id, model_id, {LOSS} AS loss FROM score_outcomes"

_COUNTS = f"""WITH {USABLE_CTE},
g AS (SELECT model_id, p AS threshold, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
      FROM u GROUP BY ALL),
c AS (SELECT *, sum(n_pos) OVER w AS tp, sum(n_neg) OVER w AS fp,
             sum(n_pos) OVER (PARTITION BY model_id) AS pos, sum(n_neg) OVER (PARTITION BY model_id) AS neg,
             row_number() OVER w AS point
      FROM g WINDOW w AS (PARTITION BY model_id ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING))
"""
THRESHOLD_COUNTS_SQL = _COUNTS + "SELECT model_id, threshold, n_pos, n_neg, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp FROM c"
PR_CURVE_SQL = _COUNTS + (
    "SELECT model_id, threshold, CASE WHEN pos > 0 THEN tp / pos END AS recall, tp / (tp + fp) AS precision FROM c"
)
ROC_CURVE_SQL = _COUNTS + """SELECT model_id, CAST(point AS INTEGER) AS point, threshold,
       CASE WHEN neg > 0 THEN fp / neg END AS fpr, CASE WHEN pos > 0 THEN tp / pos END AS tpr FROM c
UNION ALL SELECT model_id, 0, NULL, 0.0, 0.0 FROM c GROUP BY model_id
UNION ALL SELECT model_id, CAST(count(*) + 1 AS INTEGER), NULL, 1.0, 1.0 FROM c GROUP BY model_id"""
_AUPR_BODY = """, r AS (SELECT model_id, pos, tp / pos AS rec, tp / (tp + fp) AS prec, threshold FROM c),
s AS (SELECT *, lag(rec) OVER w AS rec0, lag(prec) OVER w AS prec0 FROM r
      WINDOW w AS (PARTITION BY model_id ORDER BY threshold DESC))
"""
AREA_UNDER_PR_SQL = _COUNTS + _AUPR_BODY + """SELECT model_id,
  CASE WHEN max(pos) > 0 THEN sum((rec - coalesce(rec0, 0)) * (prec + coalesce(prec0, 1)) / 2) END AS area_under_pr
FROM s GROUP BY model_id"""


def _rank_sum_auc(groups: str, source: str) -> str:
    """AUC per group as (sum of positive mid-ranks - P(P+1)/2) / (P N)."""
    return f"""ranked AS (
  SELECT {groups}, label, rank() OVER (PARTITION BY {groups} ORDER BY p)
         + (count(*) OVER (PARTITION BY {groups}, p) - 1) / 2.0 AS r
  FROM {source}),
auc AS (
  SELECT {groups}, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn,
         sum(r) FILTER (WHERE label = 1) AS rs FROM ranked GROUP BY ALL),
auc_v AS (SELECT {groups}, CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS area_under_roc FROM auc)"""


AREA_UNDER_ROC_SQL = f"WITH {USABLE_CTE}, {_rank_sum_auc('model_id', 'u')} SELECT model_id, area_under_roc FROM auc_v"

SCORECARD_EVALUATION_SQL = _COUNTS + _AUPR_BODY + f""", a AS (SELECT model_id,
  CASE WHEN max(pos) > 0 THEN sum((rec - coalesce(rec0, 0)) * (prec + coalesce(prec0, 1)) / 2) END AS area_under_pr
  FROM s GROUP BY model_id),
m AS (SELECT model_id, count(*) AS n_rows, avg(label) AS good_rate, avg({LOSS}) AS mean_log_loss
      FROM score_outcomes WHERE p IS NOT NULL AND label IS NOT NULL GROUP BY model_id)
SELECT m.model_id, n_rows, good_rate, mean_log_loss, area_under_pr FROM m LEFT JOIN a USING (model_id)"""

CALIBRATION_TABLE_SQL = f"""WITH {USABLE_CTE},
b AS (SELECT *, CAST(least(greatest(floor(p * 10), 0), 9) AS INTEGER) AS bin FROM u)
SELECT model_id, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, count(*) AS n_rows, avg(p) AS mean_p,
       avg(label) AS good_rate FROM b GROUP BY model_id, bin"""

MONTHLY_SCORECARD_PERFORMANCE_SQL = f"""WITH {USABLE_CTE},
um AS (SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM u),
{_rank_sum_auc('model_id, month', 'um')},
m AS (SELECT model_id, month, count(*) AS n_rows, avg(p) AS mean_p, avg(label) AS good_rate, avg({LOSS}) AS mean_log_loss
      FROM um GROUP BY ALL)
SELECT m.model_id, m.month, n_rows, mean_p, good_rate, mean_log_loss, area_under_roc
FROM m JOIN auc_v USING (model_id, month)"""

KS_STATISTIC_SQL = _COUNTS + """, d AS (SELECT model_id, threshold, tp / pos AS tpr, fp / neg AS fpr, tp / pos - fp / neg AS gap
  FROM c WHERE pos > 0 AND neg > 0),
k AS (SELECT model_id, max(gap) AS ks FROM d GROUP BY model_id)
SELECT d.model_id, k.ks, max(d.threshold) AS threshold, arg_max(d.tpr, d.threshold) AS tpr, arg_max(d.fpr, d.threshold) AS fpr
FROM d JOIN k ON d.model_id = k.model_id AND d.gap = k.ks GROUP BY d.model_id, k.ks"""

THRESHOLD_CONFUSION_SQL = f"""WITH {USABLE_CTE},
k AS (SELECT model_id, count(*) AS n_rows,
        count(*) FILTER (WHERE label = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND p >= 0.5) AS fp,
        count(*) FILTER (WHERE label = 0 AND p < 0.5) AS tn, count(*) FILTER (WHERE label = 1 AND p < 0.5) AS fn
      FROM u GROUP BY model_id)
SELECT model_id, 0.5::DOUBLE AS threshold, n_rows, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, (tp + tn) / n_rows AS accuracy FROM k"""

CUTOFF_FOR_PRECISION_SQL = _COUNTS + """, q AS (SELECT model_id, min(threshold) AS t FROM c WHERE tp / (tp + fp) >= 0.9 GROUP BY model_id),
mods AS (SELECT DISTINCT model_id FROM c)
SELECT mods.model_id, 0.9::DOUBLE AS target, c.threshold, c.tp / (c.tp + c.fp) AS precision,
       CASE WHEN c.pos > 0 THEN c.tp / c.pos END AS recall, (c.tp + c.fp) / (c.pos + c.neg) AS approval_rate
FROM mods LEFT JOIN q ON q.model_id = mods.model_id
LEFT JOIN c ON c.model_id = q.model_id AND c.threshold = q.t"""

CHAMPION_CHALLENGER_SQL = f"""WITH {USABLE_CTE},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, ListingKey ORDER BY scored_at DESC, score_id DESC) AS rn
                     FROM u) WHERE rn = 1),
pairs AS (SELECT a.model_id AS model_a, b.model_id AS model_b, a.ListingKey, a.p AS p_a, b.p AS p_b, a.label
          FROM l a JOIN l b ON a.ListingKey = b.ListingKey AND a.model_id < b.model_id AND a.label = b.label),
long AS (SELECT model_a, model_b, 'a' AS side, p_a AS p, label FROM pairs
         UNION ALL SELECT model_a, model_b, 'b', p_b, label FROM pairs),
{_rank_sum_auc('model_a, model_b, side', 'long')},
ll AS (SELECT model_a, model_b, side, count(*) AS n, avg({LOSS}) AS loss FROM long GROUP BY ALL)
SELECT x.model_a, x.model_b, x.n AS n_listings, aa.area_under_roc AS auc_a, ab.area_under_roc AS auc_b,
       x.loss AS log_loss_a, y.loss AS log_loss_b
FROM ll x JOIN ll y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.side = 'a' AND y.side = 'b'
JOIN auc_v aa ON aa.model_a = x.model_a AND aa.model_b = x.model_b AND aa.side = 'a'
JOIN auc_v ab ON ab.model_a = x.model_a AND ab.model_b = x.model_b AND ab.side = 'b'"""

POPULATION_STABILITY_SQL = """WITH s AS (SELECT model_id, CAST(date_trunc('month', scored_at) AS DATE) AS month,
                  CAST(least(greatest(floor(p * 10), 0), 9) AS INTEGER) AS bin FROM score_outcomes WHERE p IS NOT NULL),
pb AS (SELECT model_id, month, bin, count(*) AS n FROM s GROUP BY ALL),
m AS (SELECT model_id, month, count(*) AS n_rows FROM s GROUP BY ALL),
f AS (SELECT model_id, min(month) AS first_month FROM m GROUP BY ALL),
e AS (SELECT pb.model_id, pb.bin, pb.n / m.n_rows AS e FROM pb JOIN f ON pb.model_id = f.model_id AND pb.month = f.first_month
      JOIN m ON m.model_id = pb.model_id AND m.month = pb.month),
g AS (SELECT m.model_id, m.month, m.n_rows, f.first_month, CAST(unnest(range(10)) AS INTEGER) AS bin FROM m JOIN f USING (model_id)),
sh AS (SELECT g.model_id, g.month, g.n_rows, g.first_month,
              greatest(coalesce(pb.n, 0) / g.n_rows, 1e-4) AS a, greatest(coalesce(e.e, 0), 1e-4) AS e
       FROM g LEFT JOIN pb ON pb.model_id = g.model_id AND pb.month = g.month AND pb.bin = g.bin
       LEFT JOIN e ON e.model_id = g.model_id AND e.bin = g.bin)
SELECT model_id, month, n_rows, first_month, sum((a - e) * ln(a / e)) AS psi FROM sh GROUP BY ALL"""

# The map's value at p is the greatest, over starts a <= p, of the least mean
# label from a to any end b >= p.
RECALIBRATE_SCORECARDS_SQL = f"""WITH {USABLE_CTE},
s AS (SELECT model_id, p, count(*) AS n_rows, sum(label) AS good FROM u GROUP BY ALL),
c AS (SELECT *, sum(n_rows) OVER w AS n_to, sum(good) OVER w AS good_to FROM s WINDOW w AS (PARTITION BY model_id ORDER BY p)),
m AS (SELECT a.model_id, b.p, min((b.good_to - a.good_to + a.good) / (b.n_to - a.n_to + a.n_rows))
        OVER (PARTITION BY a.model_id, a.p ORDER BY b.p DESC) AS least
      FROM c a JOIN c b ON a.model_id = b.model_id AND a.p <= b.p),
v AS (SELECT model_id, p, max(least) AS calibrated_p FROM m GROUP BY ALL)
SELECT model_id, p, n_rows, good / n_rows AS good_rate, calibrated_p FROM s JOIN v USING (model_id, p)"""

_FEATURES = FEATURE_LIST.split(", ")
SCORE_REASON_CODES_SQL = WITH_TAGGED + f""", {_ONE_PER_FILE}, {_CARDS},
mean AS (SELECT {", ".join(f"avg({f}) AS m{i}" for i, f in enumerate(_FEATURES))} FROM split WHERE split = 'train'),
parts AS ({" UNION ALL ".join(f"SELECT ListingKey, source_file, model_id, {i} AS position, '{f}' AS feature, w{i} * ({f} - m{i}) AS contribution FROM one, cards, mean" for i, f in enumerate(_FEATURES))}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ListingKey, source_file, model_id ORDER BY contribution, position) AS rank FROM parts WHERE contribution < 0)
SELECT ListingKey, source_file, model_id, CAST(rank AS INTEGER) AS rank, feature, contribution FROM ranked WHERE rank <= 4"""

# Every good loan beside every bad one gives the loans' placements; for two
# scorecards, their differences.
SCORECARD_AUC_INTERVALS_SQL = f"""WITH {USABLE_CTE},
latest AS (SELECT model_id, ListingKey, p, label FROM u QUALIFY row_number() OVER (PARTITION BY model_id, ListingKey ORDER BY scored_at DESC, score_id DESC) = 1),
x AS (SELECT model_id AS model_a, NULL::BIGINT AS model_b, ListingKey, label, p AS pa, 0.0::DOUBLE AS pb FROM latest
      UNION ALL SELECT a.model_id, b.model_id, a.ListingKey, a.label, a.p, b.p
      FROM latest a JOIN latest b ON a.ListingKey = b.ListingKey AND a.label = b.label AND a.model_id < b.model_id),
v AS (SELECT o.model_a, o.model_b, o.ListingKey, o.label AS label,
             avg((1 + sign(o.pa - w.pa) * (2 * o.label - 1)) / 2) - avg(CASE WHEN o.model_b IS NULL THEN 0 ELSE (1 + sign(o.pb - w.pb) * (2 * o.label - 1)) / 2 END) AS placed
      FROM x o JOIN x w ON o.model_a = w.model_a AND o.model_b IS NOT DISTINCT FROM w.model_b AND o.label <> w.label GROUP BY ALL),
n AS (SELECT model_a, model_b, count(*) FILTER (WHERE label = 1) AS n_good, count(*) FILTER (WHERE label = 0) AS n_bad FROM x GROUP BY ALL),
s AS (SELECT model_a, model_b, avg(placed) FILTER (WHERE label = 1) AS estimate,
             sqrt(var_samp(placed) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1) + var_samp(placed) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) AS std_error
      FROM v GROUP BY ALL)
SELECT n.model_a, n.model_b, n_good, n_bad, estimate, std_error, estimate - 1.959964 * std_error AS low, estimate + 1.959964 * std_error AS high
FROM n LEFT JOIN s ON n.model_a = s.model_a AND n.model_b IS NOT DISTINCT FROM s.model_b"""

# The listings that have no valid row in a file, with the training medians in
# place of what is missing.
_INPUTS = [f for f in _FEATURES if not f.startswith("is_") and f != "income_to_amount"]
_LACKS = {f: f"(NOT coalesce(isfinite({f}), false){' OR loan_amount = 0' if f == 'loan_amount' else ''})" for f in _INPUTS}
_RATIO = "coalesce(isfinite(ratio), false)"
SCORE_INCOMPLETE_LOANS_SQL = WITH_TAGGED + f""", {_CARDS},
typical AS (SELECT {", ".join(f"quantile_disc({f}, 0.5) AS m_{f}" for f in [*_INPUTS, "income_to_amount"])} FROM split WHERE split = 'train'),
patched AS (SELECT ListingKey, source_file, is_homeowner, is_employed, m_income_to_amount,
    {", ".join(f"CASE WHEN {lacks} THEN m_{f} ELSE {f} END AS n_{f}, CASE WHEN {lacks} THEN '{f}' END AS g_{f}" for f, lacks in _LACKS.items())}
  FROM tagged t, typical WHERE reject_reason IN ('not_numeric', 'non_finite')
    AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.ListingKey = t.ListingKey AND v.source_file = t.source_file)),
divided AS (SELECT *, CASE WHEN n_loan_amount <> 0 THEN n_monthly_income / n_loan_amount END AS ratio FROM patched),
gaps AS (SELECT ListingKey, source_file, is_homeowner, is_employed, {", ".join(f"n_{f} AS {f}" for f in _INPUTS)},
    CASE WHEN {_RATIO} THEN ratio ELSE m_income_to_amount END AS income_to_amount,
    list_filter([{", ".join(f"CASE WHEN NOT {_RATIO} THEN '{f}' END" if f == "income_to_amount" else f"g_{f}" for f in _FEATURES if not f.startswith("is_"))}], lambda x: x IS NOT NULL) AS filled
  FROM divided),
best AS (SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY ListingKey, source_file
    ORDER BY len(filled), {", ".join(f"{f} DESC" for f in _FEATURES)}, filled DESC) = 1)
SELECT ListingKey, source_file, model_id, 1 / (1 + exp(-({_MARGIN}))) AS p, filled FROM best CROSS JOIN cards"""
