"""DuckDB reference queries for the exact results of :mod:`kerbside.plans.evaluation`."""

from kerbside.plans.inputs_sql import CLASSES, nullify_nan

SCORES = f"""
SELECT DISTINCT *, (actual_severity = 'Fatal')::INT AS label FROM model_scores
WHERE actual_severity IN {CLASSES} AND NOT isnan(fatal_score)
"""

_PREDICTIONS = f"""
SELECT DISTINCT * FROM model_scores
WHERE actual_severity IN {CLASSES} AND predicted_severity IN {CLASSES}
"""

_UNNEST_CLASSES = "unnest(['Fatal', 'Serious', 'Slight'])"

CONFUSION_COUNTS = """
    count(*) FILTER (alert AND label = 1) AS tp, count(*) FILTER (alert AND label = 0) AS fp,
    count(*) FILTER (NOT alert AND label = 1) AS fn,
    count(*) FILTER (NOT alert AND label = 0) AS tn"""
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

THRESHOLD_PREDICTIONS = f"""
SELECT score_id, model_name, (score > 0.03)::INT AS above_03, (score > 0.5)::INT AS above_50,
    (score > 0.75)::INT AS above_75
FROM (SELECT DISTINCT *, {nullify_nan("fatal_score")} AS score FROM model_scores)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual AS actual_severity, predicted AS predicted_severity,
    count(*) FILTER (logged.actual_severity = actual AND logged.predicted_severity = predicted)
        AS cases
FROM ({_PREDICTIONS}) logged, {_UNNEST_CLASSES} a(actual), {_UNNEST_CLASSES} p(predicted)
GROUP BY model_name, actual, predicted
"""

MACRO_METRICS = f"""
WITH per_class AS (
    SELECT model_name, count(*) FILTER (actual_severity = name) AS actual,
        count(*) FILTER (predicted_severity = name) AS predicted,
        count(*) FILTER (actual_severity = name AND predicted_severity = name) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(actual, 0), 0) AS r
    FROM ({_PREDICTIONS}), {_UNNEST_CLASSES} classes(name)
    GROUP BY model_name, name HAVING actual + predicted > 0)
SELECT model_name, sum(actual)::BIGINT AS cases, sum(hits) / sum(actual) AS accuracy,
    avg(p) AS macro_precision, avg(r) AS macro_recall,
    avg(coalesce(2 * p * r / nullif(p + r, 0), 0)) AS macro_f1
FROM per_class GROUP BY model_name
"""

THRESHOLD_METRICS = f"""
SELECT model_name, threshold, {CONFUSION_COUNTS}, {PRECISION} AS fatal_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS fatal_recall, {F1} AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM (
    SELECT *, fatal_score > threshold AS alert
    FROM ({SCORES}), unnest([3e-2, 5e-1, 75e-2]) thresholds(threshold))
GROUP BY model_name, threshold
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, fatal_score AS threshold, (sum(label) OVER from_top)::BIGINT AS tp,
    (sum(1 - label) OVER from_top)::BIGINT AS fp, tp / (tp + fp) AS fatal_precision,
    coalesce(tp / nullif(sum(label) OVER (PARTITION BY model_name), 0), 0) AS fatal_recall
FROM ({SCORES}) WINDOW from_top AS (PARTITION BY model_name ORDER BY fatal_score DESC)
"""

BEST_ALERT_THRESHOLDS = f"""
SELECT model_name, threshold, fatal_precision, fatal_recall, f1
FROM (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY model_name)) AS f1
    FROM ({PRECISION_RECALL_CURVE}))
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""


def _ranking_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build a query for ROC AUC, from the positives' mean ranks, and average precision."""
    return f"""
    SELECT {group_by}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        (sum(label * mean_rank) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc,
        coalesce(avg(precision_here) FILTER (label = 1), 0) AS average_precision
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY {group_by} ORDER BY fatal_score DESC) AS precision_here,
            (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
        FROM ({scores_sql}) WINDOW upwards AS (PARTITION BY {group_by} ORDER BY fatal_score))
    GROUP BY {group_by}"""


ROC_AUC_AND_AVERAGE_PRECISION = _ranking_metrics_sql(SCORES, "model_name")

EXACT_MONTHLY_AUC = _ranking_metrics_sql(
    f"SELECT *, date_trunc('month', scored_at)::DATE AS score_month FROM ({SCORES})",
    "model_name, score_month",
)

PARAMETER_EFFECTS = """
SELECT search_id, metric, param.param_name, param.param_value, count(*) AS trials,
    avg(mean_train) AS mean_train, avg(mean_test) AS mean_test,
    avg(mean_train) - avg(mean_test) AS overfit_gap
FROM (SELECT DISTINCT *, unnest(params) AS param FROM search_trials)
WHERE NOT isnan(mean_train) AND NOT isnan(mean_test) AND param.param_name IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

BEST_TRIALS = """
WITH winners AS (
    SELECT search_id, metric, trial_id AS best_trial_id, mean_test AS best_score,
        params AS best_params
    FROM search_trials WHERE NOT isnan(mean_test)
    QUALIFY row_number() OVER (
        PARTITION BY search_id, metric ORDER BY mean_test DESC, trial_id) = 1)
SELECT * FROM (
    SELECT search_id, metric, count(*) AS trials,
        count(*) FILTER (mean_test IS NULL OR isnan(mean_test)) AS failed_trials
    FROM search_trials GROUP BY search_id, metric)
LEFT JOIN winners USING (search_id, metric)
"""
