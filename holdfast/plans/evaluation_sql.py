"""DuckDB queries that reproduce the results of the evaluation jobs."""

from holdfast.plans.common_sql import (
    current_alias_targets,
    count_where,
    round_half_up,
    score_rows,
)
from holdfast.plans.features_sql import TRAINING_SET_LOOKUP, split_inputs

CONFUSION_COUNTS = f"""
    {count_where('churn_label = 1 AND prediction = 1')} AS tp,
    {count_where('churn_label = 0 AND prediction = 1')} AS fp,
    {count_where('churn_label = 1 AND prediction = 0')} AS fn,
    {count_where('churn_label = 0 AND prediction = 0')} AS tn"""

LOG_LOSS = """
    avg(-ln(least(1 - 1e-15, greatest(1e-15,
        if(churn_label = 1, churn_probability, 1 - churn_probability)))))
    FILTER (WHERE churn_probability BETWEEN 0 AND 1)"""

LABELLED = "churn_label IN (0, 1) AND prediction IN (0, 1)"

_CLASS_SCORES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

_RANKED_LOG = """
    SELECT * FROM inference_log WHERE churn_label IN (0, 1) AND churn_probability BETWEEN 0 AND 1"""

_VALIDATION = f"""
    SELECT *, label AS churn_label FROM ({TRAINING_SET_LOOKUP})
    WHERE split = 'val' AND label IS NOT NULL"""

_HOLDOUT = f"SELECT * FROM ({split_inputs('test')}) WHERE churn_label IS NOT NULL"


def exact_auc(scores_sql: str, group_by: str = "model_id") -> str:
    """Build a query for ROC AUC from the positives' mid-ranks, as in the Mann-Whitney U test."""
    return f"""
        SELECT {group_by}, {count_where('churn_label = 1')} AS positives,
               {count_where('churn_label = 0')} AS negatives,
               (sum(churn_label * mid_rank) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
              FROM ({scores_sql}) WINDOW by_score AS (PARTITION BY {group_by} ORDER BY churn_probability))
        GROUP BY {group_by}"""


def _model_metrics(scores_sql: str) -> str:
    return f"""
        WITH scores AS MATERIALIZED ({scores_sql})
        SELECT model_id, example_count, tp, fp, fn, tn, (tp + tn) / example_count AS accuracy_score,
               {_CLASS_SCORES}, roc_auc, log_loss
        FROM (SELECT model_id, count(*) AS example_count, {CONFUSION_COUNTS}, {LOG_LOSS} AS log_loss
              FROM scores GROUP BY model_id)
        JOIN ({exact_auc('SELECT * FROM scores')}) USING (model_id)"""


CHAMPION_EVALUATION = _model_metrics(score_rows(_VALIDATION))

_CHAMPIONS = f"SELECT model_id FROM ({current_alias_targets('Champion')})"

CHAMPION_COMPARISON = f"""
    SELECT n.model_name, v.model_version, (SELECT count(*) FROM ({_HOLDOUT})) AS holdout_rows,
           {round_half_up('f1_score', 4)} AS f1_score, {round_half_up('roc_auc', 4)} AS roc_auc
    FROM (SELECT DISTINCT model_name FROM model_versions) n
    LEFT JOIN ({current_alias_targets('Champion')}) c ON c.model_name = n.model_name
    LEFT JOIN model_versions v ON v.model_id = c.model_id
    LEFT JOIN ({_model_metrics(score_rows(_HOLDOUT, _CHAMPIONS))}) m ON m.model_id = c.model_id"""

MODEL_VERSION_LEADERBOARD = f"""
    SELECT model_id, example_count, tp + fp AS predicted_churners, f1_score, roc_auc,
           row_number() OVER (ORDER BY f1_score DESC, model_id)::INT AS model_rank
    FROM ({_model_metrics(score_rows(_VALIDATION, 'SELECT model_id FROM model_versions'))})"""

CONFUSION_MATRIX = f"""
    SELECT model_id, actual, predicted,
           {count_where('churn_label = actual AND prediction = predicted')} AS row_count
    FROM inference_log, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
    WHERE {LABELLED} GROUP BY ALL"""

BINARY_METRICS = f"""
    SELECT model_id, labelled_rows, {_CLASS_SCORES}
    FROM (SELECT model_id, count(*) AS labelled_rows, {CONFUSION_COUNTS}
          FROM inference_log WHERE {LABELLED} GROUP BY model_id)"""

ROC_AUC = exact_auc(_RANKED_LOG)

_THRESHOLD_SWEEP = f"""
    SELECT model_id, churn_probability AS threshold, row_number() OVER from_top AS place,
           count(*) OVER from_top AS flagged, sum(churn_label) OVER from_top::BIGINT AS hits,
           count(*) OVER whole AS n, sum(churn_label) OVER whole AS p
    FROM ({_RANKED_LOG})
    WINDOW from_top AS (PARTITION BY model_id ORDER BY churn_probability DESC),
           whole AS (PARTITION BY model_id)"""

ROC_CURVE = f"""
    SELECT DISTINCT model_id, threshold, hits AS tp, flagged - hits AS fp,
           hits / nullif(p, 0) AS tpr, (flagged - hits) / nullif(n - p, 0) AS fpr
    FROM ({_THRESHOLD_SWEEP})"""

PR_CURVE = f"""
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold DESC) = 1
                  AS is_best
    FROM (SELECT DISTINCT model_id, threshold, flagged AS flagged_rows,
                 hits / flagged AS precision_score, if(p = 0, 0, hits / p) AS recall_score,
                 2 * hits / (flagged + p) AS f1_score
          FROM ({_THRESHOLD_SWEEP}))"""

LIFT_CURVE = f"""
    SELECT model_id, decile::INT AS decile, threshold, flagged AS flagged_rows,
           hits AS flagged_positives, (hits / flagged) / (nullif(p, 0) / n) AS lift,
           hits / nullif(p, 0) AS gain
    FROM ({_THRESHOLD_SWEEP}) JOIN range(1, 11) deciles(decile) ON place = ceil(decile * n / 10)"""
