"""DuckDB queries for the reports on tracked tuning trials."""

from holdfast.plans.common_sql import finite


def _metric(name: str) -> str:
    entries = [
        f"list_filter(metrics, lambda m: m.key = '{key}')"
        for key in (name, f"test_{name}")
    ]
    return finite(f"(list_concat({', '.join(entries)})[1].value)")


_TRIALS = f"""
    SELECT DISTINCT run_id, parent_run_id, trial_no, params,
           if(status = 'FINISHED', {_metric('f1_score')}, NULL) AS f1_score,
           {_metric('roc_auc')} AS roc_auc
    FROM tuning_trials"""

_RANKED = f"""
    SELECT *,
           row_number() OVER (PARTITION BY parent_run_id
                              ORDER BY f1_score DESC, trial_no, run_id)::INT AS trial_rank,
           max(f1_score) OVER (PARTITION BY parent_run_id ORDER BY trial_no) AS best_so_far
    FROM ({_TRIALS}) WHERE f1_score IS NOT NULL"""

TRIAL_LEADERBOARD = f"SELECT * EXCLUDE (params) FROM ({_RANKED})"

BEST_TRIAL_PER_SEARCH = f"""
    SELECT * FROM (SELECT parent_run_id, count(*) AS trial_count, count(f1_score) AS usable_count
                   FROM ({_TRIALS}) GROUP BY parent_run_id)
    LEFT JOIN (SELECT parent_run_id, run_id AS best_run_id, f1_score AS best_f1,
                      coalesce(list_sort([p.key || '=' || p.value FOR p IN params
                                          IF p.key IS NOT NULL AND p.value IS NOT NULL]), [])
                          AS best_params
               FROM ({_RANKED}) WHERE trial_rank = 1) USING (parent_run_id)"""

TRIAL_PARAMETER_EFFECTS = f"""
    SELECT parameter, count(*) AS trial_count, min(value) AS min_value, max(value) AS max_value,
           first(value ORDER BY f1_score DESC, trial_no, run_id, value) AS best_value,
           nullif(corr(value, f1_score), 'NaN') AS f1_correlation
    FROM (SELECT DISTINCT run_id, trial_no, f1_score, entry.key AS parameter,
                 try_cast(entry.value AS DOUBLE) AS value
          FROM (SELECT *, unnest(params) AS entry FROM ({_RANKED})))
    WHERE parameter IS NOT NULL AND isfinite(value) GROUP BY parameter"""
