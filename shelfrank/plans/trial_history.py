"""Jobs that analyse the trial logs of past grid searches."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.trial_history import compute_sensitivity, select_best_trials
from shelfrank.sources.tables import read_table


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each logged search, by lowest RMSE or highest AUC."""
    return select_best_trials(read_table(spark, data_dir, "tuning_trials"))


def grid_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hyperparameter value's gap to the best score, to check the grid ranges."""
    return compute_sensitivity(read_table(spark, data_dir, "tuning_trials"))


_USABLE_SQL = """usable AS (
    SELECT *, CASE model_type WHEN 'als' THEN score ELSE -score END AS loss FROM tuning_trials
    WHERE model_type IN ('als', 'bpr') AND isfinite(score))"""

BEST_TRIAL_SQL = f"""
WITH {_USABLE_SQL},
searches AS (
    SELECT run_id, model_type, count(*) AS n_trials, count(*) FILTER (isfinite(score)) AS n_usable
    FROM tuning_trials WHERE model_type IN ('als', 'bpr') GROUP BY ALL),
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY run_id, model_type ORDER BY loss, trial_id) = 1)
SELECT searches.*, trial_id, latent_factors, reg_param, learning_rate, learning_schedule, score
FROM searches LEFT JOIN winners USING (run_id, model_type)
"""

GRID_SENSITIVITY_SQL = f"""
WITH {_USABLE_SQL},
gaps AS (SELECT *, loss - min(loss) OVER (PARTITION BY run_id, model_type) AS gap FROM usable),
params AS (
    SELECT *, 'latent_factors' AS param_name, latent_factors::DOUBLE AS param_value
    FROM gaps WHERE model_type = 'als'
    UNION ALL SELECT *, 'reg_param', reg_param FROM gaps WHERE model_type = 'als'
    UNION ALL SELECT *, 'learning_rate', learning_rate FROM gaps WHERE model_type = 'bpr'),
per_search AS (
    SELECT model_type, param_name, param_value, run_id, count(*) AS n, min(gap) AS gap
    FROM params WHERE isfinite(param_value) GROUP BY ALL)
SELECT model_type, param_name, param_value, sum(n)::BIGINT AS n_trials, count(*) AS n_searches,
       count(*) FILTER (gap = 0) AS n_wins, avg(gap) AS mean_gap
FROM per_search GROUP BY ALL
"""
