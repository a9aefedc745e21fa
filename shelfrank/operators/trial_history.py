"""Analyze the grid search trial log. Each search is keyed by `run_id` and `model_type`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_aggregate

_SEARCH_KEYS = ("run_id", "model_type")
_HYPERPARAMETERS = ("latent_factors", "reg_param", "learning_rate", "learning_schedule")
_NUMERIC_HYPERPARAMETERS = {
    "latent_factors": "als",
    "reg_param": "als",
    "learning_rate": "bpr",
}


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return each search's best valid trial, or nulls if none. Ties go to the earliest trial."""
    trial_struct = f"struct(loss, trial_id, {', '.join(_HYPERPARAMETERS)}, score)"
    return (
        _with_loss(trials)
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.count("*").alias("n_trials"),
            F.count("loss").alias("n_usable"),
            F.expr(f"min(if(loss IS NULL, NULL, {trial_struct})) AS best"),
        )
        .select(*_SEARCH_KEYS, "n_trials", "n_usable", "best.*")
        .drop("loss")
    )


def compute_sensitivity(trials: DataFrame) -> DataFrame:
    """Compute the win count and mean gap to the best loss for each numeric hyperparameter value."""
    valid_trials = _with_loss(trials).where("loss IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', if(model_type = '{model_type}', double({name}), NULL)"
        for name, model_type in _NUMERIC_HYPERPARAMETERS.items()
    )
    loss_per_value = (
        valid_trials.selectExpr(
            *_SEARCH_KEYS,
            "loss",
            f"stack({len(_NUMERIC_HYPERPARAMETERS)}, {stack_args}) AS (param_name, param_value)",
        )
        .where(_is_finite("param_value"))
        .groupBy(*_SEARCH_KEYS, "param_name", "param_value")
        .agg(F.count("*").alias("n_trials"), F.min("loss").alias("loss"))
    )
    best_losses = valid_trials.groupBy(*_SEARCH_KEYS).agg(
        F.min("loss").alias("best_loss")
    )
    return (
        join_aggregate(loss_per_value, best_losses, _SEARCH_KEYS)
        .groupBy("model_type", "param_name", "param_value")
        .agg(
            F.expr("sum(n_trials) AS n_trials"),
            F.expr("count(*) AS n_searches"),
            F.expr("count_if(loss = best_loss) AS n_wins"),
            F.expr("avg(loss - best_loss) AS mean_gap"),
        )
    )


def _with_loss(trials: DataFrame) -> DataFrame:
    """Add `loss` (lower is better): RMSE for ALS, negated AUC for BPR, or null if not finite."""
    loss_expr = (
        f"if({_is_finite('score')}, if(model_type = 'als', score, -score), NULL)"
    )
    return trials.where("model_type IN ('als', 'bpr')").selectExpr(
        "*", f"{loss_expr} AS loss"
    )


def _is_finite(column: str) -> str:
    # Spark orders NaN above infinity, so this also excludes NaN.
    return f"abs({column}) < double('inf')"
