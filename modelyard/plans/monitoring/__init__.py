"""Model monitoring based on the prediction log and delayed ground-truth outcomes."""

from modelyard.plans.monitoring.distributions import (
    approx_daily_deciles,
    column_profile,
    exact_quartiles,
    iqr_filter,
)
from modelyard.plans.monitoring.drift import (
    daily_feature_drift,
    drift_alerts,
    hourly_prediction_drift,
)
from modelyard.plans.monitoring.outcomes import (
    append_run_metrics,
    attach_outcomes,
    binary_metrics_by_version,
    confusion_matrix_by_segment,
    distinct_outcome_rows,
    hourly_accuracy,
)
from modelyard.plans.monitoring.retraining import retrain_on_outcomes
from modelyard.plans.monitoring.subscribers import (
    first_prediction_per_subscriber,
    subscriber_score_changes,
    top_churn_risks,
)

__all__ = [
    "append_run_metrics",
    "approx_daily_deciles",
    "attach_outcomes",
    "binary_metrics_by_version",
    "column_profile",
    "confusion_matrix_by_segment",
    "daily_feature_drift",
    "distinct_outcome_rows",
    "drift_alerts",
    "exact_quartiles",
    "first_prediction_per_subscriber",
    "hourly_accuracy",
    "hourly_prediction_drift",
    "iqr_filter",
    "retrain_on_outcomes",
    "subscriber_score_changes",
    "top_churn_risks",
]
