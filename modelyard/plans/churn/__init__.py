"""Subscription churn: feature engineering, training, validation and scoring."""

from modelyard.plans.churn.contest import best_model_of_any_kind
from modelyard.plans.churn.features import (
    approx_outlier_fences,
    churn_feature_table,
    fill_missing_values,
    train_test_split,
)
from modelyard.plans.churn.scoring import (
    best_model_batch_score,
    churn_risk_score,
    revalidate_top_runs,
)
from modelyard.plans.churn.training import (
    churn_forest_importance,
    churn_lifecycle,
    compare_classifiers,
)
from modelyard.plans.churn.validation import (
    holdout_metrics_by_segment,
    holdout_validation_report,
    validate_model,
    validate_on_subscribers,
    validate_saved_pipeline,
)

__all__ = [
    "approx_outlier_fences",
    "best_model_batch_score",
    "best_model_of_any_kind",
    "churn_feature_table",
    "churn_forest_importance",
    "churn_lifecycle",
    "churn_risk_score",
    "compare_classifiers",
    "fill_missing_values",
    "holdout_metrics_by_segment",
    "holdout_validation_report",
    "revalidate_top_runs",
    "train_test_split",
    "validate_model",
    "validate_on_subscribers",
    "validate_saved_pipeline",
]
