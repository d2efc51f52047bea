"""Jobs that score requests and logged traffic with saved models."""

from modelyard.plans.serving.batch import (
    saved_model_rescore,
    score_table,
    score_with_best_model,
    score_with_pickled_model,
    serving_features_from_training_stats,
    shadow_score_staging,
    stored_forest_score,
)

__all__ = [
    "saved_model_rescore",
    "score_table",
    "score_with_best_model",
    "score_with_pickled_model",
    "serving_features_from_training_stats",
    "shadow_score_staging",
    "stored_forest_score",
]
