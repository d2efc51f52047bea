"""Daily demand per store: data cleaning, feature engineering and forecasting."""

from modelyard.plans.demand.cleaning import (
    demand_backfill,
    store_outlier_repair,
    zscore_filter,
)
from modelyard.plans.demand.features import (
    demand_feature_table,
    demand_rule_estimate,
    latest_days_per_store,
)
from modelyard.plans.demand.forecasting import (
    demand_depth_sweep,
    demand_forecast_training,
    naive_forecast_errors,
    quality_gated_regression,
    store_linear_models,
)
from modelyard.plans.demand.horizon import demand_week_ahead_forecast, forecast_demand

__all__ = [
    "demand_backfill",
    "demand_depth_sweep",
    "demand_feature_table",
    "demand_forecast_training",
    "demand_rule_estimate",
    "demand_week_ahead_forecast",
    "forecast_demand",
    "latest_days_per_store",
    "naive_forecast_errors",
    "quality_gated_regression",
    "store_linear_models",
    "store_outlier_repair",
    "zscore_filter",
]
