"""Rule-based churn and demand baselines that require no training."""

from __future__ import annotations

from pyspark.sql import Column

from modelyard.functions.numeric import linear_score

# Churn log-odds at the pivot age with all other features at zero, and the feature coefficients.
_CHURN_INTERCEPT = -2.0
_CHURN_PIVOT_AGE = 65
_CHURN_WEIGHTS = {
    "age": -0.04,
    "tenure": -0.2,
    "monthly_charges": 0.01,
    "contract_type": -0.8,
    "tech_support": -0.4,
}

# Baseline daily demand, the feature coefficients, and the growth rate per calendar year.
BASE_DEMAND = 1000.0
_DEMAND_WEIGHTS = {
    "price_per_kg": -50.0,
    "harvest": 50.0,
    "promo_flag": 200.0,
    "weekend": 300.0,
}
YEARLY_INFLATION = 0.03

# Months in which a harvest season starts, and months in which stores always run a promotion.
HARVEST_MONTHS = (3,)
PROMOTION_MONTHS = (4, 10)


def churn_log_odds() -> Column:
    """Return the log-odds that a subscriber churns; null if any input is missing."""
    intercept = _CHURN_INTERCEPT - _CHURN_WEIGHTS["age"] * _CHURN_PIVOT_AGE
    return linear_score(intercept, _CHURN_WEIGHTS)


def expected_demand(base: float = BASE_DEMAND) -> Column:
    """Return expected daily demand before inflation; null if any input is missing."""
    return linear_score(base, _DEMAND_WEIGHTS)
