"""Check that random forest training tasks read little more than the per-row bootstrap counts."""

from datetime import datetime, timedelta

import pytest

from modelyard.catalog import JOBS
from modelyard.plans.bank.training import NUMERIC_FEATURES
from modelyard.plans.demand.series import REPORTED_FEATURES
from modelyard.schemas import CHURN_FEATURES
from tests.support import logged_events, max_task_bytes_read

# Small enough for all rows to fit in a single task.
ROWS = 2_000
# Four bytes for each of 100 trees, plus the binned features.
MAX_BYTES_PER_ROW = 600

START = datetime(2025, 1, 1)
DAYS_PER_STORE = 100


def made_up_row(number):
    """Build a synthetic row compatible with every random forest training table."""
    store_id, day_offset = divmod(number, DAYS_PER_STORE)
    timestamp = START + timedelta(days=day_offset)
    features = [*CHURN_FEATURES, *NUMERIC_FEATURES, *REPORTED_FEATURES]
    key_columns = [
        "subscriber_id",
        "prediction_id",
        "report_id",
        "row_no",
        "customer_id",
    ]
    return {
        **dict.fromkeys(key_columns, number),
        **{name: number // (index + 1) % 3 for index, name in enumerate(features)},
        **dict.fromkeys(["churn", "outcome", "exited"], int(number % 7 < 3)),
        **dict.fromkeys(
            ["predicted_at", "logged_at", "observed_at", "reported_at"], timestamp
        ),
        **dict.fromkeys(["surname", "card_tier", "branch"], "any"),
        "geography": "France",
        "gender": "Female",
        "joined_on": "2025-01-01",
        "store_id": store_id,
        "sale_date": timestamp.date(),
        "demand": float(number % 11),
    }


@pytest.mark.parametrize(
    ("name", "inputs", "options"),
    [
        ("churn_forest_importance", ["subscribers"], {"max_depth": 4}),
        ("demand_depth_sweep", ["store_demand"], {"depths": (2, 4)}),
        ("demand_forecast_training", ["store_demand"], {"depth": 4}),
        ("demand_week_ahead_forecast", ["store_demand"], {"depth": 4}),
        ("churn_lifecycle", ["subscribers"], {"max_depth": 4}),
        ("validate_saved_pipeline", ["subscribers"], {"max_depth": 4}),
        ("best_model_of_any_kind", ["subscribers"], {"max_depth": 4}),
        ("compare_classifiers", ["subscribers"], {"max_depth": 4, "landmarks": 16}),
        (
            "retrain_on_outcomes",
            ["prediction_log", "prediction_outcomes"],
            {"max_depth": 4},
        ),
        ("bank_train_and_log", ["bank_customers"], {"max_depth": 4}),
    ],
)
def test_training_task_bytes_per_row_are_bounded(
    spark, tables, tmp_path, name, inputs, options
):
    for tracking_table in ("training_runs", "run_metrics", "model_versions"):
        tables.add(tracking_table, [])
    for table_name in inputs:
        tables.add(table_name, map(made_up_row, range(ROWS)))
    with logged_events(spark, tmp_path / "events") as events:
        assert JOBS[name](spark, tables.dir, **options).collect()
    assert 0 < max_task_bytes_read(events) < ROWS * MAX_BYTES_PER_ROW
