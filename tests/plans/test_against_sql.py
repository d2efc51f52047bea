"""Tests that each job with reference SQL returns the same rows as that query in DuckDB."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from modelyard.catalog import JOBS, get_reference_sql
from modelyard.operators.quality import EmptyTableError
from tests.support import NAN, Tables, assert_matches_sql

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))

# Table name -> (non-nullable columns, columns to skew towards a single value).
REQUIRED_AND_SKEWED_COLUMNS = {
    "bank_export": ("line_id file_name line_no line_text", ""),
    "bank_customers": ("row_no", "customer_id surname branch"),
    "subscribers": ("subscriber_id", "total_charges"),
    "prediction_log": (
        "prediction_id model_version predicted_at logged_at",
        "subscriber_id age",
    ),
    "prediction_outcomes": ("prediction_id observed_at", "prediction_id"),
    "scoring_requests": ("request_id received_at", "model_uri"),
    "store_demand": ("report_id store_id sale_date reported_at", "store_id sale_date"),
    "specimens": ("specimen_id", "leaf_length"),
    "experiments": ("experiment_id experiment_name lifecycle_stage", ""),
    "training_runs": (
        "run_id experiment_id status lifecycle_stage start_time",
        "experiment_id registered_name start_time",
    ),
    "run_metrics": ("run_id metric_key metric_value step logged_at", "run_id"),
    "model_versions": ("model_name model_version stage created_at", "run_id"),
}


def inject_skew_and_nulls(
    table: pa.Table, required: list[str], skewed: list[str]
) -> list[dict]:
    """Inject skew, nulls and NaN into synthetic rows, keeping duplicate rows identical."""
    rows = table.to_pylist()
    hot_values = {name: table[name].drop_null()[0].as_py() for name in skewed}
    for row in rows:
        rand = random.Random(repr(row)).random
        for name, value in row.items():
            if name in skewed and rand() < 1 / 3:
                row[name] = hot_values[name]
            elif name not in required and rand() < 0.03:
                row[name] = None
            elif isinstance(value, float) and rand() < 0.03:
                row[name] = NAN
    return rows


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory, small_dir):
    tables = Tables(tmp_path_factory.mktemp("rough"), small_dir)
    for name, (required, skewed) in REQUIRED_AND_SKEWED_COLUMNS.items():
        rows = inject_skew_and_nulls(
            tables.sample(name), required.split(), skewed.split()
        )
        for offset in range(3):
            tables.add(name, rows[offset::3])
    return tables.dir


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir):
    tables = Tables(tmp_path_factory.mktemp("empty"), small_dir)
    for name in REQUIRED_AND_SKEWED_COLUMNS:
        tables.add(name, [])
    return tables.dir


def assert_job_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_job_matches_sql(spark, name, medium_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_skew_and_missing_values(spark, rough_dir, as_if_huge, name):
    assert_job_matches_sql(spark, name, rough_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name != "bank_daily_refresh"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


def test_daily_refresh_raises_on_empty_export(spark, empty_dir):
    with pytest.raises(EmptyTableError):
        JOBS["bank_daily_refresh"](spark, empty_dir)
