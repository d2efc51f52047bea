"""Tests that the read cost of a small micro-batch with late data stays flat as history grows."""

from datetime import datetime, timedelta

import pytest

from modelyard.catalog import JOBS, get_reference_sql
from modelyard.streaming import sinks
from tests.support import Tables, assert_matches_sql, logged_events, records_read

START = datetime(2025, 1, 1)
DAYS_PER_STORE = 50


def made_up_row(number):
    """Build a synthetic row for any streaming source. Timestamps cycle over the same ten hours."""
    event_time = START + timedelta(hours=number % 10)
    store_id, day_offset = divmod(number, DAYS_PER_STORE)
    return {
        **dict.fromkeys(["prediction_id", "request_id", "report_id"], number),
        **dict.fromkeys(["predicted_at", "observed_at", "received_at"], event_time),
        "prediction": number % 2,
        "outcome": 0,
        "store_id": store_id,
        "sale_date": START.date() + timedelta(days=day_offset),
        "demand": float(number),
    }


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("demand_lag_stream", ["store_demand"]),
        ("hourly_monitor_stream", ["prediction_log", "prediction_outcomes"]),
        ("outcome_accuracy_stream", ["prediction_log", "prediction_outcomes"]),
        ("quality_gate_stream", ["prediction_log"]),
        ("serve_requests_stream", ["scoring_requests"]),
    ],
)
def test_records_read_stay_flat_when_history_grows_tenfold(
    spark, small_dir, tmp_path, monkeypatch, name, streamed
):
    def measure_records_read(history_size):
        tables = Tables(tmp_path / f"in{history_size}", small_dir)
        output_dir = f"{tmp_path}/{history_size}"
        tables.copy("subscribers")
        for unused_table in ("training_runs", "model_versions"):
            tables.add(unused_table, [])
        for table_name in streamed:
            tables.add(table_name, map(made_up_row, range(history_size)))
        JOBS[name](spark, tables.dir, output_dir)

        corrected_row = {
            **made_up_row(7),
            "outcome": 1,
            "report_id": 2 * history_size,
            "demand": -1.0,
        }
        for table_name in streamed:
            tables.add(table_name, [corrected_row, made_up_row(history_size)])
        with logged_events(spark, tmp_path / f"events{history_size}") as events:
            result = JOBS[name](spark, tables.dir, output_dir)
        assert_matches_sql(result, get_reference_sql(JOBS[name]), tables.dir)
        return records_read(events)

    monkeypatch.setattr(sinks, "PAGE_ROWS", 100)
    baseline_reads = measure_records_read(5_000)
    scaled_reads = measure_records_read(50_000)
    assert 0 < scaled_reads <= 1.2 * baseline_reads < 5_000
