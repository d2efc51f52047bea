"""Tests that streaming results are independent of arrival order, batching, crashes and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from modelyard import streaming
from modelyard.catalog import JOBS, get_reference_sql
from modelyard.operators.missing import drop_missing
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.tables import read_table
from modelyard.streaming.demand import DemandLags
from modelyard.streaming.sinks import AppendTable, MergedTable
from tests.support import assert_matches_sql, assert_rows, stopping_at

EVENTS = ["prediction_log", "prediction_outcomes"]

# Job name -> (streaming source tables, sink write before which a crash is injected).
STREAMS = {
    "bank_upsert_stream": (["bank_export"], (MergedTable, "add")),
    "demand_lag_stream": (["store_demand"], (MergedTable, "add")),
    "hourly_monitor_stream": (EVENTS, (AppendTable, "append")),
    "latest_metrics_stream": (["run_metrics"], (MergedTable, "add")),
    "outcome_accuracy_stream": (EVENTS, (MergedTable, "add", 2)),
    "quality_gate_stream": (["prediction_log"], (AppendTable, "append", 2)),
    "serve_requests_stream": (["scoring_requests"], (AppendTable, "append")),
}

NOON = datetime(2025, 1, 1, 12)


def deliver_third(tables, table_names, chunk_index):
    """Append a random third of each sample table, plus a few duplicates from the other thirds.

    The last third's modification time is backdated by a month to simulate a restored file.
    """
    for table_name in table_names:
        sample = tables.sample(table_name)
        indices = random.Random(table_name).sample(range(len(sample)), len(sample))
        tables.add(table_name, sample.take(indices[chunk_index::3] + indices[:9]))
        if chunk_index == 2:
            tables.backdate_last_file(table_name, days=30)


def delete_checkpoint_commit(output_dir, batch_id):
    """Force Spark to replay a batch, as if the job had crashed after all of the batch's writes."""
    for commit_file in Path(output_dir).glob(f"checkpoints/*/commits/*{batch_id}*"):
        commit_file.unlink()


def run_with_failures(spark, tables, output_dir, job_name):
    source_tables, crash_point = STREAMS[job_name]
    tables.copy("subscribers", "training_runs", "model_versions")
    for chunk_index in range(3):
        deliver_third(tables, source_tables, chunk_index)
        if chunk_index == 1:
            with stopping_at(*crash_point):
                JOBS[job_name](spark, tables.dir, output_dir)
        JOBS[job_name](spark, tables.dir, output_dir)
    delete_checkpoint_commit(output_dir, 2)
    result = JOBS[job_name](spark, tables.dir, output_dir)
    assert_matches_sql(result, get_reference_sql(JOBS[job_name]), tables.sample_dir)
    return result


@pytest.mark.parametrize(
    "name",
    [
        "demand_lag_stream",
        "latest_metrics_stream",
        "outcome_accuracy_stream",
        "serve_requests_stream",
    ],
)
def test_stream_recovers_from_failures(spark, tables, output_dir, name):
    run_with_failures(spark, tables, output_dir, name)


def test_quality_gate_routes_rows_exactly_once_despite_failures(
    spark, tables, output_dir
):
    run_with_failures(spark, tables, output_dir, "quality_gate_stream")
    log_df = read_table(spark, tables.sample_dir, "prediction_log").distinct()
    clean_df, incomplete_df = (
        read_table(spark, output_dir, f"{prefix}_predictions").select(log_df.columns)
        for prefix in ("clean", "incomplete")
    )
    assert_rows(clean_df, drop_missing(log_df, CHURN_FEATURES))
    assert_rows(clean_df.union(incomplete_df), log_df)


def test_monitor_alerts_exactly_once_despite_failures(spark, tables, output_dir):
    hourly_rows = run_with_failures(
        spark, tables, output_dir, "hourly_monitor_stream"
    ).collect()
    alerts = (
        read_table(spark, output_dir, "alerts").select("hour_start", "alert").collect()
    )
    alert_types = ("DATA_DRIFT_ALERT", "PREDICTION_DRIFT_ALERT")
    expected = {
        (row.hour_start, alert)
        for row in hourly_rows
        for alert in alert_types
        if row[alert.lower()]
    }
    assert expected and expected <= set(alerts)
    assert len(alerts) == len(set(alerts))


def test_monitoring_metrics_are_logged_once_and_corrected(spark, tables, output_dir):
    def log_and_get_accuracies():
        metrics = streaming.log_monitoring_metrics(spark, tables.dir, output_dir)
        return metrics.filter("metric_key = 'accuracy'").select("step", "metric_value")

    epoch_hour = (NOON - datetime(1970, 1, 1)) // timedelta(hours=1)
    tables.copy("subscribers")
    tables.add(
        "prediction_log", [{"prediction_id": 1, "predicted_at": NOON, "prediction": 1}]
    )
    tables.add(
        "prediction_outcomes", [{"prediction_id": 1, "outcome": 0, "observed_at": NOON}]
    )
    for _ in range(2):
        assert_rows(log_and_get_accuracies(), [(epoch_hour, 0.0)])
    tables.add(
        "prediction_outcomes", [{"prediction_id": 1, "outcome": 1, "observed_at": NOON}]
    )
    assert_rows(log_and_get_accuracies(), [(epoch_hour, 1.0)])
    history = read_table(spark, output_dir, "run_metrics").filter(
        "metric_key = 'accuracy'"
    )
    assert [row.metric_value for row in history.orderBy("logged_at").collect()] == [
        0.0,
        1.0,
    ]
    assert JOBS["drift_alerts"](spark, output_dir).count() == 2


def test_report_upserts_only_its_own_day_and_next_reported_day(
    spark, tables, output_dir
):
    def ingest_and_get_changed_days(batch_id, report_id, day, demand):
        row = {
            "report_id": report_id,
            "sale_date": date(2025, 1, day),
            "demand": demand,
        }
        tables.add("store_demand", [row], store_id=1)
        job = streaming.demand_lag_stream
        assert_matches_sql(
            job(spark, tables.dir, output_dir), get_reference_sql(job), tables.dir
        )
        changes = DemandLags(spark, output_dir).features.changes(
            batch_id + 1, since=batch_id
        )
        return sorted(change.sale_date.day for change in changes.collect())

    assert ingest_and_get_changed_days(0, report_id=10, day=5, demand=5.0) == [5]
    assert ingest_and_get_changed_days(1, report_id=11, day=20, demand=20.0) == [20]
    assert ingest_and_get_changed_days(2, report_id=12, day=9, demand=None) == [9, 20]
    assert ingest_and_get_changed_days(3, report_id=13, day=1, demand=1.0) == [1, 5]
    assert ingest_and_get_changed_days(4, report_id=14, day=5, demand=5.5) == [5, 9]
    assert ingest_and_get_changed_days(5, report_id=2, day=5, demand=0.0) == []


def test_outcomes_join_out_of_order_and_accept_corrections(spark, tables, output_dir):
    def add_outcome(outcome, delay):
        row = {"prediction_id": 1, "outcome": outcome, "observed_at": NOON + delay}
        tables.add("prediction_outcomes", [row])

    def run_stream():
        return streaming.outcome_accuracy_stream(spark, tables.dir, output_dir)

    tables.add("prediction_log", [])
    add_outcome(0, timedelta(0))
    assert_rows(run_stream(), [])
    tables.add(
        "prediction_log", [{"prediction_id": 1, "predicted_at": NOON, "prediction": 1}]
    )
    assert_rows(run_stream(), [(NOON, 1, 0, 0.0)])
    add_outcome(1, timedelta(hours=24))
    add_outcome(0, timedelta(hours=24, microseconds=1))
    add_outcome(0, datetime.max - NOON)
    assert_rows(run_stream(), [(NOON, 1, 1, 1.0)])


def test_running_stream_picks_up_new_files(spark, tables, output_dir):
    deliver_third(tables, ["run_metrics"], 0)
    job = streaming.latest_metrics_stream
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, tables.dir, output_dir, every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        for query in spark.streams.active:
            for chunk_index in (1, 2):
                deliver_third(tables, ["run_metrics"], chunk_index)
                query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), get_reference_sql(job), tables.sample_dir)


def test_missing_input_raises(spark, tables):
    with pytest.raises(FileNotFoundError):
        streaming.latest_metrics_stream(spark, tables.dir)
