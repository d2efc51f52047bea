"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data must never be dropped, so watermarks are not used. Records are deduplicated using Spark's
on-disk state store, which keeps one small entry per ID. All other state is kept in the job's output
tables, sorted by key so that each micro-batch reads only the key ranges it affects. Every write is
keyed by batch ID, so replaying a batch after a restart is idempotent.

By default, a job processes all available data and returns its output table. Rerun it with the same
``output_dir`` to resume, or pass a trigger interval as ``every`` (such as ``"1 hour"``) to keep it
running.
"""

from modelyard.streaming.accuracy import outcome_accuracy_stream
from modelyard.streaming.customers import bank_upsert_stream
from modelyard.streaming.demand import demand_lag_stream
from modelyard.streaming.metrics import latest_metrics_stream
from modelyard.streaming.monitor import hourly_monitor_stream, log_monitoring_metrics
from modelyard.streaming.quality import quality_gate_stream
from modelyard.streaming.serving import serve_model_stream, serve_requests_stream

__all__ = [
    "bank_upsert_stream",
    "demand_lag_stream",
    "hourly_monitor_stream",
    "latest_metrics_stream",
    "log_monitoring_metrics",
    "outcome_accuracy_stream",
    "quality_gate_stream",
    "serve_model_stream",
    "serve_requests_stream",
]
