"""Incrementally update the latest metric values of all runs as they are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.schemas import RUN_METRICS
from modelyard.streaming.runner import read_stream, run_stream
from modelyard.streaming.sinks import MergedTable
from modelyard.tracking.history import latest_metrics
from modelyard.workspace import output_folder


def latest_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest row per run and metric. Late rows never overwrite a higher step."""
    folder = output_folder(spark, output_dir)
    table = MergedTable(
        spark, f"{folder}/latest_metrics", RUN_METRICS.toDDL(), latest_metrics
    )
    metrics = read_stream(spark, data_dir, "run_metrics", RUN_METRICS)
    run_stream(metrics, table.add, folder, "latest_metrics", every)
    return table.read()
