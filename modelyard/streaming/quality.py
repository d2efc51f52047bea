"""Data quality gate that quarantines serving inputs with missing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import hour_of
from modelyard.functions.expressions import count_true
from modelyard.operators.missing import is_present
from modelyard.operators.quality import check_status
from modelyard.schemas import CHURN_FEATURES, PREDICTION_LOG
from modelyard.streaming.runner import deduplicate_stream, read_stream, run_stream
from modelyard.streaming.sinks import AppendTable, MergedTable, merge_sum
from modelyard.workspace import output_folder

_COUNT_SCHEMA = """
    hour_start timestamp_ntz, row_count bigint, incomplete_rows bigint, missing_values bigint
"""


def quality_gate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route deduplicated predictions by feature completeness and report hourly quality status.

    Complete rows go to ``clean_predictions`` and the others to ``incomplete_predictions``.
    """
    folder = output_folder(spark, output_dir)
    clean_table = AppendTable(spark, folder, "clean_predictions", "predicted_at")
    quarantine = AppendTable(spark, folder, "incomplete_predictions", "predicted_at")
    sum_by_hour = merge_sum(["hour_start"])
    hourly_counts = MergedTable(
        spark, f"{folder}/hourly_quality", _COUNT_SCHEMA, sum_by_hour
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_count = count_true(
            ~is_present(batch_df, name) for name in CHURN_FEATURES
        )
        clean_table.append(batch_df.filter(missing_count == 0), batch_id)
        quarantine.append(batch_df.filter(missing_count > 0), batch_id)
        counts = batch_df.groupBy(hour_of("predicted_at").alias("hour_start")).agg(
            F.count("*").alias("row_count"),
            F.count_if(missing_count > 0).alias("incomplete_rows"),
            F.sum(missing_count).alias("missing_values"),
        )
        hourly_counts.add(counts, batch_id)

    log = read_stream(spark, data_dir, "prediction_log", PREDICTION_LOG)
    run_stream(
        deduplicate_stream(log, "prediction_id"),
        process_batch,
        folder,
        "quality_gate",
        every,
    )
    return hourly_counts.read().withColumn(
        "quality", check_status(F.col("incomplete_rows") == 0)
    )
