"""Streaming jobs that serve scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.serving.requests import (
    addressed_runs,
    answer_with_linear_models,
    answer_with_model,
)
from modelyard.schemas import CHURN_MODEL, SCORING_REQUESTS
from modelyard.sources.tables import read_or_empty
from modelyard.streaming.runner import deduplicate_stream, read_stream, run_stream
from modelyard.streaming.sinks import AppendTable
from modelyard.tracking.loading import find_model
from modelyard.tracking.registry import PRODUCTION
from modelyard.workspace import output_folder, staged

_RESPONSE_SCHEMA = "request_id bigint, status string, response string"


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_stream(spark, data_dir, "scoring_requests", SCORING_REQUESTS)
    return deduplicate_stream(requests, "request_id")


def _read_responses(responses: AppendTable) -> DataFrame:
    df = read_or_empty(
        responses.spark, responses.folder, responses.name, _RESPONSE_SCHEMA
    )
    return df.select("request_id", "status", "response")


def serve_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each JSON request once, using the linear model that it specifies.

    Results are appended to ``responses``; a request that cannot be scored gets a status giving
    the reason. The registry is reloaded for every batch, so promotions do not require a restart.
    """
    folder = output_folder(spark, output_dir)
    responses = AppendTable(spark, folder, "responses", "received_at")

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        with staged(
            addressed_runs(requests, data_dir, "intercept", "weights")
        ) as models:
            responses.append(answer_with_linear_models(requests, models), batch_id)

    run_stream(
        _read_request_stream(spark, data_dir),
        process_batch,
        folder,
        responses.name,
        every,
    )
    return _read_responses(responses)


def serve_model_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_uri: str = f"models:/{CHURN_MODEL}/{PRODUCTION}",
    model_dir: str | None = None,
) -> DataFrame:
    """Score each JSON request once with the model at ``model_uri``, ignoring the requested model.

    This is a single-model endpoint that also supports saved pipelines and forests. The model is
    resolved for every batch from the tracking store in ``model_dir``, which defaults to
    ``data_dir``. Results are appended to ``model_responses``.
    """
    folder = output_folder(spark, output_dir)
    responses = AppendTable(spark, folder, "model_responses", "received_at")

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        resolved = find_model(spark, model_dir or data_dir, model_uri)
        responses.append(
            answer_with_model(requests, resolved.model if resolved else None), batch_id
        )

    run_stream(
        _read_request_stream(spark, data_dir),
        process_batch,
        folder,
        responses.name,
        every,
    )
    return _read_responses(responses)
