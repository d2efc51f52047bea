"""Tests for serving a single model as an endpoint. All request bodies are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from modelyard.models.learners import forest_classifier
from modelyard.models.preparation import MinMaxScaling
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.metrics import classification_scores
from modelyard.operators.splitting import split_rows
from modelyard.streaming import serve_model_stream, serve_requests_stream
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from tests.support import assert_rows

PRODUCTION_MODEL_URI = "models:/churn_model/Production"


def test_linear_model_endpoint_matches_per_request_routing(spark, small_dir, tables):
    tables.copy("training_runs", "model_versions")
    requests = tables.sample("scoring_requests").drop_columns("model_uri").to_pylist()
    tables.add("scoring_requests", requests, model_uri=PRODUCTION_MODEL_URI)
    responses = serve_model_stream(spark, small_dir)
    assert_rows(responses, serve_requests_stream(spark, tables.dir))
    assert not responses.filter("status = 'ok'").isEmpty()


def test_saved_pipeline_is_served_after_promotion(spark, tables, output_dir):
    def send_requests(**bodies):
        rows = [
            {"request_id": int(name[1:]), "body": body} for name, body in bodies.items()
        ]
        tables.add("scoring_requests", rows, received_at=datetime(2025, 1, 1))
        tables.backdate_last_file("scoring_requests", days=30 * len(bodies))
        return serve_model_stream(spark, tables.dir, output_dir, model_dir=output_dir)

    df = (
        spark.range(100)
        .toDF("tenure")
        .withColumn("churn", (F.col("tenure") < 50).cast("int"))
    )
    store = TrackingStore(spark, output_dir)
    experiment = Experiment(
        store, "trial", split_rows(df, ["tenure"]), classification_scores
    )
    recipe = TrainingRecipe(
        ["tenure"], "churn", forest_classifier(trees=3), [MinMaxScaling(["tenure"])]
    )
    trial = experiment.run("forest", recipe)
    send_requests(r1='{"tenure":[1]}')

    store.register(trial.run, "churn_model", "Production")
    responses = send_requests(
        r1='{"tenure":[1]}', r2='{"tenure":[1,99.0,2]}', r3='[{"tenure":1.5}]', r4="[]"
    )
    assert_rows(
        responses,
        [
            (1, "unknown_model", None),
            (2, "ok", '{"predictions":[1,0,1]}'),
            (3, "bad_feature", None),
            (4, "bad_body", None),
        ],
    )
