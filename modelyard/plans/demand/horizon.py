"""Recursive multi-step forecasting: each forecast becomes the next day's lagged demand feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import all_of
from modelyard.models.learners import TrainingLimits
from modelyard.operators.metrics import regression_scores
from modelyard.operators.missing import drop_missing
from modelyard.operators.splitting import hold_out_where
from modelyard.plans.demand.forecasting import (
    EXPERIMENT,
    EXPERIMENT_TAGS,
    build_forest_recipe,
)
from modelyard.plans.demand.series import (
    FORECAST_FEATURES,
    REPORTED_FEATURES,
    STORE_DAY,
    build_daily_features,
)
from modelyard.plans.results import empty_without_training_rows
from modelyard.sources.tables import read_table
from modelyard.tracking.loading import Scorer, load_model
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import materialize, output_folder, staged


def _days_with_horizon(reports: DataFrame, horizon_days: int) -> DataFrame:
    """Build the daily features and flag each store's latest dates as ``in_horizon``."""
    recency_rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("sale_date"))
    )
    return build_daily_features(reports).withColumn(
        "in_horizon", recency_rank <= horizon_days
    )


def _forecast_recursively(
    daily_df: DataFrame, model: Scorer, horizon_days: int
) -> DataFrame:
    """Forecast the horizon using one row per store, appending a prediction at each step.

    The ``demands`` array is seeded with the last known demand, so its last element is always the
    lagged demand for the next step.
    """
    in_horizon = F.col("in_horizon")
    is_complete = all_of(F.col(name).isNotNull() for name in REPORTED_FEATURES)
    day_struct = F.struct("sale_date", *REPORTED_FEATURES, "weekend", "reported_demand")
    known_demand_date = F.when(
        ~in_horizon & F.col("demand").isNotNull(), F.col("sale_date")
    )
    stores = daily_df.groupBy("store_id").agg(
        F.sort_array(
            F.collect_list(F.when(in_horizon & is_complete, day_struct))
        ).alias("days"),
        F.array(F.max_by("demand", known_demand_date)).alias("demands"),
    )
    stores = stores.filter(F.col("demands")[0].isNotNull())
    for step in range(horizon_days):
        features = {
            name: F.get("days", step)[name] for name in (*REPORTED_FEATURES, "weekend")
        }
        inputs = stores.withColumns(
            {**features, "previous_days_demand": F.col("demands")[step]}
        )
        demands = F.concat("demands", F.array(F.col("prediction").cast("double")))
        stores = model.score(inputs).select(
            "store_id", "days", demands.alias("demands")
        )
    return stores.select("*", F.posexplode("days").alias("step", "day")).select(
        "store_id",
        "day.sale_date",
        F.get("demands", "step").alias("previous_demand"),
        F.get("demands", F.col("step") + 1).alias("forecast"),
        F.col("day.reported_demand").alias("demand"),
    )


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    model_uri: str,
    table_name: str = "store_demand",
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast each store's last ``horizon_days`` dates with a model tracked in ``model_dir``.

    Actual demand for those dates is returned for reference only and may be missing. Days with a
    missing reported feature are skipped, as are stores with no known demand before the horizon.
    """
    daily_df = _days_with_horizon(read_table(spark, data_dir, table_name), horizon_days)
    return _forecast_recursively(
        daily_df, load_model(spark, model_dir, model_uri).model, horizon_days
    )


@empty_without_training_rows(
    "store_id bigint, sale_date date, previous_demand double, forecast double, demand double"
)
def demand_week_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 7,
    depth: int = 6,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Train a random forest with each store's last week held out, then forecast that week.

    Errors accumulate over the horizon, so the logged metrics reflect ordering a week in advance
    better than one-step-ahead metrics, which always use the previous day's actual demand.
    """
    store = TrackingStore(spark, output_folder(spark, output_dir))
    reports = read_table(spark, data_dir, "store_demand")
    with staged(_days_with_horizon(reports, horizon_days)) as daily_df:
        history = daily_df.filter("NOT in_horizon").select(
            *STORE_DAY, *FORECAST_FEATURES, "demand"
        )
        split = hold_out_where(drop_missing(history), STORE_DAY, F.lit(False))
        experiment = Experiment(
            store, EXPERIMENT, split, regression_scores, tags=EXPERIMENT_TAGS
        )
        run, fitted_model = experiment.fit(
            "week_ahead_forest", build_forest_recipe(depth, max_bins)
        )
        store.record_run(run, {}, fitted_model.signature)
        model = load_model(spark, store.folder, run.model_uri).model
        forecasts = materialize(_forecast_recursively(daily_df, model, horizon_days))
    scored = forecasts.withColumnRenamed("forecast", "prediction")
    store.log_metrics(run.run_id, regression_scores(scored, "demand"))
    return forecasts
