"""Explicit schemas for tables that are streamed, parsed from text or created from scratch."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_STRING_MAP = MapType(_STRING, _STRING)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CSV_LINES = _schema(line_id=_LONG, file_name=_STRING, line_no=_LONG, line_text=_STRING)

BANK_CUSTOMERS = _schema(
    row_no=_LONG,
    customer_id=_LONG,
    surname=_STRING,
    credit_score=_LONG,
    geography=_STRING,
    gender=_STRING,
    age=_LONG,
    tenure=_LONG,
    balance=_DOUBLE,
    products=_LONG,
    has_card=_LONG,
    is_active=_LONG,
    salary=_DOUBLE,
    card_tier=_STRING,
    branch=_STRING,
    joined_on=_STRING,
    exited=_LONG,
)

# The registered model whose endpoint writes the prediction log.
CHURN_MODEL = "churn_model"

# Input features shared by all churn models: four numeric and four categorical.
CHURN_NUMERIC_FEATURES = ("age", "tenure", "monthly_charges", "total_charges")
CHURN_CATEGORICAL_FEATURES = (
    "contract_type",
    "payment_method",
    "tech_support",
    "online_backup",
)
CHURN_FEATURES = CHURN_NUMERIC_FEATURES + CHURN_CATEGORICAL_FEATURES

PREDICTION_LOG = _schema(
    prediction_id=_LONG,
    subscriber_id=_LONG,
    model_version=_LONG,
    predicted_at=_TIMESTAMP,
    logged_at=_TIMESTAMP,
    age=_DOUBLE,
    tenure=_LONG,
    monthly_charges=_DOUBLE,
    total_charges=_DOUBLE,
    contract_type=_LONG,
    payment_method=_LONG,
    tech_support=_LONG,
    online_backup=_LONG,
    score=_DOUBLE,
    prediction=_LONG,
)

PREDICTION_OUTCOMES = _schema(
    prediction_id=_LONG, outcome=_LONG, observed_at=_TIMESTAMP
)

SCORING_REQUESTS = _schema(
    request_id=_LONG, received_at=_TIMESTAMP, model_uri=_STRING, body=_STRING
)

STORE_DEMAND = _schema(
    report_id=_LONG,
    store_id=_LONG,
    sale_date=DateType(),
    average_temperature=_DOUBLE,
    rainfall=_DOUBLE,
    holiday=_LONG,
    price_per_kg=_DOUBLE,
    promo=_LONG,
    demand=_DOUBLE,
    reported_at=_TIMESTAMP,
)

EXPERIMENTS = _schema(
    experiment_id=_STRING,
    experiment_name=_STRING,
    artifact_location=_STRING,
    lifecycle_stage=_STRING,
    creation_time=_LONG,
    last_update_time=_LONG,
    tags=_STRING_MAP,
)

TRAINING_RUNS = _schema(
    run_id=_STRING,
    experiment_id=_STRING,
    run_name=_STRING,
    status=_STRING,
    lifecycle_stage=_STRING,
    start_time=_TIMESTAMP,
    end_time=_TIMESTAMP,
    params=_STRING_MAP,
    tags=_STRING_MAP,
    model_path=_STRING,
    registered_name=_STRING,
    signature=_STRING_MAP,
    intercept=_DOUBLE,
    weights=MapType(_STRING, _DOUBLE),
    trees=ArrayType(
        ArrayType(_schema(feature=_STRING, threshold=_DOUBLE, churn_share=_DOUBLE))
    ),
)

RUN_METRICS = _schema(
    run_id=_STRING,
    metric_key=_STRING,
    metric_value=_DOUBLE,
    step=_LONG,
    logged_at=_TIMESTAMP,
)

MODEL_VERSIONS = _schema(
    model_name=_STRING,
    model_version=_LONG,
    run_id=_STRING,
    source_uri=_STRING,
    stage=_STRING,
    created_at=_TIMESTAMP,
    tags=_STRING_MAP,
)
