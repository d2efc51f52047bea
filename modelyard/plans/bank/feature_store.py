"""Jobs that build the numeric feature table for model training from the golden table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.expressions import recode
from modelyard.operators.columns import drop_columns, text_columns
from modelyard.operators.encoding import encode, fit_vocabulary, fixed_vocabulary
from modelyard.operators.missing import drop_missing
from modelyard.plans.bank.ingestion import ingest, validate_table
from modelyard.plans.deliveries import GOLDEN_TABLE
from modelyard.sources.tables import read_table, replace_table, table_path
from modelyard.workspace import output_folder, staged

FEATURE_TABLE = "features_table"

# Name of the companion table that stores a feature table's vocabulary.
CODES = "codes"

# Fixed encodings for the two columns whose categories are known in advance.
FIXED_CODES = {
    "gender": {"Female": 0, "Male": 1},
    "geography": {"France": 0, "Spain": 1, "Germany": 2},
}

_PII_COLUMNS = ("customer_id", "surname")


def with_fixed_codes(customers: DataFrame) -> DataFrame:
    """Encode gender and geography using ``FIXED_CODES``. Unmapped values become null."""
    return customers.withColumns(
        {name: recode(name, codes) for name, codes in FIXED_CODES.items()}
    )


def bank_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    golden_table: str = "bank_customers",
    feature_table: str = FEATURE_TABLE,
) -> DataFrame:
    """Overwrite the feature table with the golden table's complete rows, encoding string columns.

    Surnames and customer IDs are dropped. The vocabulary is written in the same step as the
    table, so that a model trained on it can later score raw customer records.
    """
    folder = output_folder(spark, output_dir)
    complete = drop_missing(read_table(spark, data_dir, golden_table))
    mapped = with_fixed_codes(drop_columns(complete, _PII_COLUMNS))
    string_cols = text_columns(mapped)
    codes = fit_vocabulary(mapped, string_cols).unionByName(
        fixed_vocabulary(spark, FIXED_CODES)
    )
    with staged(codes) as vocabulary:
        features = encode(mapped, vocabulary, string_cols)
        return replace_table(features, folder, feature_table, {CODES: vocabulary})


def refresh(
    spark: SparkSession,
    input_path: str,
    golden_dir: str,
    feature_dir: str,
    golden_table: str = GOLDEN_TABLE,
    feature_table: str = FEATURE_TABLE,
    check_header: bool = True,
) -> DataFrame:
    """Ingest the CSV files at ``input_path``, validate the golden table and rebuild the features.

    An empty golden table fails the job and leaves the existing feature table unchanged. Each stage
    fully overwrites its output, so the job is safe to rerun after a failure at any point.
    """
    ingest(spark, input_path, golden_dir, golden_table, check_header)
    validate_table(spark, golden_dir, golden_table)
    return bank_feature_store(
        spark, golden_dir, feature_dir, golden_table, feature_table
    )


def bank_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline from the CSV files in ``bank_export`` to the feature table."""
    folder = output_folder(spark, output_dir)
    return refresh(
        spark, table_path(data_dir, "bank_export"), folder, folder, check_header=False
    )
