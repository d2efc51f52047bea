"""Ingestion of CSV files whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.csv_files import read_csv_inferred_strict
from modelyard.sources.tables import replace_table

__all__ = ["ingest_csv"]

GOLDEN_TABLE = "data_table"


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    table_name: str = GOLDEN_TABLE,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite a golden table from CSV files with an inferred schema and return the new table.

    Column names come from the header. A column is ``bigint`` if all its values are integers,
    ``double`` if all non-missing values are numeric, and ``string`` otherwise. Missing input,
    mismatched headers or records with the wrong field count raise an error and leave the existing
    table unchanged. Set ``multiline`` if quoted fields contain line breaks.
    """
    return replace_table(
        read_csv_inferred_strict(spark, input_path, multiline), output_dir, table_name
    )
