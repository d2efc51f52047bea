"""Model input signatures and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from modelyard import filesystem


class SignatureError(ValueError):
    """Raised when the schema of the data to score does not match the model signature."""


def build_double_signature(names: Iterable[str]) -> StructType:
    """Build a signature with one double field per name."""
    return StructType([StructField(name, DoubleType()) for name in names])


def parse_signature(input_specs: Iterable[str]) -> StructType:
    """Parse ``name:type`` specs into a signature. A bare ``name`` defaults to double."""
    parts = (spec.partition(":") for spec in input_specs)
    fields = [
        StructField(name, DataType.fromDDL(type_ddl or "double"))
        for name, _, type_ddl in parts
    ]
    return StructType(fields)


def write_signature(spark: SparkSession, model_dir: str, signature: StructType) -> None:
    """Write the signature to the model directory as JSON."""
    filesystem.write_json(spark, f"{model_dir}/signature.json", signature.jsonValue())


def read_signature(spark: SparkSession, model_dir: str) -> StructType:
    """Read the signature from the model directory."""
    return StructType.fromJson(
        filesystem.read_json(spark, f"{model_dir}/signature.json")
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    return actual == expected


def cast_to_signature(df: DataFrame, signature: StructType) -> list[Column]:
    """Validate the schema of ``df`` and return the signature columns cast to their expected types.

    Integers are accepted for doubles, but not vice versa. Strings are never accepted for numbers.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in signature:
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].typeName()
            expected = field.dataType.typeName()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SignatureError(f"the table does not fit the model: {'; '.join(errors)}")
    return [F.col(field.name).cast(field.dataType) for field in signature]
