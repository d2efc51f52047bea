"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import json
import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from modelyard.workspace import create_local_df

NAN = float("nan")


def table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    values: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function to the values and return a mapping of input to output."""
    df = table(spark, ((value,) for value in values), f"value {dtype}").repartition(2)
    return dict(df.select("value", function("value")).collect())


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple[object, ...]]:
    """Sort by non-float columns first, so that rounding errors do not change the order."""

    def sort_key(row: tuple[object, ...]) -> tuple[list[str], list[str]]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence[object]] | DataFrame
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(query, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == schema.simpleString(), schema.simpleString()
    assert_rows(actual, zip(*(column.to_pylist() for column in expected.columns)))


class Tables:
    """A directory of test tables that use the schemas of the sample tables."""

    def __init__(self, folder: Path, sample_dir: str) -> None:
        self.dir = str(folder)
        self.sample_dir = sample_dir

    def sample(self, name: str) -> pa.Table:
        """Read the named sample table."""
        return pq.read_table(f"{self.sample_dir}/{name}.parquet")

    def add(
        self, name: str, rows: pa.Table | Iterable[Mapping], **defaults: object
    ) -> None:
        """Append a Parquet file to a table. Columns without a value or a default are null."""
        if not isinstance(rows, pa.Table):
            schema = pa.schema(
                field.with_nullable(True) for field in self.sample(name).schema
            )
            rows = pa.Table.from_pylist(
                [{**defaults, **row} for row in rows], schema=schema
            )
        folder = Path(self.dir) / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / "_arriving"
        pq.write_table(rows, temp_path)
        temp_path.rename(folder / f"part-{len(list(folder.iterdir())):04d}.parquet")

    def backdate_last_file(self, name: str, days: int) -> None:
        """Set the modification time of the table's latest file to ``days`` days ago."""
        mtime = time.time() - days * 24 * 3600
        os.utime(max(Path(self.dir, f"{name}.parquet").iterdir()), (mtime, mtime))

    def copy(self, *names: str) -> None:
        """Copy the named sample tables unchanged."""
        for name in names:
            self.add(name, self.sample(name))


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log during the block. The yielded list is populated on exit."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_bytes().splitlines())


def records_read(events: Iterable[dict]) -> int:
    """Return the total number of input records read by the tasks in an event log."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def max_task_bytes_read(events: Iterable[dict]) -> int:
    """Return the maximum bytes read from files and caches by any one task in an event log."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return max(metrics["Input Metrics"]["Bytes Read"] for metrics in task_metrics)


def count_table_scans(events: Iterable[dict], name: str) -> int:
    """Count the queries in an event log that scan a table's files, excluding cached reads."""

    def has_file_scan(node: dict) -> bool:
        if node["nodeName"] == "InMemoryTableScan":
            return False
        is_scan = f"{name}.parquet" in node["metadata"].get("Location", "")
        return is_scan or any(map(has_file_scan, node["children"]))

    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    return sum(has_file_scan(event["sparkPlanInfo"]) for event in start_events)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash before the given call to ``owner.method`` and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, crash_on_nth_call)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
