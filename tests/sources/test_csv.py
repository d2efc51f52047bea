"""Tests for CSV file I/O and line-level ingestion. All data, valid or malformed, is synthetic."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.session import setting
from modelyard.sources.csv_files import (
    read_csv,
    read_parquet_or_csv,
    read_csv_inferred,
    write_csv,
)
from modelyard.sources.csv_lines import (
    accepted_records,
    infer_file_schemas,
    parse_lines,
    read_lines,
)
from tests.support import NAN, assert_rows, table

EDGE_CASE_TEXT = st.text(
    st.sampled_from(list('a ,"\\\n\r\t#\0\ufeff\u2028é')), max_size=5
)


def make_lines_df(spark, **files):
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return table(spark, rows, "file_name string, line_no bigint, line_text string")


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.floats(allow_nan=False), EDGE_CASE_TEXT),
        min_size=60,
    )
)
@example(
    [
        ("NA", 1e-320, "null"),
        ("a\r\nb", 0.1, "007"),
        ('""', -0.0, "\\"),
        ("\r", 1e22, "a\r"),
    ]
)
@example([("#a", 0.5, " b "), ("\ufeffc", 1.0, '"\0'), ("\t", 2.0, "\\")])
def test_csv_round_trip_preserves_values(spark, output_dir, rows):
    df = table(spark, rows, "a string, v double, b string")
    write_csv(df, output_dir)
    actual = read_csv(spark, output_dir, df.schema, multiline=True).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((a or None, v, b or None)) for a, v, b in rows
    )


def test_write_csv_writes_header_doubled_quotes_and_empty_fields(spark, tmp_path):
    df = table(spark, [('say "hi"', NAN, "")], "a string, v double, b string")
    write_csv(df.coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == 'a,v,b\n"say ""hi""",,\n'


def test_schema_inference_uses_all_rows(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text(
        'n,gap,a.b,day,word\n1,2,1e3,2025-01-01,3\n" 2",NA,.5,2025-01-02,"x,""y"""\n'
    )
    df = read_csv_inferred(spark, str(path))
    assert (
        " ".join(dtype for _, dtype in df.dtypes)
        == "bigint bigint double string string"
    )
    assert_rows(
        df, [(1, 2, 1e3, "2025-01-01", "3"), (2, None, 0.5, "2025-01-02", 'x,"y"')]
    )


def test_large_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text("n,word\n" + '1,"a,b"\n' * 2_000)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        sizes = (
            read_csv_inferred(spark, str(path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(sizes) > 2 and sum(size for _, size in sizes) == 2_000


def test_multiline_output_respects_rows_per_file(spark, tmp_path):
    df = spark.range(10, numPartitions=1).withColumn("note", F.lit("a\nb"))
    write_csv(df, str(tmp_path), rows_per_file=3)
    assert len(list(tmp_path.glob("*.csv"))) == 4
    assert_rows(read_csv_inferred(spark, str(tmp_path), multiline=True), df)


def test_schema_columns_are_cast_without_inference(spark, tmp_path):
    path = tmp_path / "input.csv"
    schema = StructType.fromDDL("n bigint, x double, absent double")
    path.write_text("key,n,x\n007,3.0,1\n8,NA,\n")
    assert_rows(
        read_parquet_or_csv(spark, str(path), schema),
        [("007", 3, 1.0), ("8", None, None)],
    )
    path.write_text("n\n3.5\n")
    with pytest.raises(NumberFormatException):
        read_parquet_or_csv(spark, str(path), schema).collect()


def test_parse_lines_assigns_status_to_every_line(spark):
    statuses = {
        "id,name,score": "header",
        "": "empty",
        '1," a,""b"" \\",1e2': "accepted",
        '"2","N/A",': "accepted",
        "3, na ,NaN": "accepted",
        '4,"open,1': "broken_quoting",
        '5,"a"b,1': "broken_quoting",
        '6,a"b,1': "broken_quoting",
        "7,a": "field_count",
        "8,a,1,": "field_count",
        " ": "field_count",
        "9.0,a,1": "wrong_type",
        "10,a,Infinity": "wrong_type",
        f"{2**63},a,1": "wrong_type",
        "NULL,a,1": "missing_key",
    }
    schema = StructType.fromDDL("id bigint, name string, score double")
    parsed = parse_lines(make_lines_df(spark, file=statuses), schema, required=["id"])
    assert dict(parsed.select("line_text", "status").collect()) == statuses
    expected = [(1, ' a,"b" \\', 100.0), (2, None, None), (3, " na ", None)]
    assert_rows(accepted_records(parsed), expected)


def test_long_quoted_field_is_not_truncated(spark):
    text = 'ab",' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    schema = StructType.fromDDL("n bigint, t string")
    parsed = parse_lines(make_lines_df(spark, file=["n,t", line]), schema)
    assert_rows(accepted_records(parsed), [(1, text)])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % line_no for line_no in range(1, 2_001))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 4_000
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_read_lines_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "absent"))


def test_schema_is_inferred_per_file(spark):
    lines = make_lines_df(
        spark,
        numbers=["a,b", '" 1 ",NA', "2,3", "x,y,z", ""],
        words=["a", str(2**63), "x"],
        bare=["a"],
        broken=['"a', "1"],
    )
    assert_rows(
        infer_file_schemas(lines),
        [
            ("numbers", 1, "a", "bigint", 2, 0),
            ("numbers", 2, "b", "double", 2, 1),
            ("words", 1, "a", "string", 2, 0),
            ("bare", 1, "a", "string", 0, 0),
        ],
    )
