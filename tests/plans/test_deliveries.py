"""Tests for ingesting CSV files with arbitrary schemas. All files are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from modelyard.plans.deliveries import ingest_csv
from modelyard.sources.tables import read_table
from tests.support import assert_rows

HEADER = "id,gap,none,padded,huge,a.b,day"


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(f"{HEADER}\n+1,2,,3,1,1e3,2025-01-01\n")
    (input_dir / "2.csv").write_text(
        f'{HEADER}\n-2,N/A,NULL, 4,{2**63},"x,""y""",null\n'
    )
    return input_dir


def test_infers_schema_from_all_files(spark, delivery, output_dir):
    golden_df = ingest_csv(spark, str(delivery), output_dir)
    types = "bigint double double string double string string".split()
    assert read_table(spark, output_dir, "data_table").dtypes == list(
        zip(HEADER.split(","), types)
    )
    first_row = (1, 2.0, None, "3", 1.0, "1e3", "2025-01-01")
    assert_rows(golden_df, [first_row, (-2, None, None, " 4", 2.0**63, 'x,"y"', None)])


@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace("id,gap", "gap,id"),
        HEADER.upper(),
        "id",
        f"{HEADER},more",
        f"{HEADER}\n1,2",
    ],
)
def test_schema_mismatch_raises_and_preserves_table(
    spark, delivery, output_dir, content
):
    ingest_csv(spark, str(delivery), output_dir)
    (delivery / "3.csv").write_text(f"{content}\n")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ingest_csv(spark, str(delivery), output_dir)
    assert read_table(spark, output_dir, "data_table").count() == 2


def test_missing_input_raises(spark, tmp_path, output_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_csv(spark, str(tmp_path / "absent"), output_dir)
