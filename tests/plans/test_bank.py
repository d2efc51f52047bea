"""End-to-end tests for the bank jobs. All customer data is synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from modelyard.operators.quality import EmptyTableError
from modelyard.plans import bank
from modelyard.plans.bank import feature_store
from modelyard.schemas import BANK_CUSTOMERS
from modelyard.sources.csv_lines import HeaderError
from modelyard.sources.tables import read_table, replace_table
from tests.support import assert_rows, logged_events, count_table_scans, stopping_at

HEADER = ",".join(BANK_CUSTOMERS.names)
GOOD_LINE = (
    '1,77,"Ulmer, jr.",600,Spain,Male,40,3,10.5,1,1,0,5e4,plus,0042,2020-01-01,1'
)
FEATURES = (1, 600, 1, 1, 40, 3, 10.5, 1, 1, 0, 50_000.0, 0, 0, 0, 1)


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(f"{HEADER}\n{GOOD_LINE}\n\n2,too,short\n")
    return path


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, delivery, output_dir
):
    for _ in range(2):
        bank.ingest(spark, str(delivery), output_dir)
    golden_df = read_table(spark, output_dir, "data_table")
    assert_rows(golden_df.select("surname", "branch"), [("Ulmer, jr.", "0042")])
    (rejected,) = read_table(spark, output_dir, "data_table_rejected").collect()
    assert rejected.file_name.endswith("delivery.csv")
    assert (rejected.line_no, rejected.reason) == (4, "field_count")


@pytest.mark.parametrize(
    "header", [HEADER.replace("age,tenure", "tenure,age"), "a,b", '"a']
)
def test_header_mismatch_raises_and_preserves_table(
    spark, delivery, output_dir, header
):
    bank.ingest(spark, str(delivery), output_dir)
    delivery.write_text(f"{header}\n{GOOD_LINE}\n{GOOD_LINE}\n")
    with pytest.raises(HeaderError, match="delivery.csv"):
        bank.ingest(spark, str(delivery), output_dir)
    assert read_table(spark, output_dir, "data_table").count() == 1


def test_export_is_scanned_once(spark, small_dir, tmp_path):
    with logged_events(spark, tmp_path / "events") as events:
        bank.bank_csv_ingest(spark, small_dir)
    assert count_table_scans(events, "bank_export") == 1


def test_missing_input_preserves_golden_table(spark, delivery, output_dir):
    bank.ingest(spark, str(delivery), output_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bank.ingest(spark, f"{delivery}.absent", output_dir)
    assert bank.validate_table(spark, output_dir).count() == 1


def test_empty_input_preserves_existing_features(spark, delivery, output_dir):
    bank.refresh(spark, str(delivery), output_dir, output_dir)
    delivery.write_text(f"{HEADER}\n")
    with pytest.raises(EmptyTableError):
        bank.refresh(spark, str(delivery), output_dir, output_dir)
    assert_rows(read_table(spark, output_dir, "features_table"), [FEATURES])


def test_interrupted_refresh_succeeds_on_retry(spark, delivery, output_dir):
    with stopping_at(feature_store, "encode"):
        bank.refresh(spark, str(delivery), output_dir, output_dir)
    assert_rows(bank.refresh(spark, str(delivery), output_dir, output_dir), [FEATURES])


def test_validation_raises_on_missing_table(spark, small_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bank.golden_table_validation(spark, small_dir, ["absent"])


def test_feature_store_encodes_strings_and_validates_required_columns(
    spark, small_dir, output_dir
):
    customers_df = read_table(spark, small_dir, "bank_customers")
    replace_table(customers_df.withColumn("channel", F.lit("web")), output_dir, "wider")
    features_df = bank.bank_feature_store(spark, output_dir, golden_table="wider")
    assert_rows(features_df.select("channel").distinct(), [(0,)])

    replace_table(customers_df.drop("surname"), output_dir, "narrower")
    with pytest.raises(ValueError, match="surname"):
        bank.bank_feature_store(spark, output_dir, golden_table="narrower")


def test_training_set_stores_feature_names_in_metadata(spark, small_dir):
    features_field = bank.bank_training_set(spark, small_dir).schema["features"]
    assert features_field.metadata["feature_names"] == BANK_CUSTOMERS.names[3:-1]
