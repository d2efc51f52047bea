"""Tests for running jobs from the command line."""

import pytest

from modelyard import cli
from modelyard.catalog import JOBS
from modelyard.models.recipe import NoTrainingRowsError
from modelyard.operators.quality import EmptyTableError
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    def parse(command):
        return cli.build_parser().parse_args(command.split())

    assert parse("demand_depth_sweep --data-dir d --depths 3 5").depths == [3, 5]
    assert parse("typed_run_params --data-dir d --strict").strict is True
    assert parse("promote_versions --data-dir d --gate 0.8").gate == 0.8
    assert parse("invent_store_demand --last-day 2025-02-03").last_day.month == 2
    assert parse("ingest --input-path a --output-dir b").table_name == "data_table"


def test_result_is_printed_or_written(spark, small_dir, output_dir, capsys):
    command = ["top_churn_risks", "--data-dir", small_dir, "--count", "2"]
    cli.main(command)
    assert "risk_rank" in capsys.readouterr().out
    cli.main([*command, "--result-path", output_dir])
    assert_rows(spark.read.parquet(output_dir).select("risk_rank"), [(1,), (2,)])


def test_empty_training_data_raises(tables):
    tables.add("subscribers", [])
    with pytest.raises(NoTrainingRowsError):
        cli.main(["churn_lifecycle", "--data-dir", tables.dir])


def test_validating_empty_table_raises(tables):
    tables.add("subscribers", [])
    with pytest.raises(EmptyTableError):
        cli.main(
            ["validate_table", "--data-dir", tables.dir, "--table-name", "subscribers"]
        )
