"""End-to-end CLI tests, from stored API responses to forecasts."""

import json

import pytest

from skyledger.cli import main
from skyledger.forecasting.models import get_max_depth, load_model
from tests.comparison import assert_matches_sql, assert_same_rows, query_reference_rows


@pytest.fixture
def skyledger(spark, tmp_path):
    """Return a CLI runner that maps each positional option name to ``tmp_path / name``."""

    def run_command(command, *path_options, **options):
        options |= {name: tmp_path / name for name in path_options}
        main(
            [command, *(f"--{name}={value}" for name, value in options.items())], spark
        )

    return run_command


def test_pipeline_runs_from_responses_to_forecasts(
    skyledger, spark, small, tmp_path, capsys
):
    responses_path = small.response_table().path
    raw_spec = f"daily:{tmp_path}/raw"
    skyledger(
        "cycle", "topic", "cleaned", "state", responses=responses_path, raw=raw_spec
    )
    for _ in range(2):
        skyledger("ingest", "state", responses=responses_path, raw=raw_spec)
    valid_count = len(query_reference_rows(small.folder, "flatten_response"))
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 2 * valid_count
    skyledger("lag", "topic", "state")
    lags = map(json.loads, capsys.readouterr().out.splitlines())
    assert {lag["waiting_messages"] for lag in lags} == {0}
    skyledger("compact", raw=raw_spec)
    skyledger("clean", "cleaned", raw=raw_spec)
    keys_df = spark.read.parquet(str(tmp_path / "cleaned")).select(
        "city", "observed_at"
    )
    query = "SELECT DISTINCT city, observed_at FROM it"
    assert_same_rows(
        keys_df, query_reference_rows(small.folder, "flatten_response", query)
    )

    skyledger("train", "cleaned", "model", depth=3)
    assert get_max_depth(load_model(str(tmp_path / "model"))) == 3
    assert "beats_baseline" in capsys.readouterr().out
    skyledger("forecast", "cleaned", "model", "output")
    forecasts_df = spark.read.parquet(str(tmp_path / "output"))
    assert (
        0
        < forecasts_df.dropna().count()
        == forecasts_df.select("city").distinct().count()
    )


def test_strict_consume_fails_on_blocked_partition(spark, small, tmp_path):
    path_args = [
        f"--topic={small.topic().path}",
        f"--raw={tmp_path}/raw",
        f"--state={tmp_path}",
    ]
    with pytest.raises(SystemExit, match="held up by a bad message"):
        main(["consume", "--strict", *path_args], spark)


def test_runs_plan_by_name(skyledger, spark, small, tmp_path):
    skyledger("run", "output", plan="reading_gaps", data=small.folder)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "output")), "reading_gaps", small.folder
    )


def test_missing_source_fails_and_leaves_target_unchanged(skyledger, small, tmp_path):
    skyledger("clean", "cleaned", raw=small.raw_table().path)
    files_before = sorted((tmp_path / "cleaned").iterdir())
    with pytest.raises(FileNotFoundError):
        skyledger("clean", "raw", "cleaned")
    assert sorted((tmp_path / "cleaned").iterdir()) == files_before
