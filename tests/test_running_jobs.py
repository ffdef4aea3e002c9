"""Tests for the CLI, Spark session handling and shared storage."""

from types import SimpleNamespace

import pytest

from kerbside import cli
from kerbside.catalog import JOBS
from kerbside.concurrency import run_concurrently
from kerbside.sources.paths import exists
from kerbside.workspace import scratch_area, get_shared_folder, materialize_to_parquet
from tests.helpers import settings


def test_cli_runs_default_job_given_only_input_dir(spark, tiny_dir, capsys):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main([tiny_dir])
    assert "fatal_share" in capsys.readouterr().out


def test_cli_applies_options_and_writes_outputs(spark, small_dir, tmp_path, capsys):
    job_args = ["--job", "traffic_count_sites", "--set", "box=[-90, 90, -180, 180]"]
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main([small_dir, *job_args, "--output", str(tmp_path)])
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert result.count() > JOBS["traffic_count_sites"](spark, small_dir).count()
    assert (tmp_path / "sites").is_dir()


def test_cli_lists_all_jobs(capsys):
    cli.main(["--list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


@pytest.mark.parametrize(
    "arguments",
    [[], ["in", "--job", "none"], ["in", "--set", "trees=3"], ["in", "--set", "x"]],
)
def test_cli_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize_to_parquet(spark.range(9)).inputFiles()
    )


def test_scratch_area_cleans_up_only_its_own_tables(spark, tmp_path):
    existing_df = materialize_to_parquet(spark.range(1))
    with scratch_area(spark):
        tables = [
            existing_df,
            materialize_to_parquet(spark.range(1), f"{tmp_path}/named"),
            materialize_to_parquet(spark.range(1)),
        ]
    assert [exists(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        True,
        False,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_leaves_session_config_unchanged(spark, tiny_dir):
    original_conf = dict(spark.conf.getAll)
    JOBS["stream_model_precision"](spark, tiny_dir).collect()
    assert spark.conf.getAll == original_conf


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [5, 1, 3]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
