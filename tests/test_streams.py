"""Tests for streaming queries that receive late and duplicate records across restarts."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.catalog import discover_jobs
from kerbside.domain import CASUALTY_KEY
from kerbside.plans import streams
from kerbside.plans.inputs import read_code_book
from kerbside.sources.tables import SCHEMAS, read_table, create_summary_table
from kerbside.sources.versioned import VersionedTable
from kerbside.streaming.counterparts import (
    EXTRACT_COLUMNS,
    CounterpartUpdater,
    build_key_range_filter,
)
from kerbside.streaming.deliveries import (
    ParquetStreamSource,
    run_available_now,
    build_parquet_sink,
)
from kerbside.streaming.monitoring import WEEK_KEY, build_upsert_sink, weekly_precision
from kerbside.streaming.registers import (
    join_cyclist_casualties,
    deduplicate_and_format_accidents,
)
from tests.helpers import rows, count_scanned_rows, settings

EARLY = dt.datetime(2019, 1, 1)
LATE = dt.datetime(2023, 1, 1)


@pytest.fixture
def deliver(spark):
    def write_file(source: ParquetStreamSource, *records: tuple) -> None:
        df = create_summary_table(spark, records, source.schema)
        df.coalesce(1).write.mode("append").parquet(source.folder)

    return write_file


def test_deduplicates_accidents_across_restarts(spark, tiny_dir, tmp_path, deliver):
    source = ParquetStreamSource(
        f"{tmp_path}/in", "accident_index string, light_conditions string"
    )
    code_book = read_code_book(spark, tiny_dir)
    for records in ([("a", "1"), ("a", "1")], [("b", "77"), ("a", "1")]):
        deliver(source, *records)
        sink = build_parquet_sink(
            deduplicate_and_format_accidents(source.stream(spark), code_book),
            f"{tmp_path}/out",
        )
        run_available_now(sink, f"{tmp_path}/state")
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("a", "Daylight"),
        ("b", "77"),
    ]


def test_stream_join_matches_records_years_apart_in_either_order(
    spark, tiny_dir, tmp_path, deliver
):
    common_fields = (
        "accident_index string, vehicle_reference bigint, received_at timestamp_ntz"
    )
    vehicles = ParquetStreamSource(
        f"{tmp_path}/v", f"{common_fields}, vehicle_type string"
    )
    casualty_fields = "casualty_reference bigint, casualty_severity string"
    casualties = ParquetStreamSource(
        f"{tmp_path}/c", f"{common_fields}, {casualty_fields}"
    )
    code_book = read_code_book(spark, tiny_dir)

    def run_and_collect() -> list[tuple]:
        cyclists = join_cyclist_casualties(
            vehicles.stream(spark), casualties.stream(spark), code_book
        )
        run_available_now(
            build_parquet_sink(cyclists, f"{tmp_path}/out"), f"{tmp_path}/state"
        )
        return rows(spark.read.parquet(f"{tmp_path}/out"))

    deliver(vehicles, ("a", 1, LATE, "1"), ("c", 1, LATE, "1"), ("c", 2, LATE, "2"))
    deliver(
        casualties,
        ("b", 1, LATE, 1, "3"),
        ("c", 1, LATE, 1, "2"),
        ("c", None, LATE, 3, "1"),
    )
    assert run_and_collect() == [("c", 1, 1, "Serious", LATE)]
    deliver(vehicles, ("b", 1, EARLY, "1"), ("c", 1, LATE, "1"))
    deliver(
        casualties,
        ("a", 1, EARLY, 1, "1"),
        ("c", 1, LATE, 1, "2"),
        ("c", 2, LATE, 2, "1"),
    )
    assert run_and_collect() == [
        ("a", 1, 1, "Fatal", LATE),
        ("b", 1, 1, "Slight", LATE),
        ("c", 1, 1, "Serious", LATE),
    ]


def test_late_hgv_replaces_car_as_counterpart_even_when_batch_is_replayed(
    spark, tmp_path, deliver
):
    schema = """accident_index string, vehicle_reference bigint, casualty_reference bigint,
        number_of_vehicles int, vehicle_type string, casualty_severity string"""
    source = ParquetStreamSource(f"{tmp_path}/in", schema)
    table = VersionedTable(spark, f"{tmp_path}/out", CASUALTY_KEY)
    updater = CounterpartUpdater(
        VersionedTable(spark, f"{tmp_path}/seen", EXTRACT_COLUMNS), table
    )

    def run_and_collect(handler=updater) -> list[tuple]:
        run_available_now(
            source.stream(spark).writeStream.foreachBatch(handler), f"{tmp_path}/state"
        )
        return rows(table.read().select("casualty_reference", "vehicle_subtype"))

    def update_then_fail(batch_df, batch_id) -> None:
        updater(batch_df, batch_id)
        raise InterruptedError

    deliver(source, ("a", 1, 1, 3, "Pedal cycle", "Fatal"))
    assert run_and_collect() == []
    deliver(source, ("a", 2, None, 3, "Car", None))
    assert run_and_collect() == [(1, "5. Car")]
    deliver(
        source, ("a", 3, None, 3, "Goods vehicle", None), ("a", 2, None, 3, "Car", None)
    )
    with pytest.raises(StreamingQueryException):
        run_and_collect(update_then_fail)
    assert run_and_collect() == [(1, "1. HGV")]


def test_pile_up_history_keeps_only_cyclists_and_counterpart_candidates(
    spark, tmp_path
):
    schema = """accident_index string, vehicle_reference bigint, casualty_reference bigint,
        number_of_vehicles int, vehicle_type string, casualty_severity string"""
    types = ["Pedal cycle", *["Car"] * 500, "Goods vehicle"]
    records = [
        ("a", n, n, len(types), vehicle_type, "Slight")
        for n, vehicle_type in enumerate(types, start=1)
    ]
    history = VersionedTable(spark, f"{tmp_path}/seen", EXTRACT_COLUMNS)
    table = VersionedTable(spark, f"{tmp_path}/out", CASUALTY_KEY)
    CounterpartUpdater(history, table)(create_summary_table(spark, records, schema), 0)
    assert rows(history.read().select("vehicle_reference")) == [(1,), (2,), (502,)]
    assert rows(table.read().select("casualty_reference", "counterpart_reference")) == [
        (1, 502)
    ]


def test_single_late_row_does_not_trigger_full_history_scan(spark, tmp_path):
    def generate_keys(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "format_string('%06d', id) AS accident_index"
        )

    history = VersionedTable(spark, str(tmp_path), ["accident_index"], merge_width=2)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        for parity in (0, 1):
            history.upsert(
                generate_keys(0, 60_000)
                .filter(f"accident_index % 2 = {parity}")
                .repartition(2)
            )
    batch_df = generate_keys(59_000, 60_000).union(generate_keys(7, 8))
    filtered_df = history.read_unmerged().filter(
        build_key_range_filter(batch_df, "accident_index")
    )
    assert rows(filtered_df) == rows(batch_df)
    assert 0 < count_scanned_rows(filtered_df.select("*")) <= 6_000


def test_job_ingests_new_files_from_source_directory(spark, tiny_dir, tmp_path):
    scores = read_table(spark, tiny_dir, "model_scores")
    for parity in (0, 1):
        batch_df = scores.filter(f"score_id % 2 = {parity}")
        batch_df.write.mode("append").parquet(f"{tmp_path}/in/model_scores")
        weekly_df = streams.stream_model_precision(
            spark, "unused", f"{tmp_path}/out", f"{tmp_path}/in"
        )
    assert rows(weekly_df) == rows(weekly_precision(scores))
    assert (
        "RocksDBStateStoreProvider"
        in Path(tmp_path, "out/checkpoint/offsets/0").read_text()
    )


def test_late_score_is_aggregated_into_its_event_time_week(spark, tmp_path, deliver):
    source = ParquetStreamSource(f"{tmp_path}/in", SCHEMAS["model_scores"])
    table = VersionedTable(spark, f"{tmp_path}/out", WEEK_KEY)
    sunday = dt.datetime(2023, 1, 8, 23, 59)
    june = dt.datetime(2023, 6, 5)
    true_positive = (1, "m", "Fatal", None, 0.9, sunday)
    false_negative = (2, "m", "Fatal", None, 0.75, june)
    false_positive = (3, "m", "Slight", None, 0.8, sunday)
    for records in ([true_positive, false_negative], [false_positive, true_positive]):
        deliver(source, *records)
        run_available_now(
            build_upsert_sink(weekly_precision(source.stream(spark)), table),
            f"{tmp_path}/state",
        )
    assert rows(table.read()) == [
        ("m", dt.date(2023, 1, 2), 2, 2, 1, 0.5),
        ("m", dt.date(2023, 6, 5), 1, 0, 0, 0.0),
    ]


@pytest.mark.parametrize("job", discover_jobs(streams).values())
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, tiny_dir, tmp_path, job
):
    def count_committed_batches() -> int:
        return len(list(Path(tmp_path, "checkpoint", "commits").glob("[0-9]*")))

    first_run = rows(job(spark, tiny_dir, str(tmp_path)))
    assert count_committed_batches() == 3
    assert rows(job(spark, tiny_dir, str(tmp_path))) == first_run
    assert count_committed_batches() == 3
