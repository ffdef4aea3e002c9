"""Tests for stored tables: upserts, yearly loads and interrupted writes."""

from pathlib import Path

import pytest

from kerbside.plans import vehicle_files, yearly_loads
from kerbside.sources import versioned
from kerbside.sources.tables import create_summary_table
from kerbside.sources.versioned import VersionedTable, Versions
from kerbside.sources.yearly import YearlyTables
from tests.helpers import rows


@pytest.fixture
def pairs(spark):
    return lambda *values: create_summary_table(
        spark, values, "id int, accident_year int"
    )


def _get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_latest_upsert_wins_and_compaction_preserves_rows(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    assert not table.exists()
    table.replace(pairs((1, 2019), (2, 2019)))
    initial_snapshot = table.read()
    table.upsert(pairs((2, 2020), (3, 2020)))
    table.upsert(pairs((3, None)))
    assert rows(table.read()) == [(1, 2019), (2, 2020), (3, None)]
    table.compact()
    assert rows(table.read()) == [(1, 2019), (2, 2020), (3, None)]
    assert rows(initial_snapshot) == [(1, 2019), (2, 2019)]


def test_accumulated_upserts_are_merged_automatically(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["id"], merge_width=2)
    table.replace(pairs((9, 2000), (0, 2000)))
    for i in range(5):
        table.upsert(pairs((i % 3, 2020 + i)))
    assert rows(table.read()) == [(0, 2023), (1, 2024), (2, 2022), (9, 2000)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_refresh_rewrites_only_corrected_year_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    def refresh() -> list[tuple]:
        return rows(yearly_loads.refresh_cycle_extract(spark, tiny_dir, str(tmp_path)))

    first_run = refresh()
    initial_mtimes = _get_file_mtimes(tmp_path)
    version_counts = [
        len(list(tmp_path.rglob(f"stored_year={year}"))) for year in range(2019, 2023)
    ]
    assert version_counts == [1, 2, 1, 1]
    assert refresh() == [
        (*row[:-1], "unchanged") for row in first_run if row[-1] != "deleted"
    ]
    assert _get_file_mtimes(tmp_path) == initial_mtimes


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(pairs((1, 2019)))

    def write_then_fail(path: str) -> None:
        pairs((1, 1999)).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Versions(spark, str(tmp_path)).publish(write_then_fail)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).selectExpr("id", "int(raise_error('stopped')) accident_year")
        )
    assert rows(table.read()) == [(1, 2019)]
    table.upsert(pairs((2, 2020)))
    assert rows(table.read()) == [(1, 2019), (2, 2020)]


def test_reloading_a_year_leaves_other_years_unchanged(spark, tmp_path, pairs):
    store = YearlyTables(spark, str(tmp_path))
    store.load(
        {"pairs": pairs((1, 2019), (2, 2020), (3, 2021), (5, None))}, [2019, 2020, 2021]
    )
    initial_mtimes = _get_file_mtimes(tmp_path)
    initial_snapshot = store.read("pairs")
    store.load({"pairs": pairs((9, 2019), (4, 2020))}, [2020, 2021])
    assert rows(store.read("pairs")) == [(1, 2019), (4, 2020)]
    assert _get_file_mtimes(tmp_path).items() > initial_mtimes.items()
    assert rows(initial_snapshot) == [(1, 2019), (2, 2020), (3, 2021)]


def test_load_is_atomic_across_years_and_tables(spark, tmp_path, pairs, monkeypatch):
    store = YearlyTables(spark, str(tmp_path))
    years = [2019, 2020]
    old_df = pairs((1, 2019), (2, 2020))
    new_df = pairs((3, 2019), (4, 2020))
    store.load({"left": old_df, "right": old_df}, years)

    def read_tables() -> list[list[tuple]]:
        return [rows(store.read(name)) for name in ("left", "right")]

    failing_second_year_df = spark.range(2019, 2021, numPartitions=2).selectExpr(
        "IF(id = 2019, 3, raise_error('stopped')) AS id", "int(id) AS accident_year"
    )
    with pytest.raises(Exception, match="stopped"):
        store.load({"left": new_df, "right": failing_second_year_df}, years)
    assert read_tables() == [rows(old_df)] * 2

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versioned, "create_marker", lambda *_: 1 / 0)
        store.load({"left": new_df, "right": new_df}, years)
    assert read_tables() == [rows(old_df)] * 2

    store.load({"left": new_df, "right": new_df}, years)
    assert read_tables() == [rows(new_df)] * 2


def test_reloading_vehicles_creates_no_duplicates(spark, tiny_dir, tmp_path):
    first_run = rows(vehicle_files.load_vehicle_years(spark, tiny_dir, str(tmp_path)))
    vehicle_files.load_vehicle_years(spark, tiny_dir, str(tmp_path), years=[2020])
    assert (
        rows(YearlyTables(spark, f"{tmp_path}/vehicles").read("vehicles")) == first_run
    )


def test_upserting_same_files_is_idempotent(spark, tiny_dir, tmp_path):
    first_run = vehicle_files.upsert_reissued_vehicles(spark, tiny_dir, str(tmp_path))
    second_run = vehicle_files.upsert_reissued_vehicles(spark, tiny_dir, str(tmp_path))
    assert rows(second_run.drop("outcome")) == rows(first_run.drop("outcome"))
    assert ("updated",) in rows(first_run.select("outcome"))
    assert rows(second_run.select("outcome").distinct()) == [
        ("confirmed",),
        ("untouched",),
    ]
