"""Test helpers for comparing results, running reference SQL and overriding Spark config."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.tables import SCHEMAS

# Disable AQE coalescing so that small tables span several shuffle partitions, as large ones do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def run_ahead(
    request, parameter: str, action: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``action`` concurrently for each value of ``parameter`` in the module's selected tests.

    Jobs on small tables are dominated by Spark scheduling overhead, so concurrency saves minutes.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    test_params = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    values = dict.fromkeys(
        params[parameter] for params in test_params if parameter in params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {value: pool.submit(action, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, value if _is_exactly_comparable(value) else 0)
        for value in row
    ]
    float_key = [
        round(value, 7) for value in row if isinstance(value, float) and value == value
    ]
    return exact_key, float_key


def _is_exactly_comparable(value) -> bool:
    return not (value is None or isinstance(value, (float, list, dict)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1.1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=_sort_key), strict=True
    ):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), _sorted_rows(expected))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by pairwise comparison of positive and negative examples."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by scan nodes after data skipping. The plan must have no joins."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(metric.apply("numOutputRows").value() for metric in metrics)


def drop_shuffle_outputs(spark: SparkSession) -> int:
    """Unregister all shuffle map outputs and return the number removed."""
    env = spark._jsc.sc().env()
    tracker = env.mapOutputTracker()

    def count_map_outputs() -> int:
        shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
        return sum(
            tracker.getNumAvailableOutputs(int(shuffle_id))
            for shuffle_id in shuffle_ids
        )

    initial_count = count_map_outputs()
    tracker.removeOutputsOnExecutor(env.executorId())
    assert count_map_outputs() == 0
    return initial_count
