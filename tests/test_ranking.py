"""Tests for running totals, positions and quantiles over groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.operators.quantiles import exact_quantiles
from kerbside.operators.ranking import with_group_positions, with_running_totals
from kerbside.sources.tables import create_summary_table
from tests.helpers import NO_COALESCE_CONF, to_pandas, rows, settings


@pytest.fixture(
    autouse=True, params=[{}, NO_COALESCE_CONF], ids=["one range", "many ranges"]
)
def partitioning(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="module")
def table(spark):
    """Return a skewed DataFrame with one hot key, one null-key group and many small groups."""
    rng = np.random.default_rng(3)
    groups = ["hot"] * 300 + [None] * 150 + [f"g{n % 40}" for n in range(150)]
    records = zip(
        groups, rng.permutation(600).tolist(), rng.integers(0, 30, 600).tolist()
    )
    return create_summary_table(spark, records, "name string, id int, amount bigint")


def test_running_totals(table):
    result = to_pandas(with_running_totals(table, ["name"], [F.desc("id")], ["amount"]))
    amounts = result.sort_values("id", ascending=False).groupby("name", dropna=False)[
        "amount"
    ]
    assert len(result) == 600
    assert result["amount_so_far"].equals(amounts.cumsum().sort_index())
    assert result["amount_total"].equals(amounts.transform("sum").sort_index())


def test_positions_without_groups(table):
    numbered = with_group_positions(table, [], ["id"]).select(
        "id", "position", "group_size"
    )
    assert rows(numbered) == [(n, n, 600) for n in range(600)]


def test_quantiles_interpolate_like_numpy(table):
    quantiles = {"low": 0.0, "third": 1 / 3, "half": 0.5, "high": 1.0}
    result = to_pandas(exact_quantiles(table, ["name"], "amount", quantiles)).fillna(
        {"name": ""}
    )
    groups = to_pandas(table).fillna({"name": ""}).groupby("name")["amount"]
    expected = pd.DataFrame({name: groups.quantile(q) for name, q in quantiles.items()})
    assert np.allclose(
        result.set_index("name").loc[expected.index, list(quantiles)], expected
    )


def test_quantiles_ignore_nulls(spark):
    values = [("a", 1.0), ("a", 2.0), ("a", None), ("a", 3.0), ("a", 10.0), ("b", None)]
    df = create_summary_table(spark, values, "name string, x double")
    assert rows(exact_quantiles(df, ["name"], "x", {"median": 0.5})) == [
        ("a", 4, 2.5),
        ("b", 0, None),
    ]
