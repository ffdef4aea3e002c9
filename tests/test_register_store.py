"""Tests for storing co-bucketed registers, which give the same join result without a shuffle."""

import pytest
from kerbside.sources.register_store import RegisterStore
from tests.helpers import rows


@pytest.fixture(scope="module")
def registers(spark):
    """Return registers with duplicate and unmatched rows; collision 0 has a third of all vehicles."""
    accidents = spark.range(300).selectExpr(
        "string(id % 290) AS accident_index", "1 AS year"
    )
    vehicles = spark.range(900).selectExpr(
        "string(IF(id % 3 = 0, 0, id div 3)) AS accident_index",
        "id AS vehicle_reference",
        "2 year",
    )
    casualties = vehicles.filter("vehicle_reference % 2 = 0").selectExpr(
        "accident_index",
        "nullif(vehicle_reference, 4) AS vehicle_reference",
        "explode(array(1, 2, 2)) AS casualty_reference",
    )
    return [accidents, vehicles, casualties]


def test_failed_write_commits_no_registers(spark, registers, tmp_path):
    store = RegisterStore(spark, str(tmp_path))
    failing_expr = "int(raise_error('stopped')) AS age"
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            [*registers[:2], registers[2].selectExpr("*", failing_expr)], buckets=2
        )
    with pytest.raises(FileNotFoundError):
        store.joined()
