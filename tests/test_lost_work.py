"""Test that results are unchanged after shuffle files are lost, as happens on executor loss."""

import pytest

from kerbside.catalog import JOBS
from tests.helpers import NO_COALESCE_CONF, drop_shuffle_outputs, rows, settings


@pytest.mark.parametrize(
    "name",
    ["cyclist_casualty_table"],
)
def test_recomputation_after_shuffle_loss_is_deterministic(spark, small_dir, name):
    with settings(spark, NO_COALESCE_CONF):
        result = JOBS[name](spark, small_dir)
        expected = rows(result)
        assert drop_shuffle_outputs(spark) > 0
        assert rows(result) == expected
