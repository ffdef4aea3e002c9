"""Tests that results are unchanged after shuffle files are lost, as on executor failure."""

import pytest

from kerbside.llm import queries
from tests.helpers import NO_COALESCE_CONF, drop_shuffle_outputs, rows, settings


@pytest.mark.parametrize(
    "audit", [queries.repeated_passages, queries.benchmark_overlap, queries.source_mix]
)
def test_recomputation_after_shuffle_loss_is_deterministic(spark, tiny_dir, audit):
    with settings(spark, NO_COALESCE_CONF):
        result = audit(spark, tiny_dir)
        expected = rows(result)
        assert drop_shuffle_outputs(spark) > 0
        assert rows(result) == expected
