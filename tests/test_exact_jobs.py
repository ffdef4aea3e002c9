"""Compare each job that can be expressed in SQL with its reference query."""

import importlib
import importlib.util
import itertools

import pyarrow.parquet as pq
import pytest

from kerbside.catalog import JOB_MODULES, JOBS, discover_jobs
from kerbside.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, run_ahead


def _collect_statements() -> dict[str, str]:
    statements = {}
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            jobs_with_sql = [
                name for name in discover_jobs(module) if name.upper() in constants
            ]
            statements.update({name: constants[name.upper()] for name in jobs_with_sql})
    return statements


STATEMENTS = _collect_statements()


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Write empty input tables, keeping rows only in the data dictionary of column types."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        output_table = table if name == "variable_types" else table.slice(0, 0)
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    data_dirs = {"usual": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(case: tuple[str, str]) -> None:
        job_name, dataset = case
        assert_matches_sql(
            JOBS[job_name](spark, data_dirs[dataset]),
            STATEMENTS[job_name],
            data_dirs[dataset],
        )

    with run_ahead(request, "case", compare) as futures:
        yield futures


def test_most_jobs_have_reference_sql():
    assert len(STATEMENTS) > len(JOBS) / 2


@pytest.mark.parametrize(
    "case",
    list(itertools.product(STATEMENTS, ["usual", "awkward", "empty"])),
    ids="-".join,
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
