"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kerbside.plans import (
    casualties,
    evaluation,
    extract,
    fatality_models,
    fatality_scoring,
    fatality_selection,
    fatality_tuning,
    grievous_models,
    grievous_tuning,
    level_odds,
    matrices,
    neighbours,
    preparation,
    profiles,
    registers,
    severity_models,
    splits,
    streams,
    traffic,
    vehicle_files,
    yearly_loads,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    vehicle_files,
    registers,
    yearly_loads,
    extract,
    traffic,
    casualties,
    profiles,
    preparation,
    matrices,
    splits,
    neighbours,
    severity_models,
    grievous_models,
    grievous_tuning,
    level_odds,
    fatality_models,
    fatality_tuning,
    fatality_selection,
    fatality_scoring,
    evaluation,
    streams,
)


def get_job_options(job: Job) -> list[str]:
    """Return the names of a job's optional parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find public functions defined in ``module`` requiring exactly ``spark`` and ``data_dir``."""

    def is_job(name: str, member: object) -> bool:
        if name.startswith("_") or not inspect.isfunction(member):
            return False
        required_params = set(inspect.signature(member).parameters) - set(
            get_job_options(member)
        )
        return member.__module__ == module.__name__ and required_params == {
            "spark",
            "data_dir",
        }

    return {
        name: member for name, member in vars(module).items() if is_job(name, member)
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
