"""Run one job on a folder of input tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from kerbside.catalog import JOBS, get_job_options
from kerbside.session import build_session
from kerbside.sources.outputs import Outputs
from kerbside.workspace import scratch_area

DEFAULT_JOB = "counterpart_fatality_by_period"
MAX_DISPLAY_ROWS = 60


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"expected NAME=JSON, such as trials=20: {text}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    add_arg = parser.add_argument
    add_arg(
        "data_dir",
        nargs="?",
        help="the folder with one <table>.parquet per input table",
    )
    add_arg("--job", default=DEFAULT_JOB, help="the job to run (default: %(default)s)")
    add_arg(
        "--output",
        help="write the job's tables and its result here, instead of showing rows",
    )
    add_arg(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option of the job, such as trials=20; may be repeated",
    )
    add_arg("--master", help="the Spark master, unless spark-submit sets it")
    add_arg(
        "--list", action="store_true", help="list the jobs with their options, and exit"
    )
    return parser


def _list_jobs() -> None:
    for name, job in JOBS.items():
        options = "".join(
            f" [{option}]" for option in get_job_options(job) if option != "output_dir"
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``kerbside`` CLI."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.list:
        _list_jobs()
        return
    if args.data_dir is None:
        parser.error("give the folder of input tables")
    if args.job not in JOBS:
        parser.error(f"there is no job {args.job}; see --list")
    job, options = JOBS[args.job], dict(args.set)
    if unknown_options := sorted(set(options) - set(get_job_options(job))):
        parser.error(
            f"{args.job} has no option {', '.join(unknown_options)}; see --list"
        )
    if args.output and "output_dir" in get_job_options(job):
        options["output_dir"] = args.output

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_area(spark):
        result_df = job(spark, args.data_dir, **options)
        if args.output:
            print(Outputs(spark, args.job, args.output).result(result_df))
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=40)
