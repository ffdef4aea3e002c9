"""Persisted results of completed fits, used to resume an interrupted hyperparameter search."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.paths import create_marker, list_folder
from kerbside.sources.tables import create_summary_table

_FINISHED_SUFFIX = ".finished"
_SCHEMA = """
    fit_key string, run_no int,
    counts array<struct<split: string, label: int, prediction: int, cases: bigint>>"""

# Confusion matrix entries as (split, label, prediction, case count) tuples.
ConfusionCounts = Sequence[tuple[str, int, int, int]]


class FitResult(NamedTuple):
    """Confusion ``counts`` for one learner on one fold, with the 1-based number of its run."""

    run_no: int
    counts: ConfusionCounts


class FitLog:
    """In-memory log of the fits completed in a single run."""

    def __init__(self):
        self.run_no = 1
        self._fits: dict[str, FitResult] = {}

    def get(self, key: str) -> FitResult | None:
        """Return the result for ``key``, or None if that fit has not completed."""
        return self._fits.get(key)

    def add(self, results: Mapping[str, ConfusionCounts]) -> None:
        """Record the confusion counts of newly completed fits, by fit key."""
        self._fits.update(
            {key: FitResult(self.run_no, counts) for key, counts in results.items()}
        )


class StoredFitLog(FitLog):
    """Parquet-backed log of completed fits across all runs of a search. Opening it starts a new run.

    The fit key identifies both the learner and its input rows, so a result is never reused for
    different parameters or data. Each write goes to its own folder, which is only read once its
    completion marker exists. Fits can therefore be logged concurrently, and an interruption loses
    only the fits in progress.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder.rstrip("/")
        for key, run_no, counts in self.table().collect():
            self._fits[key] = FitResult(run_no, list(map(tuple, counts)))
            self.run_no = max(self.run_no, run_no + 1)

    def table(self) -> DataFrame:
        """Return one row per completed fit, with its ``fit_key``, ``run_no`` and ``counts``."""
        markers = [
            name
            for name in list_folder(self._spark, self._folder)
            if name.endswith(_FINISHED_SUFFIX)
        ]
        if not markers:
            return create_summary_table(self._spark, [], _SCHEMA)
        paths = [
            f"{self._folder}/{marker.removesuffix(_FINISHED_SUFFIX)}"
            for marker in markers
        ]
        return self._spark.read.schema(_SCHEMA).parquet(*paths)

    def add(self, results: Mapping[str, ConfusionCounts]) -> None:
        output_path = f"{self._folder}/run-{self.run_no}-{uuid.uuid4().hex}"
        rows = [(key, self.run_no, counts) for key, counts in results.items()]
        create_summary_table(self._spark, rows, _SCHEMA).coalesce(1).write.parquet(
            output_path
        )
        create_marker(self._spark, output_path + _FINISHED_SUFFIX)
        super().add(results)
