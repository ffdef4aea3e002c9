"""Checkpoints and intermediate tables, written to shared storage to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.paths import delete

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scratch_areas: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbside-"))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_area(spark: SparkSession) -> Iterator[None]:
    """Store this process's intermediate tables in a new scratch directory, deleted on exit.

    Results that depend on those tables must be written or shown inside the ``with`` block.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    _scratch_areas.append(scratch_dir)
    try:
        yield
    finally:
        _scratch_areas.remove(scratch_dir)
        delete(spark, scratch_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, in the active scratch directory if any."""
    if _scratch_areas:
        return f"{_scratch_areas[-1]}/table-{uuid.uuid4().hex}"
    return new_shared_path(spark, "table")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics, which
    suits wide tables and join inputs.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
