"""Versioned Parquet tables with atomic commits.

Each write goes to a new version directory, which becomes visible only once it has a commit marker.
Nothing is overwritten or deleted, so a job that fails mid-write leaves the table unchanged and is
safe to retry. Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.ranking import first_per_group
from kerbside.sources.paths import create_marker, exists, list_folder

COMPACTION_FAN_IN = 8

_COMMIT_MARKER = "_PUBLISHED"
_WHOLE = "whole"
_CHANGES = "changes"
_MERGED = "merged"
_VERSION_COLUMN = "_version"


class Versions:
    """Manages the numbered version directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def folders(self) -> dict[int, str]:
        """Map each version number to its path, committed or not, oldest first."""
        entries = (
            (name.partition("-")[0], name)
            for name in list_folder(self._spark, self._root)
        )
        return {
            int(prefix): f"{self._root}/{name}"
            for prefix, name in entries
            if prefix.isdigit()
        }

    def next_number(self) -> int:
        """Return the next version number. Numbers of uncommitted versions are not reused."""
        return 1 + max(self.folders(), default=0)

    def published(self) -> list[str]:
        """Return the paths of committed versions, oldest first."""
        return [path for path in self.folders().values() if self.is_published(path)]

    def is_published(self, path: str) -> bool:
        """Return whether ``path`` has a commit marker."""
        return exists(self._spark, f"{path}/{_COMMIT_MARKER}")

    def publish(self, write_fn: Callable[[str], None], kind: str = _WHOLE) -> str:
        """Write a new version with ``write_fn``, commit it, and return its path."""
        path = f"{self._root}/{self.next_number():010d}-{kind}"
        write_fn(path)
        create_marker(self._spark, f"{path}/{_COMMIT_MARKER}")
        return path

    def publish_once(self, write_fn: Callable[[str], None]) -> str:
        """Return the latest committed version's path, calling ``write_fn`` only if none exists."""
        committed_paths = self.published()
        return committed_paths[-1] if committed_paths else self.publish(write_fn)


class _Layer(NamedTuple):
    """An active directory, compacted ``level`` times, covering versions ``first`` to its own."""

    folder: str
    kind: str
    level: int
    first: int


class VersionedTable:
    """A merge-on-read table with one row per ``key``, stored as a full snapshot plus deltas.

    An upsert writes only the changed rows, so its cost is independent of table size. Whenever
    ``merge_width`` deltas reach the same compaction level, they are compacted into one delta sorted
    by key. Both the number of directories read and the write amplification therefore grow only
    logarithmically with the number of upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        merge_width: int = COMPACTION_FAN_IN,
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._key = list(key)
        self._merge_width = merge_width

    def _layers(self) -> Iterator[_Layer]:
        """Yield the active layers, newest first, ending at the latest full snapshot."""
        layer = None
        for version, path in reversed(self._versions.folders().items()):
            if (layer is None or version < layer.first) and self._versions.is_published(
                path
            ):
                _, kind, *compaction_info = path.rpartition("/")[2].split("-")
                yield (
                    layer := _Layer(
                        path, kind, *map(int, compaction_info or (0, version))
                    )
                )
                if kind == _WHOLE:
                    return

    def _latest_changes(self, layers: Sequence[_Layer]) -> DataFrame:
        delta_df = self._spark.read.parquet(*[layer.folder for layer in layers])
        return first_per_group(delta_df, self._key, [F.desc(_VERSION_COLUMN)])

    def _merge_changes(self) -> None:
        deltas = [layer for layer in self._layers() if layer.kind != _WHOLE]
        candidates = list(
            takewhile(lambda layer: layer.level <= deltas[0].level, deltas)
        )
        if len(candidates) >= max(self._merge_width, 2):
            compacted_df = self._latest_changes(candidates).orderBy(*self._key)
            kind = f"{_MERGED}-{candidates[0].level + 1}-{candidates[-1].first}"
            self._versions.publish(compacted_df.write.parquet, kind)
            self._merge_changes()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._layers())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a full snapshot."""
        self._versions.publish(df.write.parquet, _WHOLE)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        delta_df = df.withColumn(
            _VERSION_COLUMN, F.lit(self._versions.next_number()).cast("bigint")
        )
        self._versions.publish(delta_df.write.parquet, _CHANGES)
        self._merge_changes()

    def compact(self) -> None:
        """Compact the table into a new full snapshot, so that reads are a plain scan again."""
        self.replace(self.read())

    def read_unmerged(self) -> DataFrame:
        """Scan the active layers without merging them. The result may include superseded rows."""
        return self._spark.read.parquet(
            *[layer.folder for layer in self._layers()]
        ).drop(_VERSION_COLUMN)

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        layers = list(self._layers())
        if not layers:
            raise FileNotFoundError("the table has not been written yet")
        if layers[-1].kind != _WHOLE:
            return self._latest_changes(layers).drop(_VERSION_COLUMN)
        snapshot_df = self._spark.read.parquet(layers.pop().folder)
        if not layers:
            return snapshot_df
        delta_df = self._latest_changes(layers).drop(_VERSION_COLUMN)
        return delta_df.unionByName(snapshot_df.join(delta_df, self._key, "left_anti"))
