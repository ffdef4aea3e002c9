"""Base classes for ``pyspark.ml`` stages defined as dataclasses.

They work in a ``Pipeline`` like Spark's built-in stages. A fitted stage keeps all its state in its
fields, so it can be saved and loaded without custom serialisation code.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, fields, is_dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from kerbside.operators.lookups import LevelLookup

_CLASS_REGISTRY: dict[str, type] = {LevelLookup.__name__: LevelLookup}


@dataclass(eq=False)
class Fitter(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self):
        Estimator.__init__(self)


@dataclass(eq=False)
class Stage(Model, MLReadable, MLWritable):
    """A fitted stage. Fields may be plain values, lookups, DataFrames, stages or MLlib models."""

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        _CLASS_REGISTRY[cls.__name__] = cls

    def __post_init__(self):
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    """Writes plain values to metadata, and DataFrames and MLlib models to numbered directories."""

    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        state = self._encode(
            self._stage, path, (f"parts/{n}" for n in itertools.count())
        )
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"state": state}
        )

    def _encode(self, value, path: str, part_paths: Iterator[str]):
        if is_dataclass(value):
            state = {field.name: getattr(value, field.name) for field in fields(value)}
            return {
                "class": type(value).__name__,
                "state": self._encode(state, path, part_paths),
            }
        if isinstance(value, dict):
            return {"pairs": self._encode(list(value.items()), path, part_paths)}
        if isinstance(value, (list, tuple)):
            return [self._encode(item, path, part_paths) for item in value]
        if isinstance(value, DataFrame):
            part_path = next(part_paths)
            value.write.parquet(f"{path}/{part_path}")
            return {"table": part_path}
        if isinstance(value, MLWritable):
            part_path = next(part_paths)
            value.save(f"{path}/{part_path}")
            return {"model": part_path}
        return value


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self._decode(metadata["state"], path)

    def _decode(self, value, path: str):
        match value:
            case {"class": name, "state": state}:
                return _CLASS_REGISTRY[name](**self._decode(state, path))
            case {"pairs": pairs}:
                return dict(self._decode(pairs, path))
            case {"table": part_path}:
                return self.sparkSession.read.parquet(f"{path}/{part_path}")
            case {"model": part_path}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{part_path}", self.sparkSession
                )
            case list():
                return [self._decode(item, path) for item in value]
        return value
