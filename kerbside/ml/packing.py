"""Feature vectors in the form in which they are stored: plain numbers, and a bit per indicator."""

import threading
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.literals import collection_literal, quote_identifier
from kerbside.functions.sparse_vectors import sparse_vector
from kerbside.functions.vectors import assemble_vector
from kerbside.ml.encoding import Indicator, IndicatorColumns
from kerbside.ml.preprocessing import PreprocessorModel
from kerbside.ml.training import MIN_ROWS_PER_TASK, task_count
from kerbside.workspace import checkpoint_dataframe

_BITS_PER_WORD = 60
_ROWS_PER_AGGREGATION = 1_000_000

# Bits are unpacked several at a time, which keeps the generated code short enough to be compiled.
_BITS_PER_LOOKUP = 6


def _pack_indicators(
    indicators: Sequence[Indicator], types: Mapping[str, str]
) -> Column:
    """A bit per indicator. All those of one text column are set by one lookup."""
    word = F.lit(0).cast("bigint")
    masks = defaultdict(Counter)
    for bit, (column, feature, level) in enumerate(indicators):
        if types.get(feature) == "string" and isinstance(level, str):
            masks[feature][level] += 2**bit
        else:
            word += F.expr(f"{quote_identifier(column)} * {2**bit}L")
    for feature, by_level in masks.items():
        place = F.array_position(
            collection_literal(list(by_level), "array<string>"), F.col(feature)
        )
        mask = F.get(
            collection_literal([0, *by_level.values()], "array<bigint>"),
            place.cast("int"),
        )
        word += F.coalesce(mask, F.lit(0))
    return word


def _unpack_bits(word: str, first: int, count: int) -> Column:
    table = [
        [pattern >> bit & 1 for bit in range(count)] for pattern in range(2**count)
    ]
    pattern = F.expr(f"int(shiftright({word}, {first}) & {2**count - 1})")
    return F.get(collection_literal(table, "array<array<double>>"), pattern)


def _bin_value(number: Column, cuts: Sequence[float]) -> Column:
    """One value for all numbers on the same side of every cut. What is not finite stays so."""
    values = np.append(cuts, np.nextafter(max(cuts, default=0.0), np.inf))

    @F.arrow_udf("double")
    def binned(numbers: pa.Array) -> pa.Array:
        own = numbers.to_numpy(zero_copy_only=False)
        return pa.array(
            np.where(np.isfinite(own), values.take(values[:-1].searchsorted(own)), own)
        )

    return binned(number.cast("double"))


@dataclass(frozen=True)
class FeaturePacker:
    """Turns the features that ``preprocessor`` makes into a few narrow columns, and back."""

    preprocessor: PreprocessorModel

    @property
    def _indicators(self) -> list[Indicator]:
        made = [
            stage
            for stage in self.preprocessor.stages
            if isinstance(stage, IndicatorColumns)
        ]
        return [indicator for stage in made for indicator in stage.indicators]

    @property
    def _numbers(self) -> dict[str, str]:
        """By packed column, each feature that is kept as it is; indicators come after them."""
        names = self.preprocessor.columns
        return {
            f"_number_{at}": names[at]
            for at in range(len(names) - len(self._indicators))
        }

    @property
    def _words(self) -> dict[str, Sequence[Indicator]]:
        starts = range(0, len(self._indicators), _BITS_PER_WORD)
        return {
            f"_word_{at}": self._indicators[at : at + _BITS_PER_WORD] for at in starts
        }

    @property
    def columns(self) -> list[str]:
        """The packed columns. Rows that agree in them have equal vectors."""
        return [
            *self._numbers,
            *self._words,
            *(["level_slots"] if self.preprocessor.slots else []),
        ]

    def packed(
        self, preprocessed: DataFrame, keep: Sequence[str | Column]
    ) -> DataFrame:
        """The columns to ``keep``, and the packed ones."""
        numbers = {
            own: self.preprocessor.value(name) for own, name in self._numbers.items()
        }
        types = dict(preprocessed.dtypes)
        words = {
            own: _pack_indicators(indicators, types)
            for own, indicators in self._words.items()
        }
        return preprocessed.withColumns(numbers | words).select(*keep, *self.columns)

    def binned(self, packed: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
        """The rows with one value for each bin of a quantity, given all features' ``cuts``."""
        quantities = zip(
            list(self._numbers)[: self.preprocessor.continuous], cuts, strict=False
        )
        return packed.withColumns(
            {own: _bin_value(F.col(own), along) for own, along in quantities}
        )

    def unpacked(self, packed: DataFrame) -> DataFrame:
        """The rows with their ``features`` in place of the packed columns."""
        indicators = [
            _unpack_bits(word, first, min(_BITS_PER_LOOKUP, len(names) - first))
            for word, names in self._words.items()
            for first in range(0, len(names), _BITS_PER_LOOKUP)
        ]
        vector = F.concat(assemble_vector(list(self._numbers)), *indicators)
        if slots := self.preprocessor.slots:
            vector = sparse_vector(vector, F.col("level_slots"), slots.width)
        return packed.withColumn("features", vector).drop(*self.columns)


class Tally:
    """The distinct rows of a packed table with ``id``, ``split`` and ``label``, found on demand."""

    def __init__(self, packing: FeaturePacker, packed: DataFrame):
        self._packing, self._packed = packing, packed
        self._lock, self._rows = threading.Lock(), None

    def _counted(self) -> DataFrame:
        """Tasks are sized by rows, as the few packed bytes say nothing of the work on them."""
        alike = ["split", "label", *self._packing.columns]
        slots = self._packed.sparkSession.sparkContext.defaultParallelism
        rows = self._packed.count()
        tasks = max(
            min(slots, task_count(rows, MIN_ROWS_PER_TASK)),
            rows // _ROWS_PER_AGGREGATION,
        )
        groups = self._packed.groupBy(*alike)
        counted = groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        return self._packing.unpacked(
            checkpoint_dataframe(counted.repartition(tasks, "id"))
        )

    def binned(self, cuts: Sequence[Sequence[float]]) -> "Tally":
        """The tally in which rows are equal if none of the features' ``cuts`` parts them."""
        if not self._packing.preprocessor.continuous:
            return self
        return Tally(self._packing, self._packing.binned(self._packed, cuts))

    def of(self, *splits: str) -> DataFrame:
        """Each distinct point of these splits, with the number of its ``copies`` and least id."""
        with self._lock:
            if self._rows is None:
                self._rows = self._counted()
        return self._rows.filter(F.col("split").isin(*splits))
