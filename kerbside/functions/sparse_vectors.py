"""Sparse feature vectors for high-cardinality categorical features.

Each vector is a struct representing the dense ``numbers`` followed by ``levels`` one-hot
indicators. ``slots`` holds the indices of the active indicators and ``shares`` their values; all
others are 0. A real row has one slot per categorical feature, with a value of 1, so its size is
independent of cardinality. A synthetic row has the slots of both parent rows.

Use :func:`get_vector_format` to write code that handles both sparse and dense vectors.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbside.functions import vectors
from kerbside.functions.literals import collection_literal

# Sentinel slot for a missing or unseen level; no indicator is set.
NO_SLOT = -1

_SPARSE_VECTOR_TYPE = "struct<numbers: array<double>, slots: array<int>, shares: array<double>, levels: int>"


def _build_struct(
    dense_values: Column, slots: Column, weights: Column, num_levels: Column
) -> Column:
    return F.struct(dense_values, slots, weights, num_levels).cast(_SPARSE_VECTOR_TYPE)


def sparse_vector(dense_values: Column, slots: Column, num_levels: int) -> Column:
    """Build a real row's vector from ``dense_values`` and one slot per categorical feature."""
    return _build_struct(
        dense_values,
        slots,
        F.array_repeat(F.lit(1.0), F.size(slots)),
        F.lit(num_levels),
    )


def is_synthetic(vector: Column) -> Column:
    """Check whether the vector belongs to a synthetic row."""
    return F.exists(vector["shares"], lambda weight: weight != 1)


def category_count(vector: Column) -> Column:
    """Return the number of categorical features in a real or synthetic row."""
    return (
        F.size(vector["slots"]) / F.when(is_synthetic(vector), 2).otherwise(1)
    ).cast("int")


def pack_real_vector(vector: Column) -> Column:
    """Pack a real row into a compact array: dense values, then one slot per categorical feature."""
    return F.concat(vector["numbers"], vector["slots"].cast("array<double>"))


def pack_interpolated_vector(vector: Column, num_categorical: int) -> Column:
    """Pack a real or synthetic row into a compact array.

    The layout is: dense values, the nearer parent's slots, the farther parent's slots, and the
    farther parent's weight (at most 0.5). A real row uses its own slots for both parents.
    """
    start_slots, new_slots = (
        F.slice(vector["slots"], start, num_categorical)
        for start in (1, num_categorical + 1)
    )
    end_slots = F.transform(
        start_slots,
        lambda slot, i: F.when(vector["shares"][i] == 1, slot).otherwise(
            F.get(new_slots, i)
        ),
    )
    fraction = F.when(start_slots == end_slots, 0.0).otherwise(
        F.get(vector["shares"], num_categorical)
    )
    slots = F.when(fraction <= 0.5, F.concat(start_slots, end_slots)).otherwise(
        F.concat(end_slots, start_slots)
    )
    min_weight = F.array(F.least(fraction, 1 - fraction))
    return F.concat(vector["numbers"], slots.cast("array<double>"), min_weight)


def _dot(vector: Column, coefficients: Sequence[float]) -> Column:
    coefficient_array = collection_literal(list(coefficients), "array<double>")

    def add_term(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * coefficient_array[entry["index"]]

    return F.aggregate(_entries(vector), F.lit(0.0), add_term)


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate between two real rows, splitting the weight where their levels differ."""
    parent_slots = (start["slots"], end["slots"])
    start_weights = F.zip_with(
        *parent_slots, lambda x, y: F.when(x == y, 1.0).otherwise(1 - fraction)
    )
    new_slots = F.zip_with(
        *parent_slots, lambda x, y: F.when(x == y, NO_SLOT).otherwise(y)
    )
    return _build_struct(
        vectors.interpolate(start["numbers"], end["numbers"], fraction),
        F.concat(start["slots"], new_slots),
        F.concat(start_weights, F.array_repeat(fraction, F.size(new_slots))),
        start["levels"],
    )


def _map_indicators(
    vector: Column, continuous: int, change: Callable[[Column], Column]
) -> Column:
    dense_values = vectors.map_indicators(vector["numbers"], continuous, change)
    weights = F.transform(vector["shares"], change)
    return _build_struct(dense_values, vector["slots"], weights, vector["levels"])


def _entries(vector: Column) -> Column:
    """Return an (``index``, ``value``) struct for each dense value and active indicator."""

    def build_entry(index: Column, value: Column) -> Column:
        return F.struct(index.alias("index"), value.alias("value"))

    def build_slot_entry(slot: Column, weight: Column) -> Column:
        return F.when(
            slot != NO_SLOT, build_entry(F.size(vector["numbers"]) + slot, weight)
        )

    dense_entries = F.transform(
        vectors.require_no_nulls(vector["numbers"]), lambda x, i: build_entry(i, x)
    )
    indicator_entries = F.array_compact(
        F.zip_with(vector["slots"], vector["shares"], build_slot_entry)
    )
    return F.concat(dense_entries, F.sort_array(indicator_entries))


def _as_mllib_vector(vector: Column) -> Column:
    """Convert to an MLlib sparse vector. Spark has no such cast, so use JSON to stay in the JVM."""
    entries = _entries(vector)
    udt_struct = F.struct(
        F.lit(0).alias("type"),
        (F.size(vector["numbers"]) + vector["levels"]).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    return F.from_json(F.to_json(F.array(udt_struct)), ArrayType(VectorUDT()))[0]


class VectorFormat(NamedTuple):
    """The :mod:`kerbside.functions.vectors` operations for one vector format (dense or sparse).

    ``pattern`` returns a sort key that clusters rows with similar indicators. ``held_values``
    returns the explicitly stored components; all others are 0.
    """

    dot: Callable[[Column, Sequence[float]], Column]
    interpolate: Callable[[Column, Column, Column], Column]
    map_indicators: Callable[[Column, int, Callable[[Column], Column]], Column]
    as_mllib_vector: Callable[[Column], Column]
    pattern: Callable[[Column], Column]
    held_values: Callable[[Column], Column]


DENSE = VectorFormat(
    vectors.dot,
    vectors.interpolate,
    vectors.map_indicators,
    vectors.as_mllib_vector,
    pattern=F.reverse,
    held_values=lambda vector: vector,
)
SPARSE = VectorFormat(
    _dot,
    _interpolate,
    _map_indicators,
    _as_mllib_vector,
    pattern=lambda vector: vector["slots"],
    held_values=lambda vector: _entries(vector)["value"],
)


def get_vector_format(df: DataFrame) -> VectorFormat:
    """Return the vector format of the DataFrame's ``features`` column."""
    return SPARSE if isinstance(df.schema["features"].dataType, StructType) else DENSE
