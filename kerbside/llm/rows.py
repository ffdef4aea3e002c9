"""Helpers for content-hash row keys and for materializing the small side of a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.workspace import materialize_to_parquet

BROADCAST_ROWS = 1_000_000


def row_key(names: Sequence[str]) -> Column:
    """Return a non-null 128-bit hash of the named columns, for use as a join key."""
    values = [
        F.col("`" + name.replace("`", "``") + "`").cast("string") for name in names
    ]
    hash_inputs = [*values, *[value.isNull() for value in values]]
    hashes = [F.xxhash64(F.lit(salt), *hash_inputs) for salt in ("high", "low")]
    # Keys read back from Parquet have nullable fields. Match that, or joins would shuffle on a cast.
    return F.struct(*hashes).cast("struct<high: bigint, low: bigint>")


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow table of fixed-width columns for use in a join.

    Tables of up to ``BROADCAST_ROWS`` rows are broadcast. Larger tables are shuffle-joined directly
    from their files, a plan shape that lets adaptive query execution (AQE) split skewed keys.
    """
    table = materialize_to_parquet(df)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
