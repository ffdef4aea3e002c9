"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, these are stable across file layouts and task retries.
Different salts produce independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(
    key_cols: Sequence[str | Column], salt: str, seed: int = SEED
) -> Column:
    """Return 64 pseudo-random bits as a bigint."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *key_cols)


def random_fraction(
    key_cols: Sequence[str | Column], salt: str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(key_cols, salt, seed), 11) / float(2**53)


def random_index(
    key_cols: Sequence[str | Column], salt: str, size: Column | int, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return F.floor(random_fraction(key_cols, salt, seed) * size)
