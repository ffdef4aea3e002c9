"""Deduplicate records that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows with the same ``key`` must be identical.

    Streams use no watermark, so duplicates are dropped no matter how late they arrive.
    """
    return df.dropDuplicates(list(key)) if df.isStreaming else df.distinct()
