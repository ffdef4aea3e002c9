"""Handle data skew by routing hot keys and all other keys through separate plans."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED
from kerbside.operators.columns import union_by_name

HOT_KEY_ROW_THRESHOLD = 5_000
MAX_HOT_KEYS = 1_000

_HOT_KEY_SAMPLE_HITS = 20

Plan = Callable[..., DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The high-frequency ``values`` of a key ``column``; None if there are too many to collect."""

    column: str
    values: Sequence | None

    @classmethod
    def of(
        cls,
        tables: Sequence[DataFrame],
        column: str,
        hot_rows: int = HOT_KEY_ROW_THRESHOLD,
    ) -> "HotKeys":
        """Detect keys with roughly ``hot_rows`` or more rows by sampling the key column."""
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows)
        keys_df = union_by_name(df.select(column).dropna() for df in tables)
        sample_counts_df = keys_df.sample(fraction, SEED).groupBy(column).count()
        hot_key_counts = sample_counts_df.filter(
            F.col("count") >= fraction * hot_rows
        ).take(MAX_HOT_KEYS + 1)
        return cls(
            column,
            (
                [row[column] for row in hot_key_counts]
                if len(hot_key_counts) <= MAX_HOT_KEYS
                else None
            ),
        )

    @property
    def is_hot(self) -> Column:
        """Predicate for rows routed to the hot-key plan; never null."""
        if not self.values:
            return F.lit(self.values is None)
        return F.col(self.column).isNotNull() & F.col(self.column).isin(*self.values)

    def route(
        self, tables: Sequence[DataFrame], ordinary: Plan, hot: Plan
    ) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, and union the results.

        ``ordinary`` may process all of a key's rows in one task, which minimises shuffles; ``hot``
        must distribute them. Both give the same result, so sampling affects only performance. If
        there are too many hot keys to collect, all rows use the ``hot`` plan.
        """
        if self.values is None:
            return hot(*tables)
        if not self.values:
            return ordinary(*tables)
        is_hot = self.is_hot
        ordinary_df = ordinary(*[df.filter(~is_hot) for df in tables])
        return ordinary_df.unionByName(hot(*[df.filter(is_hot) for df in tables]))
