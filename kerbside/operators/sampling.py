"""Holdout splits, cross-validation folds, class weights and undersampling.

Sample sizes are exact, and row assignment depends only on the keys and the seed, not on row order,
file layout or task retries. ``key`` must uniquely identify a row.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED, random_bits
from kerbside.operators.lookups import collect_small_table
from kerbside.operators.ranking import with_group_positions

ClassSizes = Mapping[str | int, int]
ClassWeights = Mapping[str | int, float]

MAX_SORTED_DRAWS = 10_000
_RADIX_BITS = 12


class ExactSampler:
    """Select a deterministic random sample with an exact number of rows.

    Each row gets a 64-bit pseudorandom value. Radix selection finds the cutoff using 4,096-bin
    histograms of the leading bits; three passes are enough for 10^14 rows. Sampling is then a
    comparison with the cutoff, so the input rows are never sorted or shuffled.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], salt: str, seed: int = SEED):
        self._ticket = F.struct(random_bits(key, salt, seed).alias("_draw"), *key)
        self._tickets = df.select(self._ticket.alias("ticket")).select("ticket.*")
        self._leading = self._histogram(self._tickets, 64 - _RADIX_BITS)
        self.size = sum(bin_size for _, bin_size in self._leading)

    @staticmethod
    def _histogram(sort_keys_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(
            sort_keys_df.groupBy(F.shiftright("_draw", shift)).count().collect()
        )

    def picks(self, n: int) -> Column:
        """Return a predicate that selects the first ``n`` rows in the random order."""
        if n <= 0 or n >= self.size:
            return F.lit(n > 0)
        sort_keys_df, histogram, shift = self._tickets, self._leading, 64 - _RADIX_BITS
        while True:
            prefix, bin_size, n = _locate_rank(histogram, n)
            sort_keys_df = sort_keys_df.filter(F.shiftright("_draw", shift) == prefix)
            if bin_size <= MAX_SORTED_DRAWS or shift < _RADIX_BITS:
                break
            shift -= _RADIX_BITS
            histogram = self._histogram(sort_keys_df, shift)
        cutoff_row = sort_keys_df.orderBy(*sort_keys_df.columns).offset(n - 1).first()
        cutoff_fields = [
            F.lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name)
            for f in sort_keys_df.schema
        ]
        return self._ticket <= F.struct(*cutoff_fields)


def _locate_rank(
    histogram: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Find the bin containing the 1-based ``rank``; return its prefix, size and the rank in it."""
    for prefix, bin_size in histogram:
        if rank <= bin_size:
            return prefix, bin_size, rank
        rank -= bin_size
    raise RuntimeError("the table changed while it was being sampled")


def compute_sample_size(row_count: int, fraction: float | Fraction) -> int:
    """Return ``fraction`` of ``row_count``, rounded up, without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    return math.ceil(row_count * Fraction(str(fraction)))


def with_holdout_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float,
    validation_fraction: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns each row to ``train``, ``validation`` or ``test``.

    ``test_fraction`` applies to all rows and ``validation_fraction`` to the remainder. Sizes are
    rounded up, and the split is not stratified.
    """
    sampler = ExactSampler(df, key, "split", seed)
    test_size = compute_sample_size(sampler.size, test_fraction)
    split = F.when(sampler.picks(test_size), "test")
    if validation_size := compute_sample_size(
        sampler.size - test_size, validation_fraction
    ):
        split = split.when(sampler.picks(test_size + validation_size), "validation")
    return df.withColumn("split", split.otherwise("train"))


def with_stratified_folds(
    df: DataFrame, label_col: str, key: Sequence[str], num_folds: int
) -> DataFrame:
    """Add a zero-based ``fold``; each fold gets a contiguous slice of every class, in key order."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold = F.expr(f"{num_folds:d} * position div group_size").cast("int")
    return with_group_positions(df, [label_col], key).select(
        *df.columns, fold.alias("fold")
    )


def class_sizes(df: DataFrame, label_col: str) -> dict[str | int, int]:
    """Return the row count per class, sorted by label and excluding null labels."""
    counts_df = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(sorted(collect_small_table(counts_df, f"classes in {label_col}")))


def balanced_weights(sizes: ClassSizes) -> ClassWeights:
    """Return class weights that give every class the same total, with a mean row weight of 1."""
    total_count = sum(sizes.values())
    return {label: total_count / (len(sizes) * size) for label, size in sizes.items()}


def positive_weights(sizes: ClassSizes, positives: Sequence = (1,)) -> ClassWeights:
    """Weight the ``positives`` by the negative-to-positive ratio, and all other classes by 1."""
    positive_count = sum(sizes.get(label, 0) for label in positives)
    negative_count = sum(sizes.values()) - positive_count
    return {
        label: negative_count / positive_count if label in positives else 1.0
        for label in sizes
    }


def per_class(label_col: str, values_by_class: Mapping[str | int, float]) -> Column:
    """Map each row's class label to a value, such as a class weight."""
    when_exprs = [
        F.when(F.col(label_col) == label, value)
        for label, value in values_by_class.items()
    ]
    return F.coalesce(*when_exprs) if when_exprs else F.lit(None).cast("double")


def build_undersampling_filter(
    df: DataFrame,
    label_col: str,
    key: Sequence[str],
    limits: ClassSizes,
    seed: int = SEED,
) -> Column:
    """Return a predicate that undersamples each class in ``limits`` to at most its row limit."""
    predicate = F.lit(True)
    for label, limit in limits.items():
        in_class = F.col(label_col) == label
        sampler = ExactSampler(df.filter(in_class), key, "undersample", seed)
        predicate = F.when(in_class, sampler.picks(limit)).otherwise(predicate)
    return predicate
