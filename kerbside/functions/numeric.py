"""Numeric expressions that handle null, zero and out-of-range inputs without raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.missing import is_number

LOG_OFFSET = 1e-7


def log_feature(value: Column, offset: float = LOG_OFFSET) -> Column:
    """Return ``ln(value + offset)``, or null if the sum is not positive."""
    return F.log(value + offset)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exceeds_threshold(
    score: Column, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Return ``score > threshold`` (``>=`` if ``inclusive``) as 1 or 0; null for missing scores."""
    exceeds = score >= threshold if inclusive else score > threshold
    return F.when(is_number(score), exceeds.cast("int"))


def smoothed_rate(positive_count: Column, total_count: Column, prior: Column) -> Column:
    """Shrink a level's positive rate towards ``prior`` based on uncertainty (Micci-Barreca, 2001).

    The level's weight is ``n*v / (n*v + v_level)``, where ``v`` is the label's overall variance.
    Falls back to the prior if the level has no rows or both variances are zero.
    """
    rate = F.try_divide(positive_count, total_count)
    scaled_variance = total_count * prior * (1 - prior)
    weight = F.try_divide(scaled_variance, scaled_variance + rate * (1 - rate))
    return F.coalesce(weight * rate + (1 - weight) * prior, prior)
