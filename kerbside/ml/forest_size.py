"""Estimate the size of a forest's trees from a few pilot trees before training.

MLlib cannot limit a tree's leaf count, but it can enforce a minimum weight fraction per leaf.
Fractions are searched on a grid, where *size level* ``r`` is a fraction of ``2^-r``. A tree at that
level has at most ``2^r`` leaves, so no pilot tree can be much larger than the requested size.
A fixed grid also lets the trials of a hyperparameter search share pilot results.
"""

import math
from collections.abc import Callable

from pyspark.sql import SparkSession

# MLlib's memory use per leaf during training: two nodes, their statistics and serialised copies.
BYTES_PER_LEAF = 1_024

# Trees may grow to this multiple of their leaf limit before being pruned back to it.
MAX_OVERGROWTH = 2

_MAX_SEARCH_STEP = 3


class ForestTooLargeError(MemoryError):
    """Raised when a forest would exceed the application's memory budget for models."""


def model_memory(spark: SparkSession) -> int:
    """Return the memory budget for model training in bytes: half of the driver's JVM heap."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2


def find_size_level(
    target_leaves: int, max_level: int, count_leaves: Callable[[int], float]
) -> int:
    """Return the level where trees reach ``target_leaves``, or ``max_level`` if none below it does.

    The search brackets the result between a level with too few leaves and one with enough. Step
    sizes assume that the leaf count doubles per level. It stops early at any level that reaches
    the target without exceeding ``MAX_OVERGROWTH`` times it.
    """
    low = math.ceil(math.log2(target_leaves)) - 1
    high = max_level
    level = low + 2
    while high - low > 1:
        level = min(max(level, low + 1), high - 1)
        num_leaves = count_leaves(level)
        if target_leaves <= num_leaves <= MAX_OVERGROWTH * target_leaves:
            return level
        low, high = (level, high) if num_leaves < target_leaves else (low, level)
        level += min(math.ceil(math.log2(target_leaves / num_leaves)), _MAX_SEARCH_STEP)
    return high
