"""Strategies for handling class imbalance. They apply during training only, never scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from kerbside.domain import FATAL, SERIOUS, SEVERITIES, SLIGHT
from kerbside.operators.neighbours import NeighbourSearch
from kerbside.operators.oversampling import DEFAULT_NEIGHBOUR_SEARCH
from kerbside.operators.sampling import (
    ClassSizes,
    ClassWeights,
    balanced_weights,
    positive_weights,
    compute_sample_size,
)

# Target sizes of the slight and fatal classes, as fractions of the original slight class size.
SLIGHT_SHARE = Fraction(2000, 5124)
FATAL_SHARE = Fraction(1000, 5124)


def up_to_largest(sizes: ClassSizes) -> ClassSizes:
    """Return target sizes that oversample every class to match the majority class."""
    return dict.fromkeys(sizes, max(sizes.values(), default=0))


def from_both_ends(
    sizes: ClassSizes,
    fatal: str | int = SEVERITIES.index(FATAL),
    slight: str | int = SEVERITIES.index(SLIGHT),
) -> ClassSizes:
    """Return target sizes that undersample slight and oversample fatal; serious is unchanged."""
    slight_count = sizes.get(slight, 0)
    return {
        slight: compute_sample_size(slight_count, SLIGHT_SHARE),
        fatal: max(sizes.get(fatal, 0), compute_sample_size(slight_count, FATAL_SHARE)),
    }


def level_with_serious(sizes: ClassSizes) -> ClassSizes:
    """Return target sizes that match the serious class, or ``sizes`` if that class is empty."""
    serious_count = sizes.get(SEVERITIES.index(SERIOUS))
    return dict.fromkeys(sizes, serious_count) if serious_count else sizes


def _uniform_weights(sizes: ClassSizes) -> ClassWeights:
    return dict.fromkeys(sizes, 1.0)


@dataclass(frozen=True)
class BalancingStrategy:
    """The target class ``sizes`` for resampling and the class ``weights`` applied afterwards.

    ``search`` finds the nearest neighbours used to interpolate synthetic rows.
    """

    sizes: Callable[[ClassSizes], ClassSizes] = dict
    weights: Callable[[ClassSizes], ClassWeights] = _uniform_weights
    search: NeighbourSearch = DEFAULT_NEIGHBOUR_SEARCH


UNBALANCED = BalancingStrategy()
CLASS_WEIGHTS = BalancingStrategy(weights=balanced_weights)
POSITIVE_WEIGHT = BalancingStrategy(weights=positive_weights)
OVERSAMPLING = BalancingStrategy(sizes=up_to_largest)
HYBRID_SAMPLING = BalancingStrategy(sizes=from_both_ends)
EQUAL_CLASSES = BalancingStrategy(sizes=level_with_serious)
