"""Parameter ranges and candidate sampling for adaptive search.

A range maps a normalised position in [0, 1] to a parameter value. A *search point* holds a position
for every active parameter, meaning every parameter that has an effect at that point.
"""

import math
import random
from abc import ABC, abstractmethod
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

# The fraction of top trials that later batches sample around, and the spread in the second batch.
ELITE_SHARE = 0.25
INITIAL_SPREAD = 0.2

_DRAWS_PER_TRIAL = 200


class ParamRange(ABC):
    """The range of values a hyperparameter can take."""

    @abstractmethod
    def at(self, position: float) -> Any:
        """Return the parameter value at a normalised position."""

    def near(self, position: float, spread: float, rng: random.Random) -> float:
        """Add Gaussian noise of scale ``spread`` to ``position``, reflecting at both bounds."""
        return 1 - abs(rng.gauss(position, spread) % 2 - 1)

    def is_alive(self, preceding_params: Mapping[str, Any]) -> bool:
        """Return whether the parameter is active, given the values of the preceding parameters."""
        return True


@dataclass(frozen=True)
class Uniform(ParamRange):
    """A uniform range from ``low`` to ``high``."""

    low: float
    high: float

    def at(self, position: float) -> float:
        return self.low + position * (self.high - self.low)


@dataclass(frozen=True)
class LogUniform(ParamRange):
    """A log-uniform range from ``low`` to ``high``: each order of magnitude is equally likely."""

    low: float
    high: float

    def at(self, position: float) -> float:
        return self.low * (self.high / self.low) ** position


@dataclass(frozen=True)
class Choice(ParamRange):
    """A uniform choice among ordered ``values``, where adjacent entries are treated as close."""

    values: Sequence

    def at(self, position: float) -> Any:
        return self.values[min(int(position * len(self.values)), len(self.values) - 1)]


@dataclass(frozen=True)
class Category(Choice):
    """Unordered values, such as kernel types. A value is either kept or resampled uniformly."""

    def near(self, position: float, spread: float, rng: random.Random) -> float:
        return rng.random() if rng.random() < 2 * spread else position


@dataclass(frozen=True)
class ConditionalRange(ParamRange):
    """A ``range`` that is sampled only when a preceding ``parameter`` takes one of ``values``.

    When the condition is not met, the parameter is inactive and defaults to ``otherwise``.
    """

    parameter: str
    values: Container
    range: ParamRange
    otherwise: Any = None

    def at(self, position: float) -> Any:
        return self.range.at(position)

    def near(self, position: float, spread: float, rng: random.Random) -> float:
        return self.range.near(position, spread, rng)

    def is_alive(self, preceding_params: Mapping[str, Any]) -> bool:
        if self.parameter not in preceding_params:
            raise ValueError(
                f"{self.parameter} must come before the ranges that depend on it"
            )
        return preceding_params[self.parameter] in self.values and self.range.is_alive(
            preceding_params
        )


SearchSpace = Mapping[str, ParamRange]
SearchPoint = Mapping[str, float]


def point_to_params(space: SearchSpace, place: SearchPoint) -> dict[str, Any]:
    """Convert a search point to parameter values, using defaults for inactive parameters."""
    return {
        name: param_range.at(place[name]) if name in place else param_range.otherwise
        for name, param_range in space.items()
    }


def _draw(
    space: SearchSpace, elites: Sequence[SearchPoint], spread: float, rng: random.Random
) -> SearchPoint:
    """Sample each active parameter near the first elite that has it, or uniformly if none does."""
    point, preceding_params = {}, {}
    for name, param_range in space.items():
        if param_range.is_alive(preceding_params):
            positions = [elite[name] for elite in elites if name in elite]
            point[name] = (
                param_range.near(positions[0], spread, rng)
                if positions
                else rng.random()
            )
        preceding_params |= point_to_params({name: param_range}, point)
    return point


def propose_points(
    space: SearchSpace,
    ranked_points: Sequence[SearchPoint],
    batch_number: int,
    batch_size: int,
    rng: random.Random,
) -> list[SearchPoint]:
    """Propose ``batch_size`` untried points, given the previous points ranked best first.

    ``batch_number`` starts at 1. Each duplicate sample widens the spread for the next attempt, so
    fewer points are returned only if the search space is exhausted.
    """
    elites = ranked_points[: math.ceil(ELITE_SHARE * len(ranked_points))]
    seen_params = [point_to_params(space, point) for point in ranked_points]
    proposed = []
    for _ in range(batch_size):
        for attempt in range(_DRAWS_PER_TRIAL):
            spread = (
                INITIAL_SPREAD
                * (1 + attempt / 10)
                / math.sqrt(max(batch_number - 1, 1))
            )
            point = _draw(space, rng.sample(elites, len(elites)), spread, rng)
            if (params := point_to_params(space, point)) not in seen_params:
                seen_params.append(params)
                proposed.append(point)
                break
    return proposed
