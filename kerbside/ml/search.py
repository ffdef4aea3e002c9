"""Random, staged and adaptive hyperparameter search.

Every search is reproducible. Given the ``log`` of an interrupted search, it replays the logged
results without retraining and resumes from the first missing fit.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from kerbside.functions.draws import SEED
from kerbside.ml.fit_log import FitResult, FitLog
from kerbside.ml.search_space import (
    SearchPoint,
    SearchSpace,
    propose_points,
    point_to_params,
)
from kerbside.ml.training import Learner
from kerbside.ml.validation import (
    TRAIN_TEST_SPLITS,
    Fold,
    Metric,
    build_counts_table,
    fit_all_folds,
    mean_scores,
)

Params = Mapping[str, Any]
ParamGrid = Mapping[str, Sequence]


@dataclass(frozen=True)
class Trial:
    """A hyperparameter ``setting``, the resulting ``learner`` and its mean ``scores`` per split.

    ``measures`` holds the same means for the primary and companion metrics, keyed by name.
    ``fits`` holds the underlying per-fold results.
    """

    setting: Params
    learner: Learner
    scores: Mapping[str, float | None]
    measures: Mapping[str, Mapping[str, float | None]] = field(default_factory=dict)
    fits: Sequence[FitResult] = ()
    batch: int = 1


def _rank_trials(trials: Sequence[Trial], split: str) -> list[int]:
    sort_keys = [
        math.inf if t.scores[split] is None else -t.scores[split] for t in trials
    ]
    return sorted(range(len(trials)), key=sort_keys.__getitem__)


def best_trial(trials: Sequence[Trial], split: str = "test") -> Trial:
    """Return the trial with the highest score on ``split``. Ties go to the earliest trial."""
    return trials[_rank_trials(trials, split)[0]]


def run_trials(
    folds: Sequence[Fold],
    learner: Learner,
    settings: Sequence[Params],
    metric: Metric,
    splits: Sequence[str] = TRAIN_TEST_SPLITS,
    log: FitLog | None = None,
) -> list[Trial]:
    """Cross-validate ``learner`` with each set of field overrides in ``settings``."""
    learners = [replace(learner, **params) for params in settings]
    fits = fit_all_folds(folds, learners, splits, log)
    means = mean_scores(build_counts_table(folds[0].spark, fits), metric)

    def build_trial(i: int) -> Trial:
        metric_scores = {
            name: {split: means.get((i, name, split)) for split in splits}
            for name in (metric.column, *metric.companions)
        }
        return Trial(
            settings[i],
            learners[i],
            metric_scores[metric.column],
            metric_scores,
            fits[i],
        )

    return [build_trial(i) for i in range(len(settings))]


def evenly_spaced(low: float, high: float, count: int) -> list:
    """Return ``count`` values from ``low`` to ``high``, as deduplicated ints if both are ints."""
    values = [low + (high - low) * step / (count - 1) for step in range(count - 1)] + [
        high
    ]
    has_int_bounds = isinstance(low, int) and isinstance(high, int)
    return sorted(set(map(int, values))) if has_int_bounds else values


def sample_grid(grid: ParamGrid, num_samples: int, seed: int = SEED) -> list[Params]:
    """Sample ``num_samples`` points from ``grid`` without replacement, or all if it has fewer.

    For a given seed, smaller samples are prefixes of larger ones, so a logged search can be
    extended with more trials.
    """
    grid_size = math.prod(map(len, grid.values()))
    rng = random.Random(seed)
    flat_indices = {}
    while len(flat_indices) < min(num_samples, grid_size):
        flat_indices.setdefault(rng.randrange(grid_size))
    settings = []
    for flat_index in flat_indices:
        params = {}
        for name, values in grid.items():
            flat_index, value_index = divmod(flat_index, len(values))
            params[name] = values[value_index]
        settings.append(params)
    return settings


def random_search(
    folds: Sequence[Fold],
    learner: Learner,
    grid: ParamGrid,
    num_trials: int,
    metric: Metric,
    seed: int = SEED,
    log: FitLog | None = None,
) -> list[Trial]:
    """Cross-validate distinct random points from ``grid``, all on the same folds."""
    return run_trials(
        folds, learner, sample_grid(grid, num_trials, seed), metric, log=log
    )


def staged_search(
    folds: Sequence[Fold],
    learner: Learner,
    grids: Sequence[ParamGrid],
    num_trials: int,
    metric: Metric,
    seed: int = SEED,
    log: FitLog | None = None,
) -> list[list[Trial]]:
    """Run one random search per grid, each starting from the previous stage's best learner."""
    stages = []
    for i, grid in enumerate(grids):
        stages.append(
            random_search(folds, learner, grid, num_trials, metric, seed + i, log)
        )
        learner = best_trial(stages[-1]).learner
    return stages


def adaptive_search(
    fold: Fold,
    learner: Learner,
    space: SearchSpace,
    batch_sizes: Sequence[int],
    metric: Metric,
    seed: int = SEED,
    log: FitLog | None = None,
) -> list[Trial]:
    """Evaluate distinct hyperparameter settings in batches on the ``validation`` split.

    The first batch is random. Later batches are sampled around the best trials so far, with
    decreasing spread. Trials within a batch run concurrently. The search ends early if the space
    is exhausted.
    """
    rng = random.Random(seed)
    trials: list[Trial] = []
    points: list[SearchPoint] = []
    for batch_number, batch_size in enumerate(batch_sizes, start=1):
        ranked_points = [points[i] for i in _rank_trials(trials, "validation")]
        proposed = propose_points(space, ranked_points, batch_number, batch_size, rng)
        settings = [point_to_params(space, point) for point in proposed]
        batch_trials = run_trials(
            [fold], learner, settings, metric, ["validation"], log
        )
        trials += [replace(trial, batch=batch_number) for trial in batch_trials]
        points += proposed
    return trials
