"""Hyperparameter search with cross-validation."""

import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.draws import DEFAULT_SEED
from ebbline.functions.vectors import entries
from ebbline.learning.learners import with_scores
from ebbline.learning.ledger import Ledger
from ebbline.learning.trees.forest import Forest
from ebbline.learning.validation import (
    LOWER_IS_BETTER,
    FoldScores,
    Split,
    cross_validate,
    fit_with_callback,
    compute_fold_scores,
    transform_held_out,
)

Hyperparams = dict[str, Any]
EstimatorFactory = Callable[..., Estimator]


@dataclass(frozen=True)
class ParamRange:
    """Inclusive range from `low` to `high`. A linear range with integer bounds yields integers."""

    low: float
    high: float
    log: bool = False

    def draw(self, rng: random.Random) -> float:
        quantile = rng.random()
        if self.log:
            return self.low * (self.high / self.low) ** quantile
        if isinstance(self.low, int) and isinstance(self.high, int):
            return self.low + math.floor(quantile * (self.high - self.low + 1))
        return self.low + quantile * (self.high - self.low)


SearchSpace = Mapping[str, ParamRange | Sequence]


class Trial(NamedTuple):
    """Hyperparameters and their held-out scores. The best trial is the first with the best mean."""

    settings: Hyperparams
    scores: FoldScores
    is_best: bool


def build_param_grid(**choices: Sequence) -> list[Hyperparams]:
    """Return every combination of the choices, with the last parameter varying fastest."""
    return [
        dict(zip(choices, values)) for values in itertools.product(*choices.values())
    ]


def sample_params(
    space: SearchSpace, n_trials: int, seed: int | str = DEFAULT_SEED
) -> list[Hyperparams]:
    """Sample `n_trials` candidates reproducibly. Raising `n_trials` preserves earlier samples."""
    rng = random.Random(seed)

    def sample_value(values: ParamRange | Sequence) -> Any:
        return (
            values.draw(rng) if isinstance(values, ParamRange) else rng.choice(values)
        )

    return [
        {name: sample_value(values) for name, values in space.items()}
        for _ in range(n_trials)
    ]


def search_params(
    splits: Sequence[Split],
    factory: EstimatorFactory,
    candidates: Sequence[Hyperparams],
    metric: str,
    ledger: Ledger | None = None,
) -> list[Trial]:
    """Cross-validate `factory(**params)` for candidates from `build_param_grid` or `sample_params`."""
    [trials] = search_model_families(splits, [(factory, candidates)], metric, ledger)
    return trials


def search_model_families(
    splits: Sequence[Split],
    searches: Sequence[tuple[EstimatorFactory, Sequence[Hyperparams]]],
    metric: str,
    ledger: Ledger | None = None,
) -> list[list[Trial]]:
    """Search the candidates of several model families together so that they share data passes."""
    estimators = [
        factory(**params) for factory, candidates in searches for params in candidates
    ]
    scores = iter(cross_validate(splits, estimators, [metric], ledger))
    return [
        _build_trials(
            candidates, list(itertools.islice(scores, len(candidates))), metric
        )
        for _, candidates in searches
    ]


def search_forest_sizes(
    splits: Sequence[Split],
    tree_counts: Sequence[int],
    depths: Sequence[int],
    metric: str,
) -> list[Trial]:
    """Grid-search the tree count and depth of a `Forest` using a single fit per split."""
    largest_forest = Forest(max(tree_counts), max(depths) if all(depths) else 0)
    sizes = list(itertools.product(tree_counts, depths))

    def score(train: DataFrame, held_out: DataFrame) -> DataFrame:
        return largest_forest.planned(train).with_scores(held_out, sizes)

    scored = transform_held_out(
        splits, [partial(score, split.train) for split in splits]
    )
    return _build_trials(
        build_param_grid(trees=tree_counts, depth=depths),
        compute_fold_scores(scored, [metric]),
        metric,
    )


def search_and_refit(
    splits: Sequence[Split],
    encoded_df: DataFrame,
    factory: EstimatorFactory,
    candidates: Sequence[Hyperparams],
    metric: str,
) -> tuple[list[Trial], Model]:
    """Run `search_params` and return its trials with the best model refitted on `encoded_df`."""
    trials = search_params(splits, factory, candidates, metric)
    return trials, factory(**get_best_trial(trials).settings).fit(encoded_df)


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial marked as best."""
    return next(trial for trial in trials if trial.is_best)


def validation_curve(
    split: Split, factory: EstimatorFactory, param_name: str, values: Sequence
) -> DataFrame:
    """Compute the `score` of every train and test row for each value of one hyperparameter."""
    estimators = [factory(**{param_name: value}) for value in values]
    fitted = {}
    fit_with_callback(
        [split],
        estimators,
        lambda _, new_models: fitted.update(new_models),
        only_to_score=True,
    )
    models = [fitted[i] for i in range(len(estimators))]
    df = split.train.selectExpr("features", "label", "'train' AS side").unionByName(
        split.held_out.selectExpr("features", "label", "'test' AS side")
    )
    scored = with_scores(df, models).select(
        "side", "label", entries("scores", "i", "score")
    )
    return scored.withColumn(param_name, F.get(F.lit(list(values)), "i")).drop("i")


def _build_trials(
    candidates: Sequence[Hyperparams],
    scores: Sequence[Mapping[str, FoldScores]],
    metric: str,
) -> list[Trial]:
    means = [candidate_scores[metric].mean for candidate_scores in scores]
    best_index = means.index(min(means) if metric in LOWER_IS_BETTER else max(means))
    return [
        Trial(params, scores[i][metric], i == best_index)
        for i, params in enumerate(candidates)
    ]
