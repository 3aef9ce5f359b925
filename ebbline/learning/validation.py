"""Cross-validation that fits both encoders and models on training rows only, to avoid leakage.

Each fold is encoded once and reused for every candidate.
"""

import itertools
import statistics
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.vectors import entries
from ebbline.learning.learners import (
    ForestClassifier,
    describe_learner,
    estimate_fit_cost,
    with_scores,
)
from ebbline.learning.ledger import Ledger
from ebbline.learning.metrics import classification_metrics, regression_metrics, roc_auc
from ebbline.learning.trees.binning import shared_bins
from ebbline.learning.trees.boosting import Booster, boost_together
from ebbline.learning.trees.depths import depth_family_key, fit_depth_family
from ebbline.operators.sampling import repartition_deterministically
from ebbline.session import map_concurrently, run_concurrently
from ebbline.workspace import checkpoint, free_shuffles, materialize

# Tree learners do hundreds of updates per row in each pass, so even small tasks are worthwhile.
ROWS_PER_TASK = 12_000
# Fits on more partitions than this run with limited concurrency.
SMALL_PARTITION_COUNT = 4

SHARED_PASSES_POOL = "shared-passes"

LOWER_IS_BETTER = frozenset({"mse", "rmse"})

_METRICS_BY_EVALUATOR = {
    classification_metrics: {"accuracy", "f1"},
    roc_auc: {"auc"},
    regression_metrics: {"mse", "rmse"},
}


@dataclass(frozen=True)
class Split:
    """Training and held-out rows. An encoded split also has the encoder fitted on `train`."""

    train: DataFrame
    held_out: DataFrame
    encoder: Model | None = None


@dataclass(frozen=True)
class FoldScores:
    """Per-fold values of one metric, excluding folds where it is undefined."""

    values: list[float]

    @property
    def mean(self) -> float | None:
        return statistics.fmean(self.values) if self.values else None

    @property
    def std(self) -> float | None:
        """The population standard deviation."""
        return statistics.pstdev(self.values) if self.values else None

    def summary(self) -> dict[str, object]:
        """Summarize the scores for a run report."""
        return {"folds": self.values, "mean": self.mean, "std": self.std}


def prepare_model_rows(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Add `row_id` and `label`, repartition deterministically and checkpoint for repeated fits."""
    rows = materialize(
        df.withColumns({"row_id": F.xxhash64(*keys), "label": F.col(label)})
    )
    return checkpoint(
        repartition_deterministically(rows, "row_id", rows.count(), ROWS_PER_TASK)
    )


def make_fold_splits(rows: DataFrame, folds: int) -> list[Split]:
    """Create one split per `fold`, holding out that fold and training on the others."""
    return [
        Split(rows.filter(f"fold != {n}"), rows.filter(f"fold = {n}"))
        for n in range(folds)
    ]


def make_holdout_split(rows: DataFrame) -> Split:
    """Split into train and test sets by `side`, assigning all test rows to fold 0."""
    test_df = rows.filter("side = 'test'").withColumn("fold", F.lit(0))
    return Split(rows.filter("side = 'train'"), test_df)


def make_refit_split(rows: DataFrame) -> Split:
    """Create a split that trains on all rows, to fit a final model alongside the folds."""
    return Split(rows, rows.limit(0))


def encode_split(split: Split, encoder: Estimator) -> Split:
    """Fit the encoder on the training rows, then transform the training and held-out rows."""
    encoder_model = encoder.fit(split.train)
    train_df = checkpoint(encoder_model.transform(split.train))
    return Split(train_df, encoder_model.transform(split.held_out), encoder_model)


def encode_splits(splits: Sequence[Split], encoder: Estimator) -> list[Split]:
    """Run `encode_split` on all splits concurrently."""
    return map_concurrently(
        _get_spark_session(splits), partial(encode_split, encoder=encoder), splits
    )


def fit_with_callback(
    splits: Sequence[Split],
    learners: Sequence[Estimator],
    callback: Callable[[int, dict[int, Model]], None],
    skip: Container[tuple[int, int]] = (),
    only_to_score: bool = False,
) -> None:
    """Fit every learner on every split, except the (split, learner) index pairs in `skip`.

    `callback` receives a split index and models keyed by learner index as soon as they are fitted.
    All boosters train in one sequence of shared passes. This is the longest job and its tasks are
    short, so it starts first in a dedicated scheduler pool. Other fits follow, most expensive
    first. With `only_to_score`, single trees that differ only in depth share one fit.

    Training a forest takes kilobytes per row, so large fits are limited to the concurrency needed
    to keep the cores busy, and each frees its shuffle files before the next starts. Large splits
    are binned once and shared between boosters and forests.
    """
    spark = _get_spark_session(splits)
    pairs = itertools.product(range(len(splits)), range(len(learners)))
    pending = {pair: learners[pair[1]] for pair in pairs if pair not in skip}
    boosters = {
        pair: learner
        for pair, learner in pending.items()
        if isinstance(learner, Booster)
    }
    non_boosters = sorted(
        pending.keys() - boosters,
        key=lambda pair: (-estimate_fit_cost(pending[pair]), pair),
    )
    fits = defaultdict(list)
    for split, learner_idx in non_boosters:
        family = depth_family_key(learners[learner_idx]) if only_to_score else None
        fits[split, family or learner_idx].append(learner_idx)
    n_partitions = splits[0].train.rdd.getNumPartitions() if len(fits) > 1 else 1
    is_large = n_partitions > SMALL_PARTITION_COUNT
    n_cores = spark.sparkContext.defaultParallelism
    semaphore = threading.Semaphore(
        max(2 * n_cores // n_partitions, 2) if is_large else len(fits)
    )
    has_forest = any(
        isinstance(learner, ForestClassifier) for learner in pending.values()
    )
    dfs_to_bin = {
        split: splits[split].train for split, _ in boosters if is_large and has_forest
    }

    def fit_boosters() -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", SHARED_PASSES_POOL)
        boost_fn = partial(boost_together, shared=binned) if binned else boost_together
        results = boost_fn([split.train for split in splits], boosters)
        map_concurrently(spark, lambda result: callback(*result), results)

    def fit_group(split: int, learner_indices: Sequence[int]) -> None:
        group = [learners[i] for i in learner_indices]
        train_df = splits[split].train
        with semaphore:
            if split in binned and isinstance(group[0], ForestClassifier):
                models = [
                    forest.fit_binned(train_df, binned[split]) for forest in group
                ]
            else:
                models = fit_depth_family(group, train_df)
            if is_large:
                free_shuffles(spark)
        callback(split, dict(zip(learner_indices, models)))

    other_jobs = (
        partial(fit_group, split, indices) for (split, _), indices in fits.items()
    )
    with shared_bins(dfs_to_bin) as binned:
        run_concurrently(spark, *[fit_boosters] * bool(boosters), *other_jobs)


def fit_on_splits(
    splits: Sequence[Split], learners: Sequence[Estimator]
) -> list[list[Model]]:
    """Fit every learner on every split and return the models by split, then learner."""
    fitted = [{} for _ in splits]
    fit_with_callback(
        splits, learners, lambda split, models: fitted[split].update(models)
    )
    return [[models[i] for i in range(len(learners))] for models in fitted]


def transform_held_out(
    splits: Sequence[Split], transforms: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each split's transform to its held-out rows, drop `features` and union the results.

    Each split is materialized in a separate job, so a task receives only that split's models.
    """

    def materialize_split(
        split: Split, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return materialize(transform(split.held_out).drop("features"))

    jobs = [
        partial(materialize_split, *pair)
        for pair in zip(splits, transforms, strict=True)
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(_get_spark_session(splits), *jobs)
    )


def score_held_out(
    splits: Sequence[Split], models: Sequence[Sequence[Model]]
) -> DataFrame:
    """Return all held-out rows with `scores` from their split's models."""
    return transform_held_out(
        splits, [partial(with_scores, models=fitted) for fitted in models]
    )


def out_of_fold_predict(
    splits: Sequence[Split], learners: Sequence[Estimator]
) -> DataFrame:
    """Return every row with `scores` from the models that were not trained on it."""
    return score_held_out(splits, fit_on_splits(splits, learners))


def compute_fold_scores(
    scored_df: DataFrame, metrics: Sequence[str]
) -> list[dict[str, FoldScores]]:
    """Compute metrics by `fold` for each candidate in `scores`. Scores >= 0.5 predict class 1."""
    long_df = scored_df.select("fold", "label", entries("scores", "candidate", "score"))
    results = defaultdict(lambda: {metric: FoldScores([]) for metric in metrics})
    for evaluator, supported in _METRICS_BY_EVALUATOR.items():
        requested = supported.intersection(metrics)
        rows = (
            evaluator(long_df, by=["candidate", "fold"]).collect() if requested else []
        )
        for row, metric in itertools.product(sorted(rows), requested):
            scores = results[row.candidate][metric]
            if row[metric] is not None:
                scores.values.append(row[metric])
    return list(results.values())


def cross_validate(
    splits: Sequence[Split],
    learners: Sequence[Estimator],
    metrics: Sequence[str],
    ledger: Ledger | None = None,
) -> list[dict[str, FoldScores]]:
    """Evaluate each learner on the held-out rows with `compute_fold_scores`.

    Each model is scored as soon as it is fitted, recorded in the `ledger` and released. Fits
    already recorded in the ledger are skipped.
    """
    unknown = set(metrics).difference(*_METRICS_BY_EVALUATOR.values())
    if unknown:
        raise ValueError(f"Unknown metric(s): {', '.join(sorted(unknown))}.")
    names, score_cache = [describe_learner(learner) for learner in learners], {}
    if ledger is not None:
        ledger = ledger.within(folds=len(splits), metrics=sorted(metrics))
        score_cache = {
            (fold, name): scores for name, fold, scores in ledger.entries().collect()
        }

    def evaluate_fold(fold: int, models: dict[int, Model]) -> None:
        scored_df = with_scores(splits[fold].held_out, list(models.values()))
        results = compute_fold_scores(
            materialize(scored_df.select("fold", "label", "scores")), metrics
        )
        scores = {
            names[i]: {
                metric: result[metric].mean if result else None for metric in metrics
            }
            for i, result in itertools.zip_longest(models, results)
        }
        if ledger is not None:
            ledger.record(fold, scores)
        score_cache.update({(fold, name): values for name, values in scores.items()})

    def get_fold_scores(name: str, metric: str) -> FoldScores:
        values = (score_cache[fold, name].get(metric) for fold in range(len(splits)))
        return FoldScores([value for value in values if value is not None])

    pairs = itertools.product(range(len(splits)), range(len(learners)))
    completed = {(fold, i) for fold, i in pairs if (fold, names[i]) in score_cache}
    fit_with_callback(splits, learners, evaluate_fold, completed, only_to_score=True)
    return [
        {metric: get_fold_scores(name, metric) for metric in metrics} for name in names
    ]


def compare_models(
    splits: Sequence[Split], learners: Mapping[str, Estimator], metrics: Sequence[str]
) -> dict[str, dict[str, FoldScores]]:
    """Cross-validate named learners on the same folds."""
    return dict(zip(learners, cross_validate(splits, list(learners.values()), metrics)))


def compare_preprocessing(
    splits: Sequence[Split],
    encoders: Mapping[str, Estimator],
    learners: Mapping[str, Estimator],
    metric: str,
) -> dict[tuple[str, str], FoldScores]:
    """Compute one metric for every (encoder, learner) pair on the same unencoded splits."""

    def evaluate_encoder(encoder: Estimator) -> dict[str, dict[str, FoldScores]]:
        return compare_models(encode_splits(splits, encoder), learners, [metric])

    results = map_concurrently(
        _get_spark_session(splits), evaluate_encoder, encoders.values()
    )
    return {
        (encoder_name, learner_name): scores[metric]
        for encoder_name, by_learner in zip(encoders, results)
        for learner_name, scores in by_learner.items()
    }


def nested_cv(
    splits: Sequence[Split], tuner: Estimator, metric: str
) -> tuple[list[Model], FoldScores]:
    """Fit `tuner` on each outer split and return the tuned models and their held-out scores."""
    models = fit_on_splits(splits, [tuner])
    [scores] = compute_fold_scores(score_held_out(splits, models), [metric])
    return [model for [model] in models], scores[metric]


def with_majority_baseline(rows: DataFrame) -> DataFrame:
    """Add `baseline`: the majority class outside the row's `fold`. Ties go to the lowest label."""
    fold_counts = defaultdict(Counter)
    for fold, label, count in rows.groupBy("fold", "label").count().collect():
        fold_counts[fold][label] = count
    totals = sum(fold_counts.values(), Counter())

    def get_majority_label(fold: int) -> int:
        return max(
            sorted(totals), key=lambda label: totals[label] - fold_counts[fold][label]
        )

    majority_labels = [get_majority_label(fold) for fold in range(max(fold_counts) + 1)]
    return rows.withColumn("baseline", F.get(F.lit(majority_labels), "fold"))


def save_and_verify_model(model: PipelineModel, path: str, rows: DataFrame) -> None:
    """Save the model to a new `path`, and raise if reloading changes its predictions on `rows`."""

    def checksum(candidate: PipelineModel) -> int:
        predictions = candidate.transform(rows)
        return predictions.selectExpr("bit_xor(xxhash64(row_id, prediction))").first()[
            0
        ]

    model.save(path)
    before, after = map_concurrently(
        rows.sparkSession, checksum, [model, PipelineModel.load(path)]
    )
    if before != after:
        raise RuntimeError(f"The model at {path} predicts differently after reloading.")


def _get_spark_session(splits: Sequence[Split]) -> SparkSession:
    return splits[0].train.sparkSession
