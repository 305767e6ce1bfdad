"""Training, tuning and scoring for three families of sentiment classifiers on hashed TF-IDF.

A fitted model is a standard MLlib ``PipelineModel`` from ``content`` to prediction. Its IDF weights
are always fitted on its own training rows, with its own number of hash features, so there is no
leakage from test rows or validation folds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean
from threading import Lock
from typing import Any, Literal, NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, IDFModel, IndexToString, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.evaluation import compute_roc_auc
from starsift.operators.features import MIN_DOC_FREQ, NUM_FEATURES
from starsift.operators.sampling import SEED
from starsift.session import cached, map_concurrently, task_slots

Metric = Literal["auc", "accuracy"]

# Solvers make many passes, so a task should justify its scheduling overhead but fit in memory.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000

# At this task count, prefer larger partitions to more of them. Each random forest task transfers
# statistics for every active node regardless of its row count, so cores are better spent on
# concurrent fits. This is a constant because random forests sample per partition.
_SMALL_TASKS = 5

# Each running fit caches its own copy of the rows.
_CACHED_ROWS_PER_SLOT = 700_000
_MAX_FITS_AT_ONCE = 8


class UntrainableError(ValueError):
    """The training rows are missing or all of one class."""


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter combination in a tuning grid."""

    num_features: int
    params: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its hyperparameter grid. Earlier grid values win ties.

    ``setting`` names the hyperparameter reported alongside ``num_features`` in tuning records.
    """

    name: str
    classifier: type[Estimator]
    fixed: Mapping[str, Any]
    grid: Mapping[str, Sequence[Any]]
    folds: int
    setting: str
    widths: Sequence[int] = (10, 50)

    def candidates(self) -> list[Candidate]:
        return [
            Candidate(width, dict(zip(self.grid, values)))
            for width, *values in product(self.widths, *self.grid.values())
        ]

    def estimator(self, candidate: Candidate) -> Estimator:
        return self.classifier(**self.fixed, **candidate.params)


LOGISTIC = ModelFamily(
    "logistics",
    LogisticRegression,
    {"maxIter": 20},
    {"regParam": (0.1, 0.01)},
    4,
    "regParam",
)
FOREST = ModelFamily(
    "randomforests",
    RandomForestClassifier,
    {"numTrees": 15, "seed": SEED, "cacheNodeIds": True},
    {"maxDepth": (5, 15)},
    5,
    "maxDepth",
)
BOOSTED = ModelFamily(
    "gradientboosted", GBTClassifier, {"maxIter": 10, "seed": SEED}, {}, 3, "maxIter"
)
MODEL_FAMILIES = (LOGISTIC, FOREST, BOOSTED)

# Logistic regression hyperparameters for jobs that skip tuning.
UNTUNED_LOGISTIC = Candidate(50, {"regParam": 0.01})


class CrossValidationResult(NamedTuple):
    """A candidate's per-fold scores; ``None`` where either split has too few classes."""

    candidate: Candidate
    fold_rows: Sequence[int]
    fold_scores: Sequence[float | None]

    @property
    def mean(self) -> float:
        valid_scores = [score for score in self.fold_scores if score is not None]
        return fmean(valid_scores) if valid_scores else -math.inf


def select_best_candidate(cv_results: Sequence[CrossValidationResult]) -> Candidate:
    """Return the candidate with the highest mean score, choosing the first on a tie."""
    return max(cv_results, key=lambda result: result.mean).candidate


def build_tuning_record(
    family: ModelFamily, cv_results: Sequence[CrossValidationResult]
) -> list[tuple]:
    """Return ``(num_features, setting, folds, fold_scores, mean_score, chosen)`` per candidate."""
    best_candidate = select_best_candidate(cv_results)
    return [
        (
            result.candidate.num_features,
            float(family.estimator(result.candidate).getOrDefault(family.setting)),
            family.folds,
            list(result.fold_scores),
            result.mean if math.isfinite(result.mean) else None,
            result.candidate == best_candidate,
        )
        for result in cv_results
    ]


def build_text_pipeline(
    classifier: Estimator, num_features: int = NUM_FEATURES
) -> Pipeline:
    """Build a pipeline of ``Tokenizer``, ``HashingTF``, ``IDF`` and ``classifier``."""
    return Pipeline(
        stages=[
            _tokenizer(),
            _build_hashing_tf(num_features),
            _build_idf(num_features),
            classifier,
        ]
    )


@contextmanager
def training_set(
    rows: DataFrame, widths: Sequence[int] = ModelFamily.widths, key: str = "review_id"
) -> Iterator[TrainingSet]:
    """Prepare rows with ``content``, an integer ``label`` and a unique ``key`` for repeated fits.

    The text is tokenized and hashed once and only the vectors are cached. Partitioning depends only
    on ``key`` and the row count, so tree models sample identically on any cluster.
    """
    class_counts = dict(rows.groupBy("label").count().collect())
    classes = sorted(class_counts)
    row_count = sum(class_counts.values())
    num_small_tasks = min(row_count / _MIN_ROWS_PER_TASK, _SMALL_TASKS)
    num_partitions = math.ceil(max(1, num_small_tasks, row_count / _MAX_ROWS_PER_TASK))
    slots = task_slots(rows.sparkSession)
    max_cached_fits = slots * _CACHED_ROWS_PER_SLOT // max(row_count, 1)
    parallelism = min(
        max(2, slots // num_partitions + 1, max_cached_fits), _MAX_FITS_AT_ONCE
    )
    partitioned_df = rows.repartition(num_partitions, key).sortWithinPartitions(key)
    hashed_df = PipelineModel(
        [_tokenizer(), *map(_build_hashing_tf, widths)]
    ).transform(partitioned_df)
    vectors_df = hashed_df.selectExpr(
        f"double(array_position(array({', '.join(map(str, classes))}), label) - 1) AS label",
        f"xxhash64({key}, 'fold', {SEED}) AS fold_draw",
        *(f"tf_{width}" for width in widths),
    )
    with cached(vectors_df):
        yield TrainingSet(vectors_df, classes, parallelism)


class TrainingSet:
    """Cached term frequency vectors for fitting and comparing candidates; see ``training_set``."""

    def __init__(self, vectors_df: DataFrame, classes: list[int], parallelism: int):
        self._vectors = vectors_df
        self._classes = classes
        self._fits_at_once = parallelism
        self._weights: dict[tuple[str, int], IDFModel] = {}
        self._locks: dict[tuple[str, int], Lock] = {}

    def fit(self, family: ModelFamily, candidate: Candidate) -> PipelineModel:
        """Fit a candidate's text pipeline. Raise ``UntrainableError`` with fewer than two classes."""
        if len(self._classes) < 2:
            reason = (
                f"all have the label {self._classes[0]}"
                if self._classes
                else "are missing"
            )
            raise UntrainableError(
                f"cannot train a classifier: the training rows {reason}"
            )
        stages = self._fit(family, candidate, "true")
        if self._classes != [0, 1]:
            labels = list(map(str, self._classes))
            stages.append(
                IndexToString(inputCol="prediction", outputCol="class", labels=labels)
            )
        return PipelineModel(stages)

    def tune(
        self, family: ModelFamily, metric: Metric = "auc"
    ) -> tuple[PipelineModel, list[tuple]]:
        """Return the family's best model, refitted on all rows, and the tuning record."""
        cv_results = self.cross_validate(family, metric)
        return self.fit(family, select_best_candidate(cv_results)), build_tuning_record(
            family, cv_results
        )

    def cross_validate(
        self, family: ModelFamily, metric: Metric = "auc"
    ) -> list[CrossValidationResult]:
        """Score every candidate on the same folds, running the fits concurrently.

        Unlike MLlib's ``CrossValidator``, this hashes the text once for all fits, reports per-fold
        scores and handles folds with a missing class.
        """
        folds = range(family.folds)
        fold_expr = f"pmod(fold_draw, {family.folds})"
        fold_counts = [Counter() for _ in folds]
        for fold, label, row_count in (
            self._vectors.groupBy(F.expr(fold_expr), "label").count().collect()
        ):
            fold_counts[fold][label] = row_count
        total_counts = sum(fold_counts, Counter())

        def evaluate_fold(trial: tuple[Candidate, int]) -> float | None:
            candidate, fold = trial
            min_classes = 2 if metric == "auc" else 1
            if (
                len(fold_counts[fold]) < min_classes
                or len(total_counts - fold_counts[fold]) < 2
            ):
                return None
            model = PipelineModel(
                self._fit(family, candidate, f"{fold_expr} != {fold}")[-2:]
            )
            scored_df = model.transform(self._vectors.filter(f"{fold_expr} = {fold}"))
            return _measure(scored_df, metric)

        candidates = family.candidates()
        spark = self._vectors.sparkSession
        trials = list(product(candidates, folds))
        # Grids list their most expensive candidates last. Start those first so that the final
        # fits, which leave cores idle, are short.
        scores = reversed(
            map_concurrently(spark, evaluate_fold, reversed(trials), self._fits_at_once)
        )
        fold_rows = [counts.total() for counts in fold_counts]
        return [
            CrossValidationResult(candidate, fold_rows, [next(scores) for _ in folds])
            for candidate in candidates
        ]

    def _fit(
        self, family: ModelFamily, candidate: Candidate, condition: str
    ) -> list[Transformer]:
        """Return the pipeline stages fitted on the rows matching ``condition``.

        Tokenization and hashing have already been applied. IDF models are shared by candidates
        with the same ``num_features`` and ``condition``.
        """
        pipeline = build_text_pipeline(
            family.estimator(candidate), candidate.num_features
        )
        tokenizer, hashing_tf, idf, estimator = pipeline.getStages()
        train_df = self._vectors.filter(condition)
        cache_key = (condition, candidate.num_features)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._weights:
                self._weights[cache_key] = idf.fit(train_df)
        classifier = estimator.fit(self._weights[cache_key].transform(train_df))
        if getattr(classifier, "hasSummary", False):
            # The training summary would serialize the session into every scoring task. In Spark 4.1
            # that fails once an Observation has been used, and no public API clears the summary.
            empty_option = getattr(train_df.sparkSession._jvm, "scala.Option").empty()
            classifier._java_obj.setSummary(empty_option)
        return [tokenizer, hashing_tf, self._weights[cache_key], classifier]


def train_tuned(
    train_df: DataFrame, family: ModelFamily, key: str = "review_id"
) -> tuple[PipelineModel, list[tuple]]:
    """Tune one family by ROC AUC and return its refitted best model and the tuning record."""
    with training_set(train_df, family.widths, key) as dataset:
        return dataset.tune(family)


def train_untuned(train_df: DataFrame, key: str = "review_id") -> PipelineModel:
    """Fit a logistic regression model with the ``UNTUNED_LOGISTIC`` hyperparameters."""
    with training_set(train_df, [UNTUNED_LOGISTIC.num_features], key) as dataset:
        return dataset.fit(LOGISTIC, UNTUNED_LOGISTIC)


def get_num_features(model: PipelineModel) -> int:
    return next(
        stage for stage in model.stages if isinstance(stage, HashingTF)
    ).getNumFeatures()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and ``prediction``. ``content`` must be non-null."""
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(df).select(*df.columns, probability)
    return scored_df.withColumn("prediction", F.expr("int(probability > 0.5)"))


def compute_auc_and_accuracy(
    model: PipelineModel, df: DataFrame
) -> tuple[float | None, float | None]:
    """Return the exact ROC AUC and accuracy on labelled rows; an undefined metric is ``None``."""
    with cached(
        score(model, df).select("label", "probability", "prediction")
    ) as scored_df:
        (accuracy,) = scored_df.selectExpr("avg(int(label = prediction))").first()
        return compute_roc_auc(scored_df, F.col("probability")), accuracy


def preview_predictions(
    model: PipelineModel, df: DataFrame, key: str = "review_id", n: int = 5
) -> DataFrame:
    """Score the first ``n`` rows ordered by ``key`` to spot-check a model."""
    return score(model, df.select(key, "content", "rating").orderBy(key).limit(n))


def predict_stars(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the column ``name`` with the rating predicted by a model trained on star labels."""
    return model.transform(df).select(
        *df.columns, F.col("class").cast("int").alias(name)
    )


def _tokenizer() -> Tokenizer:
    return Tokenizer(inputCol="content", outputCol="review_tokens")


def _build_hashing_tf(width: int) -> HashingTF:
    return HashingTF(
        inputCol="review_tokens", outputCol=f"tf_{width}", numFeatures=width
    )


def _build_idf(width: int) -> IDF:
    return IDF(inputCol=f"tf_{width}", outputCol="features", minDocFreq=MIN_DOC_FREQ)


def _measure(scored_df: DataFrame, metric: Metric) -> float | None:
    if metric == "auc":
        return compute_roc_auc(scored_df, vector_to_array("rawPrediction")[1])
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored_df)
