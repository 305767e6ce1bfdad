"""Batch layer: train sentiment classifiers on daily partitions of the data lake."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.ml import classifiers
from starsift.ml.classifiers import MODEL_FAMILIES, LOGISTIC, ModelFamily
from starsift.ml.store import ModelStore
from starsift.operators.reviews import filter_usable_reviews
from starsift.operators.sampling import assign_roles, rebalance, with_label
from starsift.session import cached, map_concurrently
from starsift.sources.folders import Folder, create_literal_df, read_parquet
from starsift.sources.lake import Lake
from starsift.sources.tables import repartition_if_small
from starsift.sources.topics import Topic
from starsift.streaming.scoring import LiveScores

log = logging.getLogger(__name__)

DAILY_METRICS_SCHEMA = (
    "family string, arrival_day string, usable_rows bigint, train_rows bigint, test_rows bigint, "
    "num_features int, auc double, accuracy double"
)
BACKFILL_METRICS_SCHEMA = (
    "arrival_day string, usable_rows bigint, negative_rows bigint, train_negative bigint, "
    "train_positive bigint, status string, auc double"
)
_PREVIEW_SCHEMA = "review_id bigint, content string, rating int"


def label_and_split(reviews: DataFrame) -> DataFrame:
    """Return the usable reviews with a binary ``label`` and their split assignment in ``role``."""
    return assign_roles(with_label(filter_usable_reviews(reviews)))


def count_split_rows(rows: DataFrame) -> Row:
    """Return the total, training and test row counts."""
    counts = rows.selectExpr(
        "count(*)", "count_if(role = 'train')", "count_if(role = 'test')"
    )
    return counts.first()


def evaluate_on_test_set(
    model: PipelineModel, rows: DataFrame
) -> tuple[float | None, float | None]:
    """Return the model's ROC AUC and accuracy on the rows whose role is ``'test'``."""
    return classifiers.compute_auc_and_accuracy(model, rows.filter("role = 'test'"))


def save_and_reload(
    model: PipelineModel,
    store: ModelStore,
    family: str,
    day: str,
    rows: DataFrame,
    overwrite: bool = False,
    tuning: Sequence[tuple] = (),
) -> tuple[PipelineModel, DataFrame]:
    """Save and reload a model, and return it with a preview of its scores on ``rows``.

    Raises ``RuntimeError`` if the reloaded model's preview scores differ from the original's.
    """
    store.save(model, family, day, overwrite, tuning)
    reloaded = store.load(family, day)
    expected = classifiers.preview_predictions(model, rows).collect()
    preview_input = create_literal_df(
        rows.sparkSession, _PREVIEW_SCHEMA, (row[:3] for row in expected)
    )
    preview = classifiers.score(reloaded, preview_input)
    if preview.collect() != expected:
        raise RuntimeError(
            f"the saved {family} model of {day} does not predict like the original"
        )
    return reloaded, preview


def show_preview(family: str, rows: DataFrame) -> None:
    rows.select(F.lit(family).alias("family"), "*").show(truncate=60)


def run_daily_training(
    spark: SparkSession,
    lake_root: str,
    day: str,
    model_root: str,
    overwrite: bool = False,
    families: Sequence[ModelFamily] = MODEL_FAMILIES,
    preview: Callable[[str, DataFrame], None] = show_preview,
) -> DataFrame:
    """Tune, save and evaluate each family on one day's data; return one metrics row per family.

    Each model is saved with its tuning results, which ``ModelStore.promote`` uses to select one.
    Models are evaluated after reloading, so the metrics describe the persisted models.
    Raises ``UntrainableError`` if the day's data is missing a class, and ``FileExistsError`` if a
    model already exists for the day and ``overwrite`` is not set.
    """
    store = ModelStore(spark, model_root)
    if not overwrite:
        for family in families:
            store.require_absent(family.name, day)
    rows = _prepare_daily_rows(
        repartition_if_small(Lake(spark, lake_root).read_day(day))
    )
    feature_dims = sorted({dim for family in families for dim in family.widths})

    with cached(rows), classifiers.training_set(
        rows.filter("role = 'train'"), feature_dims
    ) as train_set:
        counts = count_split_rows(rows)
        test_df = rows.filter("role = 'test'")

        def train_family(family: ModelFamily) -> tuple:
            tuned, tuning = train_set.tune(family)
            model, scored = save_and_reload(
                tuned, store, family.name, day, test_df, overwrite, tuning
            )
            preview(family.name, scored)
            num_features = classifiers.get_num_features(model)
            return (
                family.name,
                day,
                *counts,
                num_features,
                *evaluate_on_test_set(model, rows),
            )

        return create_literal_df(
            spark, DAILY_METRICS_SCHEMA, map_concurrently(spark, train_family, families)
        )


def backfill(
    spark: SparkSession,
    lake_root: str,
    model_root: str,
    family: ModelFamily = LOGISTIC,
    max_concurrent_days: int = 4,
) -> DataFrame:
    """Train a model for each lake day missing from the metrics table, and return that table.

    A day is skipped if either class has fewer training rows than there are folds.
    """
    lake = Lake(spark, lake_root)
    store = ModelStore(spark, model_root)
    metrics = Folder(spark, f"{model_root}/metrics/{family.name}")

    def backfill_day(day: str) -> None:
        status, auc = "skipped", None
        with cached(_prepare_daily_rows(lake.read_day(day))) as rows:
            counts = _count_by_class(rows)
            if min(counts.train_negative, counts.train_positive) >= family.folds:
                if store.has(family.name, day):
                    model = store.load(family.name, day)
                else:
                    model, tuning = classifiers.train_tuned(
                        rows.filter("role = 'train'"), family
                    )
                    store.save(model, family.name, day, tuning=tuning)
                status, (auc, _) = "trained", evaluate_on_test_set(model, rows)
        log.info("%s: %s", day, status)
        metrics_df = create_literal_df(
            spark, BACKFILL_METRICS_SCHEMA, [(day, *counts, status, auc)]
        )
        metrics.publish(day, metrics_df.write.parquet)

    map_concurrently(
        spark,
        backfill_day,
        sorted(set(lake.days()) - set(metrics.names())),
        max_concurrent_days,
    )
    return read_parquet(spark, BACKFILL_METRICS_SCHEMA, metrics.path)


def load_or_train_model(
    reviews: DataFrame, store: ModelStore, day: str
) -> PipelineModel:
    """Load the logistic model for ``day``, first training one on ``reviews`` if none is saved."""
    if not store.has(LOGISTIC.name, day):
        train_df = rebalance(with_label(filter_usable_reviews(reviews)))
        store.save(classifiers.train_untuned(train_df), LOGISTIC.name, day)
    return store.load(LOGISTIC.name, day)


def score_stream(
    archive: DataFrame, source: Topic, root: str, interval: str | None = None
) -> DataFrame:
    """Score a topic with a model trained on ``archive`` and return all scores under ``root``.

    The model is trained on the first run only, so scores stay comparable across restarts.
    """
    spark = archive.sparkSession
    model = load_or_train_model(archive, ModelStore(spark, f"{root}/models"), "live")
    return serve(spark, model, source, root, interval)


def serve(
    spark: SparkSession,
    model: PipelineModel,
    source: Topic,
    root: str,
    interval: str | None = None,
) -> DataFrame:
    """Score a topic's new messages with ``model`` and return all scores under ``root``."""
    scores = LiveScores(spark, f"{root}/scores")
    scores.start(source, model, interval).awaitTermination()
    return scores.read()


def _prepare_daily_rows(reviews: DataFrame) -> DataFrame:
    """Label, split and prune reviews for caching. Dropped rows are only counted, so omit their text."""
    return label_and_split(reviews).selectExpr(
        "review_id",
        "IF(role = 'dropped', NULL, content) AS content",
        "rating",
        "label",
        "role",
    )


def _count_by_class(rows: DataFrame) -> Row:
    return rows.selectExpr(
        "count(*) AS usable_rows",
        "count_if(label = 0) AS negative_rows",
        "count_if(label = 0 AND role = 'train') AS train_negative",
        "count_if(label = 1 AND role = 'train') AS train_positive",
    ).first()
