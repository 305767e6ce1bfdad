"""Queries that train, compare and apply the sentiment classifiers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import training
from starsift.ml import classifiers
from starsift.ml.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    UNTUNED_LOGISTIC,
    ModelFamily,
    UntrainableError,
)
from starsift.ml.store import ModelStore
from starsift.operators.evaluation import evaluate
from starsift.operators.features import NUM_FEATURES
from starsift.operators.reviews import (
    clean_messages,
    clean_reviews,
    flatten_reviews,
    filter_usable_reviews,
)
from starsift.operators.sampling import rebalance, with_label
from starsift.session import map_concurrently, scratch_folder
from starsift.sources.folders import create_literal_df
from starsift.sources.lake import Lake
from starsift.sources.tables import (
    get_latest_day,
    read_table,
    load_table_into_lake,
    open_table_as_topic,
)
from starsift.streaming.speed_layer import start_archive

# Placeholder day key for models trained on the whole lake.
_ALL_DAYS = "all-days"


def daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and evaluate all three model families on the latest daily partition."""
    root = scratch_folder(spark, "training")
    return _train_day(spark, data_dir, get_latest_day(spark, data_dir), root)


def promote_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the latest day's models, promote the best and return one row per saved grid point."""
    root = scratch_folder(spark, "training")
    day = get_latest_day(spark, data_dir)
    _train_day(spark, data_dir, day, root)
    store = ModelStore(spark, f"{root}/models")
    store.promote(day)
    return store.tuning(day).select(
        "family",
        "num_features",
        "setting",
        F.lit(day).alias("arrival_day"),
        "folds",
        F.col("mean_score").alias("mean_auc"),
        "chosen",
        (F.col("chosen") & (F.col("family") == store.promotion().family)).alias(
            "promoted"
        ),
    )


def daily_training_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic model for each daily partition with enough rows in both classes."""
    root = scratch_folder(spark, "training")
    lake = load_table_into_lake(spark, data_dir, f"{root}/lake")
    return training.backfill(spark, lake.root.path, f"{root}/models")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression on the whole lake and score every review with the saved model."""
    return _tune_and_score(spark, data_dir, LOGISTIC)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest on the whole lake and score every review with the saved model."""
    return _tune_and_score(spark, data_dir, FOREST)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees on the whole lake and score every review with the saved model."""
    return _tune_and_score(spark, data_dir, BOOSTED)


def train_star_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and random forest models and predict star ratings from 1 to 5."""
    df = with_label(_rows(spark, data_dir).filter("rating BETWEEN 1 AND 5"), "stars")
    store = ModelStore(spark, scratch_folder(spark, "star-models"))
    with classifiers.training_set(df.filter("role = 'train'")) as train_set:

        def tune_and_save(family: ModelFamily):
            model, tuning = train_set.tune(family, "accuracy")
            store.save(model, family.name, _ALL_DAYS, tuning=tuning)
            return model

        logistic_model, forest_model = map_concurrently(
            spark, tune_and_save, [LOGISTIC, FOREST]
        )
    df = classifiers.predict_stars(logistic_model, df, "logistic_stars")
    df = classifiers.predict_stars(forest_model, df, "forest_stars")
    return df.select("review_id", "rating", "role", "logistic_stars", "forest_stars")


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC per fold for each logistic regression grid point, flagging the best point."""
    with classifiers.training_set(
        _rows(spark, data_dir).filter("role = 'train'")
    ) as train_set:
        cv_results = train_set.cross_validate(LOGISTIC)
    best_candidate = classifiers.select_best_candidate(cv_results)
    report_rows = []
    for candidate, fold_sizes, fold_scores in cv_results:
        grid_point = candidate.num_features, candidate.params["regParam"]
        for fold, (fold_size, auc) in enumerate(zip(fold_sizes, fold_scores)):
            report_rows.append(
                (*grid_point, fold, fold_size, auc, candidate == best_candidate)
            )
    schema = "num_features int, reg_param double, fold int, fold_rows bigint, auc double, chosen boolean"
    return create_literal_df(spark, schema, report_rows)


def feature_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model metrics at reduced and full feature dimensions on one held-out test set."""
    df = _rows(spark, data_dir)
    feature_dims = [*LOGISTIC.widths, NUM_FEATURES]
    split_counts = training.count_split_rows(df)
    with classifiers.training_set(
        df.filter("role = 'train'"), feature_dims
    ) as train_set:

        def fit_and_evaluate(feature_dim: int) -> tuple:
            try:
                model = train_set.fit(
                    LOGISTIC, replace(UNTUNED_LOGISTIC, num_features=feature_dim)
                )
            except UntrainableError:
                return (feature_dim, *split_counts, None, None)
            auc, accuracy = training.evaluate_on_test_set(model, df)
            return (feature_dim, *split_counts, auc, None if auc is None else accuracy)

        results = map_concurrently(spark, fit_and_evaluate, feature_dims)
    schema = (
        "num_features int, usable_rows bigint, train_rows bigint, test_rows bigint, auc double, "
        "accuracy double"
    )
    return create_literal_df(spark, schema, results)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day's reviews, rated or not, with a saved model trained on earlier days."""
    reviews = read_table(spark, data_dir, "review_lake")
    day = get_latest_day(spark, data_dir)
    store = ModelStore(spark, scratch_folder(spark, "models"))
    model = training.load_or_train_model(
        reviews.filter(F.col("arrival_day") < day), store, day
    )
    latest_reviews = clean_reviews(
        reviews.filter(F.col("arrival_day") == day), required=[]
    )
    scored = classifiers.score(model, with_label(latest_reviews))
    return scored.select("review_id", "label", "probability", "prediction")


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of raw messages with a model trained on the lake."""
    return training.score_stream(
        read_table(spark, data_dir, "review_lake"),
        open_table_as_topic(spark, data_dir, "raw_messages"),
        scratch_folder(spark, "scoring"),
    )


def stream_to_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a lake, then train on and score the day with the most reviews."""
    root = scratch_folder(spark, "training")
    lake = Lake(spark, f"{root}/lake")
    source = open_table_as_topic(spark, data_dir, "raw_messages")
    start_archive(source, lake, f"{root}/checkpoint").awaitTermination()

    daily_counts = lake.read().groupBy("arrival_day").count()
    largest_partition = daily_counts.orderBy(F.desc("count"), "arrival_day").first()
    day = largest_partition.arrival_day if largest_partition else ""
    df = training.label_and_split(lake.read_day(day))
    try:
        model = classifiers.train_untuned(df.filter("role = 'train'"))
    except UntrainableError:
        scored = df.withColumn("probability", F.lit(None).cast("double"))
    else:
        ModelStore(spark, f"{root}/models").save(model, LOGISTIC.name, day)
        scored = classifiers.score(model, df)
    return scored.selectExpr(
        "review_id AS msg_offset", "arrival_day", "label", "role", "probability"
    )


def daily_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the lake and evaluate it per day on messages not yet archived.

    A declining ROC AUC indicates that the model needs retraining.
    """
    archive = read_table(spark, data_dir, "review_lake")
    model = classifiers.train_untuned(
        rebalance(with_label(filter_usable_reviews(archive)))
    )
    messages = read_table(spark, data_dir, "raw_messages", spread=True)
    scored = classifiers.score(
        model, with_label(flatten_reviews(clean_messages(messages)))
    )
    unseen = scored.join(archive.select("review_id"), "review_id", "left_anti")
    return evaluate(unseen, by=["arrival_day"])


def _train_day(spark: SparkSession, data_dir: str, day: str, root: str) -> DataFrame:
    lake = load_table_into_lake(spark, data_dir, f"{root}/lake", day)
    return training.run_daily_training(spark, lake.root.path, day, f"{root}/models")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.label_and_split(
        read_table(spark, data_dir, "review_lake", spread=True)
    )


def _tune_and_score(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    df = _rows(spark, data_dir)
    store = ModelStore(spark, scratch_folder(spark, "models"))
    tuned, tuning = classifiers.train_tuned(df.filter("role = 'train'"), family)
    test = df.filter("role = 'test'")
    model, _ = training.save_and_reload(
        tuned, store, family.name, _ALL_DAYS, test, tuning=tuning
    )
    scored = classifiers.score(model, df)
    return scored.select("review_id", "label", "role", "probability", "prediction")
