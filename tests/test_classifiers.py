"""Tests for training, tuning, saving and serving the sentiment classifiers."""

from dataclasses import replace
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from starsift.jobs import training
from starsift.ml import classifiers
from starsift.ml.classifiers import (
    MODEL_FAMILIES,
    FOREST,
    LOGISTIC,
    Candidate,
    UntrainableError,
)
from starsift.ml.store import ModelStore
from starsift.operators.reviews import clean_messages
from starsift.operators.sampling import with_label
from starsift.plans import models as queries
from starsift.sources.lake import Lake
from starsift.sources.topics import FileTopic
from tests.planted import FAST_MODEL_FAMILIES, area, make_synthetic_reviews
from tests.support import (
    START,
    get_data_file_mtimes,
    delete_last_commit,
    create_df,
    make_message_rows,
    review_json,
    collect_sorted_rows,
    read_table_rows,
    write_table,
)

FAST_LOGISTIC = FAST_MODEL_FAMILIES[0]


def create_labelled_df(spark, rows):
    return with_label(create_df(spark, "review_lake", rows))


@pytest.fixture
def lake_rows_read(spark, monkeypatch):
    """Return an accumulator counting rows read via Lake.read_day, including repeated scans."""
    row_count = spark.sparkContext.accumulator(0)
    original_read_day = Lake.read_day

    def count_rows(batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    def read_day_with_count(lake, day):
        df = original_read_day(lake, day)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(Lake, "read_day", read_day_with_count)
    return row_count


def test_cross_validation_matches_mllib(spark):
    family = replace(LOGISTIC, widths=[10], grid={"regParam": [0.1]}, folds=3)
    df = create_labelled_df(spark, make_synthetic_reviews())
    with classifiers.training_set(df, family.widths) as train:
        (cv_result,) = train.cross_validate(family)

    validator = CrossValidator(
        estimator=classifiers.build_text_pipeline(
            family.estimator(cv_result.candidate), 10
        ),
        estimatorParamMaps=[{}],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=3,
        foldCol="fold",
    )
    folds_df = df.withColumn(
        "fold", F.expr("int(pmod(xxhash64(review_id, 'fold', 100), 3))")
    )
    assert cv_result.mean == pytest.approx(validator.fit(folds_df).avgMetrics[0])
    assert sum(cv_result.fold_rows) == 200


def test_auc_is_computed_without_shuffling_java_objects(spark, monkeypatch):
    df = create_labelled_df(spark, make_synthetic_reviews())
    with monkeypatch.context() as patch:
        patch.setattr(BinaryClassificationEvaluator, "evaluate", None)
        model, _ = classifiers.train_tuned(df, FAST_LOGISTIC)
        auc, _ = classifiers.compute_auc_and_accuracy(model, df)
    assert auc == area(classifiers.score(model, df).collect())


def test_idf_is_fitted_once_per_fold_and_feature_width(spark, monkeypatch):
    fit_calls, original_fit = [], IDF._fit
    monkeypatch.setattr(
        IDF, "_fit", lambda idf, df: fit_calls.append(idf) or original_fit(idf, df)
    )
    fast_family = replace(LOGISTIC, fixed={"maxIter": 2}, folds=2)
    classifiers.train_tuned(
        create_labelled_df(spark, make_synthetic_reviews()), fast_family
    )
    assert len(fit_calls) == 2 * 2 + 1


def test_forests_are_fitted_in_descending_feature_width_and_depth(spark, monkeypatch):
    fit_order = []
    original_fit = classifiers.TrainingSet._fit

    def record_fit(train, family, candidate, condition):
        fit_order.append((candidate.num_features, candidate.params["maxDepth"]))
        return original_fit(train, family, candidate, condition)

    monkeypatch.setattr(classifiers.TrainingSet, "_fit", record_fit)
    monkeypatch.setattr(
        classifiers, "_measure", lambda scored_df, metric: sum(fit_order[-1])
    )
    monkeypatch.setattr(classifiers, "_MAX_FITS_AT_ONCE", 1)
    with classifiers.training_set(
        create_labelled_df(spark, make_synthetic_reviews(40))
    ) as train:
        cv_results = train.cross_validate(
            replace(FOREST, grid={"maxDepth": (1, 2)}, folds=2)
        )
    assert fit_order[::2] == [(50, 2), (50, 1), (10, 2), (10, 1)]
    assert [result.mean for result in cv_results] == [11, 12, 51, 52]


def test_multi_partition_forest_is_deterministic_across_cluster_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(classifiers, "_MIN_ROWS_PER_TASK", 50)
    df = create_labelled_df(spark, make_synthetic_reviews())

    def fit_and_score(slots):
        monkeypatch.setattr(classifiers, "task_slots", lambda spark: slots)
        with classifiers.training_set(df.repartition(slots), [10]) as train:
            return collect_sorted_rows(
                classifiers.score(train.fit(FOREST, Candidate(10)), df)
            )

    assert fit_and_score(1) == fit_and_score(3)


@pytest.mark.parametrize(("most_rows", "tasks"), [(100, 5), (25, 8)])
def test_training_increases_partition_size_before_partition_count(
    spark, monkeypatch, most_rows, tasks
):
    monkeypatch.setattr(classifiers, "_MIN_ROWS_PER_TASK", 2)
    monkeypatch.setattr(classifiers, "_MAX_ROWS_PER_TASK", most_rows)
    with classifiers.training_set(
        create_labelled_df(spark, make_synthetic_reviews()), [10]
    ) as train:
        assert train._vectors.rdd.getNumPartitions() == tasks


@pytest.mark.parametrize(
    ("count", "problem"), [(0, "are missing"), (9, "all have the label 1")]
)
def test_training_requires_two_classes(spark, count, problem):
    with pytest.raises(UntrainableError, match=problem):
        classifiers.train_tuned(
            create_labelled_df(spark, make_synthetic_reviews(count, ratings=[5])),
            LOGISTIC,
        )


def test_single_class_reports_have_null_scores_and_select_simplest_candidate(
    spark, tmp_path
):
    write_table(tmp_path, "review_lake", make_synthetic_reviews(40, ratings=[5]))
    write_table(tmp_path, "raw_messages", make_message_rows([review_json()] * 3))
    report = queries.cross_validation_report(spark, str(tmp_path)).collect()
    assert len(report) == 16 and {row.auc for row in report} == {None}
    assert [row[:2] for row in report if row.chosen] == [(10, 0.1)] * 4
    sweep = queries.feature_width_sweep(spark, str(tmp_path)).collect()
    assert [(row.usable_rows, row.auc, row.accuracy) for row in sweep] == [
        (40, None, None)
    ] * 3
    stream_rows = queries.stream_to_daily_model(spark, str(tmp_path)).collect()
    assert [(row.arrival_day, row.probability) for row in stream_rows] == [
        ("2024-06-23", None)
    ] * 2


@pytest.mark.parametrize("family", MODEL_FAMILIES, ids=lambda family: family.name)
def test_reloaded_model_predictions_match_original(spark, tmp_path, family):
    df = create_labelled_df(spark, make_synthetic_reviews())
    with classifiers.training_set(df.filter("review_id < 120"), [50]) as train:
        model = train.fit(family, Candidate(50))
    store = ModelStore(spark, str(tmp_path))
    store.save(model, family.name, "day")
    holdout_df = df.filter("review_id >= 120")
    scored_df = classifiers.score(store.load(family.name, "day"), holdout_df)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        classifiers.score(model, holdout_df)
    )
    assert area(scored_df.collect()) > 0.85
    assert model.stages[2].numDocs == 120


def test_save_and_reload_raises_on_prediction_mismatch(spark, tmp_path, monkeypatch):
    df = create_labelled_df(spark, make_synthetic_reviews(40))
    store = ModelStore(spark, str(tmp_path))
    other_model = classifiers.train_untuned(df.filter("review_id < 20"))
    monkeypatch.setattr(store, "load", lambda family, day: other_model)
    with pytest.raises(RuntimeError, match="does not predict like the original"):
        training.save_and_reload(
            classifiers.train_untuned(df), store, "logistics", "day", df
        )


def test_star_predictions_are_ratings_seen_in_training(spark):
    df = with_label(
        create_df(spark, "review_lake", make_synthetic_reviews(ratings=[2, 5])), "stars"
    )
    with classifiers.training_set(df, [50]) as train:
        model = train.fit(LOGISTIC, Candidate(50))
    predictions = classifiers.predict_stars(model, df, "stars").collect()
    assert {row.stars for row in predictions} == {2, 5}
    assert fmean(row.stars == row.rating for row in predictions) > 0.9


def test_daily_training_replaces_models_only_with_overwrite(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    previews = []
    lake.append(
        create_df(
            spark,
            "review_lake",
            make_synthetic_reviews()
            + make_synthetic_reviews(50, "2024-06-02", first_id=900),
        )
    )

    def run_training(day="2024-06-01", overwrite=False):
        def record_preview(family, df):
            previews.append((family, df.count()))

        job_args = lake.root.path, day, f"{tmp_path}/models"
        return training.run_daily_training(
            spark, *job_args, overwrite, [FAST_LOGISTIC], record_preview
        )

    metrics = run_training().first()
    assert (
        metrics.usable_rows == 200
        and metrics.auc > 0.85
        and previews == [("logistics", 5)]
    )
    with pytest.raises(FileExistsError):
        run_training()
    assert run_training(overwrite=True).first() == metrics
    assert (tmp_path / "models/logistics/2024-06-01/v000002").exists()
    with pytest.raises(UntrainableError):
        run_training("2024-06-03")


def test_daily_training_scans_day_partition_once(spark, tmp_path, lake_rows_read):
    lake = Lake(spark, f"{tmp_path}/lake")
    lake.append(create_df(spark, "review_lake", make_synthetic_reviews()))
    job_args = lake.root.path, "2024-06-01", f"{tmp_path}/models"
    metrics = training.run_daily_training(
        spark, *job_args, families=[FAST_LOGISTIC]
    ).first()
    assert metrics.usable_rows == lake_rows_read.value == 200


def test_promotion_selects_best_model_and_pins_its_version(spark, tmp_path):
    df = create_labelled_df(spark, make_synthetic_reviews(60))
    store = ModelStore(spark, str(tmp_path))
    best_model = classifiers.train_untuned(df)
    other_model = classifiers.train_untuned(df.limit(30))
    with pytest.raises(FileNotFoundError):
        store.promote("day")
    store.save(other_model, "a", "day", tuning=[(10, 1.0, 2, [None, None], None, True)])
    tuning_rows = [
        (10, 1.0, 2, [0.5, None], 0.5, False),
        (50, 1.0, 2, [0.75, 0.25], 0.5, True),
    ]
    store.save(best_model, "b", "day", tuning=tuning_rows)
    store.promote("day")
    assert (
        collect_sorted_rows(store.tuning("day").filter("family = 'b'").drop("family"))
        == tuning_rows
    )
    store.save(other_model, "b", "day", overwrite=True)
    scored_df = classifiers.score(ModelStore(spark, str(tmp_path)).load_promoted(), df)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        classifiers.score(best_model, df)
    )


def test_promotion_on_sample_lake(spark, sample_dir):
    candidates = queries.promote_daily_model(spark, sample_dir).collect()
    assert len(candidates) == 10 and {row.setting for row in candidates} == {
        0.1,
        0.01,
        5,
        15,
        10,
    }
    assert sorted(row.folds for row in candidates if row.chosen) == [3, 4, 5]
    (promoted,) = (row for row in candidates if row.promoted)
    assert (
        promoted.chosen
        and promoted.mean_auc == max(row.mean_auc for row in candidates) >= 0.65
    )


def test_backfill_skips_untrainable_days_and_resumes(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    models_dir = tmp_path / "models"
    unusable_rows = [(999, None, None, None, None, START, "day3")]
    single_class_rows = make_synthetic_reviews(30, "day2", [5], first_id=100)
    lake.append(
        create_df(
            spark,
            "review_lake",
            make_synthetic_reviews(80, "day1") + single_class_rows + unusable_rows,
        )
    )
    training.backfill(spark, lake.root.path, str(models_dir), FAST_LOGISTIC)
    initial_mtimes = get_data_file_mtimes(models_dir)

    lake.append(
        create_df(
            spark, "review_lake", make_synthetic_reviews(80, "day4", first_id=200)
        )
    )
    metrics_df = training.backfill(
        spark, lake.root.path, str(models_dir), FAST_LOGISTIC
    )
    assert collect_sorted_rows(
        metrics_df.selectExpr("arrival_day", "usable_rows", "status", "auc > 0.7")
    ) == [
        ("day1", 80, "trained", True),
        ("day2", 30, "skipped", None),
        ("day3", 0, "skipped", None),
        ("day4", 80, "trained", True),
    ]
    assert initial_mtimes.items() < get_data_file_mtimes(models_dir).items()
    assert ModelStore(spark, str(models_dir)).days("logistics") == ["day1", "day4"]
    assert not (models_dir / "logistics/day1/v000002").exists()


def test_backfill_scans_each_day_partition_once(spark, tmp_path, lake_rows_read):
    lake = Lake(spark, f"{tmp_path}/lake")
    single_class_rows = make_synthetic_reviews(30, "day2", [5], first_id=100)
    lake.append(
        create_df(
            spark, "review_lake", make_synthetic_reviews(80, "day1") + single_class_rows
        )
    )
    metrics_df = training.backfill(
        spark, lake.root.path, f"{tmp_path}/models", FAST_LOGISTIC
    )
    assert collect_sorted_rows(metrics_df.select("usable_rows", "status")) == [
        (30, "skipped"),
        (80, "trained"),
    ]
    assert lake_rows_read.value == 110


def test_stream_scores_match_batch_scores_after_restart(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topic")
    scoring_dir = f"{tmp_path}/scoring"
    rows = make_message_rows(
        [review_json(row[3], row[4]) for row in make_synthetic_reviews(20)] + ["{bad"]
    )
    topic.publish(create_df(spark, "raw_messages", rows[:10]), "first")
    training.score_stream(
        create_df(spark, "review_lake", make_synthetic_reviews()), topic, scoring_dir
    )
    delete_last_commit(f"{scoring_dir}/scores/checkpoint")
    topic.publish(create_df(spark, "raw_messages", rows[10:]), "second")
    stream_scores_df = training.score_stream(
        create_df(spark, "review_lake", []), topic, scoring_dir
    )

    model = ModelStore(spark, f"{scoring_dir}/models").load("logistics", "live")
    batch_scores_df = classifiers.score(model, with_label(clean_messages(topic.read())))
    assert collect_sorted_rows(stream_scores_df) == collect_sorted_rows(
        batch_scores_df.select(*stream_scores_df.columns)
    )
    assert stream_scores_df.count() == 20


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.train_logistic, 0.78),
        (queries.train_forest, 0.75),
        (queries.train_boosted, 0.73),
    ],
)
def test_tuned_models_on_held_out_sample_reviews(spark, sample_dir, query, least_area):
    scored_rows = query(spark, sample_dir).collect()
    lake_rows = read_table_rows(sample_dir, "review_lake")
    assert len(scored_rows) == sum(
        row["rating"] is not None and bool(row["content"]) for row in lake_rows
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scored_rows)
    assert area([row for row in scored_rows if row.role == "test"]) >= least_area


def test_daily_training_on_sample_lake(spark, sample_dir):
    metrics = queries.daily_training(spark, sample_dir).collect()
    assert [row.family for row in metrics] == [
        "logistics",
        "randomforests",
        "gradientboosted",
    ]
    assert len({row[1:5] for row in metrics}) == 1
    assert min(row.auc for row in metrics) >= 0.6


def test_star_models_on_held_out_sample_reviews(spark, sample_dir):
    rows = (
        queries.train_star_classifiers(spark, sample_dir)
        .filter("role = 'test'")
        .collect()
    )
    for column in ("logistic_stars", "forest_stars"):
        high_rating_mean = fmean(row[column] for row in rows if row.rating > 3)
        assert (
            high_rating_mean - fmean(row[column] for row in rows if row.rating < 3)
            >= 0.8
        )


def test_tuning_reports_on_sample_lake(spark, sample_dir):
    report_df = queries.cross_validation_report(spark, sample_dir)
    mean_auc_df = report_df.groupBy("num_features", "reg_param", "chosen").agg(
        F.avg("auc").alias("auc")
    )
    best_candidate = mean_auc_df.orderBy(F.desc("auc")).first()
    assert best_candidate.chosen and best_candidate.auc >= 0.78
    sweep = queries.feature_width_sweep(spark, sample_dir).collect()
    auc_by_width = {row.num_features: row.auc for row in sweep}
    assert (
        auc_by_width[10] >= 0.65 and min(auc_by_width[50], auc_by_width[10_000]) >= 0.75
    )


def test_serving_on_unseen_sample_reviews(spark, sample_dir):
    scored_rows = queries.score_with_saved_model(spark, sample_dir).collect()
    assert any(row.label is None for row in scored_rows)
    assert area([row for row in scored_rows if row.label is not None]) >= 0.75
    assert area(queries.stream_score_reviews(spark, sample_dir).collect()) >= 0.78


def test_daily_drift_detects_inverted_word_sentiment(spark, tmp_path):
    write_table(tmp_path, "review_lake", make_synthetic_reviews())
    examples = [("lovely", 5), ("broken", 1), ("lovely", 1), ("broken", 5)]
    rows = [
        (900 + n, None, START + timedelta(days=n // 2), review_json(*example))
        for n, example in enumerate(examples)
    ]
    archived_row = (0, None, START, review_json("lovely", 1))
    write_table(tmp_path, "raw_messages", [*rows, archived_row])
    assert collect_sorted_rows(queries.daily_model_drift(spark, str(tmp_path))) == [
        ("2024-06-22", 1, 0, 1, 0, 1.0, 1.0),
        ("2024-06-23", 0, 1, 0, 1, 0.0, 0.0),
    ]
