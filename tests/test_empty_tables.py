"""Tests that queries on empty tables return empty or fixed-size results, or raise UntrainableError."""

import inspect

import pytest

from starsift.ml.classifiers import UntrainableError
from starsift.plans import harvest, lake, models, pairs, streams, text, training_sets
from starsift.schemas import TABLES
from tests.support import write_table

QUERIES = [
    function
    for module in (harvest, lake, models, pairs, streams, text, training_sets)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

FIXED_ROW_COUNTS = {
    text.idf_weights: 10_000,
    text.hash_collision_report: 3,
    models.cross_validation_report: 16,
    models.feature_width_sweep: 3,
    pairs.fit_pair_encoder: 256,
}

MODEL_DEPENDENT_QUERIES = {
    models.daily_training,
    models.daily_model_drift,
    models.promote_daily_model,
    models.score_with_saved_model,
    models.stream_score_reviews,
    models.train_boosted,
    models.train_forest,
    models.train_logistic,
    models.train_star_classifiers,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_on_empty_tables(spark, empty_dir, query):
    if query in MODEL_DEPENDENT_QUERIES:
        with pytest.raises(UntrainableError, match="training rows are missing"):
            query(spark, empty_dir)
    else:
        assert len(query(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(query, 0)
