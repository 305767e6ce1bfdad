"""Synthetic reviews with a sentiment signal that classifiers should learn."""

import random
from dataclasses import replace

from starsift.ml.classifiers import MODEL_FAMILIES
from tests import brute_force
from tests.support import START

# Production model families with a single candidate each, for tests that do not cover tuning.
FAST_MODEL_FAMILIES = [
    replace(family, widths=[50], grid={}, folds=2) for family in MODEL_FAMILIES
]


def make_synthetic_reviews(
    count=200, day="2024-06-01", ratings=(1, 2, 4, 5), first_id=0
):
    """Generate reviews whose last word matches the rating's sentiment about 95% of the time."""
    rng = random.Random(8)
    rows = []
    for review_id in range(first_id, first_id + count):
        rating = ratings[review_id % len(ratings)]
        sentiment_word = (
            "Lovely" if (rating >= 3) != (rng.random() < 0.05) else "broken"
        )
        text = " ".join(
            [*rng.choices(["the", "box", "came", "", "today"], k=4), sentiment_word]
        )
        rows.append((review_id, None, None, text, rating, START, day))
    return rows


def area(rows):
    return brute_force.roc_auc(
        [row.label for row in rows], [row.probability for row in rows]
    )
