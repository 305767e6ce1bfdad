"""Labelling, train/test splitting and class rebalancing.

With a ``key``, sampling is based on a hash of the key, so a row's role is deterministic across
clusters, file layouts, retries and reruns. With ``key=None``, sampling uses Spark's seeded random
generator, which is reproducible only with the same partitioning. Labelling, splitting and sampling
are single-pass narrow transformations with no sort, shuffle or union.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.reviews import MIN_POSITIVE_RATING, is_negative

SEED = 100
TRAIN_FRACTION = 0.7

# Fraction of positive training rows retained by rebalancing.
MAJORITY_SAMPLE_FRACTION = 0.33


def draw(salt: str, key: str | None, seed: int = SEED) -> Column:
    """Return a uniform pseudorandom value in [0, 1); different salts give independent values."""
    hash_input = f"`{key}`" if key else f"rand({seed})"
    hash_prefix = (
        f"substr(md5(concat('{salt}:{seed}:', CAST({hash_input} AS STRING))), 1, 8)"
    )
    return F.expr(f"CAST(conv({hash_prefix}, 16, 10) AS BIGINT) / 4294967296D")


def with_label(df: DataFrame, mode: Literal["binary", "stars"] = "binary") -> DataFrame:
    """Add ``label``: 1 for positive and 0 for negative, or the rating itself in ``"stars"`` mode."""
    label_exprs = {
        "binary": f"CAST(rating >= {MIN_POSITIVE_RATING} AS INT)",
        "stars": "rating",
    }
    return df.withColumn("label", F.expr(label_exprs[mode]))


def split_by_rating(df: DataFrame, threshold: int = MIN_POSITIVE_RATING) -> DataFrame:
    """Add ``side``, marking negative rows as ``'minority'`` regardless of the actual class counts."""
    return df.withColumn(
        "side", F.when(is_negative(threshold), "minority").otherwise("majority")
    )


def train_test_split(
    df: DataFrame,
    key: str | None = "review_id",
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a ``role`` of ``'train'`` or ``'test'``, without stratifying by class."""
    role = F.when(draw("split", key, seed) < train_fraction, "train").otherwise("test")
    return df.withColumn("role", role)


def undersample(
    df: DataFrame,
    key: str | None = "review_id",
    fraction: float = MAJORITY_SAMPLE_FRACTION,
    seed: int = SEED,
    spared: Column | bool = False,
) -> DataFrame:
    """Keep all rows where ``spared`` is true and sample the rest with probability ``fraction``."""
    return df.filter(F.lit(spared) | (draw("sample", key, seed) < fraction))


def rebalance(
    train_df: DataFrame,
    key: str | None = "review_id",
    fraction: float = MAJORITY_SAMPLE_FRACTION,
    seed: int = SEED,
    threshold: int = MIN_POSITIVE_RATING,
) -> DataFrame:
    """Keep all negative rows and sample the rest with probability ``fraction``."""
    return undersample(train_df, key, fraction, seed, spared=is_negative(threshold))


def assign_roles(
    df: DataFrame, key: str | None = "review_id", seed: int = SEED
) -> DataFrame:
    """Split and rebalance in one pass: ``role`` is ``'train'``, ``'test'`` or ``'dropped'``."""
    role = (
        F.when(draw("split", key, seed) >= TRAIN_FRACTION, "test")
        .when(
            is_negative() | (draw("sample", key, seed) < MAJORITY_SAMPLE_FRACTION),
            "train",
        )
        .otherwise("dropped")
    )
    return df.withColumn("role", role)


def class_counts(roles_df: DataFrame, class_column: str = "rating") -> DataFrame:
    """Count training rows per class at each ``stage``: minority, majority, sampled and final."""
    stages_sql = """CASE WHEN negative THEN array('minority', 'final')
                     WHEN role = 'train' THEN array('majority', 'sampled', 'final')
                     ELSE array('majority') END"""
    return (
        roles_df.groupBy(class_column, "role", is_negative().alias("negative"))
        .count()
        .selectExpr(
            f"explode(IF(role = 'test', array(), {stages_sql})) AS stage",
            class_column,
            "count",
        )
        .groupBy("stage", class_column)
        .agg(F.sum("count").alias("reviews"))
    )
