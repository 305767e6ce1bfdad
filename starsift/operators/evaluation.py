"""Binary classification metrics for review sentiment scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.numbering import with_running_total
from starsift.operators.reviews import is_negative


def evaluate(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute the ``evaluate_counts`` metrics for rows with a score and a 0/1 ``label``."""
    counts = scored_df.selectExpr(
        *by, f"{score_col} AS score", "label AS positive", "1 - label AS negative"
    )
    return evaluate_counts(counts, by)


def evaluate_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn``, ``fn``, ``accuracy`` and exact ROC ``auc`` per group.

    Each input row holds the ``positive`` and ``negative`` review counts for a ``score`` in [0, 1].
    Scores above 0.5 predict positive. AUC is the fraction of concordant positive-negative pairs,
    with ties counted as half, and is null if either class is absent. It is computed from running
    totals over the distinct scores, quantised to a resolution of 2^-62.
    """
    # Filter on both sums so every use of ``score_counts`` has the same plan and shares one scan.
    score_counts = (
        counts.groupBy(*by, F.expr("CAST(score * pow(2, 62) AS BIGINT) AS level"))
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
        .filter("positive + negative > 0")
    )
    return (
        with_running_total(score_counts, "negative", "level", by)
        .withColumn("high", F.expr(f"level > {1 << 61}"))
        .groupBy(*by)
        .agg(
            F.expr("sum(IF(high, positive, 0)) AS tp"),
            F.expr("sum(IF(high, negative, 0)) AS fp"),
            F.expr("sum(IF(high, 0, negative)) AS tn"),
            F.expr("sum(IF(high, 0, positive)) AS fn"),
            F.expr("sum(positive * (before + negative / 2D)) AS ordered_pairs"),
        )
        .selectExpr(
            "* EXCEPT (ordered_pairs)",
            "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
            "try_divide(ordered_pairs, CAST(tp + fn AS DOUBLE) * (fp + tn)) AS auc",
        )
    )


def compute_roc_auc(scored_df: DataFrame, score: Column) -> float | None:
    """Return the exact ROC AUC for a ``score`` on any scale, or ``None`` if a class is absent.

    The 0/1 ``label`` values are counted per distinct score, then range-partitioned by score. Each
    task counts the concordant pairs within its partition. Cross-partition pairs are counted on the
    driver from one row of totals per partition.
    """
    running_negatives_sql = (
        "sum(negative) OVER (PARTITION BY part ORDER BY score ROWS UNBOUNDED PRECEDING)"
    )
    partition_totals = (
        scored_df.select(score.alias("score"), F.col("label").cast("long"))
        .groupBy("score")
        .agg(F.expr("sum(label) AS positive"), F.expr("sum(1 - label) AS negative"))
        .repartitionByRange("score")
        .withColumn("part", F.spark_partition_id())
        .withColumn(
            "ordered", F.expr(f"positive * ({running_negatives_sql} - negative / 2D)")
        )
        .groupBy("part")
        .sum("positive", "negative", "ordered")
    )
    total_positives = total_negatives = concordant_pairs = 0
    for _, positives, negatives, partition_pairs in sorted(partition_totals.collect()):
        concordant_pairs += partition_pairs + positives * total_negatives
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def compute_baseline_scores(reviews: DataFrame) -> DataFrame:
    """Score each product's daily reviews using its smoothed positive rate over previous days.

    Returns counts for ``evaluate_counts``. Reviews are pre-aggregated by product and day, so each
    window partition holds one row per day regardless of the product's review volume.
    """
    window_sql = "OVER (PARTITION BY product_key ORDER BY arrival_day)"
    positive_rate_sql = f"(sum(positive) {window_sql} - positive + 1) / (sum(reviews) {window_sql} - reviews + 2)"
    return (
        reviews.groupBy("product_key", "arrival_day")
        .agg(F.count("*").alias("reviews"), F.count_if(is_negative()).alias("negative"))
        .withColumn("positive", F.expr("reviews - negative"))
        .withColumn(
            "score", F.expr(f"IF(product_key IS NULL, 0.5D, {positive_rate_sql})")
        )
        .select("arrival_day", "positive", "negative", "score")
    )
