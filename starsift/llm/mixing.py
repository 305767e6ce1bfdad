"""Mix sources to target weights by weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its shuffled documents, repeated for a few epochs. An entry's virtual
finish time is its queue's cumulative word count through that entry, divided by the source's target.
Serving entries in that order keeps the target proportions throughout the mix, which ends when the
budget is exhausted (Demers, Keshav and Shenker, 1989).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import deduplicate_with_counts, row_key, settle
from starsift.llm.lots import has_salted_rows, salt_duplicates
from starsift.llm.prefix_sums import (
    choose_band_bits,
    hash_band,
    with_prefix_sum,
    with_rank,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is evaluated on one row per source, with the columns ``source``, ``source_size`` and
    ``place`` (zero-based rank in code point order, nulls last). Sources with a null or non-positive
    weight are excluded. The budget is ``budget_share`` times the total word count. Each document
    is sampled at most ``max_epochs`` times, and any shortfall in a source is redistributed among
    the others by weight.
    """

    weight: Column
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
    )
    return F.coalesce(*cases, F.lit(0.0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    return F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int"))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how much each row contributes to the mix.

    Returns per row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (words across all copies). Documents are never truncated;
    the one that crosses the budget is included if most of it fits. The result depends only on the
    rows and the seed, and ties in finish time are broken by source order.

    Null sources and IDs are treated as ordinary values. Null, empty and blank texts have no words
    and are never sampled. Duplicate rows are queued separately, and large groups of them are salted
    to spread them across the queue. Empty input returns no rows. Other columns are ignored.
    """
    sized = _with_targets(docs, config)
    report_cols = ["key", "size", "source_size", "target"]
    queued = (
        _schedule_fair_queue(sized, config)
        .groupBy(*report_cols, "ahead")
        .agg(F.count_if("served").alias("copies"))
        .drop("ahead")
    )
    ineligible = sized.rows.filter(~_is_eligible()).select(
        *report_cols, F.lit(0).alias("copies")
    )
    return queued.unionByName(ineligible).selectExpr(
        "key.doc_id", "key.source", *report_cols[1:], "copies", "copies * size AS taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows of ``docs`` with all columns, once per copy, in serving order.

    The selection matches ``build_mix_report``. Rows with the same ID, source and text are treated
    as interchangeable.
    """
    sized = _with_targets(docs, config)
    served = (
        _schedule_fair_queue(sized, config).filter("served").select("key", "position")
    )
    unique_docs = deduplicate_with_counts(docs, "source")
    if has_salted_rows(sized.rows):
        # Materialize both sides so that Spark can split a skewed join key across tasks.
        unique_docs = settle(unique_docs)
        served = settle(served)
    return unique_docs.join(served, "key").orderBy("position").select("row.*")


@dataclass(frozen=True)
class _SizedRows:
    """Rows without text, each with a random sort key (``draw``) and its source's size and target."""

    rows: DataFrame
    count: int
    budget: float


def _with_targets(docs: DataFrame, config: MixConfig) -> _SizedRows:
    if config.max_epochs < 1 or config.budget_share < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    sizes = settle(
        docs.select(row_key("source").alias("key"), word_count().alias("size"))
    )
    totals = sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = F.greatest(config.weight.cast("double"), F.lit(0.0))
    ranked = with_rank(totals, "place", F.asc_nulls_last("source"))
    sources = settle(ranked.withColumn("weight", weight))
    num_docs, num_words = sources.agg(F.sum("documents"), F.sum("source_size")).first()
    budget = config.budget_share * (num_words or 0)
    capacity = F.col("source_size").cast("double") * config.max_epochs
    level = _compute_water_fill_level(sources.filter("weight > 0"), capacity, budget)
    targets = sources.select(
        F.struct("source").alias("queue"),
        "source_size",
        F.least(capacity, F.col("weight") * level).alias("target"),
    )
    rows = salt_duplicates(sizes.select("key.doc_id", "*")).drop("doc_id")
    # Wrap the source in a struct to make the join null-safe.
    rows = rows.withColumn("queue", F.struct("key.source"))
    hashed = rows.withColumn("draw", F.xxhash64(F.lit(config.seed), "key", "lot"))
    return _SizedRows(
        _join_targets_by_band(hashed, targets, num_docs or 0), num_docs or 0, budget
    )


def _join_targets_by_band(
    hashed: DataFrame, targets: DataFrame, num_docs: int
) -> DataFrame:
    """Join the targets to each queue's hash bands, then join the bands to their rows.

    If there are too many sources to broadcast, joining on source alone sends a hot key to one task.
    """
    join_keys = ["queue", "stretch"]
    banded = hashed.withColumn("stretch", hash_band("draw", num_docs))
    band_targets = settle(banded.select(*join_keys).distinct().join(targets, "queue"))
    return banded.join(band_targets, join_keys)


def _compute_water_fill_level(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Return the words per unit of weight that fill the budget, capping each source at capacity."""
    level = 0.0
    while True:
        is_exhausted = capacity <= F.col("weight") * level
        allocated, remaining_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (allocated or 0)) / remaining_weight
            if remaining_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _is_eligible() -> Column:
    return (F.col("size") > 0) & (F.col("target") > 0)


def _schedule_fair_queue(sized: _SizedRows, config: MixConfig) -> DataFrame:
    """Return one row per document and epoch with its ``position`` in words and a ``served`` flag."""
    eligible = sized.rows.filter(_is_eligible()).drop("lot")
    band = F.col("stretch")
    queued = with_prefix_sum(
        eligible, "ahead", F.col("size"), ["queue"], band, ["draw", "key"]
    )
    entries = (
        settle(queued.drop("draw", "stretch"))
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("finish", F.expr("(epoch * source_size + ahead + size) / target"))
    )
    # Words are spread uniformly over finish times up to 1, when the targets are met. A log scale
    # limits the number of bands in the sparse tail after that.
    time_band = F.floor(F.log1p("finish") * 2 ** choose_band_bits(sized.count))
    order_cols = ["finish", "queue", "epoch", "ahead"]
    ordered = with_prefix_sum(
        entries, "position", F.col("size"), [], time_band, order_cols
    )
    return ordered.withColumn("served", F.expr("position + size / 2") < sized.budget)
