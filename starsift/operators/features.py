"""Hashed TF-IDF as plain tables of buckets, with the same numbers that the classifiers use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import text

NUM_FEATURES = 10_000
MIN_DOC_FREQ = 5

# In a table of document frequencies, the bucket whose count is the number of documents.
ALL_DOCUMENTS = -1

# Weights have one row per bucket; up to this width they are broadcast.
_MAX_BROADCAST_BUCKETS = 1 << 20


def hashing_tf(
    df: DataFrame, num_features: int = NUM_FEATURES, tokens: Column | None = None
) -> DataFrame:
    """Add the arrays ``buckets`` and ``counts``: how many tokens fall in each bucket in use.

    ``tokens`` defaults to those of ``content``. Buckets come from MLlib's ``HashingTF``, the
    standard MurmurHash3, from which SQL's ``hash`` differs.
    """
    hasher = HashingTF(
        inputCol="_tokens", outputCol="_vector", numFeatures=num_features
    )
    tokenized = df.withColumn(
        "_tokens", text.tokens("content") if tokens is None else tokens
    )
    return (
        hasher.transform(tokenized)
        .withColumn("_vector", F.unwrap_udt("_vector"))
        .selectExpr("*", "_vector.indices AS buckets", "_vector.values AS counts")
        .drop("_tokens", "_vector")
    )


def term_counts(df: DataFrame, key: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per ``key`` and ``bucket`` that its content uses, with the token count ``tf``."""
    return (
        hashing_tf(df, num_features)
        .selectExpr(key, "inline(arrays_zip(buckets, counts)) AS (bucket, tf)")
        .selectExpr(key, "bucket", "int(tf) AS tf")
    )


def explode_doc_buckets(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """A ``doc_freq`` of 1 for each ``bucket`` that a row uses, and for ``ALL_DOCUMENTS``."""
    return hashing_tf(df, num_features).selectExpr(
        f"explode(array_append(buckets, {ALL_DOCUMENTS})) AS bucket", "1L AS doc_freq"
    )


def inverse_doc_frequency(
    documents: Column, min_doc_freq: int = MIN_DOC_FREQ
) -> Column:
    """The smoothed IDF of the column ``doc_freq``, or 0 for a rare feature."""
    weight = F.ln((documents + 1) / F.expr("doc_freq + 1"))
    return F.when(F.expr(f"doc_freq >= {min_doc_freq}"), weight).otherwise(0.0)


def with_idf(frequencies: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Add ``idf`` to ``bucket_hits`` summed per bucket.

    The window sees one row per bucket at most, and saves a second pass to count the documents.
    """
    documents = F.expr("max(doc_freq) OVER ()")
    weights = frequencies.withColumn(
        "idf", inverse_doc_frequency(documents, min_doc_freq)
    )
    return weights.filter(f"bucket != {ALL_DOCUMENTS}")


def fit_idf(
    df: DataFrame, num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """``doc_freq`` and ``idf`` of every ``bucket``, used or not, in one pass over ``df``."""
    unused = df.sparkSession.range(num_features, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS bucket", "0L AS doc_freq"
    )
    hits = explode_doc_buckets(df, num_features).unionByName(unused)
    return with_idf(
        hits.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq")), min_doc_freq
    )


def tfidf(
    df: DataFrame, key: str, idf: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """``weight`` per ``key`` and ``bucket``: the count times its ``fit_idf``, not normalised."""
    weights = idf.select("bucket", "idf")
    if num_features <= _MAX_BROADCAST_BUCKETS:
        weights = F.broadcast(weights)
    counts = term_counts(df, key, num_features)
    return counts.join(weights, "bucket").selectExpr(
        key, "bucket", "tf * idf AS weight"
    )


def measure_hash_collisions(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Per hash width, how the distinct tokens of ``content`` crowd into buckets."""
    vocabulary = df.select(F.explode(text.tokens("content")).alias("token")).distinct()
    for width in widths:
        hashed = hashing_tf(vocabulary, width, F.array("token"))
        vocabulary = hashed.selectExpr("*", f"buckets[0] AS at_{width}").drop(
            "buckets", "counts"
        )
    placements = ", ".join(f"{width}, at_{width}" for width in widths)
    loads = (
        vocabulary.selectExpr(
            f"stack({len(widths)}, {placements}) AS (num_features, bucket)"
        )
        .groupBy("num_features", "bucket")
        .count()
        .drop("bucket")
    )
    no_load = df.sparkSession.range(1).select(F.explode(F.lit(list(widths))), F.lit(0))
    return (
        loads.union(no_load)
        .groupBy("num_features")
        .agg(
            F.expr("sum(count) AS tokens"),
            F.expr("count_if(count > 0) AS used_buckets"),
            F.expr("sum(IF(count > 1, count, 0)) AS colliding_tokens"),
            F.expr("max(count) AS largest_bucket"),
        )
    )
