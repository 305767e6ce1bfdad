"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    language_id,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
)
from starsift.llm.corpus import held_out, read_corpus, read_training_labels
from starsift.llm.tokens import resolve_tokenizer_path
from starsift.session import scratch_folder

NUM_SHARDS = 8
SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
MIN_REPEAT_BYTES = 200
QUALITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def production_mix() -> mixing.MixConfig:
    """Return a mix with source weights cycling 3, 1, 2, a 150% word budget and up to two epochs."""
    return mixing.MixConfig(
        mixing.cycling_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not held out."""
    docs = read_corpus(spark, data_dir)
    model = language_id.fit_language_model(docs.filter(~held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and its position within that shard (``slot``).

    Shards are balanced by size (``law`` is ``bytes``), so ``grown_shard`` is null: a document's
    assignment after a shard is added depends on the other documents.
    """
    slot_map_store = sharding.SlotMapStore(spark, scratch_folder(spark, "slot-maps"))
    return sharding.shard_documents(
        read_corpus(spark, data_dir), slot_map_store, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead, body and footer."""
    docs = read_corpus(spark, data_dir)
    return token_counts.count_tokens(
        docs, token_counts.outline(), resolve_tokenizer_path()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, and its source's target."""
    report = mixing.build_mix_report(read_corpus(spark, data_dir), production_mix())
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_corpus(spark, data_dir)
    checksum = {"ids_crc32": F.crc32("ids")}
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, SEPARATOR_ID, checksum
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of duplicated text in each document and a digest of the remaining text."""
    return repeats.find_repeats(
        read_corpus(spark, data_dir), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, training on the labels not held out."""
    docs = read_corpus(spark, data_dir)
    grading = quality.grade_documents(docs, read_training_labels(spark, data_dir))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return grading.scores(QUALITY_THRESHOLD).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "strength",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicates(
        read_corpus(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
