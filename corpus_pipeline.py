"""Build packed training data from raw documents: filter, deduplicate in two passes, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written as Parquet to shared storage and read back as the next stage's ``docs``, so
losing an executor only requires recomputing part of one stage.

When run as a script, reads the input directory and publishes the training sequences to the
output directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import mixing, packing, quality, queries, repeats, simhash
from starsift.llm.corpus import (
    read_corpus,
    settle,
    materialize_to_path,
    read_training_labels,
)
from starsift.llm.tokens import resolve_tokenizer_path
from starsift.session import get_session
from starsift.sources.folders import Folder, VersionedOutput


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, leaving the rest unchanged.

    Texts without words rank last, and duplicate rows are kept or dropped together. If there are
    no training labels, all documents are kept.
    """
    return quality.grade_documents(
        docs, read_training_labels(spark, sf_dir)
    ).without_rejected(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each SimHash cluster.

    Duplicate rows share a cluster, as do all texts without words.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated passages and recompute ``n_chars``.

    Documents with no remaining text are dropped. Null and empty input texts pass through unchanged.
    """
    deduped_df = repeats.remove_repeats(docs, queries.MIN_REPEAT_BYTES)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to match the target source weights.

    Texts without words are never sampled. A null source is treated as a separate source.
    """
    return mixing.mix_documents(docs, queries.production_mix())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and position in a training sequence.

    A document that appears twice is packed twice. Null text is treated as empty.
    """
    payload = {"ids_crc32": F.crc32("ids"), "ids": F.col("ids")}
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(),
        queries.SEQUENCE_TOKENS,
        queries.SEPARATOR_ID,
        payload,
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments (empty for an empty table)."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, data_dir: str, output: str) -> str:
    """Publish the padded sequences as the next version under ``output`` and return its path.

    Each stage is checkpointed to ``output/_stages/<version>/<stage>``. After a failure, the next
    call resumes after the last completed stage, so it must be given the same input tables.
    """
    versions = VersionedOutput(spark, output)
    stages_dir = Folder(spark, f"{output}/_stages/{versions.latest() + 1}")
    docs = read_corpus(spark, data_dir)
    for name, stage in PIPELINE_STAGES:
        stages_dir.publish(
            name,
            lambda tmp_path: materialize_to_path(
                stage(spark, docs, data_dir), tmp_path
            ),
        )
        docs = spark.read.parquet((stages_dir / name).path)
    sequences = packing.build_sequences(
        docs, queries.SEQUENCE_TOKENS, queries.SEPARATOR_ID
    )
    return versions.publish(sequences.write.parquet)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    print(publish(get_session("corpus-pipeline"), args.data_dir, args.output))
