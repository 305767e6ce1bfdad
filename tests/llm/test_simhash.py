"""Tests for bit-sliced Hamming search, connected components and SimHash against Python references."""

import random

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.batches import find_group_starts
from starsift.llm.bit_slices import find_hamming_pairs
from starsift.llm.components import connected_components
from starsift.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    create_corpus_df,
    documents,
    generate_prose,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, read_table_rows

LONG_TEXT = generate_prose("original", 3000)
ROWS = EDGE_CASE_ROWS + documents(
    [
        LONG_TEXT,
        LONG_TEXT.upper().replace(" ", "\t "),
        f"{LONG_TEXT} more",
        "two words",
        "É",
        "é",
        EDGE_CASE_ROWS[6][1],
    ]
)


def random_walk(seed, steps, max_bit_flips):
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    for _ in range(steps):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_bit_flips))
        values.append(rng.choice(values[-9:]) ^ sum(1 << bit for bit in flipped_bits))
    return values


def signed(value):
    return value - (value >> 63 << 64)


def expected_groups(rows, shingle_words=3):
    fingerprints = [
        (doc_id, brute_force.simhash(text, shingle_words)) for doc_id, text, *_ in rows
    ]
    groups = brute_force.hamming_groups({value for _, value in fingerprints}, 2)
    docs_with_id = [entry for entry in fingerprints if entry[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in docs_with_id
                    if value in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    values = random_walk(radius, 1299, 3)
    buckets = np.repeat(np.arange(7), [1, 63, 64, 2, 129, 1, 1040])
    pair_batches = find_hamming_pairs(
        np.array(values, np.uint64), find_group_starts(buckets), radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i, start in enumerate(find_group_starts(buckets))
        for j in range(start, i)
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(-500, 500), 120)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1200))]
    edges_df = create_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    assert dict(connected_components(edges_df).collect()) == (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys([*range(1000, 1200), 5000], 1000)
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 4096), (2, 8), (3, 40)])
def test_splitting_oversized_buckets_preserves_clusters(spark, radius, max_bucket):
    values = {
        value for seed in range(3) for value in random_walk(seed, 200, radius + 1)
    }
    fingerprints_df = create_df(
        spark, "fingerprint long", [(signed(value),) for value in values]
    )
    assert collect_sorted_rows(
        cluster_fingerprints(fingerprints_df, radius, max_bucket)
    ) == sorted(
        (signed(value), min(map(signed, group)))
        for value, group in brute_force.hamming_groups(values, radius).items()
        if len(group) > 1
    )


@pytest.mark.parametrize("shingle_words", [3, 1])
def test_edge_case_groups_match_brute_force(spark, shingle_words):
    expected = expected_groups(ROWS, shingle_words)
    assert collect_sorted_rows(
        find_near_duplicates(create_corpus_df(spark, ROWS), shingle_words)
    ) == sort_rows((doc_id, signed(value), group) for doc_id, value, group in expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = create_corpus_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [
        None,
        -(2**63),
        -3,
        -2,
        -1,
        0,
        3,
        4,
        5,
        6,
        10**6,
        10**6 + 1,
        10**6 + 1,
        2**63 - 1,
    ]
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == expected_ids
    assert_keeps_columns(deduplicated_df, docs_df)


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    sample_docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == sorted(
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(sample_docs)
    )
