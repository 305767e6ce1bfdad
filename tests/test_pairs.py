"""Tests for chunking, batching, the ranking loss and the pair encoders."""

import json
import math
import random
import unicodedata
from collections import defaultdict
from itertools import groupby
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from starsift.jobs.pair_training import PairTrainer, fit_vector_map
from starsift.ml import contrastive, retrieval
from starsift.ml.arrays import l2_normalize
from starsift.ml.encoders import (
    TEXT_ENCODER,
    VECTOR_MAP,
    HashedWordEncoder,
    SentenceEncoder,
)
from starsift.ml.store import WeightStore
from starsift.operators import pairs
from starsift.plans import pairs as queries
from starsift.schemas import PAIR_MESSAGE
from starsift.session import settings
from starsift.sources.tables import read_table
from starsift.sources.topics import FileTopic
from starsift.streaming.chunker import Chunker
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    delete_last_commit,
    create_df,
    make_message_rows,
    collect_sorted_rows,
    read_table_rows,
    write_table,
)


def make_film_reviews(count):
    """Generate reviews whose vectors match the film vector in the first half and are noise in the second."""
    rng = np.random.default_rng(1)
    film_vectors = rng.integers(-8, 9, (30, 16)) / 8
    rows = []
    for n, film in enumerate(rng.integers(0, 30, count)):
        review_vector = np.concatenate(
            [film_vectors[film, :8], rng.integers(-24, 25, 8) / 8]
        )
        payload = json.dumps({"review": f"review {n}", "movie": f"film {film}"})
        rows.append(
            (
                n * 100_003,
                START,
                payload,
                review_vector.tolist(),
                film_vectors[film].tolist(),
            )
        )
    return rows


def mean_loss(rows, matrix):
    batches = [rows[start : start + 8] for start in range(0, len(rows) - 7, 8)]
    return fmean(
        brute_force.ranking_loss(
            *([matrix @ row[col_idx] for row in batch] for col_idx in (3, 4))
        )
        for batch in batches
    )


@pytest.mark.parametrize(
    ("rows", "chunks"), [(0, 0), (300, 0), (301, 1), (600, 1), (601, 2)]
)
def test_chunk_is_released_only_after_next_row_arrives(spark, rows, chunks):
    messages_df = (
        spark.range(rows).selectExpr("id * id * 1000 AS msg_offset").repartition(3)
    )
    assert collect_sorted_rows(
        pairs.get_released_chunks(messages_df).select(
            "msg_offset", "chunk_id", "position"
        )
    ) == [(n * n * 1000, *divmod(n, 300)) for n in range(300 * chunks)]


def test_partitions_can_be_chunked_independently(spark):
    messages_df = create_df(
        spark, "part int, msg_offset int", [(0, 5), (0, 6), (0, 9), (1, 5), (1, 6)]
    )
    chunks_df = pairs.get_released_chunks(messages_df, size=2, by=["part"])
    assert collect_sorted_rows(chunks_df.select("part", "msg_offset", "chunk_id")) == [
        (0, 5, 0),
        (0, 6, 0),
    ]


def test_text_pair_requires_two_non_empty_strings(spark):
    texts = [("a", "a"), (" ", "b"), ("", "b"), ("a", None), (1, "b"), ("a", ["b"])]
    payloads = [
        json.dumps({"review": review, "movie": movie}) for review, movie in texts
    ]
    messages_df = create_df(
        spark, "payload string", zip([*payloads, '{"Review":"a"}', None])
    )
    pairs_df = pairs.filter_text_pairs(pairs.parse_pairs(messages_df))
    assert collect_sorted_rows(pairs_df.select("anchor", "positive")) == [
        (" ", "b"),
        ("a", "a"),
    ]


def test_only_complete_finite_non_zero_vectors_are_valid(spark):
    last_values = [1.0, -1.0, 0.0, -0.0, None, math.nan, math.inf, -math.inf]
    suffixes = [[], [1.0, 1.0], *([value] for value in last_values)]
    vectors = [
        None,
        *([fill] * 15 + suffix for suffix in suffixes for fill in (0.0, 1.0)),
    ]
    valid_df = create_df(spark, "n int, v array<float>", enumerate(vectors)).filter(
        pairs.is_valid_vector("v")
    )
    expected = [
        (n,) for n, vector in enumerate(vectors) if brute_force.is_vector(vector)
    ]
    assert collect_sorted_rows(valid_df.select("n")) == expected


def test_batches_are_full_with_no_duplicate_text_across_pairs(spark):
    rng = random.Random(6)
    texts = ["hot"] * 12 + [f"t{n}" for n in range(60)]
    rows = [(n, n // 100, rng.choice(texts), rng.choice(texts)) for n in range(300)]
    rows += [(300 + n, 3, f"review {n}", "the only film") for n in range(20)]
    df = create_df(
        spark,
        "msg_offset bigint, chunk_id bigint, anchor string, positive string",
        rows,
    )
    batched_rows = collect_sorted_rows(pairs.assign_distinct_batches(df))
    assert [row[:4] for row in batched_rows] == rows
    assert batched_rows == collect_sorted_rows(
        pairs.assign_distinct_batches(df.orderBy("anchor"))
    )

    batches = defaultdict(list)
    for _, chunk_id, anchor, positive, batch_no in batched_rows:
        if batch_no is not None:
            batches[chunk_id, batch_no].append({anchor, positive})
    for batch_pairs in batches.values():
        assert len(batch_pairs) == 8 and sum(map(len, batch_pairs)) == len(
            set().union(*batch_pairs)
        )
    for chunk_id, min_batches in enumerate([8, 8, 8, 0]):
        batch_numbers = sorted(
            batch_no
            for batch_chunk_id, batch_no in batches
            if batch_chunk_id == chunk_id
        )
        assert (
            batch_numbers == list(range(len(batch_numbers)))
            and len(batch_numbers) >= min_batches
        )


def test_ranking_loss_matches_brute_force(spark):
    rows = make_film_reviews(16)
    rows += [(10**9 + n, START, None, [n + 1.0] * 16, [2.0] * 16) for n in range(11)]
    batched_df = pairs.assign_consecutive_batches(
        create_df(spark, "pair_messages", rows)
    )
    assert_same_rows(
        collect_sorted_rows(contrastive.ranking_loss(batched_df, ["batch_id"])),
        [
            (0, rows[0][0], mean_loss(rows[:8], np.eye(16))),
            (1, rows[8][0], mean_loss(rows[8:16], np.eye(16))),
            (2, 10**9, math.log(8)),
        ],
    )


def test_loss_gradient_matches_finite_differences():
    vectors = np.random.default_rng(2).normal(size=(2, 8, 3))
    gradient = contrastive.loss_gradient(vectors)
    for idx in np.ndindex(vectors.shape):
        perturbation = np.zeros_like(vectors)
        perturbation[idx] = 1e-6
        loss_diff = contrastive.batch_loss(
            vectors + perturbation
        ) - contrastive.batch_loss(vectors - perturbation)
        assert gradient[idx] == pytest.approx(loss_diff.sum() / 2e-6, abs=1e-6)


def test_training_resumes_from_saved_weights(spark, tmp_path):
    rows = make_film_reviews(240)
    store = WeightStore(spark, str(tmp_path))
    train_df, partial_batch_df = (
        create_df(spark, "pair_messages", rows[:count]) for count in (80, 7)
    )
    assert (fit_vector_map(partial_batch_df, store) == np.eye(16)).all()
    first_weights = fit_vector_map(train_df, store)
    second_weights = fit_vector_map(train_df, store)
    assert mean_loss(rows[80:], first_weights.T) < 0.7 * mean_loss(
        rows[80:], np.eye(16)
    )
    assert mean_loss(rows[:80], second_weights.T) < mean_loss(
        rows[:80], first_weights.T
    )
    assert (fit_vector_map(partial_batch_df, store) == second_weights).all()


@pytest.mark.parametrize("ties_win", [True, False])
@pytest.mark.parametrize("tile_rows", [1000, 7], ids=["broadcast", "tiled"])
def test_ranks_match_brute_force(spark, ties_win, tile_rows):
    rng = np.random.default_rng(3)
    films = {
        f"film {n}": rng.integers(-1, 2, 3).astype(float).tolist() for n in range(25)
    }
    films["blank"] = [0.0] * 3
    titles = rng.choice(list(films), 60).tolist()
    reviews = list(
        zip(range(60), titles, rng.integers(-1, 2, (60, 3)).astype(float).tolist())
    )

    def get_expected_rank(title, vector):
        true_similarity = brute_force.cosine_similarity(vector, films[title])
        margins = [
            brute_force.cosine_similarity(vector, film) - true_similarity
            for film in films.values()
        ]
        return (
            1 + sum(x > 1e-9 for x in margins)
            if ties_win
            else sum(x > -1e-9 for x in margins)
        )

    ranks_df = retrieval.rank_true_matches(
        create_df(
            spark, "msg_offset bigint, movie string, embedding array<double>", reviews
        ),
        create_df(spark, "movie string, embedding array<double>", films.items()),
        ties_win,
        tile_rows,
    )
    assert collect_sorted_rows(ranks_df) == [
        (n, title, get_expected_rank(title, vector)) for n, title, vector in reviews
    ]


def test_pending_messages_and_chunk_counter_persist_across_restarts(spark, tmp_path):
    rows = make_film_reviews(33)
    rows[4], rows[20] = (*rows[4][:2], "{bad", None, None), (
        *rows[20][:2],
        None,
        None,
        None,
    )
    topic = FileTopic(spark, f"{tmp_path}/topic", PAIR_MESSAGE)
    for start, end, expected_chunks in [
        (0, 4, 0),
        (4, 5, 0),
        (5, 6, 0),
        (6, 19, 3),
        (19, 33, 6),
    ]:
        topic.publish(
            create_df(spark, "pair_messages", rows[start:end][::-1]), f"from-{start}"
        )
        chunker = Chunker(spark, f"{tmp_path}/chunks", size=5)
        chunker.start(topic).awaitTermination()
        assert chunker.released().count() == 5 * expected_chunks
        if expected_chunks == 3:
            delete_last_commit(tmp_path / "chunks/checkpoint")

    valid_offsets = [row[0] for row in rows if row[3]][:30]
    assert collect_sorted_rows(
        chunker.released().select("msg_offset", "chunk_id", "position")
    ) == [(offset, *divmod(n, 5)) for n, offset in enumerate(valid_offsets)]
    assert collect_sorted_rows(chunker.quarantine.read().select("payload")) == [
        (None,),
        ("{bad",),
    ]


def test_restart_does_not_retrain_on_processed_chunks(spark, tmp_path):
    rows = make_film_reviews(125)
    topic = FileTopic(spark, f"{tmp_path}/topic", PAIR_MESSAGE)
    rows[80:120] = [(*row[:3], None, row[4]) for row in rows[80:120]]

    def run_trainer():
        trainer = PairTrainer(spark, f"{tmp_path}/trainer", chunk_size=40)
        trainer.start(topic).awaitTermination()
        return trainer

    topic.publish(create_df(spark, "pair_messages", rows[:50]), "first")
    weights = run_trainer().store.load()
    delete_last_commit(tmp_path / "trainer/chunks/checkpoint")
    assert (run_trainer().store.load() == weights).all()

    topic.publish(create_df(spark, "pair_messages", rows[50:]), "second")
    *trained_chunks, chunk_without_vectors = (
        run_trainer().report().orderBy("chunk_id").collect()
    )
    assert [chunk.final_loss < 0.8 * chunk.base_loss for chunk in trained_chunks] == [
        True,
        True,
    ]
    assert chunk_without_vectors == (2, rows[119][0], 40, 5, 15, 1, None, None)


def test_stream_trainer_learns_from_text_only(spark, tmp_path):
    payloads = [
        json.dumps({"review": f"clue{n % 20}, take {n}", "movie": f"film{n % 20}"})
        for n in range(161)
    ]
    topic = FileTopic(spark, f"{tmp_path}/topic")
    topic.publish(create_df(spark, "raw_messages", make_message_rows(payloads)), "only")
    trainer = PairTrainer(spark, f"{tmp_path}/trainer", 80, TEXT_ENCODER)
    trainer.start(topic).awaitTermination()
    chunks = trainer.report().collect()
    assert [chunk.final_loss < 0.2 * chunk.base_loss for chunk in chunks] == [
        True,
        True,
    ]


def test_encoders_handle_input_without_pairs(spark, tmp_path):
    write_table(tmp_path, "pair_messages", [(1, START, '{"review":"!"}', None, None)])
    assert queries.pair_retrieval_ranks(spark, str(tmp_path)).isEmpty()
    assert queries.train_text_pair_encoder(spark, str(tmp_path)).isEmpty()
    assert queries.pair_trainer_stream(spark, str(tmp_path)).isEmpty()
    write_table(tmp_path, "encoder_vocab", [(1, "word", [1.0, 0.0])])
    for bias, expected_embedding in [(0.5, [0.0, 1.0]), (0.0, None)]:
        write_table(tmp_path, "encoder_units", [(1, [1.0, 1.0], bias, [0.0, 2.0])])
        (row,) = queries.fine_tune_pretrained_encoder(spark, str(tmp_path)).collect()
        assert row.embedding == pytest.approx(expected_embedding)


@pytest.fixture(scope="module")
def sample_vectors(sample_dir):
    rows = sorted(
        tuple(row.values()) for row in read_table_rows(sample_dir, "pair_messages")
    )
    return [row for row in rows if all(map(brute_force.is_vector, row[3:]))]


def test_vector_map_reduces_loss_on_sample_data(spark, sample_dir, sample_vectors):
    entries = collect_sorted_rows(queries.fit_pair_encoder(spark, sample_dir))
    matrix = np.reshape([weight for _, _, weight in entries], (16, 16))
    assert mean_loss(sample_vectors, matrix) < 0.7 * mean_loss(
        sample_vectors, np.eye(16)
    )


def test_stream_trainer_reduces_loss_on_sample_data(spark, sample_dir):
    chunks = queries.pair_trainer_stream(spark, sample_dir).collect()
    assert fmean(row.final_loss for row in chunks) < 0.8 * fmean(
        row.base_loss for row in chunks
    )


def test_text_encoder_retrieves_films_for_held_out_reviews(spark, sample_dir):
    ranks = queries.train_text_pair_encoder(spark, sample_dir).collect()
    assert fmean(1 / row.own_rank for row in ranks) > 0.06


@pytest.fixture(scope="module")
def pretrained(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name)
        for name in ("encoder_vocab", "encoder_units")
    )
    return SentenceEncoder(*tables)


def test_pretrained_encoder_matches_reference_formula(sample_dir, pretrained):
    vectors = {
        row["word"]: row["vector"]
        for row in read_table_rows(sample_dir, "encoder_vocab")
    }
    a, b = sorted(word for word in vectors if not word.isascii())[:2]
    texts = [
        "",
        "?",
        f"{a} {a},{b}7unknownword",
        unicodedata.normalize("NFD", b.upper()),
    ]
    for text, embedding in zip(
        texts, pretrained.encode(pa.array(texts), pretrained.initial_weights())
    ):
        char_groups = groupby(unicodedata.normalize("NFC", text.lower()), str.isalpha)
        token_vectors = [
            vectors[word]
            for _, chars in char_groups
            if (word := "".join(chars)) in vectors
        ]
        mean = np.mean(token_vectors or [[0.0] * 32], axis=0)
        layer_output = sum(
            np.array(row["out_weights"])
            * math.tanh(mean @ row["in_weights"] + row["bias"])
            for row in read_table_rows(sample_dir, "encoder_units")
        )
        assert embedding == pytest.approx(mean + layer_output)


def test_hidden_layer_gradients_match_finite_differences(pretrained):
    rng = np.random.default_rng(4)
    weights = pretrained.initial_weights()
    inputs, output_grad, input_delta = rng.normal(size=(3, 5, 32)) / 8
    weight_delta = rng.normal(size=weights.shape)
    input_grad, layer_grad = pretrained.head_gradients(inputs, weights, output_grad)
    loss_plus, loss_minus = (
        (
            pretrained.head(inputs + step * input_delta, weights + step * weight_delta)
            * output_grad
        ).sum()
        for step in (1e-6, -1e-6)
    )
    directional_derivative = (input_grad * input_delta).sum() + (
        layer_grad * weight_delta[-len(layer_grad) :]
    ).sum()
    assert directional_derivative == pytest.approx((loss_plus - loss_minus) / 2e-6)


def test_fine_tuning_outperforms_pretrained_encoder_on_held_out_reviews(
    spark, sample_dir, pretrained
):
    pairs_df = pairs.filter_text_pairs(
        pairs.parse_pairs(read_table(spark, sample_dir, "pair_messages"))
    )
    tuned_weights = contrastive.fit_encoder(
        pairs_df.filter("pmod(hash(anchor), 5) > 0"), pretrained
    )
    holdout = (
        pairs_df.filter("pmod(hash(anchor), 5) = 0")
        .select("anchor", "positive")
        .toArrow()
    )
    films, true_indices = np.unique(holdout["positive"], return_inverse=True)

    def mean_reciprocal_rank(weights):
        review_embeddings = l2_normalize(pretrained.encode(holdout["anchor"], weights))
        similarities = (
            review_embeddings
            @ l2_normalize(pretrained.encode(pa.array(films), weights)).T
        )
        return fmean(
            1 / (row >= row[true_idx]).sum()
            for row, true_idx in zip(similarities, true_indices)
        )

    assert mean_reciprocal_rank(tuned_weights) > 1.5 * mean_reciprocal_rank(
        pretrained.initial_weights()
    )
    assert (tuned_weights != pretrained.initial_weights())[-3 * 64 :, 0].all()


def count_released_chunks(spark, rows, size):
    parsed_df = pairs.parse_pairs(
        create_df(spark, "pair_messages", rows).drop("arrived_at")
    )
    return pairs.get_released_chunks(parsed_df.filter("is_object"), size=size)


def test_weights_are_independent_of_partition_count_and_arrow_batch_size(
    spark, monkeypatch
):
    chunks_df = count_released_chunks(spark, make_film_reviews(500), 40).cache()

    def train(num_partitions, arrow_batch_size):
        monkeypatch.setattr(contrastive, "shuffle_width", lambda df: num_partitions)
        with settings(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_batch_size)},
        ):
            train_df = chunks_df.repartition(num_partitions)
            return (
                contrastive.fit_encoder(
                    train_df, HashedWordEncoder(512, 8), pairs_per_shard=100
                ).tolist(),
                contrastive.update_encoder(
                    train_df, VECTOR_MAP, chunks_per_shard=2
                ).tolist(),
            )

    assert train(1, 10_000) == train(5, 7)
    chunks_df.unpersist()


def test_each_chunk_runs_all_steps_with_reported_warmup(spark):
    rows = make_film_reviews(601)
    rows[300:400] = [(*row[:2], "{}", *row[3:]) for row in rows[300:400]]
    chunks_df = count_released_chunks(spark, rows, 300)
    shard = chunks_df.withColumns(
        {"usable": chunks_df.is_pair, "sides": VECTOR_MAP.sides()}
    ).toArrow()
    training_chunks = list(contrastive.chunk_lessons(shard))
    schedule = collect_sorted_rows(
        pairs.build_training_schedule(chunks_df).select("chunk_id", "warmup_steps")
    )
    assert (
        list(enumerate(chunk.warmup_steps for chunk in training_chunks))
        == schedule
        == [(0, 11), (1, 7)]
    )
    batched_df = pairs.assign_distinct_batches(
        pairs.filter_text_pairs(chunks_df)
    ).filter("batch_no IS NOT NULL")
    assert (
        contrastive.run_adagrad(training_chunks, VECTOR_MAP, np.eye(16))
        == 3 * batched_df.count() // 8
    )


def test_padded_batches_cover_all_pairs_with_skewed_films():
    texts = [(f"review {n}", f"film {n % 50 if n % 3 else 'hot'}") for n in range(301)]
    batches = pairs.pack_padded_batches(texts)
    assert {idx for batch in batches for idx in batch} == set(range(301))
    assert {
        len({text for idx in batch for text in texts[idx]}) for batch in batches
    } == {16}
    assert pairs.pack_padded_batches([(n, n % 7 + 0.5) for n in range(50)]) == []


def test_learning_curves_match_finite_difference_gradient_descent(spark):
    rows = make_film_reviews(113)
    rows[3] = (*rows[3][:2], '{"review":""}', *rows[3][3:])
    rows[22:112] = [(*row[:3], None, row[4]) for row in rows[22:112]]
    candidate_batches = []
    for row in rows[:3] + rows[4:22]:
        eligible_batches = (
            b
            for b in candidate_batches
            if len(b) < 8 and all(other[4] != row[4] for other in b)
        )
        if not (batch := next(eligible_batches, None)):
            candidate_batches.append(batch := [])
        batch.append(row)
    batches = [batch for batch in candidate_batches if len(batch) == 8]

    matrix, perturbations = np.eye(16), 1e-6 * np.eye(256).reshape(-1, 16, 16)
    losses = [mean_loss(sum(batches, []), matrix)]
    for learning_rate, batch in zip(
        [0, 0.01, 0.008, 0.006, 0.004, 0.002], batches * 3, strict=True
    ):
        loss_diffs = [
            mean_loss(batch, matrix + d) - mean_loss(batch, matrix - d)
            for d in perturbations
        ]
        matrix = matrix - learning_rate * np.reshape(loss_diffs, (16, 16)) / 2e-6
        losses.append(mean_loss(sum(batches, []), matrix))
    assert collect_sorted_rows(
        contrastive.compute_learning_curves(count_released_chunks(spark, rows, 56))
    ) == [
        *(
            (0, epoch, 2 * epoch, 1, pytest.approx(losses[2 * epoch]))
            for epoch in range(4)
        ),
        *((1, epoch, 0, 2, None) for epoch in range(4)),
    ]
