"""Tests that streaming results match batch results across batch sizes, retries and restarts."""

import json
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from starsift.functions.strict_json import OVERSIZED_REASON
from starsift.jobs.backlog import BacklogProcessor
from starsift.jobs.ingest import STAGES, IngestPipeline
from starsift.operators import features
from starsift.operators.admission import validate_payloads, with_reject_reason
from starsift.operators.reviews import REVIEW_FIELDS, clean_messages, decode_processed
from starsift.plans import streams as queries
from starsift.sources.lake import Lake
from starsift.sources.search_index import BulkIndex, FileIndex
from starsift.sources.topics import FileTopic, Quarantine
from starsift.streaming import views
from starsift.streaming.indexer import RetryPolicy, index_then_forward
from starsift.streaming.replays import drop_replays
from starsift.streaming.runner import await_all, start
from starsift.streaming.speed_layer import start_review_streams
from tests import brute_force
from tests.odd_payloads import EDGE_CASE_PAYLOADS
from tests.support import (
    START,
    assert_same_rows,
    delete_last_commit,
    create_df,
    sort_rows,
    make_message_rows,
    review_json,
    collect_sorted_rows,
    write_table,
)


def stage_counts(lines):
    admitted = [line for line in lines if brute_force.status_of(line) == "admitted"]
    indexed = list(filter(None, map(brute_force.json_object, admitted)))
    archived = [
        brute_force.get_content(review)
        for review in indexed
        if brute_force.is_clean(review)
    ]
    published = [text for text in archived if len(brute_force.tokens(text)) >= 3]
    return tuple(map(len, [lines, admitted, indexed, archived, published]))


def make_shuffled_messages():
    """Generate updates and duplicates of a few reviews, out of order by offset and timestamp."""
    rng = random.Random(2)
    payloads = [
        review_json(content, rng.randint(1, 4), id=rng.randrange(9))
        for content in rng.choices(["a b", "b c d", None], k=90)
    ]
    rows = [
        (
            n,
            rng.choice(["p", "q", None]),
            START + timedelta(hours=rng.randrange(90)),
            text,
        )
        for n, text in enumerate([*payloads, *EDGE_CASE_PAYLOADS[::4], None])
    ]
    return rng.sample(rows, len(rows))


MESSAGES = make_shuffled_messages()
CLEAN_REVIEWS = [
    (product, time, review["rating"] < 3)
    for _, product, time, payload in MESSAGES
    if brute_force.is_clean(review := brute_force.json_object(payload))
]


def deliver_with_restarts(spark, tmp_path, start_query, checkpoint):
    """Publish ``MESSAGES`` in three batches, restarting between them and replaying the second."""
    topic = FileTopic(spark, f"{tmp_path}/topic")
    for batch_id in range(3):
        topic.publish(
            create_df(spark, "raw_messages", MESSAGES[batch_id::3]), f"batch-{batch_id}"
        )
        start_query(topic).awaitTermination()
        if batch_id == 1:
            delete_last_commit(checkpoint)


def create_populated_view(spark, tmp_path, view_cls):
    def start_query(topic):
        return view_cls(spark, f"{tmp_path}/view").start(topic)

    deliver_with_restarts(
        spark, tmp_path, start_query, tmp_path / "view/table/_checkpoint"
    )
    return view_cls(spark, f"{tmp_path}/view")


class FlakyIndex:
    def __init__(self, index, failures):
        self.index = index
        self.name = index.name
        self.failures = failures

    def write(self, actions, batch_key):
        self.failures -= 1
        if self.failures >= 0:
            raise ConnectionError("index is down")
        self.index.write(actions, batch_key)


def test_gateway_publishes_admitted_lines_unchanged(spark, tmp_path):
    lines = [
        (7 * n, f"f{n % 2}.jsonl", START, line)
        for n, line in enumerate(EDGE_CASE_PAYLOADS * 2)
    ]
    write_table(tmp_path, "ingest_lines", lines)
    result = queries.ingest_review_files(spark, str(tmp_path))
    statuses = map(brute_force.status_of, EDGE_CASE_PAYLOADS * 2)
    assert collect_sorted_rows(result.drop("msg")) == [
        (line_id, name, status, line if status == "admitted" else None)
        for (line_id, name, _, line), status in zip(lines, statuses)
    ]


def test_gateway_validates_lines_regardless_of_bom_newlines_or_file_name(
    spark, tmp_path
):
    texts = ["\ufeff[1]"] * 30 + ['{"a":\n1}\n', "1\n2"]
    names = ["", "a._COPYING_", "_hidden"]
    lines = [(n, names[n % 3], START, line) for n, line in enumerate(texts * 3)]
    write_table(tmp_path, "ingest_lines", lines)
    assert collect_sorted_rows(
        queries.ingest_review_files(spark, str(tmp_path)).drop("msg")
    ) == [
        (n, name, *(("admitted", line) if line[0] == "{" else ("malformed", None)))
        for n, name, _, line in lines
    ]


def test_json_exceeding_parser_limits_is_rejected_as_oversized(spark):
    def make_boundary_payloads(excess):
        depth = 998 + excess
        return [
            f'{{"a":{"[" * depth}{"]" * depth}}}',
            f'{{"a":{"7" * (1000 + excess)}}}',
            f'{{"{"k" * (50_000 + excess)}":1}}',
        ]

    malformed = [
        "[" * 2000,
        f'{{"a":"{"[7" * 1500}{"]" * 1500}",}}',
        '"' + '\\"' * 3000,
    ]
    texts = make_boundary_payloads(0) + make_boundary_payloads(1) + malformed
    payloads = create_df(spark, "n int, payload string", enumerate(texts))
    statuses = [
        status
        for _, status in collect_sorted_rows(
            validate_payloads(payloads).select("n", "status")
        )
    ]
    assert statuses == ["admitted"] * 3 + ["oversized"] * 3 + ["malformed"] * 3
    reasons = with_reject_reason(payloads.filter("n IN (3, 6)")).select("n", "reason")
    assert collect_sorted_rows(reasons) == [
        (3, OVERSIZED_REASON),
        (6, "not a JSON object"),
    ]


def test_small_batch_limit_produces_more_batches_with_same_rows(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    files = {f"{n}.jsonl": EDGE_CASE_PAYLOADS[n::3] for n in range(3)}
    for name, lines in files.items():
        (tmp_path / "landing" / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    pipeline = IngestPipeline(spark, f"{tmp_path}/flow", batch_bytes=1)
    pipeline.run(f"{tmp_path}/landing")
    counts = [(name, *stage_counts(lines)) for name, lines in files.items()]
    assert collect_sorted_rows(pipeline.account().drop("arrival_day")) == counts
    assert [
        len(list(topic.iterdir())) for topic in (tmp_path / "flow/topics").iterdir()
    ] == [3] * 4
    assert len(list((tmp_path / "flow/lake/_appends").iterdir())) == 1


def test_same_file_name_is_counted_per_arrival_day(spark, tmp_path):
    times = [START, START + timedelta(seconds=1)]
    write_table(
        tmp_path,
        "ingest_lines",
        [(n, "f", times[n % 2], review_json()) for n in range(3)],
    )
    assert collect_sorted_rows(queries.ingest_to_lake(spark, str(tmp_path))) == [
        ("f", "2024-06-22", 2, 2, 2, 2, 2),
        ("f", "2024-06-23", 1, 1, 1, 1, 1),
    ]


def test_pipeline_row_counts_reconcile_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    root = tmp_path / "flow"
    landing.mkdir()
    files = {"first.jsonl": EDGE_CASE_PAYLOADS[::2], "second.jsonl": EDGE_CASE_PAYLOADS}
    for stages, (name, lines) in zip([STAGES[:2], STAGES], files.items()):
        (landing / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        IngestPipeline(spark, str(root)).run(str(landing), stages)
    for commits_dir in root.rglob("commits"):
        delete_last_commit(commits_dir.parent)
    pipeline = IngestPipeline(spark, str(root))
    pipeline.run(str(landing))

    counts = [(name, *stage_counts(lines)) for name, lines in files.items()]
    assert collect_sorted_rows(pipeline.account().drop("arrival_day")) == counts
    assert pipeline.quarantines["raw"].read().count() == sum(
        row[2] - row[3] for row in counts
    )
    assert collect_sorted_rows(
        pipeline.gateway.receipts().select("rejected_line").dropna()
    ) == sort_rows(
        (line,)
        for line in sum(files.values(), [])
        if brute_force.status_of(line) != "admitted"
    )


def test_all_stages_process_new_files_concurrently(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pipeline = IngestPipeline(spark, f"{tmp_path}/flow")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(pipeline.run, str(landing), interval="200 milliseconds")
        try:
            for file_count in (1, 2):
                (landing / "_draft").write_text(f"{review_json()}\n{{bad\n")
                (landing / "_draft").rename(landing / f"{file_count}.jsonl")
                deadline = monotonic() + 120
                while (
                    pipeline.topics["committed-processed"].read().count() < file_count
                ):
                    assert monotonic() < deadline and not future.done()
                    sleep(0.3)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert collect_sorted_rows(pipeline.account().drop("arrival_day")) == [
        ("1.jsonl", 2, 1, 1, 1, 1),
        ("2.jsonl", 2, 1, 1, 1, 1),
    ]


def test_messages_are_forwarded_only_after_indexing_succeeds(spark, tmp_path):
    source = FileTopic(spark, f"{tmp_path}/raw")
    committed = FileTopic(spark, f"{tmp_path}/out")
    index = FileIndex(spark, str(tmp_path), "index")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    rows = make_message_rows(['{"a": 1}', '{"a": 1}', "[1]"])
    source.publish(create_df(spark, "raw_messages", rows), "only")

    def run_indexer(flaky_index):
        args = source, flaky_index, committed, quarantine, f"{tmp_path}/checkpoint"
        index_then_forward(*args, retries=RetryPolicy(3, 0)).awaitTermination()

    unavailable_index = FlakyIndex(index, failures=10)
    with pytest.raises(StreamingQueryException, match="index is down"):
        run_indexer(unavailable_index)
    assert unavailable_index.failures == 7
    assert committed.read().isEmpty()

    run_indexer(FlakyIndex(index, failures=2))
    assert collect_sorted_rows(committed.read()) == rows[:2]
    assert index.read().count() == 2
    assert collect_sorted_rows(quarantine.read().select("payload", "reason")) == [
        ("[1]", "not a JSON object")
    ]


def test_indexer_quarantines_rejected_documents_and_forwards_the_rest(spark, tmp_path):
    def send(body):
        lines = body.decode().splitlines()
        ids = (json.loads(header)["index"]["_id"] for header in lines[::2])
        accepted_docs = ('{"a": 1e400,"b":{"_id":1}}', "{}")
        return {
            doc_id: "bad mapping"
            for doc_id, doc in zip(ids, lines[1::2])
            if doc not in accepted_docs
        }

    source = FileTopic(spark, f"{tmp_path}/raw")
    committed = FileTopic(spark, f"{tmp_path}/out")
    index = BulkIndex("raw", lambda: send)
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    payloads = [
        '{"a": 1e400, "_index" : "x","b":{"_id":1}}',
        '{"a":"?"}',
        ' {"\\u005fid":2} ',
        "1",
    ]
    rows = make_message_rows(payloads)
    source.publish(create_df(spark, "raw_messages", rows), "only")
    index_then_forward(
        source, index, committed, quarantine, f"{tmp_path}/c"
    ).awaitTermination()
    assert collect_sorted_rows(committed.read()) == [rows[0], rows[2]]
    assert collect_sorted_rows(quarantine.read().select("payload", "reason")) == [
        ("1", "not a JSON object"),
        ('{"a":"?"}', "bad mapping"),
    ]


def assert_bounded_batches(receipts, max_bytes):
    batch_ids = [row[1] for row in receipts]
    assert (
        batch_ids == sorted(batch_ids)
        and len(set(batch_ids)) == batch_ids[-1] - batch_ids[0] + 1
    )
    sizes = [
        [row[2] for row in receipts if row[1] == batch_id]
        for batch_id in sorted(set(batch_ids))
    ]
    assert all(sum(batch) <= max_bytes or len(batch) == 1 for batch in sizes)
    assert all(
        sum(left + right) > max_bytes / 4 for left, right in zip(sizes, sizes[1:])
    )


def test_backlog_drains_in_offset_order_within_batch_limit(spark, tmp_path):
    large_payloads = [review_json("é" * size) for size in (9000, 1500, 1500, 4000)]
    payloads = [
        None,
        "1",
        large_payloads[0],
        "2",
        *large_payloads[1:3],
        *EDGE_CASE_PAYLOADS * 2,
        large_payloads[3],
        "",
    ]
    rows = make_message_rows(payloads, first_offset=-9)
    write_table(tmp_path, "raw_messages", rows[::-1])
    receipts = collect_sorted_rows(queries.drain_topic_backlog(spark, str(tmp_path)))
    assert [(row[0], row[2], row[3] == "rejected") for row in receipts] == [
        (offset, len((text or "").encode()), brute_force.json_object(text) is None)
        for offset, _, _, text in rows
    ]
    assert receipts[0][1] == 0
    assert_bounded_batches(receipts, -(-sum(row[2] for row in receipts) // 5))


def test_drain_resumes_after_crash_with_different_batch_limit(
    spark, tmp_path, monkeypatch
):
    source = FileTopic(spark, f"{tmp_path}/raw")
    rows = make_message_rows(['{"a":1234}'] * 30)
    source.publish(create_df(spark, "raw_messages", rows), "only")
    original_publish = FileTopic.publish

    def crash_after_second_batch(topic, messages, key):
        original_publish(topic, messages, key)
        if topic.name == "committed" and topic.read().count() > 10:
            raise ConnectionError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileTopic, "publish", crash_after_second_batch)
        BacklogProcessor(spark, f"{tmp_path}/job").drain(source, 100)
    processor = BacklogProcessor(spark, f"{tmp_path}/job")
    assert processor.receipts().count() == 10
    for _ in range(2):
        processor.drain(source, 50)
    receipts = collect_sorted_rows(processor.receipts())
    assert (
        collect_sorted_rows(processor.committed.read()) == rows
        and processor.index.read().count() == 30
    )
    assert_bounded_batches(receipts, 100)
    assert_bounded_batches([row for row in receipts if row[1] >= 2], 50)


def test_speed_layer_sinks_restart_independently(spark, tmp_path):
    source = FileTopic(spark, f"{tmp_path}/raw")
    processed = FileTopic(spark, f"{tmp_path}/out")
    lake = Lake(spark, f"{tmp_path}/lake")
    monitored_counts = []
    rows = make_message_rows([*EDGE_CASE_PAYLOADS, None])
    for batch_id, crashed_sink in enumerate(["archive", "publisher", None]):
        source.publish(
            create_df(spark, "raw_messages", rows[batch_id::3]), f"batch-{batch_id}"
        )
        args = source, lake, processed, f"{tmp_path}/checkpoints"
        await_all(
            start_review_streams(
                *args, monitor=lambda df: monitored_counts.append(df.count())
            )
        )
        if crashed_sink:
            delete_last_commit(tmp_path / "checkpoints" / crashed_sink)

    reviews = {row[0]: brute_force.json_object(row[3]) for row in rows}
    clean_reviews = [
        (offset, *brute_force.extract_review_fields(review))
        for offset, review in reviews.items()
        if brute_force.is_clean(review)
    ]
    tokenized = [
        (offset, brute_force.tokens(content)) for offset, content, _, _ in clean_reviews
    ]
    assert sum(monitored_counts) == len(rows)
    assert (
        collect_sorted_rows(lake.read().select("review_id", *REVIEW_FIELDS))
        == clean_reviews
    )
    assert collect_sorted_rows(
        decode_processed(processed.read()).select("msg_offset", "words_token")
    ) == [row for row in tokenized if len(row[1]) >= 3]


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topic")
    topic.publish(create_df(spark, "raw_messages", MESSAGES[:1]), "only")
    healthy_query = start(
        topic.stream(), lambda batch: None, f"{tmp_path}/a", interval="1 second"
    )
    failing_query = start(
        topic.stream(), lambda batch: 1 / 0, f"{tmp_path}/b", interval="1 second"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_deduplicates_payloads_across_restarts(spark, tmp_path):
    output = FileTopic(spark, f"{tmp_path}/out")
    checkpoint = f"{tmp_path}/checkpoint"
    start_query = partial(drop_replays, output=output, checkpoint=checkpoint)
    deliver_with_restarts(spark, tmp_path, start_query, checkpoint)
    valid_payloads = [
        row[3] for row in MESSAGES if brute_force.json_object(row[3]) is not None
    ]
    output_rows = collect_sorted_rows(output.read())
    assert (
        sorted(row[3] for row in output_rows)
        == sorted(set(valid_payloads))
        != sorted(valid_payloads)
    )
    assert set(output_rows) <= set(MESSAGES)


def test_latest_reviews(spark, tmp_path):
    latest, counts = {}, Counter()
    for offset, _, time, payload in sort_rows(MESSAGES):
        review = brute_force.json_object(payload) or {}
        review_id = brute_force.as_integer(review.get("id"), 64)
        content, rating, _ = brute_force.extract_review_fields(review)
        counts[review_id] += 1
        latest[review_id] = (
            review_id,
            offset,
            time,
            rating,
            content,
            counts[review_id],
        )
    del latest[None]
    view = create_populated_view(spark, tmp_path, views.LatestReviews)
    assert collect_sorted_rows(view.read()) == sort_rows(latest.values())
    assert view.quarantine.read().count() == counts[None]


def test_daily_class_counts(spark, tmp_path):
    total_counts = Counter(f"{time:%Y-%m-%d}" for _, time, _ in CLEAN_REVIEWS)
    negative_counts = Counter(
        f"{time:%Y-%m-%d}" for _, time, is_negative in CLEAN_REVIEWS if is_negative
    )
    assert collect_sorted_rows(
        create_populated_view(spark, tmp_path, views.DailyClassCounts).read()
    ) == sort_rows(
        (day, negative_counts[day], n - negative_counts[day], negative_counts[day] / n)
        for day, n in total_counts.items()
    )


def test_negative_bursts(spark, tmp_path):
    total_counts = Counter()
    negative_counts = Counter()
    for product, time, is_negative in CLEAN_REVIEWS:
        window_start = time.replace(
            hour=time.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for lag in range(4) if product else ():
            total_counts[product, window_start - timedelta(hours=6 * lag)] += 1
            negative_counts[
                product, window_start - timedelta(hours=6 * lag)
            ] += is_negative
    bursts = [
        (*window, n, negative_counts[window])
        for window, n in total_counts.items()
        if 2 * negative_counts[window] > n >= 3
    ]
    assert 0 < len(bursts) < len(total_counts)
    assert collect_sorted_rows(
        create_populated_view(spark, tmp_path, views.NegativeBursts).read()
    ) == sort_rows(bursts)


def test_running_idf_matches_batch_fit(spark, tmp_path):
    batch_idf = features.fit_idf(
        clean_messages(create_df(spark, "raw_messages", MESSAGES))
    )
    streaming_idf = create_populated_view(spark, tmp_path, views.RunningIdf).read()
    assert_same_rows(
        collect_sorted_rows(streaming_idf),
        collect_sorted_rows(batch_idf.filter("doc_freq > 0")),
    )


def test_backlog_batch_spans_multiple_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starsift.sources.topics._FILE_BYTES", 20)
    monkeypatch.setattr(
        "starsift.jobs.backlog.scratch_folder", lambda *_: f"{tmp_path}/scratch"
    )
    source = FileTopic(spark, f"{tmp_path}/raw")
    processor = BacklogProcessor(spark, f"{tmp_path}/job")
    source.publish(
        create_df(spark, "raw_messages", make_message_rows(["{}"] * 40)), "all"
    )
    processor.drain(source, 41)
    assert collect_sorted_rows(processor.receipts()) == [
        (3 * n, n // 20, 2, "forwarded") for n in range(40)
    ]
    assert len(list((tmp_path / "scratch" / "waiting").rglob("part-*"))) == 6
