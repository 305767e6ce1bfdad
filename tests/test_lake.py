"""Tests for lake appends, merges and compaction, including crash recovery."""

from datetime import timedelta

import pytest

from starsift.operators import ratings
from starsift.plans import lake as queries
from starsift.session import settings
from starsift.sources.folders import Folder
from starsift.sources.lake import Lake
from tests.support import (
    START,
    at,
    get_data_file_mtimes,
    create_df,
    collect_sorted_rows,
    run_sql,
)


def reviews(spark, ids):
    rows = [
        (n, None, None, f"text {n}" * 20, n, START, f"2024-06-{n % 2 + 1:02d}")
        for n in ids
    ]
    return create_df(spark, "review_lake", rows)


def inject_move_failure(patch, fail_on_call):
    calls, original_move = [], Folder.move_to

    def move_or_fail(source, target):
        calls.append(source)
        if len(calls) == fail_on_call:
            raise KeyboardInterrupt
        original_move(source, target)

    patch.setattr(Folder, "move_to", move_or_fail)


@pytest.fixture
def lake(spark, tmp_path):
    populated_lake = Lake(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        populated_lake.append(reviews(spark, range(12)))
    return populated_lake


def test_read_day_scans_one_partition_and_keeps_day_as_string(lake):
    day_df = lake.read_day("2024-06-02")
    assert all("arrival_day=2024-06-02" in file for file in day_df.inputFiles())
    row = day_df.filter("review_id = 1").first()
    assert row.arrival_day == "2024-06-02"
    assert row.value.asDict() == {
        "rating": 1,
        "content": row.content,
        "time": "2024-06-02",
    }
    assert lake.read_day("1999-01-01").isEmpty()


@pytest.mark.parametrize("move", [1, 3])
def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, tmp_path, monkeypatch, move
):
    lake = Lake(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_move_failure(patch, move)
        lake.append_once(reviews(spark, range(6)), "batch-0")
    for _ in range(2):
        lake.append_once(reviews(spark, range(6)), "batch-0")
        assert collect_sorted_rows(lake.read().drop("value")) == collect_sorted_rows(
            reviews(spark, range(6))
        )


def test_append_from_many_tasks_writes_one_file_per_day(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append_once(reviews(spark, range(60)).repartition(8), "stream-0")
    assert set(lake.file_counts().values()) == {1}


def test_merge_inserts_only_missing_rows_and_leaves_other_partitions_unchanged(
    spark, tmp_path, lake
):
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        lake.add_missing(reviews(spark, [2, 3, 20]))
    assert [row[0] for row in collect_sorted_rows(lake.read().select("review_id"))] == [
        *range(12),
        20,
    ]
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert [path.parent.name for path in mtimes_after.keys() - mtimes_before] == [
        "arrival_day=2024-06-01"
    ]


def test_compaction_bounds_file_sizes_and_preserves_data(tmp_path, lake):
    rows_before = lake.read().orderBy("review_id").collect()
    old_files = get_data_file_mtimes(tmp_path)
    partition_bytes = (lake.root / "arrival_day=2024-06-01").size()
    assert lake.compact(["2024-06-01"], file_bytes=partition_bytes // 2 + 1) == [
        "2024-06-01"
    ]
    assert lake.file_counts() == {"2024-06-01": 2, "2024-06-02": 6}
    assert lake.compact() == ["2024-06-01", "2024-06-02"]
    assert lake.compact() == []
    assert lake.read().orderBy("review_id").collect() == rows_before
    assert {path.name for path in old_files} < {
        path.name for path in get_data_file_mtimes(tmp_path)
    }


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    lake, monkeypatch, move
):
    rows_before = collect_sorted_rows(lake.read().drop("value"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_move_failure(patch, move)
        lake.compact()
    assert collect_sorted_rows(lake.read().drop("value")) == rows_before
    lake.compact()
    assert collect_sorted_rows(lake.read().drop("value")) == rows_before
    assert set(lake.file_counts().values()) == {1}


def test_compaction_does_not_overwrite_concurrently_modified_partition(
    spark, lake, monkeypatch
):
    original_rewrite = Lake._in_files

    def rewrite_with_concurrent_append(self, files_per_day):
        df = original_rewrite(self, files_per_day)
        lake.append(reviews(spark, [20]))
        return df

    monkeypatch.setattr(Lake, "_in_files", rewrite_with_concurrent_append)
    with pytest.raises(RuntimeError, match="2024-06-01"):
        lake.compact()
    assert lake.read().count() == 13


def test_compacts_sample_lake(spark, sample_dir):
    totals_sql = """
        SELECT arrival_day, count(*), min(review_id), max(review_id), sum(rating)::BIGINT,
            sum(strlen(content))::BIGINT
        FROM review_lake GROUP BY ALL"""
    rows = collect_sorted_rows(queries.compact_lake(spark, sample_dir))
    assert [row[:6] for row in rows] == collect_sorted_rows(
        run_sql(sample_dir, totals_sql)
    )
    assert all(files_after == 1 for *_, files_after in rows)
    assert sum(files_before for *_, files_before, _ in rows) > 5 * len(rows)


def test_worst_product_ties_are_broken_lexicographically(spark):
    lines = [("a.txt", n, f"x-p{key}.html") for n, key in enumerate([9, 10, 10, 11])]
    rows = [
        ("9", 1, "x"),
        ("10", 2, "x"),
        ("10", 6, "x"),
        ("11", 1, ""),
        (None, 1, "x"),
    ]
    summary_df = ratings.aggregate_category_ratings(
        create_df(spark, "product_lists", [*lines, ("blank.txt", 1, "")]),
        create_df(spark, "product_key string, rating int, content string", rows),
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", 3, 2, 3, 2, 3.0, "10"),
        ("blank", 0, 0, 0, 0, None, None),
    ]


def test_late_arrival_is_determined_by_local_date(spark):
    event_time = at("2024-06-16 16:59:59")
    rows = [
        (1, None, event_time, None, None, event_time + timedelta(seconds=1), "d1"),
        (2, None, event_time, None, 2, event_time - timedelta(days=1), "d2"),
        (3, None, None, None, 1, event_time, "d3"),
    ]
    daily_df = ratings.aggregate_by_local_day(create_df(spark, "review_lake", rows))
    assert collect_sorted_rows(daily_df) == [("2024-06-16", 2, 1, 1, 1, 2)]
