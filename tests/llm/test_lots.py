"""Test that salting splits duplicate rows into groups of bounded size without losing any."""

from collections import Counter

import pytest

from starsift.llm import lots
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string"


@pytest.fixture(autouse=True)
def small_lots(monkeypatch):
    monkeypatch.setattr(lots, "LOT_ROWS", 3)


def test_salting_splits_large_duplicate_groups_and_preserves_rows(spark):
    counts = {(None, None): 7, (1, "a"): 6, (1, "b"): 3, (2, ""): 1}
    salted_df = lots.salt_duplicates(
        create_df(spark, SCHEMA, Counter(counts).elements())
    )
    assert lots.has_salted_rows(salted_df)
    assert collect_sorted_rows(salted_df) == sort_rows(
        (*row, n // 3 or None) for row, count in counts.items() for n in range(count)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")] * 3 + [(n, "copy") for n in range(2, 9)]]
)
def test_salting_skips_shuffle_without_large_duplicate_groups(spark, rows):
    result_df = lots.salt_duplicates(create_df(spark, SCHEMA, rows))
    assert not lots.has_salted_rows(result_df) and "Exchange" not in physical_plan(
        result_df
    )
    assert collect_sorted_rows(result_df) == [(*row, None) for row in rows]
