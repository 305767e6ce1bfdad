"""Reconstruct a sequential crawler's pagination state from landed API responses.

A response is *valid* if its body is a JSON object with a non-empty ``data`` array. If a page has
several valid responses, the latest attempt is used. A key's *stop page* is the first page, starting
from 1, without a valid response. Only the contiguous pages before it are kept.

Responses have the columns ``fetch_id``, ``page_no``, ``fetched_at``, ``body`` and a key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json
from starsift.functions.barrier import add_pushdown_barrier
from starsift.operators.skew import Salting, salted_join
from starsift.session import materialize

# Block size for joining pages to their stop page, which spreads keys with many pages across tasks.
PAGES_PER_BLOCK = 256


def get_page_states(responses: DataFrame, key: str) -> DataFrame:
    """Return one row per key and page that has been fetched or is pending.

    ``items`` is the item count of the latest valid response, or null if there is none. ``attempts``
    is the number of fetches, and ``empty`` is true if any returned an empty end-of-list page.

    Every response implies a request for page 1, and every valid response implies a request for the
    next page. Gaps therefore appear as rows and can be found without sorting each key's pages.
    """
    item_count = F.array_size(strict_json.get_struct_array("data"))
    parsed_df = add_pushdown_barrier(
        strict_json.extract_fields(responses, "body", {"items": item_count}), "items"
    )
    return _aggregate_page_states(parsed_df, key)


def _aggregate_page_states(parsed_df: DataFrame, key: str) -> DataFrame:
    events = parsed_df.selectExpr(
        key,
        """inline(array(
            named_struct('page_no', page_no, 'fetch_id', fetch_id, 'items', items),
            named_struct('page_no', IF(items > 0 AND page_no >= 1, try_add(page_no, 1), 1),
                         'fetch_id', NULL, 'items', NULL),
            named_struct('page_no', 1, 'fetch_id', NULL, 'items', NULL)))""",
    )
    return (
        events.filter("page_no >= 1")
        .groupBy(key, "page_no")
        .agg(
            F.expr("max_by(items, fetch_id) FILTER (WHERE items > 0) AS items"),
            F.expr("count_if(items = 0) > 0 AS empty"),
            F.expr("count(fetch_id) > 0 AS landed"),
            F.expr("count(DISTINCT fetch_id) AS attempts"),
        )
    )


def find_pagination_stops(page_states: DataFrame, key: str) -> DataFrame:
    """Return each key's ``stop_page``, that page's ``attempts`` and the ``stop_reason``.

    Takes the output of ``get_page_states``. The reason is ``'missing'`` if the page has no
    response, ``'empty'`` if the end of the list was reached and ``'failed'`` otherwise.
    """
    stop_pages = (
        page_states.filter("items IS NULL")
        .groupBy(key)
        .agg(
            F.min("page_no").alias("stop_page"),
            *(
                F.min_by(name, "page_no").alias(name)
                for name in ("empty", "landed", "attempts")
            ),
        )
    )
    return stop_pages.selectExpr(
        key,
        "stop_page",
        "attempts",
        "CASE WHEN empty THEN 'empty' WHEN landed THEN 'failed' ELSE 'missing' END AS stop_reason",
    )


def with_pagination_stop(
    owners: DataFrame, responses: DataFrame, key: str
) -> DataFrame:
    """Add the ``find_pagination_stops`` columns to ``owners``.

    Keys with no responses default to stop page 1 with reason ``'missing'``.
    """
    stop_pages = find_pagination_stops(get_page_states(responses, key), key)
    joined_df = salted_join(owners, stop_pages, key, owners.columns, "left")
    return joined_df.fillna({"stop_page": 1, "attempts": 0, "stop_reason": "missing"})


def join_contiguous_pages(
    responses: DataFrame,
    key: str,
    owners: DataFrame,
    owner_id_cols: Sequence[str],
    data: Column | None = None,
) -> DataFrame:
    """Join ``owners`` to the latest valid response for each page before the key's stop page.

    The body is replaced by ``data``, a ``strict_json`` array with one entry per item (raw JSON by
    default). Bodies are parsed once, pages are selected on a narrow projection, and ``data`` is
    shuffled only for the final join. To mitigate skew, keys with many pages are split by page
    block, and keys with many owners are salted on ``owner_id_cols``.
    """
    data = strict_json.get_raw_objects("data") if data is None else data
    fields = {"items": F.array_size(strict_json.get_struct_array("data")), "data": data}
    parsed_df = strict_json.extract_fields(responses, "body", fields).drop("body")
    parsed_df = materialize(
        parsed_df.withColumn("response", F.monotonically_increasing_id())
    )

    page_blocks = _explode_page_blocks(
        find_pagination_stops(_aggregate_page_states(parsed_df, key), key).select(
            key, "stop_page"
        )
    )
    latest_responses = (
        parsed_df.filter("items > 0 AND page_no >= 1")
        .groupBy(key, "page_no")
        .agg(F.max_by("response", "fetch_id").alias("response"))
        .withColumn("block", F.expr(f"page_no DIV {PAGES_PER_BLOCK}"))
    )
    salting = Salting(owners, key)
    owner_blocks = salting.join(owners, page_blocks, owner_id_cols)
    contiguous_pages = salting.join(
        owner_blocks, latest_responses, owner_id_cols, also_on=["block"]
    ).filter("page_no < stop_page")
    pages = salting.join(
        contiguous_pages, parsed_df.drop("page_no"), owner_id_cols, also_on=["response"]
    )
    return pages.drop("block", "stop_page", "response")


def explode_requested_pages(stop_pages: DataFrame) -> DataFrame:
    """Explode each input row into one row per ``page_no`` from 1 to ``stop_page`` inclusive."""
    first_page_sql = f"greatest(block * {PAGES_PER_BLOCK}, 1)"
    last_page_sql = f"least((block + 1) * {PAGES_PER_BLOCK} - 1, stop_page)"
    pages_sql = f"explode(sequence(CAST({first_page_sql} AS INT), CAST({last_page_sql} AS INT))) AS page_no"
    return (
        _explode_page_blocks(stop_pages)
        .hint("rebalance")
        .selectExpr("*", pages_sql)
        .drop("block")
    )


def audit_pagination_stops(responses: DataFrame, key: str) -> DataFrame:
    """Report each key's stop reason and counts of valid pages and items before and after the stop."""
    page_states = get_page_states(responses, key)
    page_blocks = _explode_page_blocks(
        find_pagination_stops(page_states, key).select(key, "stop_page", "stop_reason")
    )
    return (
        page_states.withColumn("block", F.expr(f"page_no DIV {PAGES_PER_BLOCK}"))
        .join(page_blocks, [key, "block"], "left")
        .withColumn("kept", F.expr("coalesce(page_no < stop_page, false)"))
        .groupBy(key)
        .agg(
            F.expr("count_if(kept) AS kept_pages"),
            F.expr("sum(IF(kept, items, 0)) AS kept_items"),
            F.expr("max(stop_reason) AS stop_reason"),
            F.expr("count(items) FILTER (WHERE NOT kept) AS lost_pages"),
            F.expr("sum(IF(kept, 0, coalesce(items, 0))) AS lost_items"),
        )
    )


def _explode_page_blocks(stop_pages: DataFrame) -> DataFrame:
    blocks_sql = f"explode(sequence(0L, stop_page DIV {PAGES_PER_BLOCK})) AS block"
    return stop_pages.selectExpr("*", blocks_sql)
