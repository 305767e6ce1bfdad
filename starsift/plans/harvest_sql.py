"""DuckDB SQL equivalents of the ``harvest`` queries, excluding those that parse HTML."""

from starsift.plans.shared_sql import (
    ASCII_WHITE_SPACE,
    LIST_LINES,
    PARSE_MESSAGES,
    RESPONSES,
)

_TRIM_REGEX_ARGS = f"'^{ASCII_WHITE_SPACE}+|{ASCII_WHITE_SPACE}+$', '', 'g'"

_PAGE_CTES = rf"""
{RESPONSES},
good AS (
    SELECT * FROM responses WHERE page_no >= 1 AND len(items) > 0
    QUALIFY row_number() OVER (PARTITION BY api, request_key, page_no ORDER BY fetch_id DESC) = 1),
pages AS (
    SELECT *, page_no = row_number() OVER (PARTITION BY api, request_key ORDER BY page_no) AS kept
    FROM good),
kept_items AS (
    SELECT api, request_key, page_no, fetched_at, unnest(items) AS item,
        generate_subscripts(items, 1)::INTEGER AS item_no
    FROM pages WHERE kept),
runs AS (SELECT api, request_key, count(*) AS run FROM pages WHERE kept GROUP BY ALL),
answers AS (
    SELECT api, request_key, page_no, count(DISTINCT fetch_id) AS attempts,
        CASE WHEN bool_or(len(items) = 0) THEN 'empty' ELSE 'failed' END AS reason
    FROM responses GROUP BY ALL),
url_parts AS (
    SELECT line_no,
        regexp_extract(regexp_replace(line, {_TRIM_REGEX_ARGS}), '/([^/]+)/c([0-9]+)$',
                       ['slug', 'id']) AS part
    FROM category_urls),
url_lines AS (
    SELECT line_no, regexp_replace(part.slug, {_TRIM_REGEX_ARGS}) AS category, part.id AS category_key
    FROM url_parts WHERE category <> ''),
categories AS (
    SELECT category, arg_max(category_key, line_no) AS category_key FROM url_lines GROUP BY ALL),
listed AS (
    SELECT category, category_key, page_no, item_no, item ->> 'url_path' AS url_path
    FROM categories JOIN kept_items ON api = 'listing' AND request_key = category_key
    WHERE json_type(item, '$.url_path') = 'VARCHAR'),
new_lists AS (
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY page_no, item_no) AS position,
        category_key, page_no, url_path
    FROM listed WHERE regexp_full_match(url_path, '[^\r\n]+'))"""

HARVEST_PRODUCT_LISTS = f"WITH {_PAGE_CTES} SELECT * FROM new_lists"

REFRESH_PRODUCT_LISTS = f"""
WITH {_PAGE_CTES}, {LIST_LINES}
SELECT category, position, url_path AS line, 'new' AS origin FROM new_lists
UNION ALL
SELECT category, row_number() OVER (PARTITION BY category ORDER BY line_no), line, 'kept'
FROM list_lines ANTI JOIN categories USING (category)"""

PRODUCT_LIST_CHANGES = rf"""
WITH {_PAGE_CTES}, {LIST_LINES},
old AS (SELECT DISTINCT category, product_key FROM list_lines WHERE product_key IS NOT NULL),
fresh AS (
    SELECT DISTINCT category, regexp_extract(url_path, '-p([0-9]+)\.html', 1) AS product_key
    FROM new_lists WHERE product_key <> '')
SELECT category, coalesce(reason, 'missing') AS stop_reason,
    (SELECT count(*) FROM (FROM fresh EXCEPT FROM old) WHERE category = c.category) AS added,
    (SELECT count(*) FROM (FROM old EXCEPT FROM fresh) WHERE category = c.category) AS removed,
    (SELECT count(*) FROM (FROM old INTERSECT FROM fresh) WHERE category = c.category) AS unchanged
FROM categories c
LEFT JOIN runs r ON r.api = 'listing' AND r.request_key = category_key
LEFT JOIN answers a
    ON a.api = 'listing' AND a.request_key = category_key AND page_no = coalesce(run, 0) + 1"""

HARVEST_REVIEW_DUMPS = f"""
WITH {_PAGE_CTES}, {LIST_LINES},
messages AS (
    SELECT category, line_no, page_no, item_no, product_key, fetched_at AS arrived_at,
        item::VARCHAR AS payload
    FROM list_lines JOIN kept_items ON api = 'review' AND request_key = product_key),
{PARSE_MESSAGES}
SELECT category, line_no, page_no, item_no, product_key, id, rating, content
FROM parsed WHERE doc IS NOT NULL"""

HARVEST_TO_LAKE = rf"""
WITH {_PAGE_CTES},
products AS (
    SELECT category, regexp_extract(url_path, '-p([0-9]+)\.html', 1) AS product_key
    FROM listed WHERE product_key <> ''),
messages AS (
    SELECT category, fetched_at AS arrived_at, item::VARCHAR AS payload
    FROM products JOIN kept_items ON api = 'review' AND request_key = product_key),
{PARSE_MESSAGES}
SELECT category,
    (SELECT count(*) FROM products WHERE category = c.category) AS products,
    (SELECT count(doc) FROM parsed WHERE category = c.category) AS reviews,
    (SELECT count(*) FROM clean WHERE category = c.category) AS archived,
    (SELECT count(*) FROM clean WHERE category = c.category AND rating < 3) AS negative
FROM categories c"""

LISTING_REQUEST_URLS = f"""
WITH {_PAGE_CTES},
requests AS (
    SELECT category, category_key, unnest(range(1, coalesce(run, 0) + 2))::INTEGER AS page_no
    FROM (SELECT DISTINCT category, category_key FROM url_lines)
    LEFT JOIN runs ON api = 'listing' AND request_key = category_key)
SELECT *,
    'https://shop.example/api/listings?limit=40&category=' || category_key || '&page=' || page_no
        || '&urlKey=' || category AS request_url,
    EXISTS (SELECT 1 FROM listing_responses l
            WHERE l.category_key = r.category_key AND l.page_no = r.page_no) AS landed
FROM requests r"""

RESUME_REVIEW_HARVEST = rf"""
WITH {_PAGE_CTES},
products AS (
    SELECT DISTINCT regexp_extract(line, '-p([0-9]+)\.html', 1) AS product_key
    FROM product_lists WHERE product_key <> ''),
next_pages AS (
    SELECT product_key, (coalesce(run, 0) + 1)::INTEGER AS next_page
    FROM products LEFT JOIN runs ON api = 'review' AND request_key = product_key)
SELECT product_key, next_page, coalesce(a.reason, 'missing') AS reason,
    coalesce(a.attempts, 0) AS attempts,
    'https://shop.example/api/reviews?product_id=' || product_key || '&page=' || next_page
        AS request_url
FROM next_pages
LEFT JOIN answers a ON api = 'review' AND request_key = product_key AND page_no = next_page
WHERE a.reason IS DISTINCT FROM 'empty'"""

CRAWL_STOP_AUDIT = f"""
WITH {_PAGE_CTES},
totals AS (
    SELECT api, request_key,
        count(*) FILTER (kept) AS kept_pages,
        coalesce(sum(len(items)) FILTER (kept), 0)::BIGINT AS kept_items,
        count(*) FILTER (NOT kept) AS lost_pages,
        coalesce(sum(len(items)) FILTER (NOT kept), 0)::BIGINT AS lost_items
    FROM (SELECT DISTINCT api, request_key FROM responses) LEFT JOIN pages USING (api, request_key)
    GROUP BY ALL)
SELECT t.api, t.request_key, kept_pages, kept_items, coalesce(reason, 'missing') AS stop_reason,
    lost_pages, lost_items
FROM totals t
LEFT JOIN answers a
    ON a.api = t.api AND a.request_key = t.request_key AND page_no = kept_pages + 1"""

PRODUCT_ID_AUDIT = r"""
SELECT file_name, line_no,
    TRY_CAST(regexp_extract(line, '-p([0-9]+)\.html', 1) AS BIGINT) AS product_id,
    TRY_CAST(regexp_extract(line, 'p([0-9]+)', 1) AS BIGINT) AS first_match_id,
    product_id IS DISTINCT FROM first_match_id AS differs
FROM product_lists"""
