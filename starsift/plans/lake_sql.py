"""DuckDB SQL equivalents of the ``lake`` queries, except those that count files or parse HTML."""

from starsift.plans.shared_sql import LIST_LINES, RAW_MESSAGES, USABLE_REVIEWS

_MERGED_CTES = f"""
{RAW_MESSAGES},
merged AS (
    SELECT review_id, arrival_day, product_key,
        make_timestamp(epoch_us(review_created_date)) AS review_created_date, rating, content,
        'lake' AS origin, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM review_lake
    UNION ALL
    SELECT msg_offset, arrival_day, product_key, review_created_date, rating, content, 'topic',
        arrived_at
    FROM clean WHERE msg_offset NOT IN (SELECT review_id FROM review_lake))"""

MERGE_TOPIC_INTO_LAKE = f"WITH {_MERGED_CTES} SELECT * EXCLUDE (arrived_at) FROM merged"

PRODUCT_RATING_VIEW = f"""
WITH {_MERGED_CTES}
SELECT product_key, count(*) AS reviews, count(*) FILTER (origin = 'topic') AS fresh_reviews,
    count(*) FILTER (rating < 3) AS negative, avg(rating) AS avg_rating,
    max(arrived_at) AS last_arrival
FROM merged WHERE product_key IS NOT NULL AND rating IS NOT NULL AND content <> '' GROUP BY ALL"""

REVIEWS_BY_LOCAL_DAY = """
WITH timed AS (
    SELECT *, epoch_us(review_created_date) AS written, epoch_us(arrived_at) AS arrived,
        (make_timestamp(written) + INTERVAL 7 HOUR)::DATE AS written_on,
        (make_timestamp(arrived) + INTERVAL 7 HOUR)::DATE AS arrived_on
    FROM review_lake WHERE review_created_date IS NOT NULL)
SELECT written_on::VARCHAR AS local_day, count(*) AS reviews,
    count(*) FILTER (rating < 3) AS negative, count(*) FILTER (arrived_on > written_on) AS late,
    floor(max(arrived - written) / 1e6)::BIGINT AS max_lag_seconds,
    count(DISTINCT arrival_day) AS lake_days
FROM timed GROUP BY ALL"""

CATEGORY_RATING_SUMMARY = f"""
WITH {LIST_LINES}, {USABLE_REVIEWS},
per_product AS (
    SELECT category, product_key, count(rating) AS n, count(*) FILTER (rating < 3) AS bad,
        sum(rating) AS stars
    FROM (SELECT DISTINCT category, product_key FROM list_lines)
    LEFT JOIN usable USING (product_key) GROUP BY ALL)
SELECT category, count(product_key) AS products, count(*) FILTER (n > 0) AS reviewed_products,
    sum(n)::BIGINT AS reviews, sum(bad)::BIGINT AS negative, sum(stars) / sum(n) AS avg_rating,
    first(product_key ORDER BY bad DESC, product_key) FILTER (bad > 0) AS worst_product
FROM per_product GROUP BY ALL"""
