"""DuckDB SQL equivalents of the ``messages`` queries that have exact results."""

from starsift.plans.shared_sql import RAW_MESSAGES, RESPONSES

DAILY_RATING_TOKEN_STATS = f"""
WITH {RAW_MESSAGES}
SELECT arrival_day, rating, count(*) AS reviews, avg(len(tokens)) AS avg_tokens
FROM clean WHERE len(tokens) >= 3 GROUP BY ALL"""

PARSED_REVIEW_FEED = f"""
WITH {RAW_MESSAGES}
SELECT msg_offset, arrival_day, content, rating, review_created_date,
    strftime(review_created_date + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS created_local
FROM parsed"""

CLEANING_DROP_REASONS = f"""
WITH {RAW_MESSAGES}
SELECT arrival_day,
    CASE WHEN doc IS NULL THEN 'not_object'
         WHEN coalesce(content, '') = '' THEN 'no_content'
         WHEN rating IS NULL THEN 'bad_rating'
         WHEN review_created_date IS NULL THEN 'bad_date'
         WHEN len(tokens) < 3 THEN 'too_short'
         ELSE 'published' END AS outcome,
    count(*) AS messages
FROM parsed GROUP BY ALL"""

PAYLOAD_FIELD_PROFILE = f"""
WITH RECURSIVE {RAW_MESSAGES},
nodes AS (
    SELECT msg_offset, NULL::VARCHAR AS field_path, doc::JSON AS node
    FROM parsed WHERE doc IS NOT NULL
    UNION ALL
    SELECT msg_offset,
        CASE WHEN json_type(node) = 'ARRAY' THEN field_path
             ELSE concat_ws('.', field_path, child.key) END,
        coalesce(child.value, 'null'::JSON)
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) child),
profile AS (
    SELECT field_path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
             WHEN json_type(node) IN ('OBJECT', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
             ELSE 'number' END AS json_type,
        count(DISTINCT msg_offset) AS messages
    FROM nodes WHERE field_path IS NOT NULL AND json_type(node) <> 'ARRAY' GROUP BY 1, 2)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_path) > 1 AS mixed
FROM profile"""

HARVEST_DELIVERY_CHECK = f"""
WITH {RAW_MESSAGES}, {RESPONSES},
harvested AS (
    SELECT DISTINCT request_key AS product_key, TRY_CAST(item ->> 'id' AS BIGINT) AS id
    FROM (SELECT request_key, unnest(items) AS item FROM responses WHERE api = 'review')
    WHERE json_type(item, '$.id') LIKE '%BIGINT' AND id IS NOT NULL),
sent AS (SELECT id, count(*) AS copies FROM parsed GROUP BY id)
SELECT product_key, count(*) AS harvested, count(*) FILTER (copies IS NULL) AS never_sent,
    count(*) FILTER (copies = 1) AS sent_once, count(*) FILTER (copies > 1) AS sent_again
FROM harvested LEFT JOIN sent USING (id) GROUP BY ALL"""
