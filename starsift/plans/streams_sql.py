"""DuckDB SQL that computes the final results of the ``streams`` queries."""

from starsift.plans.shared_sql import PARSE_MESSAGES, RAW_MESSAGES, TERM_COUNTS

_VALIDATION_CTES = """
verdicts AS (
    SELECT *,
        CASE WHEN compact IS NULL THEN 'malformed'
             WHEN compact IN ('{}', '[]', '""', 'false', 'null') OR TRY_CAST(compact AS DOUBLE) = 0
                  THEN 'refused'
             ELSE 'admitted' END AS status
    FROM (SELECT *, json(CASE WHEN json_valid(line) THEN line END)::VARCHAR AS compact
          FROM ingest_lines))"""

INGEST_REVIEW_FILES = f"""
WITH {_VALIDATION_CTES}
SELECT line_id, file_name, status, CASE status WHEN 'refused' THEN 'Data format error' END AS msg,
    CASE status WHEN 'admitted' THEN line END AS payload
FROM verdicts"""

INGEST_TO_LAKE = f"""
WITH {_VALIDATION_CTES},
messages AS (
    SELECT line_id, file_name, status, landed_at AS arrived_at, line AS payload FROM verdicts),
{PARSE_MESSAGES}
SELECT p.file_name, p.arrival_day, count(*) AS lines,
    count(*) FILTER (p.status = 'admitted') AS admitted,
    count(p.doc) FILTER (p.status = 'admitted') AS indexed,
    count(c.line_id) AS archived,
    count(*) FILTER (len(c.tokens) >= 3) AS published
FROM parsed p LEFT JOIN clean c ON c.line_id = p.line_id GROUP BY ALL"""

INDEX_RAW_AND_FORWARD = f"""
WITH {RAW_MESSAGES}
SELECT msg_offset, 'forwarded' AS outcome, 'raw' AS index_name,
    'raw_messages:' || msg_offset AS doc_id, payload AS forwarded_payload
FROM parsed WHERE doc IS NOT NULL
UNION ALL
SELECT msg_offset, 'rejected', NULL, NULL, NULL FROM parsed WHERE doc IS NULL"""

SPEED_LAYER_STREAM = f"""
WITH {RAW_MESSAGES}
SELECT msg_offset, arrival_day, arrived_at, review_created_date, rating, content,
    CASE WHEN len(tokens) >= 3 THEN tokens END AS words_token
FROM clean"""

INDEX_PROCESSED_AND_FORWARD = f"""
WITH {RAW_MESSAGES}
SELECT msg_offset, 'processed' AS index_name, tokens AS words_token, content,
    arrival_day AS message_day, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS message_time
FROM clean WHERE len(tokens) >= 3"""

STREAM_LATEST_REVIEWS = f"""
WITH {RAW_MESSAGES}
SELECT id, msg_offset, arrived_at, rating, content, count(*) OVER (PARTITION BY id) AS messages
FROM parsed WHERE id IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)"""

STREAM_DAILY_CLASS_COUNTS = f"""
WITH {RAW_MESSAGES}
SELECT arrival_day, count(*) FILTER (rating < 3) AS negative,
    count(*) FILTER (rating >= 3) AS positive, negative / count(*) AS negative_share
FROM clean GROUP BY arrival_day"""

STREAM_NEGATIVE_BURSTS = f"""
WITH {RAW_MESSAGES},
windowed AS (
    SELECT product_key, rating,
        time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM clean WHERE product_key IS NOT NULL)
SELECT product_key, window_start, count(*) AS reviews, count(*) FILTER (rating < 3) AS negative
FROM windowed GROUP BY ALL HAVING reviews >= 3 AND 2 * negative > reviews"""

STREAM_RUNNING_IDF = f"""
WITH {RAW_MESSAGES}, corpus AS (SELECT msg_offset AS doc_id, tokens FROM clean), {TERM_COUNTS}
SELECT bucket, count(*) AS doc_freq,
    CASE WHEN count(*) < 5 THEN 0
         ELSE ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)) END AS idf
FROM term_counts GROUP BY bucket"""
