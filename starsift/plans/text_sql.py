"""DuckDB SQL equivalents of the ``text`` queries that have exact results."""

from starsift.plans.shared_sql import (
    TERM_COUNTS,
    TERMS,
    TOKEN_HASHES,
    TOKENS,
    USABLE_REVIEWS,
)

_LAKE_TERM_COUNT_CTES = f"""
{USABLE_REVIEWS}, corpus AS (SELECT review_id AS doc_id, arrival_day, tokens FROM usable),
{TERM_COUNTS}"""

_STOP_MATCH_CTES = f"""
entries AS (
    SELECT DISTINCT {TERMS} AS words FROM (SELECT phrase AS content FROM stop_phrases)
    WHERE len(words) > 0),
texts AS (SELECT review_id, rating, {TOKENS} AS tokens FROM review_lake WHERE content <> ''),
runs AS (
    SELECT review_id, rating, generate_subscripts(tokens, 1) AS start,
        unnest(list_transform(tokens, lambda token, i: tokens[i:i + size - 1])) AS words
    FROM texts, (SELECT DISTINCT len(words) AS size FROM entries)),
matches AS (SELECT * FROM runs SEMI JOIN entries USING (words))"""

_SELECT_KEPT_TOKENS = """
SELECT review_id,
    list_filter(tokens, lambda token, i: NOT list_contains(coalesce(places, []), i)) AS kept_tokens,
    (len(tokens) - len(kept_tokens))::INTEGER AS removed
FROM texts LEFT JOIN covered USING (review_id)"""

HASHED_TERM_COUNTS = f"""
WITH {_LAKE_TERM_COUNT_CTES} SELECT doc_id AS review_id, bucket, tf FROM term_counts"""

IDF_WEIGHTS = f"""
WITH {_LAKE_TERM_COUNT_CTES}
SELECT bucket::INTEGER AS bucket, count(doc_id) AS doc_freq,
    CASE WHEN count(doc_id) < 5 THEN 0
         ELSE ln(((SELECT count(*) FROM corpus) + 1) / (count(doc_id) + 1)) END AS idf
FROM range(10000) buckets(bucket) LEFT JOIN term_counts USING (bucket) GROUP BY buckets.bucket"""

TFIDF_FEATURES = f"""
WITH {_LAKE_TERM_COUNT_CTES},
fitting AS (
    SELECT doc_id FROM corpus WHERE arrival_day < (SELECT max(arrival_day) FROM review_lake)),
weights AS (
    SELECT bucket, ln(((SELECT count(*) FROM fitting) + 1) / (count(*) + 1)) AS idf
    FROM term_counts JOIN fitting USING (doc_id) GROUP BY bucket HAVING count(*) >= 5)
SELECT doc_id AS review_id, bucket, tf * coalesce(idf, 0) AS weight
FROM term_counts LEFT JOIN weights USING (bucket)"""

HASH_COLLISION_REPORT = f"""
WITH {USABLE_REVIEWS}, vocabulary AS (SELECT DISTINCT unnest(tokens) AS token FROM usable),
{TOKEN_HASHES},
widths AS (SELECT unnest([10, 50, 10000]) AS num_features),
loads AS (
    SELECT num_features, (hash % num_features + num_features) % num_features AS bucket,
        count(*) AS n
    FROM hashes, widths GROUP BY ALL)
SELECT num_features, coalesce(sum(n), 0)::BIGINT AS tokens, count(n) AS used_buckets,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_tokens,
    coalesce(max(n), 0) AS largest_bucket
FROM widths LEFT JOIN loads USING (num_features) GROUP BY ALL"""

REMOVE_STOP_WORDS = f"""
WITH {_STOP_MATCH_CTES},
covered AS (SELECT review_id, list(start) AS places FROM matches WHERE len(words) = 1 GROUP BY ALL)
{_SELECT_KEPT_TOKENS}"""

REMOVE_STOP_PHRASES = f"""
WITH {_STOP_MATCH_CTES},
covered AS (
    SELECT review_id, flatten(list(range(start, start + len(words)))) AS places
    FROM matches GROUP BY ALL)
{_SELECT_KEPT_TOKENS}"""

STOP_PHRASE_IMPACT = f"""
WITH {_STOP_MATCH_CTES}
SELECT array_to_string(words, ' ') AS phrase,
    count(DISTINCT review_id) FILTER (rating IS NOT NULL) AS reviews,
    count(DISTINCT review_id) FILTER (rating < 3) AS negative_reviews,
    negative_reviews / nullif(reviews, 0) AS negative_share
FROM entries LEFT JOIN matches USING (words) GROUP BY words"""

CLASS_TERM_CONTRAST = f"""
WITH {USABLE_REVIEWS},
classes AS (
    SELECT count(*) FILTER (rating < 3) AS negatives, count(*) FILTER (rating >= 3) AS positives
    FROM usable),
per_term AS (
    SELECT term, count(*) FILTER (rating < 3) AS negative_docs,
        count(*) FILTER (rating >= 3) AS positive_docs
    FROM (SELECT rating, unnest(list_distinct(terms)) AS term FROM usable)
    GROUP BY term HAVING count(*) >= 5)
SELECT per_term.*,
    ((negative_docs + 1) / (negatives + 1)) / ((positive_docs + 1) / (positives + 1)) AS lift
FROM per_term, classes"""

PRODUCT_KEYWORDS = f"""
WITH {USABLE_REVIEWS},
uses AS (SELECT review_id, product_key, unnest(terms) AS term FROM usable),
weights AS (
    SELECT term, ln(((SELECT count(*) FROM usable) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM uses GROUP BY term HAVING count(DISTINCT review_id) >= 5),
weighted AS (
    SELECT product_key, term, count(*) AS occurrences, count(*) * any_value(idf) AS weight
    FROM uses JOIN weights USING (term) WHERE product_key IS NOT NULL GROUP BY ALL)
SELECT product_key,
    (row_number() OVER (PARTITION BY product_key ORDER BY round(weight, 6) DESC, term))::INTEGER
        AS term_rank,
    term, occurrences, weight
FROM weighted QUALIFY term_rank <= 5"""
