"""DuckDB SQL equivalents of the ``pairs`` queries that have exact results."""

from starsift.plans.shared_sql import JSON_OBJECT

_FILM_REVIEW_CTES = f"""
documents AS (SELECT *, {JSON_OBJECT} AS doc FROM pair_messages),
parsed AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.review') = 'VARCHAR' THEN doc ->> 'review' END AS anchor,
        CASE WHEN json_type(doc, '$.movie') = 'VARCHAR' THEN doc ->> 'movie' END AS positive
    FROM documents),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset) - 1 AS n, count(*) OVER () AS total
    FROM parsed WHERE doc IS NOT NULL),
released AS (SELECT *, n // 300 AS chunk_id FROM numbered WHERE n // 300 < (total - 1) // 300),
with_vectors AS (
    SELECT msg_offset, positive, review_vec::DOUBLE[] AS review_vec,
        movie_vec::DOUBLE[] AS movie_vec
    FROM parsed
    WHERE list_bool_and(list_transform([review_vec, movie_vec], lambda v: coalesce(
        len(v) = 16 AND len(list_filter(v, lambda x: isfinite(x))) = 16
        AND len(list_filter(v, lambda x: x <> 0)) > 0, false))))"""

REQUIRE_REVIEW_KEYS = f"""
WITH {_FILM_REVIEW_CTES},
checked AS (
    SELECT msg_offset,
        list_filter(['critic', 'movie', 'state', 'date'],
                    lambda key: NOT list_contains(coalesce(json_keys(doc), []), key)) AS absent
    FROM documents)
SELECT msg_offset, len(absent) = 0 AS is_valid,
    coalesce(array_to_string(absent, ','), '') AS missing_keys
FROM checked"""

COUNT_CHUNKS = f"""
WITH {_FILM_REVIEW_CTES} SELECT msg_offset, chunk_id, (n % 300)::INTEGER AS position FROM released"""

STREAM_COUNT_CHUNKS = f"""
WITH {_FILM_REVIEW_CTES}
SELECT chunk_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*)::INTEGER AS messages, make_timestamp(epoch_us(max(arrived_at))) AS latest_arrival
FROM released GROUP BY ALL"""

TEXT_PAIRS = f"""
WITH {_FILM_REVIEW_CTES}
SELECT msg_offset, chunk_id, anchor, positive FROM released WHERE anchor <> '' AND positive <> ''"""

TRAINING_SCHEDULE = f"""
WITH {_FILM_REVIEW_CTES}
SELECT chunk_id, (count(*) FILTER (anchor <> '' AND positive <> ''))::INTEGER AS pairs,
    pairs // 8 AS steps_per_epoch, 3 * steps_per_epoch AS total_steps,
    total_steps // 10 AS warmup_steps
FROM released GROUP BY chunk_id"""

RANKING_LOSS = f"""
WITH {_FILM_REVIEW_CTES},
batched AS (
    SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // 8 AS batch_id FROM with_vectors),
per_review AS (
    SELECT batch_id, a.msg_offset,
        ln(sum(exp(20 * list_cosine_similarity(a.review_vec, b.movie_vec))))
            - any_value(20 * list_cosine_similarity(a.review_vec, a.movie_vec)) AS loss
    FROM batched a JOIN batched b USING (batch_id) GROUP BY ALL)
SELECT batch_id, min(msg_offset) AS first_offset, avg(loss) AS loss
FROM per_review GROUP BY batch_id HAVING count(*) = 8"""

PAIR_RETRIEVAL_RANKS = f"""
WITH {_FILM_REVIEW_CTES},
used AS (SELECT *, positive AS movie FROM with_vectors WHERE positive <> ''),
films AS (SELECT movie, arg_min(movie_vec, msg_offset) AS vec FROM used GROUP BY movie)
SELECT msg_offset, used.movie,
    (1 + count(*) FILTER (list_cosine_similarity(review_vec, other.vec)
                          > list_cosine_similarity(review_vec, own.vec) + 1e-9))::INTEGER
        AS own_rank
FROM used JOIN films own USING (movie), films other GROUP BY ALL"""
