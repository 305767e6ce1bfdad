"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

ASCII_WHITE_SPACE = r"[ \t\n\x0B\f\r]"

TOKENS = f"""
CASE WHEN regexp_full_match(content, '{ASCII_WHITE_SPACE}+') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(content), '{ASCII_WHITE_SPACE}+$', ''),
                                '{ASCII_WHITE_SPACE}') END"""

TERMS = r"regexp_extract_all(lower(content), '[^ \t\n\x0B\f\r]+')"

JSON_OBJECT = """
CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{]') THEN payload END"""

# Reads ``messages`` and defines ``parsed`` and ``clean``.
PARSE_MESSAGES = rf"""
documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), {JSON_OBJECT} AS doc
    FROM messages),
fields AS (
    SELECT *,
        strftime(arrived_at, '%Y-%m-%d') AS arrival_day,
        doc ->> 'content' AS content,
        CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
             THEN TRY_CAST(doc ->> 'id' AS BIGINT) END AS id,
        CASE WHEN json_type(doc, '$.rating') LIKE '%BIGINT'
             THEN TRY_CAST(doc ->> 'rating' AS INTEGER) END AS rating,
        try_strptime(regexp_extract(doc ->> '$.timeline.review_created_date',
                                    '^\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?$'),
                     '%Y-%m-%d %H:%M:%S') AS review_created_date
    FROM documents),
parsed AS (SELECT *, {TOKENS} AS tokens FROM fields),
clean AS (
    SELECT * FROM parsed
    WHERE content <> '' AND rating IS NOT NULL AND review_created_date IS NOT NULL)"""

RAW_MESSAGES = f"messages AS (SELECT * FROM raw_messages), {PARSE_MESSAGES}"

USABLE_REVIEWS = f"""
usable AS (
    SELECT *, {TOKENS} AS tokens, {TERMS} AS terms
    FROM review_lake WHERE rating IS NOT NULL AND content <> '')"""

# Reads ``vocabulary`` and defines ``hashes``: each token's signed MurmurHash3 x86-32, seed 42.
TOKEN_HASHES = """
token_bytes AS (
    SELECT token,
        list_transform(regexp_extract_all(hex(encode(token)), '..'),
                       lambda pair: ('0x' || pair)::BIGINT::HUGEINT) AS bytes
    FROM vocabulary),
token_blocks AS (
    SELECT token, len(bytes) AS size,
        list_transform(
            list_transform(range(0, len(bytes) + 1, 4), lambda i:
                (coalesce(bytes[i + 1], 0) + coalesce(bytes[i + 2], 0) * 256
                 + coalesce(bytes[i + 3], 0) * 65536 + coalesce(bytes[i + 4], 0) * 16777216)
                * 3432918353 % 4294967296),
            lambda k: (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296) AS blocks
    FROM token_bytes),
mixed AS (
    SELECT token,
        xor(xor(list_reduce(list_prepend(42::HUGEINT, blocks[:-2]), lambda h, k:
                    ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196)
                    % 4294967296),
                blocks[-1]), size::HUGEINT) AS h0,
        xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 // 65536) AS h3
    FROM token_blocks),
hashes AS (
    SELECT token, (CASE WHEN h3 >= 2147483648 THEN h3 - 4294967296 ELSE h3 END)::BIGINT AS hash
    FROM mixed)"""

# Reads ``corpus`` (doc_id, tokens) and defines ``term_counts`` over 10,000 buckets.
TERM_COUNTS = f"""
occurrences AS (SELECT doc_id, unnest(tokens) AS token FROM corpus),
vocabulary AS (SELECT DISTINCT token FROM occurrences),
{TOKEN_HASHES},
term_counts AS (
    SELECT doc_id, ((hash % 10000 + 10000) % 10000)::INTEGER AS bucket, count(*)::INTEGER AS tf
    FROM occurrences JOIN hashes USING (token) GROUP BY ALL)"""

LIST_LINES = r"""
list_lines AS (
    SELECT *, file_name[:-5] AS category,
        nullif(regexp_extract(line, '-p([0-9]+)\.html', 1), '') AS product_key
    FROM product_lists WHERE file_name LIKE '_%.txt')"""

# Union of both response tables, tagged by ``api``. ``items`` is null unless ``data`` is an array.
RESPONSES = f"""
landed AS (
    SELECT 'listing' AS api, category_key AS request_key, fetch_id, page_no, fetched_at,
        body AS payload
    FROM listing_responses
    UNION
    SELECT 'review', product_key, fetch_id, page_no, fetched_at, body FROM review_responses),
bodies AS (SELECT * EXCLUDE (payload), {JSON_OBJECT} AS doc FROM landed),
responses AS (
    SELECT * EXCLUDE (doc),
        CASE WHEN json_type(doc, '$.data') = 'ARRAY'
             THEN json_extract(doc, '$.data[*]') END AS items
    FROM bodies)"""
