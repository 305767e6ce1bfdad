"""Explicit schemas. Skipping inference keeps empty directories readable and days as strings."""

MESSAGE = "msg_offset bigint, product_key string, arrived_at timestamp, payload string"

REJECTED_MESSAGE = (
    "msg_offset bigint, arrived_at timestamp, payload string, reason string"
)

PAIR_MESSAGE = (
    "msg_offset bigint, arrived_at timestamp, payload string, "
    "review_vec array<float>, movie_vec array<float>"
)

REVIEW = (
    "review_id bigint, product_key string, review_created_date timestamp, content string, "
    "rating int, arrived_at timestamp, arrival_day string"
)

LAKE_ROW = f"{REVIEW}, value struct<rating: int, content: string, time: string>"

# Message payload for the processed topic. The rating is intentionally omitted.
PROCESSED_PAYLOAD = (
    "words_token array<string>, content string, time string, timestamp string"
)

INDEX_ACTION = "_index string, _id string, _source string"

TABLES = {
    "root_categories": "root_url string",
    "category_pages": "snapshot_id bigint, url string, fetched_at timestamp, html string",
    "category_urls": "line_no bigint, line string",
    "listing_responses": (
        "fetch_id bigint, category_key string, page_no int, fetched_at timestamp, body string"
    ),
    "product_lists": "file_name string, line_no bigint, line string",
    "review_responses": (
        "fetch_id bigint, product_key string, page_no int, fetched_at timestamp, body string"
    ),
    "product_pages": "snapshot_id bigint, product_key string, fetched_at timestamp, html string",
    "ingest_lines": "line_id bigint, file_name string, landed_at timestamp, line string",
    "raw_messages": MESSAGE,
    "review_lake": REVIEW,
    "pair_messages": PAIR_MESSAGE,
    "stop_phrases": "phrase string",
    "encoder_vocab": "word_id bigint, word string, vector array<float>",
    "encoder_units": (
        "unit_id bigint, in_weights array<float>, bias float, out_weights array<float>"
    ),
}
