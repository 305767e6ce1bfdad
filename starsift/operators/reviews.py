"""Parse, clean and tokenize reviews from raw messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json, text
from starsift.functions.barrier import add_pushdown_barrier
from starsift.functions.dates import format_date, parse_creation_time
from starsift.schemas import PROCESSED_PAYLOAD

# Ratings below this are negative.
MIN_POSITIVE_RATING = 3
MIN_TOKENS = 3
REVIEW_FIELDS = ("content", "rating", "review_created_date")

_MESSAGE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def is_negative(threshold: int = MIN_POSITIVE_RATING) -> Column:
    return F.expr(f"rating < {threshold}")


def parse_payloads(
    messages: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Extract ``fields`` from each JSON ``payload`` into columns without dropping any rows.

    Supports ``id``, ``customer_id`` and ``is_object`` in addition to the default fields. A field
    that is missing or has the wrong type becomes null and does not affect the others.
    """
    field_parsers = {
        "content": lambda: strict_json.text("content"),
        "rating": lambda: strict_json.get_integer("rating", "int"),
        "review_created_date": lambda: parse_creation_time(
            strict_json.get_ascii_text("timeline.review_created_date")
        ),
        "id": lambda: strict_json.get_integer("id"),
        "customer_id": lambda: strict_json.get_integer("customer_id"),
        "is_object": strict_json.is_object,
    }
    return strict_json.extract_fields(
        messages, "payload", {name: field_parsers[name]() for name in fields}
    )


def parse_reviews(
    messages: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse payloads and add ``arrival_day``, the UTC date of the message (not of the review)."""
    return parse_payloads(messages, fields).withColumn(
        "arrival_day", format_date("arrived_at")
    )


def clean_reviews(
    reviews: DataFrame, required: Sequence[str] = ("rating", "review_created_date")
) -> DataFrame:
    """Keep rows with non-empty content (even if only whitespace) and no null ``required`` column."""
    conditions = ["content != ''", *(f"`{name}` IS NOT NULL" for name in required)]
    return reviews.filter(" AND ".join(conditions))


def clean_messages(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse messages and keep those that are valid for loading into the lake."""
    parsed = parse_reviews(messages, [*REVIEW_FIELDS, *extra_fields])
    return clean_reviews(add_pushdown_barrier(parsed, *REVIEW_FIELDS))


def filter_usable_reviews(reviews: DataFrame) -> DataFrame:
    """Keep rows with both a rating and content, as required by models and reports."""
    return clean_reviews(reviews, required=["rating"])


def prepare_training_rows(reviews: DataFrame) -> DataFrame:
    """Truncate string or fractional ratings (``"4.7"`` to 4), then apply ``filter_usable_reviews``."""
    int_rating = F.col("rating").try_cast("double").try_cast("int")
    return filter_usable_reviews(reviews.withColumn("rating", int_rating))


def flatten_reviews(parsed: DataFrame) -> DataFrame:
    """Project parsed messages to the lake schema, using the message offset as ``review_id``."""
    return parsed.selectExpr(
        "msg_offset AS review_id",
        "product_key",
        "review_created_date",
        "content",
        "rating",
        "arrived_at",
        "arrival_day",
    )


def with_value_struct(reviews: DataFrame) -> DataFrame:
    """Add the ``value`` struct stored in lake rows: rating, content and arrival day."""
    return reviews.withColumn(
        "value", F.expr("struct(rating, content, arrival_day AS time)")
    )


def tokenize(reviews: DataFrame, column: str = "content") -> DataFrame:
    """Tokenize ``column`` into ``words_token``."""
    return add_pushdown_barrier(
        reviews.withColumn("words_token", text.tokens(column)), "words_token"
    )


def filter_by_min_tokens(
    tokenized: DataFrame, min_tokens: int = MIN_TOKENS
) -> DataFrame:
    """Keep rows with at least ``min_tokens`` tokens, counting empty tokens."""
    return tokenized.filter(f"size(words_token) >= {min_tokens}")


def encode_processed(tokenized: DataFrame) -> DataFrame:
    """Serialize tokens, content, day and message time for the processed topic; omit the rating."""
    payload_struct = F.expr(
        "struct(words_token, content, arrival_day AS time, arrived_at AS timestamp)"
    )
    payload = F.to_json(payload_struct, _MESSAGE_TIMESTAMP_OPTIONS).alias("payload")
    return tokenized.select("msg_offset", "product_key", "arrived_at", payload)


def decode_processed(messages: DataFrame) -> DataFrame:
    """Deserialize messages from the processed topic, replacing ``payload`` with its four fields."""
    decoded = messages.withColumn("payload", F.from_json("payload", PROCESSED_PAYLOAD))
    return decoded.select("*", "payload.*").drop("payload")


def with_outcome(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``outcome``: the first failed validation rule, or ``'published'``."""
    outcome = (
        F.when(F.expr("NOT is_object"), "not_object")
        .when(F.expr("content IS NULL OR content = ''"), "no_content")
        .when(F.isnull("rating"), "bad_rating")
        .when(F.isnull("review_created_date"), "bad_date")
        .when(F.size(text.tokens("content")) < MIN_TOKENS, "too_short")
        .otherwise("published")
    )
    return parse_reviews(messages, ["is_object", *REVIEW_FIELDS]).withColumn(
        "outcome", outcome
    )
