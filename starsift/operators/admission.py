"""Payload validation for the ingestion gateway."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json

# Response message for a payload that is valid JSON but empty.
REJECTION_MESSAGE = "Data format error"

# Required keys for a film review.
FILM_REVIEW_KEYS = ("critic", "movie", "state", "date")


def validate_payloads(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add the validation ``status``, response ``msg`` and ``product_key`` for each payload.

    Text that is not a single JSON value is ``'malformed'``. Null, false, zero and empty strings or
    containers are ``'refused'``. All other values, including non-objects, are ``'admitted'``. Text
    that may be valid JSON but exceeds the parser's limits is ``'oversized'``.
    """
    status = (
        F.when(strict_json.is_oversized(), "oversized")
        .when(~strict_json.is_valid(), "malformed")
        .when(strict_json.is_empty_value(), "refused")
        .otherwise("admitted")
    )
    product_key = strict_json.get_integer("product_id").cast("string")
    validated_df = strict_json.extract_fields(
        df, column, {"status": status, "product_key": product_key}
    )
    return validated_df.withColumn(
        "msg", F.when(F.col("status") == "refused", REJECTION_MESSAGE)
    )


def flag_objects(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``is_object``, which is true if the payload is a JSON object with any fields."""
    return strict_json.extract_fields(
        df, column, {"is_object": strict_json.is_object()}
    )


def with_reject_reason(rejected_df: DataFrame, column: str = "payload") -> DataFrame:
    """Add the ``reason`` each payload could not be parsed as a JSON object."""
    oversized_reason = F.when(strict_json.is_oversized(), strict_json.OVERSIZED_REASON)
    reason = oversized_reason.otherwise("not a JSON object")
    return strict_json.extract_fields(rejected_df, column, {"reason": reason})


def validate_required_keys(
    df: DataFrame, keys: Sequence[str] = FILM_REVIEW_KEYS, column: str = "payload"
) -> DataFrame:
    """Check required top-level keys, adding comma-separated ``missing_keys`` and ``is_valid``.

    A key with a null value counts as present. For a non-object payload, all keys are missing.
    """
    missing_keys = F.concat_ws(
        ",", *(F.when(~strict_json.has_key(key), key) for key in keys)
    )
    validated_df = strict_json.extract_fields(
        df, column, {"missing_keys": missing_keys}
    )
    return validated_df.withColumn("is_valid", F.expr("missing_keys = ''"))
