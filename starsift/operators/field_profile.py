"""Profile the field paths and JSON types of schemaless documents."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.admission import flag_objects

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\d.eE+-])"

# Matches the next string or number value and any preceding punctuation and keys. Each match is
# anchored to the previous one, so matching stops at the first error and invalid JSON stays invalid.
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)(?:("){_STRING_BODY_PATTERN}"|{_NUMBER_PATTERN})'

_JSON_TYPES = {
    dict: "object",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELDS = pa.list_(pa.struct([("field_path", pa.string()), ("json_type", pa.string())]))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per ``field_path`` and ``json_type``, at any nesting depth.

    Array elements use the array's path. ``mixed`` flags paths with more than one non-null type,
    which would cause a mapping conflict in a search index.

    Each document is first reduced to a structural outline by masking string and number values with
    a zero. Outlines have low cardinality, and only distinct ones are shuffled, parsed and traversed.
    """
    outline = F.regexp_replace("payload", _NEXT_VALUE_PATTERN, r"$1$2\0$2").alias(
        "outline"
    )
    outlines = flag_objects(messages.groupBy(outline).count(), "outline").filter(
        "is_object"
    )

    extract_fields_udf = F.arrow_udf(
        _extract_fields, "array<struct<field_path: string, json_type: string>>"
    )
    non_null_type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return (
        outlines.select("count", F.inline(extract_fields_udf("outline")))
        .groupBy("field_path", "json_type")
        .agg(F.sum("count").alias("messages"))
        .withColumn("mixed", non_null_type_count > 1)
    )


def _extract_fields(outlines: pa.Array) -> pa.Array:
    return pa.array(
        [_collect_field_types(json.loads(outline)) for outline in outlines.to_pylist()],
        _FIELDS,
    )


def _collect_field_types(document: dict) -> list[tuple[bytes, str]]:
    field_types, stack = set(), list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack.extend((path, item) for item in value)
            continue
        field_types.add((path.encode(errors="replace"), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", item) for key, item in value.items())
    return list(field_types)
