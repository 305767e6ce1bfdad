"""Strict parsing of schemaless JSON text.

Spark's JSON functions are too permissive for gateway validation: they stop after the first value,
so ``{"a": 1} junk`` passes, and they coerce ``"5"`` to ``5``. Here, input is valid only if it is
exactly one standard JSON value. Keys are case-sensitive, duplicate keys resolve to the last value
and types are never coerced.

``extract_fields`` parses a column into a variant; the other functions build the field expressions
to pass to it. A ``path`` is a dot-separated sequence of keys.

Spark's parser also imposes limits that the JSON standard does not. Input that exceeds them yields
no fields, just like invalid input; use ``is_oversized`` to distinguish the two.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.barrier import add_pushdown_barrier

_TEXT, _DOCUMENT = "_json_text", "_json_document"

# The text is parsed as ``[<text>,{"<sentinel>":"é"}]``. The sentinel is the second element
# only if the text is exactly one complete value. It is random so that input cannot spoof it.
_SENTINEL = secrets.token_hex(8)
_HAS_SENTINEL = f"try_variant_get({_DOCUMENT}, '$[1].{_SENTINEL}') IS NOT NULL"

# Spark 4.1 decodes variant strings with the JVM's default charset. The sentinel's accented
# character detects a non-UTF-8 charset, in which case strings are parsed from the raw text instead.
_PRESERVES_NON_ASCII = (
    f"try_variant_get({_DOCUMENT}, '$[1].{_SENTINEL}', 'string') = 'é'"
)

# Matches any representation of false, null, zero, or an empty object, array or string.
_EMPTY_VALUE_PATTERN = (
    r'^\s*(\{\s*\}|\[\s*\]|""|false|null|-?0(\.0+)?([eE][+-]?\d+)?)\s*\z'
)

# Parser limits. It allows 1,000 nesting levels, one of which is used by the sentinel wrapper array.
_MAX_DEPTH = 999
_MAX_DIGITS = 1000
_MAX_KEY_CHARS = 50_000
_MAX_STRING_CHARS = 20_000_000

OVERSIZED_REASON = "beyond the JSON parser's limits of depth or length"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Captures everything before the next number with a fraction or exponent, then the number itself.
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]++)'
)


def extract_fields(
    df: DataFrame, source_col: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Parse ``source_col`` as JSON and add ``fields``, built with this module's functions.

    Enables duplicate variant keys for the whole session, since Spark has no narrower setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = f"CAST(`{source_col}` AS STRING)"
    wrapped = f"""concat('[', {text}, ',{{"{_SENTINEL}":"é"}}]')"""
    return (
        add_pushdown_barrier(
            df.selectExpr("*", f"try_parse_json({wrapped}) AS {_DOCUMENT}"), _DOCUMENT
        )
        .selectExpr(
            f"* EXCEPT ({_DOCUMENT})",
            f"IF({_HAS_SENTINEL}, {_DOCUMENT}, NULL) AS {_DOCUMENT}",
            f"{text} AS {_TEXT}",
        )
        .withColumns(dict(fields))
        .drop(_DOCUMENT, _TEXT)
    )


def is_valid() -> Column:
    """Check whether the text is exactly one JSON value."""
    return F.isnotnull(_DOCUMENT)


def is_oversized() -> Column:
    """Check whether parsing failed because the text exceeds a nesting depth or length limit."""
    stripped = f"""translate(regexp_replace({_TEXT}, r'{_STRING_PATTERN}?', '""'), '{{}}.eE+-', '[]')"""
    brackets = rf"split(regexp_replace({stripped}, r'[^\[\]]+', ''), '')"
    update_depth = f"(depth, bracket) -> IF(bracket = '[' OR depth > {_MAX_DEPTH}, depth + 1, depth - 1)"
    keys = (
        rf"regexp_extract_all({_TEXT}, r'({_STRING_PATTERN})\s*+:|{_STRING_PATTERN}?')"
    )
    return F.expr(
        rf"""CASE WHEN {_DOCUMENT} IS NULL AND length({_TEXT}) > {_MAX_DIGITS} THEN
            regexp_count({stripped}, r'\[') = regexp_count({stripped}, r'\]') AND (
                length({_TEXT}) > {_MAX_STRING_CHARS}
                OR {stripped} RLIKE r'(?<!\d)\d{{{_MAX_DIGITS + 1}}}'
                OR exists({keys}, key -> length(key) - 2 > {_MAX_KEY_CHARS})
                OR aggregate({brackets}, 0, {update_depth}) > {_MAX_DEPTH})
        ELSE false END"""
    )


def is_object() -> Column:
    """Check whether the text is a JSON object."""
    return F.expr(f"try_variant_get({_DOCUMENT}, '$[0]', 'struct<>') IS NOT NULL")


def is_empty_value() -> Column:
    """Check whether valid JSON is null, false, zero or an empty string or container."""
    return F.col(_TEXT).rlike(_EMPTY_VALUE_PATTERN)


def has_key(key: str) -> Column:
    """Check whether the object has the top-level ``key``, even if its value is null."""
    return F.isnotnull(F.try_variant_get(_DOCUMENT, f'$[0]["{key}"]', "variant"))


def get_integer(path: str, as_type: str = "bigint") -> Column:
    """Return the integer at ``path`` if it fits ``as_type``.

    Numbers with quotes, a fraction or an exponent yield null.
    """
    return F.expr(
        f"IF({_variant_type_sql(path)} = 'BIGINT', {_variant_get_sql(path, as_type)}, NULL)"
    )


def string(key: str) -> Column:
    """Return the value of a top-level ``key`` if it is a JSON string, otherwise null."""
    value = f"IF({_PRESERVES_NON_ASCII}, {_variant_get_sql(key, 'string')}, {_from_json_sql(key)})"
    return F.expr(f"IF({_variant_type_sql(key)} = 'STRING', {value}, NULL)")


def text(key: str) -> Column:
    """Return the string at a top-level ``key``, or compact JSON for any other value.

    Variants sort keys and normalise numbers, so the rare non-string values are parsed from the
    raw text, preserving their original number formatting.
    """
    fallback_json = _unquote_decimals(_from_json_sql(key, _quote_decimals(_TEXT)))
    return F.coalesce(string(key), F.when(has_key(key), F.expr(fallback_json)))


def get_ascii_text(path: str) -> Column:
    """Return the value at ``path`` as text, for callers that accept only a fixed ASCII format."""
    return F.expr(_variant_get_sql(path, "string"))


def get_struct_array(path: str, fields: str = "") -> Column:
    """Return the array at ``path`` as structs of ``fields``; non-object elements become null."""
    return F.expr(_variant_get_sql(path, f"array<struct<{fields}>>"))


def get_raw_objects(key: str) -> Column:
    """Return the array at a top-level ``key`` as JSON strings; non-object elements become null.

    Variants sort keys, so elements are parsed from the raw text. Number formatting is preserved.
    """
    json_strings = _from_json_sql(key, _quote_decimals(_TEXT), "array<string>")
    return F.expr(
        f"zip_with({_variant_get_sql(key, 'array<struct<>>')}, {json_strings}, "
        f"(item, json) -> IF(item IS NULL, NULL, {_unquote_decimals('json')}))"
    )


def get_member_strings(key: str, member: str) -> Column:
    """Extract ``member`` from each item of the top-level array ``key``; non-strings become null."""
    items = _variant_get_sql(key, f"array<struct<`{member}`: variant>>")
    is_string = f"schema_of_variant(item.`{member}`) = 'STRING'"
    from_variant = (
        f"transform({items}, item -> IF({is_string}, string(item.`{member}`), NULL))"
    )
    from_text = (
        f"zip_with({items}, {_from_json_sql(key, as_type='array<string>')}, "
        f"(item, json) -> IF({is_string}, {_from_json_sql(member, 'json')}, NULL))"
    )
    return F.expr(f"IF({_PRESERVES_NON_ASCII}, {from_variant}, {from_text})")


def _variant_get_sql(path: str, as_type: str) -> str:
    return f"try_variant_get({_DOCUMENT}, '$[0].{path}', '{as_type}')"


def _variant_type_sql(path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(path, 'variant')})"


def _from_json_sql(key: str, json_expr: str = _TEXT, as_type: str = "string") -> str:
    return f"from_json({json_expr}, '`{key}` {as_type}').`{key}`"


def _quote_decimals(json_expr: str) -> str:
    """Wrap decimals in sentinel-marked strings so ``from_json`` does not parse them as doubles."""
    return f"""regexp_replace({json_expr}, r'{_NEXT_DECIMAL_PATTERN}', '$1"{_SENTINEL}<$2>{_SENTINEL}"')"""


def _unquote_decimals(json_expr: str) -> str:
    return f"""regexp_replace({json_expr}, '"?{_SENTINEL}<|>{_SENTINEL}"?', '')"""
