"""Parses JSON objects from binary payloads without failing on malformed input."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Marks text that this module inserts into a payload. It is random so that producers cannot spoof it.
_SENTINEL = f"t{secrets.token_hex(8)}"

# The JSON parser reformats or rejects decimals, exponents, negative zero and very long integers.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
# Matches from the end of the previous match through the next number, skipping strings and other non-numeric text.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
# Matches a sentinel-prefixed number, either as an entire field or inside a nested value's JSON text.
_QUOTED_NUMBER_PATTERN = f'^{_SENTINEL}|"{_SENTINEL}([^"]++)"'


def with_json_object(
    df: DataFrame, output_col: str, payload: Column, schema: str
) -> DataFrame:
    """Parse ``payload`` as ``schema`` into ``output_col``; null unless it is exactly one valid UTF-8 JSON object.

    ``from_json`` ignores content after the first value, so the payload is wrapped in an envelope that must parse
    to exactly its two original entries. The result passes through ``explode`` because Spark would otherwise
    inline the parsing into every filter on it.
    """
    prefix = f'{{"{_SENTINEL}":{{"values":['
    suffix = f'],"{_SENTINEL}":[]}}}}'
    envelope = from_json(
        concat(lit(prefix), try_validate_utf8(payload.cast("string")), lit(suffix)),
        f"{_SENTINEL} map<string, array<{schema}>>, error string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    entries = col("_frame")[_SENTINEL]
    is_valid = isnull("_frame.error") & (
        map_keys(entries) == lit(["values", _SENTINEL])
    )
    single_value = when(is_valid & (size(entries["values"]) == 1), entries["values"])
    return (
        df.withColumn("_frame", envelope)
        .select("*", explode_outer(single_value).alias(output_col))
        .drop("_frame")
    )


def with_text_fields(
    df: DataFrame, output_col: str, payload: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` as text using `with_json_object`. Strings are unescaped; other values remain JSON text."""
    schema = "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"
    restored = struct(
        *[_unquote_numbers(col(output_col)[field]).alias(field) for field in fields]
    )
    parsed = with_json_object(df, output_col, _quote_numbers(payload), schema)
    return parsed.withColumn(output_col, when(isnotnull(output_col), restored))


def flatten_json(
    df: DataFrame, payload_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Add one string column per entry of ``paths``, which maps column names to paths like ``address.city``.

    Field names are case-sensitive. A column is null if the payload is not a JSON object, the field is missing
    or null, or its path traverses a non-object value.
    """
    top_level_fields = list(
        dict.fromkeys(path.split(".")[0] for path in paths.values())
    )
    parsed = with_text_fields(df, "_object", col(payload_col), top_level_fields)

    def extract_field(path: str) -> Column:
        if "." not in path:
            return col("_object")[path]
        nested = get_json_object(_quote_numbers(col(payload_col)), f"$.{path}")
        return when(
            isnotnull("_object"), regexp_replace(nested, _QUOTED_NUMBER_PATTERN, "$1")
        )

    return parsed.withColumns(
        {name: extract_field(path) for name, path in paths.items()}
    ).drop("_object")


def _quote_numbers(payload: Column) -> Column:
    """Convert a payload's numbers to sentinel-prefixed strings if the parser might alter or reject any of them."""
    text = payload.cast("string")
    quoted = regexp_replace(
        try_validate_utf8(text), _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(text)


def _unquote_numbers(field: Column) -> Column:
    return when(
        field.contains(_SENTINEL), regexp_replace(field, _QUOTED_NUMBER_PATTERN, "$1")
    ).otherwise(field)
