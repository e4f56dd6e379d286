"""Parses CSV file contents stored in a string column into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stationflow.functions.parsing import parse_integer, parse_time

# The quantifiers are possessive, so matching takes linear time and constant stack on text of any length.
_HEADER_PATTERN = r"\A[^\n]*+"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

_PARSERS_BY_TYPE = {
    "string": col,
    "int": lambda text: parse_integer(text, "int"),
    "bigint": parse_integer,
    "timestamp_ntz": parse_time,
}


def parse_csv_records(files: DataFrame, schema: str) -> DataFrame:
    """Parse each ``file_text`` into one row per CSV record, with the columns in ``schema``.

    The result also includes ``file_id``, a ``malformed`` flag and the raw ``record``. The first line is treated
    as a header, and empty lines are skipped. Quoted fields may contain commas, line breaks and doubled quotes.
    Fields are matched by position; missing, empty and unparseable fields become null. A record is malformed if
    it has the wrong number of fields or an unparseable field.
    """
    columns = StructType.fromDDL(schema).fields
    lines = regexp_extract_all(
        regexp_replace("file_text", _HEADER_PATTERN, ""), lit(_RECORD_PATTERN), 0
    )
    records = files.select("file_id", explode(lines).alias("record"))
    # ``explode`` acts as an optimizer barrier, so Spark does not split the record again for every field filter.
    raw_fields = records.withColumn(
        "fields", explode_outer(array(_split_fields("record")))
    ).withColumns(
        {
            column.name: expr(f"nullif(get(fields, {index}), '')")
            for index, column in enumerate(columns)
        }
    )

    parsed_cols = []
    is_malformed = size("fields") != len(columns)
    for column in columns:
        parsed = _PARSERS_BY_TYPE[column.dataType.simpleString()](column.name)
        parsed_cols.append(parsed.alias(column.name))
        is_malformed |= isnotnull(column.name) & isnull(parsed)
    return raw_fields.select(
        "file_id", *parsed_cols, is_malformed.alias("malformed"), "record"
    )


def _split_fields(record_col: str) -> Column:
    quoted_fields = regexp_extract_all(
        concat(record_col, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    has_quotes = contains(record_col, lit('"'))
    return when(has_quotes, transform(quoted_fields, _unquote)).otherwise(
        split(record_col, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
