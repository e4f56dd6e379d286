"""Decodes station snapshots and member profiles. Malformed messages and fields yield nulls instead of raising."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from stationflow.functions.parsing import parse_count, parse_time, decode_utf8
from stationflow.functions.times import from_seconds, to_seconds
from stationflow.operators.json_fields import flatten_json, with_text_fields
from stationflow.operators.ranking import greatest_per_key

# JSON fields in a snapshot's key and value, as named by the producer.
KEY_FIELDS = ("STT_ID", "CRT_DTTM")
VALUE_FIELDS = ("STT_NM", "TOT_RACK_CNT", "TOT_PRK_CNT", "STT_LTTD", "STT_LGTD")
COUNT_FIELDS = ("TOT_RACK_CNT", "TOT_PRK_CNT")
# Maps each profile column to its JSON path in the message value.
PERSON_PATHS = {
    "name": "name",
    "country": "address.country",
    "city": "address.city",
    "age": "age",
}

ARRIVAL_ORDER = ["msg_ts", "msg_partition", "msg_offset"]
VALUE_COLUMNS = [field.lower() for field in VALUE_FIELDS]

# Fast path: nearly every key has exactly this format, so its fields can be extracted by position, which is
# much faster than parsing. All other keys fall back to the JSON parser.
_KEY_START = '{"STT_ID": "'
_KEY_MIDDLE = '", "CRT_DTTM": "'
_KEY_END = '"}'
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_USUAL_KEY = rf"\A\Q{_KEY_START}\E[\w-]*\Q{_KEY_MIDDLE}\E[\d :-]{{{_TIME_LENGTH}}}\Q{_KEY_END}\E\z"


def _with_key_fields(messages: DataFrame) -> DataFrame:
    """Add ``_key``, a struct of the `KEY_FIELDS` as strings, or null if the key is not a JSON object."""
    id_length = (
        f"length(msg_key) - {len(_KEY_START + _KEY_MIDDLE + _KEY_END) + _TIME_LENGTH}"
    )
    fast_path_expr = f"""struct(
        string(substring(msg_key, {len(_KEY_START) + 1}, {id_length})) AS STT_ID,
        string(substring(msg_key, -{_TIME_LENGTH + len(_KEY_END)}, {_TIME_LENGTH})) AS CRT_DTTM)"""
    flagged_df = messages.withColumn(
        "_is_usual", col("msg_key").cast("string").rlike(_USUAL_KEY)
    )
    parsed_df = with_text_fields(
        flagged_df, "_key", expr("IF(_is_usual, NULL, msg_key)"), KEY_FIELDS
    )
    return parsed_df.withColumn(
        "_key", expr(f"IF(_is_usual, {fast_path_expr}, _key)")
    ).drop("_is_usual")


def with_key(messages: DataFrame) -> DataFrame:
    """Decode the key into ``stt_id``, the poll time (``crt_dttm``, and ``at`` in seconds) and ``key_fault``.

    Keys and values are decoded separately so that jobs that only need keys can skip parsing values.
    """
    fault_expr = """
        CASE WHEN _key IS NULL THEN 'bad_key'
             WHEN crt_dttm IS NULL THEN 'bad_time'
             WHEN stt_id IS NULL THEN 'no_station' END"""
    return (
        _with_key_fields(messages)
        .withColumns(
            {"stt_id": expr("_key.STT_ID"), "crt_dttm": parse_time("_key.CRT_DTTM")}
        )
        .withColumns({"at": to_seconds("crt_dttm"), "key_fault": expr(fault_expr)})
        .drop("_key")
    )


def with_value(messages: DataFrame) -> DataFrame:
    """Decode the message value into the `VALUE_COLUMNS` and ``value_fault``."""
    columns = {
        field.lower(): (parse_count if field in COUNT_FIELDS else expr)(
            f"_value.{field}"
        )
        for field in VALUE_FIELDS
    }
    fault_expr = "CASE WHEN _value IS NULL THEN 'bad_value' WHEN tot_prk_cnt IS NULL THEN 'bad_count' END"
    parsed_df = with_text_fields(messages, "_value", col("msg_value"), VALUE_FIELDS)
    return parsed_df.withColumns(columns).selectExpr(
        "* EXCEPT (_value)", f"{fault_expr} AS value_fault"
    )


def timed_messages(messages: DataFrame) -> DataFrame:
    """Decode keys and return the messages with a valid poll time."""
    return with_key(messages).filter("crt_dttm IS NOT NULL")


def snapshots(messages: DataFrame) -> DataFrame:
    """Return one typed row per message with a valid poll time, including duplicates and rows with no station."""
    decoded_df = with_value(timed_messages(messages))
    return decoded_df.select(
        "msg_partition", "msg_offset", "msg_ts", "stt_id", "crt_dttm", *VALUE_COLUMNS
    )


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Return each invalid message unchanged, with its first validation error as ``reason``.

    ``rejected`` flags messages with an invalid key. Those with an invalid value continue downstream with nulls.
    """
    decoded_df = with_value(with_key(messages)).withColumn(
        "reason", coalesce("key_fault", "value_fault")
    )
    is_rejected = isnotnull("key_fault").alias("rejected")
    return decoded_df.filter("reason IS NOT NULL").select(
        *messages.columns, "reason", is_rejected
    )


def latest_by_arrival(timed_df: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate by poll time and station, returning the latest arrival's ``columns`` and ``copy_cnt``.

    A later message overrides an earlier one, even if its values are null.
    """
    latest_df = greatest_per_key(
        with_value(timed_df), ["at", "stt_id"], [*ARRIVAL_ORDER, *columns], "copy_cnt"
    )
    return latest_df.select("stt_id", "at", *columns, "copy_cnt")


def observations(messages: DataFrame, columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Return one observation per station and poll time, with corrections applied."""
    latest_df = latest_by_arrival(
        timed_messages(messages).filter("stt_id IS NOT NULL"), columns
    )
    return latest_df.select(
        "stt_id", from_seconds("at").alias("crt_dttm"), *columns, "copy_cnt", "at"
    )


def persons(messages: DataFrame) -> DataFrame:
    """Parse each profile message into a `schemas.PERSONS` row, all null if the value is not a JSON object."""
    flattened_df = flatten_json(messages, "msg_value", PERSON_PATHS).select(
        *PERSON_PATHS
    )
    return flattened_df.withColumn("age", parse_count("age"))


def message_text(messages: DataFrame) -> DataFrame:
    """Return each message's partition and offset, with its full key and value decoded as UTF-8."""
    return messages.select(
        "msg_partition",
        "msg_offset",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )
