"""Stateless streaming jobs. Table writes get exactly-once semantics from Spark's built-in file sink."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stationflow.feed.decode import message_text, persons
from stationflow.storage.workspace import Workspace
from stationflow.streaming.runner import (
    build_foreach_batch_writer,
    build_checkpointed_writer,
)

PERSON_TABLE = "person_info"
TAP_TABLE = "message_text"


def _append_to_table(
    df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    folder = workspace.root / name
    folder.create()
    workspace.entry(name).create(df.schema.toNullable().toDDL(), folder.path)
    return (
        build_checkpointed_writer(df, workspace, name)
        .format("parquet")
        .option("path", folder.path)
    )


def ingest_persons(workspace: Workspace, messages: DataFrame) -> DataStreamWriter:
    """Flatten member profiles and append them to `PERSON_TABLE`, creating it if it does not exist."""
    return _append_to_table(persons(messages), workspace, PERSON_TABLE)


def tap_to_table(workspace: Workspace, messages: DataFrame) -> DataStreamWriter:
    """Append each message's key and value to `TAP_TABLE` as untruncated text."""
    return _append_to_table(message_text(messages), workspace, TAP_TABLE)


def tap_to_console(workspace: Workspace, messages: DataFrame) -> DataStreamWriter:
    """Print each message as an untruncated JSON line. The driver fetches one partition at a time."""

    def print_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for row in batch_df.toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False))

    return build_foreach_batch_writer(
        message_text(messages), workspace, "console_tap", print_batch
    )
