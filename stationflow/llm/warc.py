"""Write pages to WARC archives, read archives, and assemble their records into one row per capture.

A capture is a response or revisit record together with its request and metadata records. Crawlers link these
with ``WARC-Concurrent-To``, in either direction and across files, so they are matched by joining on record ids
rather than by their order in an archive.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lpad,
    map_from_entries,
    md5,
    min_by,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stationflow.llm.corpus import settle
from stationflow.llm.tasks import SLICE_BYTES, set_default_batch_size, row_function
from stationflow.llm.warc_records import (
    CorruptArchiveError,
    decode_records,
    encode_record,
    split_http,
)
from stationflow.operators.joins import broadcast_if_small
from stationflow.storage.folders import Folder

RECORDS = (
    "archive string, position long, record_id string, record_type string, date string, target_uri string, "
    "concurrent_to array<string>, refers_to string, http_head string, fields map<string, string>, "
    "payload_bytes long, payload_digest string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_START = b"WARC/1."


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_archive: int = 2000,
) -> None:
    """Write a request, a response and a metadata record per page (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` stores the
    payload and the others become revisit records. Null ids sort lowest, and ties are broken by a URL-based hash.
    Null html becomes an empty payload, a null url becomes ``about:blank``, and payloads may be of any length.
    Duplicate rows are written again with the same record ids. Empty input writes no records, and extra columns
    are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    identity = unhex(md5(to_json(struct("page_id", "url", "content"))))
    rows = rows.withColumn("identity", identity)

    by_hash = rows.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        F.max(struct("page_id", "identity"))["identity"].alias("stored"),
        count("*").alias("n"),
    )
    originals = settle(originals.where("n > 1").drop("n"))
    joined = rows.join(
        broadcast_if_small(originals, originals.count()), "content", "left"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    encode = row_function(partial(_encode_capture, date=date), "binary")
    captures = joined.select(
        encode("payload", "page_id", "url", "identity", coalesce("stored", "identity"))
    )
    # Spark's text sink passes bytes through and commits each file once, on any file system. It requires a line
    # separator, so use that to write each capture's trailing zero byte.
    writer = captures.select(captures[0].cast("string")).write.option(
        "maxRecordsPerFile", pages_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder.at(pages.sparkSession, path)
    for name in folder.names("part-"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per record, with the `RECORDS` schema.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read, even when payloads
    are omitted. ``fields`` holds a metadata record's key-value pairs. Gzipped archives may be of any size, since a
    task buffers only a few megabytes at a time; uncompressed ones are loaded whole. An empty archive yields no
    records, and a corrupt one fails the job with its path in the error. ``position`` is the record's zero-based
    index within its archive.
    """
    set_default_batch_size(spark)
    # Spark's text source decompresses a gzipped file as a stream, in one task, and passes its bytes through. It would
    # split an uncompressed file across tasks, possibly inside a payload that contains an embedded record.
    gzipped = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    plain = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc")
    chunks = plain.select("path", "content").union(
        gzipped.select("_metadata.file_path", col("value").cast("binary"))
    )
    schema = DataType.fromDDL(RECORDS)
    parse = partial(
        _parse_archives, schema=to_arrow_schema(schema), with_payloads=with_payloads
    )
    return chunks.mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Assemble `read_records` output into one row per response or revisit, with records nested as structs.

    ``response`` is the record itself. ``request`` is the earliest request linked to it in either direction, or
    null. ``metadata`` merges the fields of metadata records that reference either, keeping the maximum value per
    key. For a revisit, ``original`` holds the ``response`` and ``metadata`` of the referenced capture, or null if
    it is missing. A duplicated response yields two rows; other records are deduplicated. Records that belong to
    no capture are dropped, and empty input gives empty output.

    ``records`` is scanned twice: response payloads are excluded from the id joins and joined back once at the end
    on ``archive`` and ``position``, which together must uniquely identify a record.
    """

    def attach_payload(record: Column) -> Column:
        return record.withField("payload", coalesce(record["payload"], "payload"))

    records = records.select(DataType.fromDDL(RECORDS).fieldNames())
    has_body = expr("record_type = 'response' AND refers_to IS NULL")
    captures = _join_capture_records(
        settle(
            records.withColumn(
                "payload", when(has_body, None).otherwise(col("payload"))
            )
        )
    )
    # Gzipped file size is a poor estimate of payload size, so force a sort-merge join to avoid a broadcast.
    payloads = (
        records.where(has_body).select("archive", "position", "payload").hint("merge")
    )
    source_record = coalesce("original.response", "response")
    keyed_captures = captures.withColumns(
        {"archive": source_record["archive"], "position": source_record["position"]}
    )
    return keyed_captures.join(payloads, ["archive", "position"], "left").select(
        attach_payload(col("response")).alias("response"),
        "request",
        "metadata",
        col("original")
        .withField("response", attach_payload(col("original.response")))
        .alias("original"),
    )


def payload_digest(payload: Column) -> Column:
    """Return the base32 SHA-1 of a payload, converting each group of ten hex digits to eight base32 digits."""
    groups = [
        lpad(conv(substring(sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(
        concat(*groups),
        string.digits + string.ascii_uppercase,
        string.ascii_uppercase + "234567",
    )


def _join_capture_records(records: DataFrame) -> DataFrame:
    """Join materialized records into the rows of `assemble_captures`, leaving their payloads unchanged."""
    record = struct(*records.drop("fields").columns)
    responses = records.where(col("record_type").isin("response", "revisit"))
    requests = records.where("record_type = 'request'")

    def explode_references(df: DataFrame) -> DataFrame:
        return df.select("record_id", explode("concurrent_to").alias("named"))

    request_links = explode_references(responses).toDF("capture", "record_id")
    request_links = settle(
        request_links.unionByName(
            explode_references(requests).toDF("record_id", "capture")
        ).distinct()
    )
    first_request = min_by(record, struct("date", "record_id")).alias("request")
    capture_requests = (
        requests.join(request_links, "record_id").groupBy("capture").agg(first_request)
    )

    captures = responses.select(
        col("record_id").alias("capture"), "refers_to", record.alias("response")
    )
    captures = captures.join(
        settle(_metadata(records, request_links)), "capture", "left"
    )
    revisited_ids = responses.select(col("refers_to").alias("capture")).distinct()
    originals = captures.join(revisited_ids, "capture", "left_semi").dropDuplicates(
        ["capture"]
    )
    # Materialize so that adaptive query execution can split the skewed partition of a heavily revisited payload.
    originals = settle(
        originals.select("capture", struct("response", "metadata")).toDF(
            "wanted", "found"
        )
    )
    return (
        captures.join(capture_requests, "capture", "left")
        # Avoid skew from null join keys: a response joins on its own id, and any match is discarded below.
        .withColumn("wanted", coalesce("refers_to", "capture"))
        .join(originals, "wanted", "left")
        .select(
            "response",
            "request",
            "metadata",
            when(isnotnull("refers_to"), col("found")).alias("original"),
        )
    )


def _metadata(records: DataFrame, request_links: DataFrame) -> DataFrame:
    """Merge the ``metadata`` of each ``capture``. ``request_links`` maps each request's ``record_id`` to captures."""
    metadata = records.where("record_type = 'metadata'").select(
        explode("concurrent_to").alias("named"), "fields"
    )
    capture_lookup = request_links.groupBy(col("record_id").alias("named")).agg(
        F.min("capture").alias("capture")
    )
    joined = metadata.join(capture_lookup, "named", "left")
    fields = joined.select(
        coalesce("capture", "named").alias("capture"), explode("fields")
    )
    deduplicated = fields.groupBy("capture", "key").agg(F.max("value").alias("value"))
    entries = collect_list(struct("key", "value"))
    return deduplicated.groupBy("capture").agg(
        map_from_entries(entries).alias("metadata")
    )


def _encode_capture(
    payload: bytes,
    page_id: int | None,
    url: str | None,
    identity: bytes,
    stored: bytes,
    date: str,
) -> bytes:
    """Encode a page's three records as gzip members, omitting the final byte.

    That byte is always zero: a gzip member ends with its uncompressed size, and the metadata record is small.
    """
    target = quote(url or "about:blank", safe=string.punctuation)
    host, _, resource = target.partition("://")[2].partition("/")
    is_revisit = identity != stored
    response_id = _record_id(identity, "response")

    def build_record(
        kind: str, record_id: str, content_type: str, block: bytes, fields: dict
    ) -> bytes:
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target,
        }
        return encode_record(headers | fields | {"Content-Type": content_type}, block)

    def build_linked_record(kind: str, content_type: str, block: str) -> bytes:
        link_header = {"WARC-Concurrent-To": response_id}
        return build_record(
            kind, _record_id(identity, kind), content_type, block.encode(), link_header
        )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response = build_record(
        "revisit" if is_revisit else "response",
        response_id,
        "application/http; msgtype=response",
        http_head.encode() + (b"" if is_revisit else payload),
        {"WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}"}
        | (
            {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(stored, "response"),
            }
            if is_revisit
            else {}
        ),
    )
    members = (
        build_linked_record(
            "request",
            "application/http; msgtype=request",
            f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + response
        + build_linked_record(
            "metadata",
            "application/warc-fields",
            "" if page_id is None else f"page-id: {page_id}\r\n",
        )
    )
    return members.removesuffix(b"\0")


def _record_id(identity: bytes, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, identity.hex() + kind)}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _parse_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Parse (``path``, ``content``) chunks into records. Each archive's chunks must be contiguous and in order."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    rows, buffered_bytes = [], 0
    for path, archive_chunks in groupby(chunks, itemgetter(0)):
        try:
            decoded = decode_records(
                _restore_record_delimiters(content for _, content in archive_chunks)
            )
            for position, (fields, block) in enumerate(decoded):
                rows.append(
                    {
                        "archive": path,
                        "position": position,
                        **_record_to_row(fields, block, with_payloads),
                    }
                )
                buffered_bytes += len(block) + 500
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{path}: {exc}") from exc
    yield pa.RecordBatch.from_pylist(rows, schema)


def _restore_record_delimiters(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Restore the delimiters that Spark's text source stripped between an archive's chunks."""
    yield next(chunks)
    yield from (_RECORD_START + chunk for chunk in chunks)


def _record_to_row(
    fields: dict[str, list[str]], block: bytes, with_payload: bool
) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "")
    http_head, payload = (
        split_http(block)
        if content_type.startswith("application/http")
        else (None, block)
    )
    lines = (
        block.decode(errors="replace").splitlines()
        if content_type == "application/warc-fields"
        else []
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "date": headers.get("warc-date"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "fields": {
            name: value.strip()
            for name, colon, value in (line.partition(":") for line in lines)
            if colon
        },
        "payload_bytes": len(payload),
        "payload_digest": _payload_digest(payload),
        "payload": payload if with_payload else None,
    }
