"""Predefined pipelines that run each operator on a directory containing one ``<table>.parquet`` per input table.

Each returns a compact report, with digests in place of texts, that can be stored and compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from stationflow.llm.decontamination import find_contamination
from stationflow.llm.licenses import scan_licenses
from stationflow.llm.line_dedup import remove_repeated_lines
from stationflow.llm.packing import pack_documents
from stationflow.llm.pii import find_personal_data, train_span_model
from stationflow.llm.pii_examples import example_sentences
from stationflow.llm.quality import evaluate_quality, learn_quality_rules
from stationflow.llm.simhash import group_near_duplicates
from stationflow.llm.substring_dedup import remove_repeated_passages
from stationflow.llm.tables import (
    read_benchmark,
    read_documents,
    read_pages,
    read_training_labels,
)
from stationflow.llm.toxicity import score_toxicity, train_toxicity_model
from stationflow.llm.training import is_held_out
from stationflow.llm.warc import (
    assemble_captures,
    payload_digest,
    read_records,
    write_archives,
)
from stationflow.storage.scratch import create_scratch_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
        "n_flagged",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and positions of base licence matches."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    base_matches = F.filter("matches", lambda match: match["base"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and which learned rule rejected it, if any."""
    docs = read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_training_labels(spark, data_dir))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "rejected_by"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in an earlier document and report the words removed per document."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(col("text")).alias("kept_sha256")
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives in a scratch folder and report each page's capture."""
    archive_dir = create_scratch_folder(spark).path
    write_archives(read_pages(spark, data_dir), archive_dir)
    captures = assemble_captures(read_records(spark, archive_dir))
    payload = coalesce("original.response.payload", "response.payload")
    return captures.select(
        col("metadata")["page-id"].cast("long").alias("page_id"),
        length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
        "response.record_type",
        col("original.metadata")["page-id"].cast("long").alias("refers_to"),
        isnotnull("request").alias("has_request"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    pieces = pack_documents(read_documents(spark, data_dir), with_ids=False)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items match."""
    annotated = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated emails, IP addresses, cards and phone numbers, and list all spans to redact."""
    annotated = find_personal_data(
        read_documents(spark, data_dir), train_span_model(example_sentences(spark))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return annotated.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines with at least three lines or five words, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir))
    n_runs = size("removed_runs").cast("long")
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", n_runs.alias("n_removed_runs"), "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
