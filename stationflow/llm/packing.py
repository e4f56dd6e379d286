"""Packs documents into training sequences, filling each with the lexical neighbours of its first (seed) document.

The first scan collects BM25 statistics. The second tokenizes each document and partitions by its topic, the term
selected by a weighted MinHash, so similar documents tend to be co-located. A topic is only split if it would exceed
a shard or skew a task. After this single large shuffle, each task indexes one bounded-size shard at a time. The seed
is used as a query, and unpacked neighbours fill its context window in descending order of relevance. A document that
overflows the window is split and seeds the next one. Only the last sequence of a task can be incomplete.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    length,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from stationflow.llm import bm25
from stationflow.llm.corpus import settle, num_shuffle_partitions, text_or_empty
from stationflow.llm.tasks import (
    BATCH_BYTES,
    group_starts,
    set_default_batch_size,
    mix64,
    text_batches,
)
from stationflow.llm.tokens import ByteLevelEncoder, Chunks, default_tokenizer_path

MIN_WORDS_PER_TASK = 500_000
DOCUMENTS_PER_ROUTE = 64
MAX_SHARD_DOCUMENTS = 20_000
SAMPLES_PER_ROUTE = 16

_NARROW_AT_SHARE = 0.6
_NARROW_FROM_DOCUMENTS = 64
_PIECE_NUMBERS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids_crc32",
)
_PIECES = (
    ", ".join(f"{name} long" for name in _PIECE_NUMBERS)
    + ", relevance double, ids binary"
)


class _Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    postings: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 2048,
    shard_tokens: int = 4_000_000,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens and return one row per document piece.

    A piece is ``length`` tokens of ``doc_id`` beginning at ``start``, placed at ``offset`` in ``sequence_id``.
    Each document has ``doc_tokens`` tokens, ending with `END_OF_DOCUMENT`, and each token belongs to exactly one
    piece. ``ids`` holds the token ids as little-endian 32-bit integers; if ``with_ids`` is false it is null and
    only the ``ids_crc32`` checksum is returned. ``relevance`` is the BM25 score against all terms of the window's
    seed, and is null for the seed itself. Neighbours come from the seed's shard of about ``shard_tokens`` tokens.
    Sequence ids are unique but not consecutive.

    Null or empty text produces only the end-of-document token. Long texts span multiple windows. Every row is
    packed, including duplicates and regardless of id; ties are broken by position in the shard. Empty input yields
    empty output, and other columns are ignored. Task retries produce identical sequences.
    """
    set_default_batch_size(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    stats = bm25.corpus_statistics(texts)
    stats_broadcast = sc.broadcast(tuple(stats))
    tokenizer_definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = sc.broadcast({"definition": tokenizer_definition})

    def analyse(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_analyse, tokenizer=tokenizer_broadcast, shared=stats_broadcast),
            "topic long, lot long, doc_id long, id_bytes long, ids binary, postings binary",
        )

    texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
    skewed_topics = settle(_skewed_topics(texts, analyse, stats, shard_tokens))
    analysed = analyse(texts).join(broadcast(skewed_topics), "topic", "left")
    salted = analysed.withColumn(
        "route", shiftleft("topic", 40) + pmod("lot", coalesce("parts", lit(1)))
    )
    n_partitions = min(
        num_shuffle_partitions(docs),
        math.ceil((stats.words + stats.documents + 1) / MIN_WORDS_PER_TASK),
    )
    pack = partial(
        _pack_shards,
        shared=stats_broadcast,
        window=window,
        shard_tokens=shard_tokens,
        with_ids=with_ids,
    )
    return (
        salted.repartition(n_partitions, "route")
        .sortWithinPartitions("route", "lot")
        .mapInArrow(pack, _PIECES)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _skewed_topics(
    texts: DataFrame,
    analyse: Callable[[DataFrame], DataFrame],
    stats: bm25.Statistics,
    shard_tokens: int,
) -> DataFrame:
    """Return each skewed ``topic`` with the number of salt buckets (``parts``) to split it into.

    A topic is skewed if it exceeds a shard or an evenly sized shuffle partition. Sizes are estimated from a
    deterministic sample and are only used for partitioning.
    """
    docs_per_route = min(
        max(stats.documents / num_shuffle_partitions(texts), DOCUMENTS_PER_ROUTE),
        MAX_SHARD_DOCUMENTS,
    )
    docs_per_shard = shard_tokens * stats.documents / max(stats.words, 1)
    sample_interval = max(
        int(min(docs_per_route, docs_per_shard) / SAMPLES_PER_ROUTE), 1
    )
    n_partitions = min(
        num_shuffle_partitions(texts),
        stats.words // (sample_interval * MIN_WORDS_PER_TASK) + 1,
    )
    sample = analyse(
        texts.filter(col("lot") % sample_interval == 0).repartition(n_partitions)
    )
    size_ratio = greatest(
        count("*") / docs_per_route,
        F.sum(length("ids") / col("id_bytes")) / shard_tokens,
    )
    return (
        sample.groupBy("topic")
        .agg(ceil(size_ratio * sample_interval).alias("parts"))
        .filter("parts > 1")
    )


def _analyse(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute the topic, token ids and postings for each document.

    The encoder is cached in the worker's local copy of the ``tokenizer`` broadcast, so later tasks on that worker
    reuse its word cache, and Spark releases it along with the broadcast.
    """
    stats = bm25.Statistics(*shared.value)
    worker_cache = tokenizer.value
    for batch in text_batches(batches, BATCH_BYTES):
        if "encoder" not in worker_cache:
            worker_cache.update(
                encoder=ByteLevelEncoder(worker_cache["definition"]),
                urgency=_term_priorities(stats),
            )
        encoder = worker_cache["encoder"]
        priorities = worker_cache["urgency"]
        chunks = Chunks(batch["text"])
        counts = bm25.count_terms(chunks)
        saturated_tf = stats.saturated(counts.count, np.diff(chunks.bounds)[counts.row])
        postings = bm25.encode_postings(counts.term, saturated_tf)
        doc_boundaries = np.searchsorted(counts.row, np.arange(1, len(batch)))
        yield pa.record_batch(
            {
                "topic": _assign_topics(
                    counts, saturated_tf * priorities[counts.term], len(batch)
                ),
                "lot": batch["lot"],
                "doc_id": batch["doc_id"],
                "id_bytes": np.full(len(batch), encoder.id_type.itemsize),
                "ids": encoder.encode(chunks),
                "postings": [
                    doc_postings.tobytes()
                    for doc_postings in np.split(postings, doc_boundaries)
                ],
            }
        )
        pa.default_memory_pool().release_unused()


def _term_priorities(stats: bm25.Statistics) -> np.ndarray:
    """Return each term's weighted MinHash priority: its IDF divided by a deterministic exponential variate.

    Terms that occur in fewer than two documents get 0, since they cannot group documents.
    """
    uniform = ((mix64(np.arange(bm25.NUM_TERMS)) >> 12) + 0.5) / 2**52
    return (stats.idf() / -np.log(uniform) * (stats.frequency > 1)).astype(np.float32)


def _assign_topics(
    counts: bm25.TermCounts, scores: np.ndarray, documents: int
) -> np.ndarray:
    """Return the highest-scoring term for each document, or 0 for documents with no terms."""
    doc_starts = group_starts(counts.row)
    is_max = scores == np.repeat(
        np.maximum.reduceat(scores, doc_starts), np.diff(doc_starts, append=len(scores))
    )
    topics = np.zeros(documents, np.int64)
    topics[counts.row[is_max]] = counts.term[is_max]
    return topics


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    window: int,
    shard_tokens: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's documents in retrieval order and split them at window boundaries."""
    idf = bm25.Statistics(*shared.value).idf()
    first_sequence_id = TaskContext.get().partitionId() << 32
    position = 0
    arrow_types = [pa.int64()] * len(_PIECE_NUMBERS) + [pa.float64(), pa.binary()]
    for shard in _shards(batches, shard_tokens):
        index = bm25.ShardIndex([document.postings for document in shard], idf)
        lengths = [len(document.ids) for document in shard]
        pieces = []
        for doc_idx, relevance in _retrieval_order(
            index, lengths, position % window, window
        ):
            (doc_id, ids, _), start = shard[doc_idx], 0
            while start < len(ids):
                sequence_idx, offset = divmod(position, window)
                piece = ids[start : start + window - offset].astype("<u4")
                metadata = (
                    doc_id,
                    start,
                    len(piece),
                    len(ids),
                    first_sequence_id + sequence_idx,
                    offset,
                )
                payload = piece.tobytes() if with_ids else None
                pieces.append(
                    (
                        *metadata,
                        zlib.crc32(piece),
                        None if start else relevance,
                        payload,
                    )
                )
                start = start + len(piece)
                position = position + len(piece)
        yield pa.record_batch(
            list(map(pa.array, zip(*pieces), arrow_types)),
            [*_PIECE_NUMBERS, "relevance", "ids"],
        )


def _shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[_Document]]:
    """Split sorted documents into shards.

    When a shard is full, its last topic carries over to the next shard, unless it is the shard's only topic.
    """
    shard, n_tokens, current_topic, topic_start = [], 0, None, 0
    for batch in batches:
        numeric_columns = [
            column.to_pylist()
            for column in batch.select(["topic", "doc_id", "id_bytes"])
        ]
        binary_columns = [
            column.to_numpy(False) for column in batch.select(["ids", "postings"])
        ]
        for topic, doc_id, id_bytes, ids, postings in zip(
            *numeric_columns, *binary_columns
        ):
            if topic != current_topic:
                current_topic, topic_start = topic, len(shard)
            token_ids = np.frombuffer(ids, f"u{id_bytes}")
            shard.append(
                _Document(doc_id, token_ids, np.frombuffer(postings, np.uint32))
            )
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens or len(shard) >= MAX_SHARD_DOCUMENTS:
                end = topic_start or len(shard)
                yield shard[:end]
                shard, topic_start = shard[end:], 0
                n_tokens = sum(len(document.ids) for document in shard)
    if shard:
        yield shard


def _retrieval_order(
    index: bm25.ShardIndex, lengths: list[int], filled: int, window: int
) -> Iterator[tuple[int, float | None]]:
    """Yield each shard document's index and relevance once, starting in a window that holds ``filled`` tokens."""
    is_packed = np.zeros(len(lengths), bool)
    n_remaining = len(lengths)
    scores = None
    while n_remaining:
        if scores is None:
            candidate_idx = int(is_packed.argmin())
            relevance = None
        else:
            candidate_idx = int(scores.argmax())
            relevance, scores[candidate_idx] = float(scores[candidate_idx]), -1
        doc_idx = int(index.candidates[candidate_idx])
        yield doc_idx, relevance
        is_packed[candidate_idx], n_remaining = True, n_remaining - 1
        completed_windows, filled = divmod(filled + lengths[doc_idx], window)
        if not filled:
            scores = None
        elif completed_windows or scores is None:
            if (
                _NARROW_FROM_DOCUMENTS
                <= n_remaining
                <= len(is_packed) * _NARROW_AT_SHARE
            ):
                index.narrow(~is_packed)
                is_packed = np.zeros(n_remaining, bool)
            scores = np.where(is_packed, -1, index.scores(doc_idx))
