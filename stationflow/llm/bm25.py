"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index."""

import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from stationflow.llm.checksums import crc32
from stationflow.llm.tasks import group_starts, ranges, text_batches
from stationflow.llm.tokens import Chunks

TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

_COMMON_TERM_FRACTION = 1 / 16
_COUNT_BLOCKS = 16
# Keep text batches small enough that the per-word arrays fit in the CPU cache.
_COUNTED_BYTES = 512 << 10
_DENSE_WEIGHTS = 4_000_000
_POSTING = np.dtype([("owner", "<u4"), ("weight", "<f4")])
_TABLES_PER_SUM = 1000


class TermCounts(NamedTuple):
    """Sparse term frequencies: the ``count`` of each ``term`` in each text (``row``), sorted by row, then term."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


class Statistics(NamedTuple):
    """Corpus document and word counts, plus the document frequency of each of the `NUM_TERMS` hashed terms."""

    documents: int
    words: int
    frequency: np.ndarray

    def idf(self) -> np.ndarray:
        return np.log1p(
            (self.documents - self.frequency + 0.5) / (self.frequency + 0.5)
        ).astype(np.float32)

    def saturated(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequency, from 0 to 1, before IDF weighting."""
        relative_length = doc_lengths * (self.documents / max(self.words, 1))
        return counts / (
            counts + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        )


def count_terms(chunks: Chunks) -> TermCounts:
    """Count terms per text. A term is the hash of a word after trimming punctuation and ASCII lowercasing."""
    keys = _occurrences(
        _terms(chunks.coded.dictionary).take(chunks.coded.indices.to_numpy()),
        chunks.bounds,
    )
    starts = group_starts(keys)
    unique_keys = keys[starts].astype(np.int64)
    return TermCounts(
        unique_keys >> TERM_BITS,
        unique_keys & (NUM_TERMS - 1),
        np.diff(starts, append=len(keys)),
    )


def corpus_statistics(texts: DataFrame) -> Statistics:
    """Compute statistics over ``text``. Each task emits a fixed-size count table, which is tree-aggregated by block."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + NUM_TERMS, np.int64)
        for batch in text_batches(batches, _COUNTED_BYTES):
            chunks = Chunks(batch["text"])
            totals[:2] += len(batch), len(chunks.values)
            keys = _occurrences(_terms(chunks.values), chunks.bounds)
            np.add.at(totals[2:], keys[group_starts(keys)] & (NUM_TERMS - 1), 1)
        if totals[0]:
            yield _pack(dict(enumerate(np.array_split(totals, _COUNT_BLOCKS))))

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for block, counts in zip(
                batch["block"].to_pylist(), batch["counts"], strict=True
            ):
                sums[block] = sums[block] + _unpack(counts.as_py())
        if sums:
            yield _pack(sums)

    schema = "block long, counts binary"
    counts_df = texts.select("text").mapInArrow(count_partition, schema)
    branched_df = counts_df.withColumn(
        "branch", floor(spark_partition_id() / _TABLES_PER_SUM)
    )
    partial_sums_df = branched_df.repartition("block", "branch").mapInArrow(
        sum_blocks, schema
    )
    blocks = (
        partial_sums_df.repartition("block").mapInArrow(sum_blocks, schema).collect()
    )
    totals = np.concatenate(
        [_unpack(counts) for _, counts in sorted(blocks)]
        or [np.zeros(2 + NUM_TERMS, np.int64)]
    )
    return Statistics(int(totals[0]), int(totals[1]), totals[2:])


class ShardIndex:
    """An inverted index over a shard of documents, each encoded with `encode_postings`.

    The most frequent terms are stored as dense rows of per-document weights, which sum much faster than postings.
    ``candidates`` lists the documents to score, in order. It includes every document until `narrow` is called.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray):
        self._documents = documents
        self.candidates = np.arange(len(documents))
        # Each row is (document index, encoded posting), so it sorts by term when viewed as a little-endian uint64.
        entries = np.empty((sum(map(len, documents)), 2), "<u4")
        entries[:, 0] = np.repeat(
            self.candidates.astype(np.uint32), list(map(len, documents))
        )
        entries[:, 1] = np.concatenate(documents)
        entries.view("<u8").ravel().sort()
        starts = group_starts(entries[:, 1] >> 8)
        lengths = np.diff(starts, append=len(entries))

        # Order posting lists longest first. Single-document terms match no other document and share an empty last list.
        shared_lists = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths > 1)
        ]
        starts = starts[shared_lists]
        lengths = lengths[shared_lists]
        terms = entries[starts, 1] >> 8
        self._list_of = np.full(NUM_TERMS, len(terms), np.int32)
        self._list_of[terms] = np.arange(len(terms))

        num_dense = min(
            np.count_nonzero(lengths > len(documents) * _COMMON_TERM_FRACTION),
            _DENSE_WEIGHTS // len(documents),
        )
        self._dense = np.zeros((num_dense, len(documents)), np.uint8)
        self._dense_idf = idf[terms[:num_dense]]
        for row, start, length in zip(self._dense, starts, lengths):
            doc_indices, encoded = entries[start : start + length].T
            row[doc_indices] = encoded.astype(np.uint8)

        lengths[:num_dense] = 0
        doc_indices, encoded = entries.take(ranges(starts, lengths), axis=0).T
        postings = np.empty(len(doc_indices), _POSTING)
        postings["owner"], postings["weight"] = doc_indices, idf.take(
            encoded >> 8
        ) * encoded.astype(np.uint8)
        self._store(postings, np.pad(lengths, 1).cumsum())

    def scores(self, query_idx: int) -> np.ndarray:
        """Return each candidate's BM25 score for the terms of document ``query_idx``. Its self-score is meaningless."""
        list_ids = self._list_of.take(self._documents[query_idx] >> 8)
        dense_rows = list_ids.compress(list_ids < len(self._dense))
        dense_scores = np.einsum(
            "t,td->d",
            self._dense_idf.take(dense_rows),
            self._dense.take(dense_rows, axis=0),
        )
        postings = np.frombuffer(
            b"".join(self._lists.take(list_ids).tolist()), _POSTING
        )
        sparse_scores = np.bincount(
            postings["owner"], postings["weight"], len(self.candidates)
        )
        return np.add(sparse_scores, dense_scores, dtype=np.float64) * (
            (SATURATION + 1) / 255
        )

    def narrow(self, keep_mask: np.ndarray) -> None:
        """Filter the index to the candidates selected by ``keep_mask``, leaving their scores unchanged."""
        kept_indices = np.flatnonzero(keep_mask.take(self._postings["owner"]))
        postings = self._postings.take(kept_indices)
        postings["owner"] = (keep_mask.cumsum(dtype=np.uint32) - 1).take(
            postings["owner"]
        )
        self._store(postings, np.searchsorted(kept_indices, self._bounds))
        self.candidates, self._dense = self.candidates[keep_mask], self._dense.compress(
            keep_mask, axis=1
        )

    def _store(self, postings: np.ndarray, offsets: np.ndarray) -> None:
        """Store the postings and cache each posting list as bytes, so queries can copy whole lists at once."""
        self._postings, self._bounds = postings, offsets
        buffers = [
            None,
            pa.py_buffer(offsets * _POSTING.itemsize),
            pa.py_buffer(postings),
        ]
        self._lists = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).to_numpy(False)


def encode_postings(terms: np.ndarray, saturated_tf: np.ndarray) -> np.ndarray:
    """Pack each posting into a uint32: the term in the high bits, its quantized saturated frequency in the low byte."""
    return terms.astype(np.uint32) << 8 | np.ceil(saturated_tf * 255).astype(np.uint32)


def _terms(chunks: pa.Array) -> np.ndarray:
    texts = chunks.cast(pa.large_binary()).view(pa.large_string())
    return crc32(
        pc.ascii_lower(pc.ascii_trim(texts, string.whitespace + string.punctuation))
    ) & (NUM_TERMS - 1)


def _occurrences(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sorted keys, one per word, with the text index in the high bits and the term in the low bits."""
    key_type = np.min_scalar_type(len(offsets) << TERM_BITS)
    keys = np.repeat(
        np.arange(len(offsets) - 1, dtype=key_type) << TERM_BITS, np.diff(offsets)
    )
    keys |= terms
    keys.sort()
    return keys


def _pack(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each block's counts in the smallest dtype that fits, prefixed with a one-byte item size."""
    downcast = [
        counts.astype(np.min_scalar_type(counts.max())) for counts in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": list(blocks),
            "counts": [bytes([arr.itemsize]) + arr.tobytes() for arr in downcast],
        }
    )


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)
