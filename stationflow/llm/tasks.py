"""Helpers for processing Arrow batches in Spark tasks with bounded memory, regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftleft
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as a batch is buffered several times en route to a task."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def batch_function(
    func: Callable[..., pa.Array], result_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to `slices` of its input columns. The first column must be text."""
    set_default_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[rows] for column in columns)) for rows in slices(columns[0])
        ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(apply_to_slices, result_type)


def row_function(func: Callable, result_ddl: str) -> Callable[..., Column]:
    """Create a `batch_function` that calls ``func`` with the Python values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_ddl))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return batch_function(apply_to_rows, result_ddl)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``max_bytes`` of text, exceeding the limit by at most one row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = group_starts((sizes.cumsum() - sizes) // max_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into `slices` based on the size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in slices(batch["text"], max_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def group_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-mixed unsigned 64-bit value with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def pack_span() -> Column:
    """Pack ``start`` and ``end`` into one long, which is much cheaper to collect in an aggregation than a struct."""
    return shiftleft(col("start").cast("long"), 32) + col("end")


class Words:
    """A flattened array of the words in a batch of non-null texts, split on ASCII whitespace.

    ``row`` maps each word to the index of its text. The words of text ``n`` are at ``bounds[n]:bounds[n + 1]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        self.values = tokens.flatten().filter(is_word).cast(pa.binary())
        self.row = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.bounds = np.searchsorted(self.row, np.arange(len(texts) + 1))

    def __len__(self) -> int:
        return len(self.values)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[self.row + 1] - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def covered_by(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words covered by their text's ``spans``, a list of `pack_span` values or null."""
        packed = spans.flatten().to_numpy()
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        start_counts = np.bincount(
            text_offsets + (packed >> 32), minlength=len(self) + 1
        )
        end_counts = np.bincount(
            text_offsets + (packed & 0xFFFFFFFF), minlength=len(self) + 1
        )
        return (start_counts - end_counts).cumsum()[:-1] > 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each maximal run of selected words within a text."""
        continues = mask & np.roll(mask, -1) & (self.remaining() > 1)
        starts = np.flatnonzero(mask & ~np.roll(continues, 1))
        last_idx = np.flatnonzero(mask & ~continues)
        rows = self.row[starts]
        return (
            rows,
            (starts - self.bounds[rows]).astype(np.int32),
            (last_idx + 1 - self.bounds[rows]).astype(np.int32),
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        joined, offsets = self.spaced
        byte_starts = offsets[starts]
        byte_ends = np.maximum(offsets[ends] - 1, byte_starts)
        return [
            joined[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        ]

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by a space, and their byte offsets plus a final end offset."""
        all_words = pa.ListArray.from_arrays([0, len(self)], self.values)
        offsets = np.append(0, (pc.binary_length(self.values).to_numpy() + 1).cumsum())
        return pc.binary_join(all_words, pa.scalar(b" "))[0].as_py() + b" ", offsets
