"""Pack many small records into a few rows to reduce shuffle overhead.

Spark's shuffle and sort costs are mostly per row. Records that must be co-located share a *bundle* ID, and each batch
emits one row per bundle. The number of bundles scales with the input so that each one fits in memory.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.corpus import num_shuffle_partitions
from stationflow.llm.tasks import group_starts, set_default_batch_size, rebatch_by_group

BUNDLE_SCHEMA = "bundle long, records binary"

_BUNDLES_PER_TASK = 8


def count_bundles(df: DataFrame, total_size: int, max_bundle_size: int) -> int:
    """Return the number of bundles needed to stay within ``max_bundle_size`` and balance the load across tasks."""
    return max(
        math.ceil(total_size / max_bundle_size),
        _BUNDLES_PER_TASK * num_shuffle_partitions(df),
    )


def bundle_slices(bundle_ids: np.ndarray) -> list[slice]:
    """Return the slice for each bundle in a sorted array of bundle IDs."""
    return [
        slice(start, end)
        for start, end in pairwise(
            [*group_starts(bundle_ids).tolist(), len(bundle_ids)]
        )
    ]


def pack(
    bundle_ids: np.ndarray, fields: Mapping[str, np.ndarray], dtype: np.dtype
) -> pa.RecordBatch:
    """Serialize record ``fields`` into one `BUNDLE_SCHEMA` row per bundle. Records must be sorted by bundle ID."""
    records = np.empty(len(bundle_ids), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    packed = pa.array(
        [records[bundle_slice].tobytes() for bundle_slice in bundle_slices(bundle_ids)],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "bundle": bundle_ids[group_starts(bundle_ids)].astype(np.int64),
            "records": packed,
        }
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed rows into a single record array, preserving row order."""
    return np.frombuffer(b"".join(packed.to_numpy(False)), dtype)


def map_bundles(
    bundles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition by bundle and apply ``func`` to batches of complete bundles."""
    set_default_batch_size(bundles.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_group(batches, "bundle"))

    return (
        bundles.repartition(num_shuffle_partitions(bundles), "bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(map_partition, schema)
    )
