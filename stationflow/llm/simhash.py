"""Near-duplicate detection with SimHash and the pigeonring principle (Qin and Xiao, 2018).

A fingerprint is treated as a ring of segments. If two fingerprints differ in at most ``d`` bits over ``m`` segments,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m``
bits. Most segments of such a chain match exactly, so they serve as bucket keys. Within a bucket, the chains' error
budgets prune candidate pairs before the full Hamming distance check.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split on their unmasked bits to
avoid work that is quadratic in the group size. Each task returns only a spanning forest of its edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    nullif,
    struct,
    transform,
)

from stationflow.llm.columns import indices
from stationflow.llm.corpus import (
    LAST_RANK,
    ROW_KEY,
    keyed_texts,
    row_key,
    settle,
    num_shuffle_partitions,
)
from stationflow.llm.tasks import Words, batch_function, ranges, rebatch_by_group
from stationflow.operators.graphs import connected_components

BITS = 64
SEED = 42


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding fingerprints within ``max_distance`` bits. Only ``max_distance`` affects the result.

    Bucket keys come from chains of ``chain`` segments. The defaults give 32-bit keys; ``chain=7`` gives 40-bit keys.
    """

    max_distance: int = 3
    segments: int = 8
    chain: int = 5

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def bits(self, start: int, offsets) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from segment ``start``."""
        selected = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit for bit in range(BITS) if bit * self.segments // BITS in selected
        )

    def bucket_masks(self) -> list[int]:
        """Return bitmasks such that any two fingerprints with a viable chain match under at least one."""
        if not (
            0 <= self.max_distance < self.segments <= BITS
            and 1 <= self.chain <= self.segments
        ):
            raise ValueError(
                "a ring needs more segments than max_distance, and a chain that fits into it"
            )
        matching_offsets = [
            set(range(self.chain)) - set(differing_offsets)
            for differing_offsets in combinations(
                range(self.chain), self.budget(self.chain)
            )
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(differing_offsets, 1)
            )
        ]
        return sorted(
            {
                self.bits(start, offsets)
                for start in range(self.segments)
                for offsets in matching_offsets
            }
        )

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Check each XOR difference for a starting segment whose chains all stay within their error budgets."""
        pair, start = np.nonzero(
            np.bitwise_count(differences[:, None] & self._chain_masks[0])
            <= self.budget(1)
        )
        for length, masks in enumerate(self._chain_masks[1:], 2):
            within_budget = np.bitwise_count(
                differences[pair] & masks[start]
            ) <= self.budget(length)
            pair = pair[within_budget]
            start = start[within_budget]
        return np.bincount(pair, minlength=len(differences)) > 0

    @cached_property
    def _chain_masks(self) -> np.ndarray:
        """Chain bitmasks, with one row per length up to ``chain`` and one column per starting segment."""
        lengths = range(1, self.chain + 1)
        starts = range(self.segments)
        return np.array(
            [
                [self.bits(start, range(length)) for start in starts]
                for length in lengths
            ],
            np.uint64,
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SearchConfig = SearchConfig(),
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint` and ``component_id``, the lowest id in its connected component.

    Fingerprints within ``ring.max_distance`` bits are connected. Buckets larger than ``bucket_rows`` are split.

    Null and empty texts get fingerprint 0, which is matched like any other. Texts are never truncated. Rows with
    a null id are matched too, but never supply the ``component_id``, which is null if a group has only such rows.
    Duplicate rows are preserved, and empty input returns an empty DataFrame. Other input columns are ignored.
    """
    groups = _groups(docs, shingle_words, ring, bucket_rows)
    doc_id, component_id = (
        nullif(rank, lit(LAST_RANK)) for rank in (groups["rank"], groups["first.rank"])
    )
    return groups.select(
        doc_id.alias("doc_id"), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: SearchConfig = SearchConfig(),
    bucket_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each group found by `group_near_duplicates`.

    Ties are broken by a hash of the text, then by the remaining columns. All columns are returned unchanged.
    """
    canonical_keys = (
        _groups(docs, shingle_words, ring, bucket_rows).select("first.*").distinct()
    )
    rows = (
        docs.select(*row_key(), struct("*"))
        .toDF(*ROW_KEY, "row")
        .join(canonical_keys, ROW_KEY, "left_semi")
    )
    return rows.groupBy(*ROW_KEY).agg(F.min("row").alias("row")).select("row.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    return batch_function(partial(_fingerprints, shingle_words=shingle_words), "long")(
        text
    )


def near_duplicate_edges(
    fingerprints: DataFrame, ring: SearchConfig, bucket_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    # Fix the partition count: AQE sizes partitions by bytes and cannot see the cost of bucketing or comparisons.
    num_partitions = num_shuffle_partitions(fingerprints)
    masks = lit(np.array(ring.bucket_masks(), np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    levels = _small_buckets(
        repartitioned.withColumn("mask", explode(masks)), ring.max_distance, bucket_rows
    )
    bucketed = (
        reduce(DataFrame.union, levels)
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(
        partial(_compare_within_buckets, ring=ring), "node long, other long"
    )


def _small_buckets(
    masked: DataFrame, max_distance: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the members of buckets with 2 to ``bucket_rows`` fingerprints, one DataFrame per split level.

    An oversized bucket's unmasked bits are split into ``max_distance + 1`` parts, so a near-duplicate pair matches
    on at least one. Ten unmasked bits allow only 1,024 distinct members, so a few levels suffice for any corpus.
    """
    mask, num_parts = col("mask"), max_distance + 1
    unmasked_bits = expr(
        f"filter(transform(sequence(0, {BITS - 1}), at -> 1L << at), bit -> bit & mask = 0)"
    )

    def extend_mask(part: Column) -> Column:
        return aggregate(
            F.filter(unmasked_bits, lambda _, i: i % num_parts == part),
            mask,
            lambda a, b: a.bitwiseOR(b),
        )

    finer_masks = transform(indices(lit(num_parts)), extend_mask)
    is_oversized = (col("count") > bucket_rows) & (BITS - bit_count(mask) >= num_parts)
    while True:
        members = masked.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        candidate_buckets = settle(
            members.groupBy("bucket", mask).count().filter("count > 1")
        )
        yield members.drop("mask").join(
            candidate_buckets.filter(~is_oversized), "bucket", "left_semi"
        )
        oversized = candidate_buckets.filter(is_oversized).select(
            "bucket", finer_masks.alias("finer")
        )
        if oversized.isEmpty():
            return
        split = members.join(oversized, "bucket").select(
            "fingerprint", explode("finer").alias("mask")
        )
        masked = settle(split.distinct())


def _groups(
    docs: DataFrame, shingle_words: int, ring: SearchConfig, bucket_rows: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with its group's lowest key as ``first``.

    Aggregates are materialized before joining so that AQE can split the skewed partition of a very large group.
    """
    fingerprints = settle(
        keyed_texts(docs).select(
            *ROW_KEY, fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(struct(*ROW_KEY)).alias("first"))
    )
    symmetric_edges = inline(
        expr("array(struct(node, other), struct(other AS node, node AS other))")
    )
    edges = settle(
        near_duplicate_edges(distinct, ring, bucket_rows)
        .select(symmetric_edges)
        .distinct()
    )
    labelled = distinct.join(
        connected_components(edges).toDF("fingerprint", "label"), "fingerprint", "left"
    )
    labelled = settle(labelled.withColumn("label", coalesce("label", "fingerprint")))
    canonical_keys = settle(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    return fingerprints.join(
        labelled.drop("first").join(canonical_keys, "label"), "fingerprint"
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )

    has_words = shingle_counts > 0
    shingle_offsets = (shingle_counts.cumsum() - shingle_counts)[has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], ring: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket pairwise at increasing offsets, vectorized across all buckets in a batch."""
    for batch in rebatch_by_group(batches, "bucket"):
        bucket = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        root = np.arange(len(nodes))
        bucket_end = np.searchsorted(bucket, bucket, side="right")
        rows, offset = np.arange(len(bucket)), 1
        while len(rows := rows[rows + offset < bucket_end[rows]]):
            candidates = rows[root[node_ids[rows]] != root[node_ids[rows + offset]]]
            differences = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            viable = ring.has_viable_chain(differences)
            matches = candidates[viable][
                np.bitwise_count(differences[viable]) <= ring.max_distance
            ]
            _union_components(root, node_ids[matches], node_ids[matches + offset])
            offset += 1
        is_child = nodes != nodes[root]
        yield pa.record_batch({"node": nodes[is_child], "other": nodes[root][is_child]})


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each node pair in place, using union-find with full path compression."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root[:] = grandparent
