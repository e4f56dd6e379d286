"""Exact substring deduplication: removes passages that also occur in an earlier document.

Uses a suffix tree that is partitioned vertically and built one subtree at a time, following Mansour, Allam,
Skiadopoulos and Kalnis (2011):

1. A prefilter drops suffixes that cannot belong to a sufficiently deep node; see `find_shared_segments`.
2. Prefixes shared by too many suffixes are extended one word at a time until each group fits in memory.
3. Groups are shuffled in bundles and sorted. The longest common prefixes (LCP) of adjacent suffixes define a subtree.
4. Internal nodes that are deep enough and left-diverse (preceded by different words) are the maximal repeats.
   Their occurrences outside the earliest document are removed from the texts.

Hashes are only used for filtering and partitioning. Suffixes are compared on their actual words.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from stationflow.llm.bundles import (
    BUNDLE_SCHEMA,
    bundle_slices,
    count_bundles,
    map_bundles,
    pack,
    unpack,
)
from stationflow.llm.corpus import (
    ROW_KEY,
    annotate_from,
    keyed_texts,
    settle,
    num_shuffle_partitions,
    text_or_empty,
)
from stationflow.llm.stretches import (
    SPAN_SCHEMA,
    find_shared_segments,
    spans_by_document,
)
from stationflow.llm.tasks import Words, batch_function, mix64, text_batches

MAX_GROUPS = 200_000
SAMPLES_PER_GROUP = 64
SUFFIXES_PER_BATCH = 20_000

_SUFFIX_SCHEMA = f"{BUNDLE_SCHEMA}, labels binary"
_SKEWED_SUFFIX_SCHEMA = "rank long, variant int, start int, head binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


class SuffixTreeConfig(NamedTuple):
    """Depth limits of the suffix tree.

    Nodes shallower than ``min_words`` are ignored. Repeats longer than ``max_words`` are found as chains of nodes.
    """

    min_words: int
    max_words: int

    @property
    def depths(self) -> range:
        """The node depths that are searched for repeats."""
        return range(self.min_words, self.max_words + 1)

    @property
    def leaf(self) -> np.dtype:
        """The dtype of a suffix: its position, the preceding word's hash (``left``) and label ``sizes`` in bytes."""
        position_fields = [("rank", "<i8"), ("variant", "<i4"), ("start", "<i4")]
        return np.dtype(
            [*position_fields, ("left", "<u8"), ("sizes", "<i4", (len(self.depths),))]
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    extra_depth: int = 3,
    group_suffixes: int = 100_000,
    waves: int = 3,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Matches are computed on the original input. ``text`` becomes the remaining words, joined by single spaces. Adds
    ``n_words``, ``n_removed`` and the ``removed`` passages as zero-based ``start`` and ``end`` word offsets. Neither
    the tree's ``extra_depth`` nor ``group_suffixes``, the target subtree size, affects the result. Suffixes are many
    times larger than their source text, so subtrees are built in ``waves`` passes, with only one on disk at a time.

    Null and empty texts become empty strings. Texts are searched in full, whatever their length. Null ids sort last.
    Rows with the same id are not deduplicated against each other, and duplicate rows get the same result. Empty
    input returns an empty DataFrame. Input columns with the same name as an output column are overwritten.
    """
    segments = settle(find_shared_segments(keyed_texts(docs), min_words))

    # Identical segments would produce identical leaves, so only the earliest document's are added to the tree.
    earliest = settle(segments.groupBy("digest").agg(F.min("rank").alias("earliest")))
    original_text = when(col("rank") == col("earliest"), col("text")).alias("text")
    candidates = settle(
        segments.join(earliest, "digest").select(
            *ROW_KEY, "start", "end", original_text
        )
    )
    tree = SuffixTreeConfig(min_words, min_words + extra_depth)
    repeats = find_duplicate_occurrences(
        candidates.filter("text IS NOT NULL"), tree, group_suffixes, waves
    )

    removed = settle(
        spans_by_document(
            candidates.filter("text IS NULL").drop("text").unionByName(repeats)
        )
    )
    return annotate_from(
        docs,
        removed,
        lambda spans: batch_function(_remove_spans, _RESULT_SCHEMA)(
            text_or_empty(), spans
        ),
    )


def find_duplicate_occurrences(
    segments: DataFrame, tree: SuffixTreeConfig, group_suffixes: int, waves: int = 1
) -> DataFrame:
    """Find every occurrence of a maximal repeat outside the earliest document that contains it."""
    num_suffixes = _count_suffixes(segments, tree)
    frequent_prefixes, has_skew = plan_prefixes(
        segments, tree, group_suffixes, num_suffixes
    )
    plan = segments.sparkSession.sparkContext.broadcast(frequent_prefixes)
    num_bundles = count_bundles(segments, num_suffixes, group_suffixes * waves)

    def find_wave_repeats(wave: int) -> DataFrame:
        emit_suffixes = partial(
            _suffixes, tree=tree, plan=plan, wave=wave, waves=waves, bundles=num_bundles
        )
        return settle(
            map_bundles(
                segments.mapInArrow(emit_suffixes, _SUFFIX_SCHEMA),
                partial(_read_subtrees, tree=tree),
                SPAN_SCHEMA,
            )
        )

    repeats = reduce(DataFrame.unionByName, map(find_wave_repeats, range(waves)))
    if not has_skew:
        return repeats
    skewed = settle(
        segments.mapInArrow(
            partial(_skewed_suffixes, tree=tree, plan=plan), _SKEWED_SUFFIX_SCHEMA
        )
    )
    return repeats.unionByName(_skewed_repeats(skewed, tree))


def plan_prefixes(
    segments: DataFrame,
    tree: SuffixTreeConfig,
    group_suffixes: int,
    num_suffixes: int | None = None,
) -> tuple[np.ndarray, bool]:
    """Return the sorted hashes of prefixes too frequent for one group, and whether any is ``tree.min_words`` long.

    Like a range partitioner, this estimates sizes from a sample, which affects partitioning but not the result.
    The group size is reduced to keep all tasks busy, and increased if more than `MAX_GROUPS` prefixes of one
    length could exceed it, which bounds the size of the plan. ``num_suffixes`` is computed if it is not given.
    """
    num_suffixes = (
        _count_suffixes(segments, tree) if num_suffixes is None else num_suffixes
    )
    balanced_size = max(num_suffixes // (8 * num_shuffle_partitions(segments)), 1000)
    max_group_size = max(min(group_suffixes, balanced_size), num_suffixes // MAX_GROUPS)
    stride = max(max_group_size // SAMPLES_PER_GROUP, 1)
    columns = [f"prefix_{length}" for length in range(1, tree.min_words + 1)]

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch["text"])
            starts = np.flatnonzero(words.remaining() >= tree.min_words)
            starts = starts[mix64(starts + len(words)) % stride == 0]
            hashes, prefixes = words.hashes(), [np.uint64(0)]
            for depth in range(tree.min_words):
                prefixes.append(mix64(prefixes[-1] ^ hashes[starts + depth]))
            yield pa.record_batch(
                [prefix.view(np.int64) for prefix in prefixes[1:]], columns
            )

    raw_sample = segments.mapInArrow(
        sample_suffixes, ", ".join(f"{name} long" for name in columns)
    )
    sample = settle(
        raw_sample.groupBy(columns).agg((count("*") * stride).alias("suffixes"))
    )
    pending, levels = sample, []
    for name in columns:
        sizes = pending.groupBy(name).agg(F.sum("suffixes").alias("size"))
        frequent_prefixes = sizes.filter(col("size") > max_group_size).toArrow()
        levels.append(frequent_prefixes[name].to_numpy().view(np.uint64))
        if not len(frequent_prefixes):
            break
        pending = sample.join(
            broadcast(sample.sparkSession.createDataFrame(frequent_prefixes)),
            name,
            "left_semi",
        )
    return np.sort(np.concatenate(levels)), len(levels[-1]) > 0


def _count_suffixes(segments: DataFrame, tree: SuffixTreeConfig) -> int:
    return (
        segments.agg(F.sum(col("end") - col("start") - tree.min_words + 1)).first()[0]
        or 0
    )


def _suffixes(
    batches: Iterator[pa.RecordBatch],
    tree: SuffixTreeConfig,
    plan: Broadcast,
    wave: int,
    waves: int,
    bundles: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes of one wave, bundled by group key: their shortest sufficiently rare prefix.

    A suffix has one edge label per depth in ``tree.depths``. The first holds its first ``tree.min_words`` words.
    Each later label is a single word, or empty past the end of the segment. Every word is followed by a space.
    """
    for batch in text_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes()
        remaining = words.remaining()
        group, in_subtree = _shortest_rare_prefixes(hashes, remaining, tree, plan.value)
        # Use 0 when the left extension is in no subtree, since it cannot be relied on to report the repeat.
        left_hashes = np.roll(np.where(in_subtree & (remaining > 1), hashes, 0), 1)
        wave_starts = np.flatnonzero(in_subtree & (group % waves == wave))
        bundle = group[wave_starts] // waves % bundles
        order = np.argsort(bundle, kind="stable")
        text, offsets = words.spaced

        for chunk_start in range(0, len(order), SUFFIXES_PER_BATCH):
            chunk = order[chunk_start : chunk_start + SUFFIXES_PER_BATCH]
            starts = wave_starts[chunk]
            bounds = offsets[
                starts[:, None] + np.minimum([0, *tree.depths], remaining[starts, None])
            ]
            paths = [
                text[start:end]
                for start, end in zip(
                    bounds[:, 0].tolist(), bounds[:, -1].tolist(), strict=True
                )
            ]
            labels = pa.array(
                [b"".join(paths[rows]) for rows in bundle_slices(bundle[chunk])],
                pa.binary(),
            )
            leaves = _word_positions(batch, words, starts) | {
                "left": left_hashes[starts],
                "sizes": np.diff(bounds),
            }
            yield pack(bundle[chunk], leaves, tree.leaf).append_column("labels", labels)


def _skewed_suffixes(
    batches: Iterator[pa.RecordBatch], tree: SuffixTreeConfig, plan: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield suffixes with no prefix rare enough to group by, with their first ``tree.min_words`` words as ``head``."""
    for batch in text_batches(batches):
        words = Words(batch["text"])
        remaining = words.remaining()
        _, in_subtree = _shortest_rare_prefixes(
            words.hashes(), remaining, tree, plan.value
        )
        skewed_starts = np.flatnonzero((remaining >= tree.min_words) & ~in_subtree)
        for chunk_start in range(0, len(skewed_starts), SUFFIXES_PER_BATCH):
            starts = skewed_starts[chunk_start : chunk_start + SUFFIXES_PER_BATCH]
            prefixes = pa.array(
                words.phrases(starts, starts + tree.min_words), pa.binary()
            )
            yield pa.record_batch(
                _word_positions(batch, words, starts) | {"head": prefixes}
            )


def _word_positions(
    segments: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Map word indices in a batch of segments to their document key and ``start`` offset within the document."""
    rows = words.row[starts]
    start = segments["start"].to_numpy()[rows] + starts - words.bounds[rows]
    return {name: segments[name].to_numpy()[rows] for name in ROW_KEY} | {
        "start": start.astype(np.int32)
    }


def _shortest_rare_prefixes(
    hashes: np.ndarray,
    remaining: np.ndarray,
    tree: SuffixTreeConfig,
    frequent_prefixes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest prefix not in ``frequent_prefixes``, and whether one exists."""
    prefix = np.zeros_like(hashes)
    is_rare = remaining >= tree.min_words
    starts = np.flatnonzero(is_rare)
    for depth in range(tree.min_words):
        prefix[starts] = extended = mix64(prefix[starts] ^ hashes[starts + depth])
        starts = starts[_isin_sorted(extended, frequent_prefixes)]
    is_rare[starts] = False
    return prefix.view(np.int64), is_rare


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _read_subtrees(bundles: pa.RecordBatch, tree: SuffixTreeConfig) -> pa.RecordBatch:
    """Find repeats by visiting the nodes at each of ``tree.depths``. A node's leaves are a run of sorted suffixes."""
    leaves = unpack(bundles["records"], tree.leaf)
    order, lcp = _sort_suffixes(
        unpack(bundles["labels"], np.uint8), leaves["sizes"], tree
    )
    rank = leaves["rank"][order]
    left_hashes = leaves["left"][order]
    repeat_length = np.zeros(len(rank), np.int32)
    for depth in tree.depths:
        is_node_start = lcp < depth
        node_starts = np.flatnonzero(is_node_start)
        node = is_node_start.cumsum() - 1
        min_left_hash = np.minimum.reduceat(left_hashes, node_starts)
        is_maximal = (min_left_hash == 0) | (
            min_left_hash != np.maximum.reduceat(left_hashes, node_starts)
        )
        is_duplicate = rank > np.minimum.reduceat(rank, node_starts)[node]
        repeat_length[
            order[is_duplicate & (is_maximal[node] | (depth == tree.max_words))]
        ] = depth
    repeats = np.flatnonzero(repeat_length)
    positions = {name: leaves[name][repeats] for name in [*ROW_KEY, "start"]}
    return pa.record_batch(
        positions | {"end": positions["start"] + repeat_length[repeats]}
    )


def _sort_suffixes(
    text: np.ndarray, sizes: np.ndarray, tree: SuffixTreeConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and the LCP array: how many leading words each suffix shares with the previous one.

    LCP values below ``tree.min_words`` are reported as 0. The order of a node's children does not matter, so labels
    are dictionary-encoded and sorted by their codes.
    """
    offsets = np.append(0, sizes.cumsum(dtype=np.int64))
    labels = pa.Array.from_buffers(
        pa.large_binary(), sizes.size, [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    )
    codes = labels.dictionary_encode().indices.to_numpy().reshape(sizes.shape).T
    order = np.lexsort(codes[::-1])
    lcp = np.zeros(len(order), np.int32)
    pairs = np.arange(1, len(order))
    for depth, code, size in zip(tree.depths, codes, sizes.T, strict=True):
        current, previous = order[pairs], order[pairs - 1]
        pairs = pairs[(code[current] == code[previous]) & (size[current] > 0)]
        lcp[pairs] = depth
    return order, lcp


def _skewed_repeats(suffixes: DataFrame, tree: SuffixTreeConfig) -> DataFrame:
    """Find repeats among skewed suffixes with an aggregation and a join instead of a subtree.

    A prefix that is still too frequent at ``tree.min_words`` is itself a repeat, with too many leaves for one task.
    """
    earliest = settle(suffixes.groupBy("head").agg(F.min("rank").alias("earliest")))
    duplicates = suffixes.join(earliest, "head").filter("rank > earliest")
    return settle(
        duplicates.select(
            *ROW_KEY, "start", (col("start") + tree.min_words).alias("end")
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words(texts)
    is_removed = words.covered_by(spans)
    retained_bounds = np.append(0, (~is_removed).cumsum())[words.bounds]
    retained_words = pa.ListArray.from_arrays(
        retained_bounds, words.values.filter(~is_removed).view(pa.string())
    )
    rows, *span_bounds = words.runs(is_removed)
    passages = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    results = {
        "text": pc.binary_join(retained_words, " "),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds - retained_bounds),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), passages
        ),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))
