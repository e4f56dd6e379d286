"""Minimizer-based prefilter for text segments that may also occur in another document.

A seed is an n-gram half as long as a window of words, and a window's minimizer is its seed with the lowest hash.
Identical windows have the same minimizer, so a window can only be a duplicate if another document selects that seed
too. About one word in four starts a minimizer, which makes this far cheaper than shuffling every suffix. The filter
allows false positives, but no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lag,
    lead,
    octet_length,
    sha2,
    unhex,
)

from stationflow.llm.bundles import (
    BUNDLE_SCHEMA,
    count_bundles,
    map_bundles,
    pack,
    unpack,
)
from stationflow.llm.corpus import ROW_KEY, settle
from stationflow.llm.tasks import (
    Words,
    group_starts,
    pack_span,
    set_default_batch_size,
    mix64,
    text_batches,
)

MAX_CACHED_SEEDS = 50_000
# This much prose yields about 150,000 minimizer seeds.
TEXT_BYTES_PER_BUNDLE = 4 << 20
SPAN_SCHEMA = "rank long, variant int, start int, end int"

_SEED = np.dtype(
    [
        ("rank", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("seed", "<u8"),
        ("shared", "?"),
    ]
)
_SEGMENT_SCHEMA = "rank long, variant int, start int, end int, text string"


def find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find segments of `keyed_texts` covering every ``window``-word sequence shared by at least two ranks.

    Each segment has its document key, the words in ``[start, end)`` as ``text``, and a ``digest`` of that text.
    """
    set_default_batch_size(texts.sparkSession)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_bundles = count_bundles(texts, text_bytes, TEXT_BYTES_PER_BUNDLE)
    seeds = texts.mapInArrow(
        partial(_select_minimizer_seeds, window=window, bundles=num_bundles),
        BUNDLE_SCHEMA,
    )
    candidate_spans = map_bundles(seeds, _shared_seeds, SPAN_SCHEMA)
    texts_with_spans = texts.join(settle(spans_by_document(candidate_spans)), ROW_KEY)
    segments = texts_with_spans.mapInArrow(
        partial(_extract_segments, window=window), _SEGMENT_SCHEMA
    )
    return segments.withColumn("digest", unhex(sha2("text", 256)))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the ``spans`` for each document key.

    Overlapping and adjacent spans are first merged in one sorted pass, which keeps the lists small.
    """
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    cumulative = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    with_bounds = spans.withColumns(
        {
            "first": F.min("start").over(cumulative),
            "end": F.max("end").over(cumulative),
            "next": lead("start").over(doc_window),
        }
    )
    interval_ends = with_bounds.filter("next IS NULL OR next > end")
    merged = interval_ends.withColumn(
        "start", coalesce(lag("next").over(doc_window), "first")
    )
    return merged.groupBy(*ROW_KEY).agg(collect_list(pack_span()).alias("spans"))


def _select_minimizer_seeds(
    batches: Iterator[pa.RecordBatch], window: int, bundles: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimizer ``seed`` with the range of window start positions that selected it, bundled by seed."""
    seed_words = (window + 1) // 2
    emitted = np.empty(0, np.uint64)
    for batch in text_batches(batches):
        words = Words(batch["text"])
        starts = np.flatnonzero(words.remaining() >= window)
        if not len(starts):
            continue
        hashes = words.hashes()
        ngram_hashes = np.uint64(0)
        for shift in range(seed_words):
            ngram_hashes = mix64(ngram_hashes ^ np.roll(hashes, -shift))
        minimizer_starts = (
            starts
            + sliding_window_view(ngram_hashes, window - seed_words + 1).argmin(axis=1)[
                starts
            ]
        )
        run_starts = group_starts(minimizer_starts)
        rows = words.row[starts[run_starts]]
        offsets = starts[run_starts] - words.bounds[rows]
        rank = batch["rank"].to_numpy()[rows]
        seed, is_shared, emitted = _combine_local_seeds(
            ngram_hashes[minimizer_starts[run_starts]], rank, emitted
        )
        fields = {
            "rank": rank,
            "variant": batch["variant"].to_numpy()[rows],
            "start": offsets,
            "end": offsets + np.diff(run_starts, append=len(starts)),
            "seed": seed,
            "shared": is_shared,
        }
        bundle = seed % np.uint64(bundles)
        order = np.argsort(bundle, kind="stable")
        yield pack(
            bundle[order],
            {name: values[order] for name, values in fields.items()},
            _SEED,
        )


def _shared_seeds(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Return `SPAN_SCHEMA` rows for seeds that occur in at least two ranks or are already flagged as shared."""
    seeds = unpack(bundles["records"], _SEED)
    order = np.argsort(seeds["seed"])
    run_starts = group_starts(seeds["seed"][order])
    rank = seeds["rank"][order]
    # A seed flagged as shared also represents its task's salted copies, whose ranks are not visible here.
    is_shared = np.logical_or.reduceat(seeds["shared"][order], run_starts)
    is_shared |= np.minimum.reduceat(rank, run_starts) < np.maximum.reduceat(
        rank, run_starts
    )
    candidates = np.sort(
        order[np.repeat(is_shared, np.diff(run_starts, append=len(order)))]
    )
    return pa.record_batch(
        {name: seeds[name][candidates] for name in [*ROW_KEY, "start", "end"]}
    )


def _combine_local_seeds(
    seeds: np.ndarray, rank: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag seeds that repeat within this task as shared, and salt all but the first occurrence to avoid skew.

    Returns the seeds, their shared flags, and the updated cache of repeated seeds already ``emitted`` unsalted.
    """
    distinct, first_idx, inverse, counts = np.unique(
        seeds, return_index=True, return_inverse=True, return_counts=True
    )
    is_new = ~np.isin(distinct, emitted, assume_unique=True)
    salted = mix64(seeds ^ mix64(rank) ^ np.arange(len(seeds), dtype=np.uint64))
    salted[first_idx[is_new]] = distinct[is_new]
    return (
        salted,
        ((counts > 1) | ~is_new)[inverse],
        np.append(emitted, distinct[is_new & (counts > 1)])[:MAX_CACHED_SEEDS],
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words(batch["text"])
        rows, start, end = words.runs(words.covered_by(batch["spans"]))
        end += window - 1
        text = pa.array(
            words.phrases(words.bounds[rows] + start, words.bounds[rows] + end),
            pa.binary(),
        )
        keys = {name: batch[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch(
            {**keys, "start": start, "end": end, "text": text.view(pa.string())}
        )
