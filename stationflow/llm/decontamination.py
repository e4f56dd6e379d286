"""Detect benchmark contamination with an Aho-Corasick automaton, in one scan and without shuffling documents.

Text is normalized to lowercase words separated by single spaces, so matching ignores case, punctuation and line
breaks. The automaton contains every word n-gram of every test question and answer. Matches are mapped back to
character offsets in the original text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stationflow.llm.columns import ALNUM_WORD_PATTERN
from stationflow.llm.corpus import annotate, settle, text_or_empty
from stationflow.llm.tasks import row_function

_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "passages array<struct<first_word: int, end_word: int, start: int, end: int>>, contaminated boolean"
)

# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALISE = bytes(
    code if re.match(ALNUM_WORD_PATTERN, chr(code)) else 32
    for code in bytes(range(256)).lower()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Find benchmark overlap and add ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated``.

    ``benchmark`` must contain ``item_id`` and the ``text_columns``, such as a question and an answer. A word is a
    hit if it is part of a match of ``window`` consecutive words from an item, or of the whole item if it is
    shorter. ``item_ids`` is a sorted array of strings. A passage is a maximal run of hits, spanning words
    ``[first_word, end_word)`` and code points ``[start, end)`` of the original text.

    An automaton uses up to 500 times as much memory as its source text, so a benchmark larger than
    ``automaton_bytes`` is sharded across several automata. They run sequentially and produce the same result.

    Null and empty texts have no words, in both documents and benchmark items. Items with a null ID still match but
    are omitted from ``item_ids``, and duplicate items count once. Texts are never truncated. Each row is processed
    independently, regardless of its ID or any duplicates, and empty input produces empty output. Result columns
    replace input columns with the same names.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*text_columns).cast("array<binary>")).alias("text"),
    ).filter("text IS NOT NULL")
    num_shards = math.ceil(
        (items_df.agg(F.sum(length("text"))).first()[0] or 1) / automaton_bytes
    )

    previous_results = lit(None).cast(f"struct<{_RESULT_SCHEMA}>")
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).distinct()
        automaton = docs.sparkSession.sparkContext.broadcast(
            build_automaton(shard_df.collect(), window)
        )
        docs = annotate(
            settle(docs) if shard else docs, _scan(automaton, previous_results)
        )
        previous_results = struct("item_ids", "passages")
    return docs


def build_automaton(
    items: Iterable[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each normalized n-gram to its word count and the IDs of the items containing it."""
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(_NORMALISE).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_pattern[_pad_words(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(automaton: Broadcast, previous_results: Column) -> Column:
    """Scan each text and merge its matches with ``previous_results`` from earlier benchmark shards."""

    def scan_text(text: bytes, previous: dict | None) -> dict:
        normalized = text.translate(_NORMALISE)
        words = normalized.split()
        hits, item_ids = _matches(automaton.value, _pad_words(words))
        if previous:
            hits += [
                (passage["first_word"], passage["end_word"])
                for passage in previous["passages"]
            ]
            item_ids.update(previous["item_ids"])
        passages = _passages(hits, normalized) if hits else []
        return {
            "n_words": len(words),
            "n_hit": sum(
                passage["end_word"] - passage["first_word"] for passage in passages
            ),
            "item_ids": sorted(item_ids),
            "passages": passages,
            "contaminated": bool(passages),
        }

    return row_function(scan_text, _RESULT_SCHEMA)(
        text_or_empty().cast("binary"), previous_results
    )


def _pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 decoding keeps one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> tuple[list[tuple[int, int]], set[str]]:
    """Return the matched word ranges and the IDs of the matching benchmark items."""
    hits, item_ids = [], set()
    end_word = position = 0
    for match_end, (num_words, matched_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        end_word += padded_text.count(" ", position, match_end)
        position = match_end
        hits.append((end_word - num_words, end_word))
        item_ids.update(matched_ids)
    return hits, item_ids


def _passages(hits: list[tuple[int, int]], normalized: bytes) -> list[dict]:
    """Merge word ranges and map them to character offsets, which normalization preserves."""
    word_spans = [
        word.span()
        for word in re.finditer("[^ ]+", normalized.decode(errors="replace"))
    ]
    is_hit = np.zeros(len(word_spans), bool)
    for start, end in hits:
        is_hit[start:end] = True
    merged_ranges = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in merged_ranges
    ]
