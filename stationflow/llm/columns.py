"""Column expressions over whole texts. All run in subquadratic time in the text length."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# Match words delimited by ASCII whitespace, or (in lowercased text) by any non-alphanumeric ASCII character.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def regex_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant(value: list | dict, schema: str) -> Column:
    """Build a nested literal that the optimizer constant-folds before any row is read."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the sequence 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        num_steps = ceil(log2(greatest(size(items), lit(1)))).cast("int")
        return aggregate(
            transform(indices(num_steps), lambda step: F.pow(2, step).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        count = size(sorted_spans)
        group_starts = F.filter(
            indices(count),
            lambda i: (i == 0) | (sorted_spans[i]["start"] > get(max_ends, i - 1)),
        )
        return let(
            group_starts,
            lambda starts: transform(
                starts,
                lambda i, group: span(
                    sorted_spans[i]["start"],
                    max_ends[coalesce(get(starts, group + 1), count) - 1],
                ),
            ),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def between_spans(items: Column, merged_spans: Column) -> Column:
    """Return the n + 1 array slices before, between and after the n spans produced by `merge_spans`."""

    def slice_gap(array: Column, i: Column) -> Column:
        start = coalesce(get(merged_spans, i - 1)["end"], lit(0))
        end = coalesce(get(merged_spans, i)["start"], size(array))
        return F.slice(array, start + 1, end - start)

    return let(
        items,
        lambda array: transform(
            indices(size(merged_spans) + 1), lambda i: slice_gap(array, i)
        ),
    )
