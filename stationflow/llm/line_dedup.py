"""Deduplicates repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Consecutive lines are hashed into n-grams, and the minimum hash in each window is selected as a fingerprint. Two
identical runs of ``min_lines`` lines contain the same window, so they are guaranteed to share a fingerprint.
Positions with a shared fingerprint are extended in both directions, then grouped by content rather than compared
pairwise, so the row count is linear in the number of copies. Only hashes are shuffled until the final removal step.

A single line can be an entire paragraph, so runs shorter than a window are fingerprinted directly if they contain
at least ``min_words`` words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    regexp_count,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationflow.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    between_spans,
    indices,
    let,
    merge_spans,
    span,
)
from stationflow.llm.corpus import ROW_KEY, annotate_from, keyed_texts, settle

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 5
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words from ``text``.

    The first occurrence, ordered by ``doc_id`` and then line number, is kept. Lines are trimmed and compared by
    64-bit hash. Blank lines are ignored when matching and are only removed from inside a run. Words are delimited
    by ASCII whitespace. Duplicates below both thresholds, such as a single heading, are kept.
    Adds ``n_lines``, ``n_removed_lines`` and ``removed_runs`` (zero-based ``start`` and ``end`` line numbers).

    Null text stays null and has zero lines; empty text has one line. Texts are never truncated. Null ids sort
    last. Rows with the same id and text are treated as one document and get the same result. Empty input yields
    empty output. Input columns that share a name with an output column are overwritten.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    fingerprints = settle(winnow(keyed_texts(docs), min_lines, gram_lines, min_words))
    # Materialize both aggregates so the joins read them as plain scans, which lets adaptive query execution split
    # partitions skewed by very frequent fingerprints or runs.
    repeated_fingerprints = settle(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    runs = settle(
        _extend_fingerprints(
            fingerprints.join(repeated_fingerprints, "fingerprint", "left_semi"),
            min_lines,
        )
    )
    position = struct("rank", "run.start", "variant")
    first_occurrences = settle(
        runs.groupBy("match").agg(F.min(position).alias("first_place"))
    )
    duplicates = runs.join(first_occurrences, "match").filter(
        position > col("first_place")
    )
    return annotate_from(
        docs,
        duplicates.groupBy(*ROW_KEY).agg(collect_set("run").alias("runs")),
        _remove_duplicate_lines,
    )


def winnow(
    texts: DataFrame, min_lines: int, gram_lines: int, min_words: int | None = None
) -> DataFrame:
    """Return one row per ``fingerprint`` in the output of `keyed_texts`.

    ``around`` holds the surrounding lines (``number``, ``hash``, ``words``). Runs shorter than ``min_lines`` are
    only fingerprinted if ``min_words`` is set.
    """
    max_offset = min_lines - gram_lines

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_TRIM_CHARS))
        n_words = regexp_count(trimmed, lit(WHITESPACE_WORD_PATTERN)).alias("words")
        return when(
            trimmed != "",
            struct(
                line_number.alias("number"), xxhash64(trimmed).alias("hash"), n_words
            ),
        )

    def fingerprint_windows(lines: Column) -> Column:
        def hash_ngram(pos: Column) -> Column:
            return struct(
                xxhash64(F.slice(lines, pos + 1, gram_lines)["hash"]).alias("hash"),
                pos.alias("at"),
            )

        def find_min_positions(ngrams: Column) -> Column:
            window_starts = indices(F.size(ngrams) - max_offset)
            return transform(
                window_starts,
                lambda pos: array_min(F.slice(ngrams, pos + 1, max_offset + 1))["at"],
            )

        def build_fingerprint(pos: Column) -> Column:
            start = greatest(pos - max_offset, lit(0))
            context_lines = F.slice(lines, start + 1, pos + min_lines - start)
            return struct(
                hash_ngram(pos)["hash"].alias("fingerprint"),
                context_lines.alias("around"),
            )

        min_positions = let(
            transform(indices(F.size(lines) - gram_lines + 1), hash_ngram),
            find_min_positions,
        )
        return transform(array_distinct(min_positions), build_fingerprint)

    def fingerprint_short_runs(lines: Column, size: int) -> Column:
        def build_fingerprint(run: Column) -> Column:
            n_words = aggregate(run["words"], lit(0), lambda acc, x: acc + x)
            # Include the size so a run does not collide with the n-gram of the same lines and look like a duplicate.
            fingerprint = xxhash64(lit(size), run["hash"]).alias("fingerprint")
            return when(n_words >= min_words, struct(fingerprint, run.alias("around")))

        starts = indices(F.size(lines) - size + 1)
        return array_compact(
            transform(
                starts, lambda pos: build_fingerprint(F.slice(lines, pos + 1, size))
            )
        )

    def fingerprint_lines(lines: Column) -> Column:
        sizes = () if min_words is None else range(1, min_lines)
        return concat(
            fingerprint_windows(lines),
            *(fingerprint_short_runs(lines, size) for size in sizes),
        )

    non_blank_lines = array_compact(transform(split("text", "\n"), hash_line))
    return texts.select(*ROW_KEY, inline(let(non_blank_lines, fingerprint_lines)))


def _extend_fingerprints(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Extend each fingerprint in both directions into every ``run`` of ``min_lines`` lines that contains it.

    Longer matches are covered by overlapping runs, since every window has a fingerprint. Shorter runs that were
    fingerprinted directly are not extended.
    """
    offsets = indices(greatest(F.size("around") - min_lines + 1, lit(1)))
    extensions = transform(
        offsets, lambda offset: F.slice("around", offset + 1, min_lines)
    )
    lines = col("lines")
    return fingerprints.withColumn("lines", explode(extensions)).select(
        *ROW_KEY,
        xxhash64("fingerprint", lines["hash"]).alias("match"),
        span(lines[0]["number"], element_at(lines, -1)["number"] + 1).alias("run"),
    )


def _remove_duplicate_lines(runs: Column) -> Column:
    def build_result(lines: Column, removed: Column) -> Column:
        n_removed_lines = aggregate(
            removed, lit(0), lambda acc, run: acc + run["end"] - run["start"]
        )
        return struct(
            array_join(flatten(between_spans(lines, removed)), "\n").alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            n_removed_lines.cast("long").alias("n_removed_lines"),
            removed.alias("removed_runs"),
        )

    merged_runs = merge_spans(coalesce(runs, array()))
    return let(
        split("text", "\n"),
        lambda lines: let(merged_runs, lambda removed: build_result(lines, removed)),
    )
