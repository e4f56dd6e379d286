"""Quality filtering with two fixed rules and a learned decision list, implemented as Spark expressions.

Applying the rules takes one scan and no shuffle. Only a bounded sample of statistics is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from stationflow.llm.columns import WHITESPACE_WORD_PATTERN, indices, let, regex_matches
from stationflow.llm.corpus import annotate, text_or_empty
from stationflow.llm.decision_lists import Rule, first_match, learn_rules
from stationflow.llm.training import get_consistent_labels, sample_labelled_docs

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Features for the learned rules, as (numerator, denominator) pairs. Ratios normalize for text length.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    min_precision: float = 0.8,
    min_cover: int = 2,
) -> list[Rule]:
    """Learn rules that reject low-quality documents missed by the fixed rules.

    ``labels`` has the columns ``doc_id`` and ``quality``, where 0 means low quality. Training uses at most
    ``max_rows`` labelled documents. Returns an empty list unless both classes are present.
    """
    sample = sample_labelled_docs(
        docs, get_consistent_labels(labels, "quality"), max_rows
    )
    stats_df = annotate(sample, text_statistics(col("text"))).filter(
        ~_fails_fixed_rules()
    )
    rows = sorted(
        stats_df.withColumns(_ratios()).select("lot", "label", *RATIOS).collect()
    )
    ratios = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    return learn_rules(
        ratios,
        np.array([not row.label for row in rows], bool),
        min_precision,
        min_cover,
    )


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the `text_statistics` columns, ``base_failed``, ``rejected_by`` (a learned rule, or null) and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive. Null and empty texts have no words, so they
    fail. Texts are never truncated. Each row is evaluated independently, regardless of its id or any duplicates.
    Empty input returns an empty DataFrame. Input columns with the same name as an output column are overwritten.
    """
    stats_df = annotate(docs, text_statistics(text_or_empty()))
    failed = _fails_fixed_rules()
    rejected_by = first_match(rules, _ratios())
    return stats_df.withColumns(
        {
            "base_failed": failed,
            "rejected_by": rejected_by,
            "kept": ~failed & rejected_by.isNull(),
        }
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts. Words are split on whitespace; blank lines are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": size(lines),
            "n_exclamations": regexp_count(text, lit("[!?]")),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    return let(
        regex_matches(text, WHITESPACE_WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes duplicate n-grams adjacent. The first pass sorts packed longs (hash in the high bits, position
    in the low bits), which is much cheaper than sorting strings. Only n-grams that share a hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicates(items: Column, key) -> Column:
        def is_duplicate(ordered: Column, item: Column, index: Column) -> Column:
            return (key(item) == key(get(ordered, index - 1))) | (
                key(item) == key(get(ordered, index + 1))
            )

        return let(
            sort_array(items),
            lambda ordered: F.filter(ordered, lambda x, i: is_duplicate(ordered, x, i)),
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = indices(size(words) - REPEAT_WINDOW + 1)
    hashed = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = transform(
        find_duplicates(hashed, lambda packed: shiftright(packed, 32)), unpack_ngram
    )
    repeat_starts = find_duplicates(candidates, lambda candidate: candidate["window"])[
        "start"
    ]
    covered = transform(
        repeat_starts,
        lambda start: array(*[start + offset for offset in range(REPEAT_WINDOW)]),
    )
    return size(array_distinct(flatten(covered)))


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _ratios() -> dict[str, Column]:
    return {
        name: col(numer) / greatest(col(denom), lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
