"""License scanning with a positional index of rare words, implemented entirely as Spark expressions.

Each template is indexed by its highest-IDF words. Every occurrence of one in a document votes for the template's
implied start position. Candidates with enough votes are verified against the template's key phrases. One pass counts
document frequencies and a second finds matches. No text is shuffled, and the index size depends only on the templates.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stationflow.llm.columns import (
    ALNUM_WORD_PATTERN,
    constant,
    indices,
    let,
    lower_ascii,
    regex_matches,
)
from stationflow.llm.corpus import annotate, text_or_empty
from stationflow.llm.license_templates import TEMPLATES, Template

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_DETAILS_SCHEMA = (
    "array<struct<label: string, base: boolean, length: int, slack: int, quorum: int, "
    "phrases: array<string>, weights: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = 5,
    slack: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Detect licenses and add ``n_words``, ``matches``, sorted distinct ``labels`` and the top ``score`` (0 if none).

    Each match has a zero-based ``start`` word offset, a ``label``, a ``base`` flag and a ``score``. The score is the
    IDF-weighted fraction of the template's words found at that position and must be at least ``min_score``. Each
    template is indexed by its ``rare_words`` rarest words. Templates with key phrases tolerate up to ``slack``
    inserted or deleted words.

    Null and empty texts have no words and no matches. Texts are never truncated. Each row is processed
    independently, regardless of its ID or any duplicates, and empty input produces empty output. Result columns
    replace input columns with the same names.
    """
    idf = inverse_document_frequencies(
        docs, {word for template in templates for word in _tokenize(template.wording)}
    )
    index = _RareWordIndex(templates, idf, rare_words, slack)

    def summarize(words: Column, matches: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            sort_array(array_distinct(matches["label"])).alias("labels"),
            coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        verified = transform(
            index.candidates(words), lambda candidate: index.verify(words, candidate)
        )
        matches = F.filter(verified, lambda match: match["score"] >= min_score)
        return let(matches, lambda bound_matches: summarize(words, bound_matches))

    return annotate(docs, let(_file_words(), scan))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed, strictly positive IDF of each vocabulary word across all documents."""
    present_words = array_intersect(
        _file_words(), constant(sorted(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to each document so the same scan also yields the document count.
    counts = dict(
        docs.select(explode(array_append(present_words, "")))
        .groupBy("col")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


class _RareWordIndex:
    """Postings for each template's rarest words, plus verification metadata, stored as Spark literals."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: dict[str, float],
        rare_words: int,
        slack: int,
    ):
        postings, details = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words = _tokenize(template.wording)
            rarest = sorted(enumerate(words), key=lambda pair: -idf[pair[1]])[
                :rare_words
            ]
            for offset, word in rarest:
                postings[word].append({"template": template_id, "offset": offset})
            weights = {word: idf[word] for word in words}
            phrases = template.key_phrases or [template.wording]
            details.append(
                {
                    "label": template.label,
                    "base": template.base,
                    "length": len(words),
                    "slack": slack if template.key_phrases else 0,
                    "quorum": (
                        min(2, len(rarest)) if template.key_phrases else len(rarest)
                    ),
                    "phrases": [
                        f" {' '.join(_tokenize(phrase))} " for phrase in phrases
                    ],
                    "weights": [
                        {"word": word, "share": idf[word] / sum(weights.values())}
                        for word in weights
                    ],
                }
            )
        self._indexed_words = sorted(postings)
        self._postings = constant(postings, _POSTINGS_SCHEMA)
        self._details = constant(details, _DETAILS_SCHEMA)

    def candidates(self, words: Column) -> Column:
        """Return the distinct (``start``, ``template``) pairs with at least ``quorum`` rare-word votes."""

        def get_votes(pos: Column) -> Column:
            return transform(
                self._postings[words[pos]],
                lambda posting: struct(
                    (pos - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        def is_first_in_quorum(votes: Column, vote: Column, i: Column) -> Column:
            last_required_vote = get(
                votes, i + self._details[vote["template"]]["quorum"] - 1
            )
            return ~vote.eqNullSafe(get(votes, i - 1)) & (vote == last_required_vote)

        hit_positions = F.filter(
            indices(size(words)), lambda pos: words[pos].isin(self._indexed_words)
        )
        return let(
            sort_array(flatten(transform(hit_positions, get_votes))),
            lambda votes: F.filter(
                votes, lambda vote, i: is_first_in_quorum(votes, vote, i)
            ),
        )

    def verify(self, words: Column, candidate: Column) -> Column:
        """Score a candidate and return it as a match struct. The score is null if any key phrase is missing."""
        template = self._details[candidate["template"]]
        start = candidate["start"]
        window_start = greatest(start - template["slack"], lit(0))
        window_words = F.slice(
            words,
            window_start + 1,
            start + template["length"] + template["slack"] - window_start,
        )
        passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
        matched_weights = F.filter(
            template["weights"],
            lambda weight: array_contains(window_words, weight["word"]),
        )
        score = F.round(
            aggregate(matched_weights["share"], lit(0.0), lambda acc, x: acc + x), 6
        )
        return struct(
            greatest(start, lit(0)).cast("long").alias("start"),
            template["label"].alias("label"),
            template["base"].alias("base"),
            when(
                forall(template["phrases"], lambda phrase: passage.contains(phrase)),
                score,
            ).alias("score"),
        )


def _file_words() -> Column:
    return regex_matches(lower_ascii(text_or_empty()), ALNUM_WORD_PATTERN)


def _tokenize(text: str) -> list[str]:
    return re.findall(ALNUM_WORD_PATTERN, text.encode().lower().decode())
