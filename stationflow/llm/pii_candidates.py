"""High-recall candidate span generation and feature extraction for PII detection.

Every pattern is possessive or bounded, and only starts matching at the beginning of a run of its characters. This
prevents catastrophic backtracking and stack overflows on arbitrarily long runs of digits or letters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from stationflow.llm.columns import let, regex_matches, prefix_scan

CONTEXT_CHARS = 32

_CANDIDATES_SCHEMA = (
    "array<struct<start: int, precedence: int, end: int, kind: string, base: boolean, "
    "value: string, before: string, after: string>>"
)


class CandidateGenerator(NamedTuple):
    """Produces a candidate per ``pattern`` match. Those that pass ``validator`` are *base* spans, always redacted.

    ``hint`` is a cheaper prefilter regex; texts that do not match it are skipped.
    """

    kind: str
    hint: str
    pattern: str
    validator: Callable[[Column], Column] = lambda value: lit(False)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (1 + pos % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = split(reverse(_digits(value)), "")
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card_number
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number
    ),
    CandidateGenerator(
        "email",
        r"[\[(]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\w)\(?[0-9]{2,5}+\)?(?:[\x20./-][0-9]{2,8}+){1,4}+(?!\w)",
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
)
KINDS = list(dict.fromkeys(generator.kind for generator in GENERATORS))

# Context keywords that indicate a candidate's type when they appear shortly before it.
CUES = {
    "contact": "call|phone|tel|mobile|cell|fax|dial|contact|reach|mail|email|write",
    "payment": "card|credit|debit|pay|paid|iban|account|bank|transfer",
    "identity": "ssn|social|security|taxpayer|passport",
    "network": "ip|host|server|address|client|login",
    "credential": "token|key|secret|password|bearer|auth",
    "catalogue": "order|invoice|tracking|isbn|sku|part|serial|ref|reference|ticket|model",
    "document": "version|release|section|chapter|pages?|build|dated|years?|score",
    "checksum": "commit|sha|sha1|sha256|md5|hash|checksum|digest|uuid",
}


def find_candidates(text: Column) -> Column:
    """Return possibly overlapping candidates from all generators, with code point offsets (``end`` is exclusive)."""
    empty_array = array().cast(_CANDIDATES_SCHEMA)
    candidate_arrays = []
    for hint in dict.fromkeys(generator.hint for generator in GENERATORS):
        candidates = [
            _generate_candidates(text, generator)
            for generator in GENERATORS
            if generator.hint == hint
        ]
        candidate_arrays.append(
            when(text.rlike(hint), concat(*candidates)).otherwise(empty_array)
        )
    return concat(*candidate_arrays)


def extract_features(candidate: Column) -> Column:
    """Return a struct of numeric features describing a candidate's format and surrounding context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    char_patterns = {
        "digits": "[0-9]",
        "letters": "[A-Za-z]",
        "capitals": "[A-Z]",
        "spaces": " ",
        "dashes": "-",
    }
    char_patterns |= {"dots": r"\.", "colons": ":", "brackets": r"[\[(]"}
    features = {
        "length": length(value),
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in char_patterns.items()
        },
        **{f"is_{kind}": candidate["kind"] == kind for kind in KINDS},
        "dialling_prefix": value.rlike(r"^(\+|\(?0)"),
        "has_year": value.rlike(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])"),
        "hexadecimal": value.rlike(r"^\p{XDigit}++$"),
        **{
            f"cue_{name}": before.rlike(f"(?i)(?<![a-z])({keywords})(?![a-z])")
            for name, keywords in CUES.items()
        },
        "assigned": before.rlike("""[=:] ?["']?$"""),
        "continues_before": before.rlike(r"([0-9][\x20.,:-]?|[/#$€+])$"),
        "continues_after": after.rlike(r"^([\x20.,:-]?[0-9]|/)"),
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return a candidate per pattern match, deriving offsets from the cumulative lengths of matches and gaps."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            fields = {
                "start": end - length(matches[i]),
                "precedence": lit(KINDS.index(generator.kind)),
                "end": end,
                "kind": lit(generator.kind),
                "base": generator.validator(matches[i]),
                "value": matches[i],
                "before": right(gaps[i], lit(CONTEXT_CHARS)),
                "after": left(gaps[i + 1], lit(CONTEXT_CHARS)),
            }
            return struct(*[field.alias(name) for name, field in fields.items()])

        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda acc, x: acc + x), build_candidate
        )

    def to_candidates(matches: Column) -> Column:
        candidates = let(
            split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(
            array().cast(_CANDIDATES_SCHEMA)
        )

    return let(regex_matches(text, generator.pattern), to_candidates)
