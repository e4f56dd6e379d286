"""Template-generated labelled sentences for bootstrapping the PII model when no labelled data is available.

All values are synthetic. In a template, ``#`` stands for a digit, ``%`` for a hexadecimal digit, ``~`` for a
lowercase letter and ``^`` for an uppercase letter.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from stationflow.llm.columns import constant

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}


class ExampleFamily(NamedTuple):
    """Value templates (``shapes``) and prefixes (``leads``) for a PII ``kind``, which is None for hard negatives."""

    kind: str | None
    shapes: tuple[str, ...]
    leads: tuple[str, ...]


_NEUTRAL_PREFIXES = ("", "and then ", "it is ", "~~~ ~~~~~ ", "~~~~~~, ~~ ", "^~~~.\n")
_SUFFIXES = ("", ".", " ~~~ ~~~~", ", ~~~~~", "\n^~~~", '" ~~', "!")
_CATALOGUE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking number: ",
    "SKU ",
    "serial ",
    "ref #",
    "part ",
    "ticket ",
)
_CARDS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_SHORT_PHONES = ("###-####", "0### ######", "0##/#######", "#### ####")
_HASHES = ("%" * 32, "%" * 40, "%" * 64)

FAMILIES = (
    ExampleFamily(
        "email",
        ("~~~~ [at] ~~~~~ [dot] ~~~", "~~~.~~~~(at)~~~~~~.~~"),
        (*_NEUTRAL_PREFIXES, "write to ", "mail: "),
    ),
    ExampleFamily(
        "ip",
        ("2###:%%%:%%%%:%:%%:%%%%:%%%:%%%%", "fe80::%%%%:%%%:%%%%", "2###:%%%::%%"),
        (*_NEUTRAL_PREFIXES, "host "),
    ),
    ExampleFamily(
        "card", _CARDS, (*_NEUTRAL_PREFIXES, "card ", "Credit card: ", "paid with ")
    ),
    ExampleFamily("phone", _PHONES, (*_NEUTRAL_PREFIXES, "call ", "Tel. ")),
    ExampleFamily(
        "phone",
        _SHORT_PHONES,
        ("call ", "Tel. ", "phone: ", "reach me on ", "Fax ", "mobile "),
    ),
    ExampleFamily("national_id", ("###-##-####",), (*_NEUTRAL_PREFIXES, "SSN ")),
    ExampleFamily(
        "national_id",
        ("#########", "### ## ####"),
        ("SSN: ", "social security number ", "taxpayer "),
    ),
    ExampleFamily(
        "iban",
        ("^^## #### #### #### #### ##", "^^##^^^^##############"),
        (*_NEUTRAL_PREFIXES, "IBAN ", "transfer to "),
    ),
    ExampleFamily(
        "secret",
        (*_HASHES, "~~_^~#~^^~#~~^#~^~~#^~~^#"),
        ('token = "', "api_key: ", "Bearer ", "secret='"),
    ),
    ExampleFamily(
        None,
        (
            *_CARDS,
            *_PHONES,
            "#########",
            "###-##-####",
            "^^##########",
            "^^##^^^^########",
        ),
        _CATALOGUE_PREFIXES,
    ),
    ExampleFamily(
        None,
        ("978-#-###-#####-#", "978##########", "1############"),
        (*_NEUTRAL_PREFIXES, "ISBN "),
    ),
    ExampleFamily(
        None,
        ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "20##-1#-0# 1#"),
        (*_NEUTRAL_PREFIXES, "dated "),
    ),
    ExampleFamily(
        None,
        ("##.##", "###.##", "## ###", "### ### ###", "##-##", "###-###", "##.######"),
        (*_NEUTRAL_PREFIXES, "$", "pay "),
    ),
    ExampleFamily(
        None,
        ("#########", "## ## ## ## ## ## ##", "######################", "#### ####"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleFamily(
        None,
        ("1#:##:##", "0#:##:##", "#.#.####.###", "1#.#.3##.####"),
        (*_NEUTRAL_PREFIXES, "version ", "build "),
    ),
    ExampleFamily(
        None,
        (*_HASHES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        (*_NEUTRAL_PREFIXES, "commit ", "sha256: ", 'md5 = "'),
    ),
    ExampleFamily(
        None,
        ("~~~~-~~~-~~~~~~-~~~~-20##", "~~~~~_~~~~~~~_~~~~_v#"),
        (*_NEUTRAL_PREFIXES, "~~~~/", "name = "),
    ),
)


def example_sentences(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with ground-truth ``spans`` (``kind``, ``start``, ``end``)."""

    def choose(options: Column, *salt: Column) -> Column:
        return options[pmod(xxhash64("id", *salt), size(options)).cast("int")]

    def render_template(templates: Column, name: str) -> Column:
        def render_char(symbol: Column, pos: Column) -> Column:
            return choose(coalesce(alphabets[symbol], array(symbol)), lit(name), pos)

        return array_join(
            transform(split(choose(templates, lit(name)), ""), render_char), ""
        ).alias(name)

    alphabets = constant(
        {symbol: list(chars) for symbol, chars in _ALPHABETS.items()},
        "map<string, array<string>>",
    )
    families = constant(
        [family._asdict() for family in FAMILIES],
        "array<struct<kind: string, shapes: array<string>, leads: array<string>>>",
    )
    family = choose(families)
    parts = spark.range(count).select(
        family["kind"].alias("kind"),
        render_template(family["leads"], "lead"),
        render_template(family["shapes"], "value"),
        render_template(lit(list(_SUFFIXES)), "ending"),
    )
    start = length("lead")
    true_span = struct(
        "kind", start.alias("start"), (start + length("value")).alias("end")
    )
    spans = F.filter(array(true_span), lambda span: span["kind"].isNotNull())
    return parts.select(
        concat("lead", "value", "ending").alias("text"), spans.alias("spans")
    )
