"""Synthetic PII training examples for an unlabelled corpus: generated values surrounded by words from the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, regexp_extract_all

from strongroom.llm.frames import hash_sample, stored, text_or_empty
from strongroom.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    luhn_remainder,
)
from strongroom.llm.tasks import prepare_executors

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders: # is a digit, N a digit from 2 to 9, % a hex digit, ^ an uppercase letter or digit, & any letter or
# digit, * a word from the corpus and ~ a top-level domain.
_PII_FORMATS = {
    "email": (
        *(
            "*@*.~",
            "*.*##@*.*.~",
            "* @ *.~",
            "* [at] * [dot] ~",
            "*(at)*.~",
            "*[at]*[dot]~",
        ),
        *(
            "* at * dot ~",
            "*.* (at) * (dot) ~",
            "*## AT * DOT ~",
            "*.## [at] *# [dot] * [dot] ~",
        ),
    ),
    "ip": (
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%::%%%%:%%",
        "2%%%:%%%:%%::%",
        "fe80::%%%:%%%%:%%%%",
    ),
    "card": (
        *(
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "4###.####.####.####",
        ),
        *("37## ###### #####", "34#############", "36## ###### ####"),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "N## N## ####",
            "+1 (N##) N##-####",
        ),
        *(
            "+N# ## #### ####",
            "0N# #### ####",
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N#/#######",
            "(0N##) ######",
        ),
    ),
    "ssn": ("1##-N#-N###", "4##-N#-###N", "5## N# N###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 BANK #### #### #### ##",
    ),
    "secret": (
        *(
            "AKIA" + "^" * 16,
            "AIza" + "&" * 35,
            "ghp_" + "&" * 36,
            "sk_live_" + "&" * 24,
        ),
        *(f"xoxb-{'#' * 12}-{'&' * 24}", f"eyJ{'&' * 17}.eyJ{'&' * 40}.{'&' * 43}"),
    ),
}
# Values that count as PII only when preceded by a PII keyword.
_AMBIGUOUS_FORMATS = {
    "phone": ("N##N######", "N##-####", "6## ### ###", "6## ## ## ##"),
    "ssn": ("2##N#N###",),
    "secret": (
        *(
            "%" * 16,
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            f"{'&' * 20}/#{'&' * 21}=",
        ),
        *("&&&#&&&&&&", "&#" + "&" * 22, "*####", "*#*!", "&&#$&&&?&&"),
    ),
}
# Hard negatives: dates and times, amounts, versions, catalogue numbers, numeric tables, IDs and malformed addresses.
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "0#.0#.20##",
        "20##-0#-1# 1#:3#:0#",
        "1#:4#:2#",
        "19##-20##",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "N### ### ###.##",
        "#.########",
        "0.#######",
        "N#.###### N#.######",
        "N.#.####.###",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "#######",
        "#" * 12,
        "9" + "#" * 15,
    ),
    *(
        "## ## ## ## ## ##",
        "# # # # # # # # #",
        "19## 19## 20## 20##",
        "### ### ### ### ###",
        "#####-####",
    ),
    *(
        "%" * 18,
        "%" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "%%:%%:%%:%%:%%:%%",
        "AB##CDEF####GH##",
    ),
    *(
        "*=%%%#########%%",
        "N#.1##.N#.1##",
        "9##.N##.N##.N##",
        "*@N.#.##",
        "N# @ #.##",
        "* at * dot *",
        "* :: *",
    ),
    *(
        "*_*#",
        "*-20##-*",
        "/*/*/v#/*",
        "*=N##px",
        "https://*.~/*/####",
        "^" * 10,
        "^" * 20,
    ),
)
_DOMAINS = ("com", "net", "org", "edu", "info", "de", "fr", "es", "co.uk")
_CONTEXT_TEMPLATES = ("{} ", "{} ", "{}. ", "{}, ", "{}\n", '"{}" ', "<{}> ", "{}; ")
_FALLBACK_WORDS = ["lorem", "ipsum", "dolor", "sit", "amet", "consectetur"]


def planted_examples(
    docs: DataFrame,
    num_examples: int = 8000,
    num_docs: int = 500,
    words_per_doc: int = 40,
) -> DataFrame:
    """Generate short texts with ground-truth ``spans``. About half contain synthetic PII, the rest a hard negative.

    Context words come from a sample of ``num_docs`` documents, up to ``words_per_doc`` from each. Only alphabetic
    words are used, so real addresses and numbers cannot leak in unlabelled. The result is independent of row order.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    sampled_ids_df = hash_sample(docs.select("doc_id").dropna(), "doc_id", num_docs)
    words = regexp_extract_all(text_or_empty(), lit(r"(?<!\S)\p{L}{3,20}(?!\S)"), 0)
    doc_words_df = (
        docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.slice(words, 1, words_per_doc)).alias("words"))
    )
    contexts = sorted(row.words for row in doc_words_df.collect() if row.words) or [
        _FALLBACK_WORDS
    ]

    @arrow_udf(LABELLED_SCHEMA)
    def generate_examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for seeds in batches:
            rows = [
                _generate_example(Random(seed), contexts[seed % len(contexts)])
                for seed in seeds.to_pylist()
            ]
            yield pa.array(
                rows, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
            )

    # Checkpoint the examples because training also reads them in Python. Running both steps in one task would
    # permanently double the number of Python workers on every executor.
    return stored(
        spark.range(num_examples)
        .select(generate_examples("id").alias("example"))
        .select("example.*")
    ).rows


def _generate_example(
    rng: Random, words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice([*_PII_FORMATS, "phone", "email"])
    draw = rng.random()
    if draw < 0.4:
        value = _fix_check_digits(
            kind, _fill_template(rng.choice(_PII_FORMATS[kind]), rng, words)
        )
        keyword_sets = [PII_KEYWORDS[kind], ()]
    elif draw < 0.6:
        kind = rng.choice([*_AMBIGUOUS_FORMATS, "phone", "secret"])
        value = _fill_template(rng.choice(_AMBIGUOUS_FORMATS[kind]), rng, words)
        keyword_sets = [PII_KEYWORDS[kind]]
        if draw < 0.5:
            kind, keyword_sets = None, [NON_PII_KEYWORDS, ()]
    else:
        kind = None
        value = _fill_template(rng.choice(_NON_PII_FORMATS), rng, words)
        keyword_sets = [NON_PII_KEYWORDS, (), ()]

    prefix = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(7)))
    if keywords := rng.choice(keyword_sets):
        prefix += rng.choice(keywords) + rng.choice(
            [" ", ": ", "=", " = ", f" {rng.choice(words)[:8]} "]
        )
    template = rng.choice(_CONTEXT_TEMPLATES)
    start = len(prefix) + template.index("{}")
    text = (
        prefix
        + template.format(value)
        + " ".join(rng.choices(words, k=rng.randrange(4)))
    ).rstrip()
    return text, [(kind, start, start + len(value))] if kind else []


def _fill_template(template: str, rng: Random, words: list[str]) -> str:
    charsets = {
        "#": digits,
        "N": digits[2:],
        "%": digits + "abcdef",
        "^": digits + ascii_uppercase,
    }
    choices = {**charsets, "&": digits + ascii_letters, "*": words, "~": _DOMAINS}
    return re.sub(
        r"[#%^&*~]|(?<![A-Z])N(?![A-Z])",
        lambda match: rng.choice(choices[match[0]]),
        template,
    )


def _fix_check_digits(kind: str, value: str) -> str:
    """Recompute the check digits of a card number or IBAN. Other values are returned unchanged."""
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
