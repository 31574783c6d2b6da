"""Statistics of a text, from built-in functions only. Each row is measured on its own, in n log n steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strongroom.llm.frames import let

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3
_START_BITS = 31


def text_counts(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are parted by ASCII white space.

    ``word_chars`` are the code points in words, ``n_lines`` the lines that have a word, and ``n_dup_lines`` those
    that equal an earlier one. ``n_repeat_words`` are the words in any three-word window that occurs more than once.
    """
    words = regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    # Characters are counted in what is left without the commonest ones, which saves passes over the whole text.
    marks = regexp_replace(text, "[a-z ]+", "")

    def counted(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": _count_matching_chars(parts.marks, _SYMBOLS),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(parts.words),
            "n_lines": size(parts.lines),
            "n_non_letters": _count_matching_chars(parts.marks, r"^\p{L}\x09-\x0D"),
            "n_capitals": _count_matching_chars(parts.marks, r"\p{Lu}"),
            "n_digits": _count_matching_chars(parts.marks, "0-9"),
            "n_full_stops": _count_matching_chars(parts.marks, "."),
            "n_exclamations": _count_matching_chars(parts.marks, "!"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(
        struct(marks.alias("marks"), words.alias("words"), lines.alias("lines")),
        counted,
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """The measures that rules are written in, from a struct of ``text_counts``. A share of nothing is 0."""

    def per(part: str, whole: str) -> Column:
        return counts[part] / greatest(counts[whole], lit(1))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "full_stops_per_word": per("n_full_stops", "n_words"),
        "digit_share": per("n_digits", "word_chars"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "letters_per_word": per("word_chars", "n_words")
        - per("n_non_letters", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _count_matching_chars(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular expression's character class."""
    return regexp_count(text, lit(f"[{characters}]"))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Sorting puts equal windows side by side: first all by a hash, then the few that collide by their words."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), _START_BITS) + start

    def phrase_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), hash_and_start)
    suspects = _filter_to_duplicate_keys(
        hashed, lambda packed: shiftright(packed, _START_BITS)
    )
    repeats = _filter_to_duplicate_keys(
        transform(suspects, phrase_and_start), lambda found: found.phrase
    )
    covered = transform(
        repeats.start,
        lambda start: array(*[start + offset for offset in range(_WINDOW_WORDS)]),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""

    def beside_their_like(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return (key(item) == key(get(ordered, place - 1))) | (
                key(item) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), beside_their_like)
