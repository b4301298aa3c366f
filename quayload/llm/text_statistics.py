"""Column expressions for text statistics (counts and ratios).

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and count only if they contain a word.
All statistics are computed per row, in near-linear time in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be at this from are have not "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "de la le et les un une du est pour que qui dans par avec sur "
    "el en y los del se las por con no una su para es al lo"
).split()


class _TextColumns(NamedTuple):
    whole: Column
    words: Column
    lines: Column


def _regex_counter(pattern: str) -> Callable[[_TextColumns], Column]:
    return lambda text: regexp_count(text.whole, lit(pattern))


_COUNTS: dict[str, Callable[[_TextColumns], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: F.length(concat_ws("", text.words)),
    "n_symbols": _regex_counter(r"[#*$%&|<>]"),
    "n_capitals": _regex_counter(r"\p{Lu}"),
    "n_non_letters": _regex_counter(r"[^\p{L}\x20\x09-\x0D]"),
    "n_sentences": _regex_counter(r"[.!?](?!\S)"),
    "n_lines": lambda text: size(text.lines),
    "n_dup_lines": lambda text: size(text.lines) - size(array_distinct(text.lines)),
    "n_distinct_words": lambda text: size(array_distinct(text.words)),
    "n_stop_words": lambda text: size(
        F.filter(text.words, lambda word: word.isin(STOP_WORDS))
    ),
    "n_repeat_words": lambda text: _count_words_in_repeated_windows(text.words),
}

# Maps each signal to a single count or a (numerator, denominator) pair of counts.
SIGNALS: dict[str, tuple[str, ...]] = {
    "words": ("n_words",),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def required_counts(signals: Iterable[str]) -> list[str]:
    """Return the distinct names of the counts needed to compute ``signals``."""
    return list(dict.fromkeys(count for name in signals for count in SIGNALS[name]))


def with_counts(docs: DataFrame, names: Iterable[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a struct of the named counts for ``text``. All counts are 0 for null or empty text."""
    text = coalesce("text", lit(""))
    words_and_lines = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def compute_counts(split_text: Column) -> Column:
        text_cols = _TextColumns(text, split_text["words"], split_text["lines"])
        return struct(
            *[
                _COUNTS[name](text_cols).cast("long").alias(name)
                for name in dict.fromkeys(names)
            ]
        )

    # The explode stops the optimizer from inlining the counts into every downstream filter that references one.
    return docs.withColumn(
        output_col, explode_outer(transform(array(words_and_lines), compute_counts))
    )


def signal(counts: Column, name: str) -> Column:
    """Compute one of the ``SIGNALS`` from a struct of counts, treating 0/0 as 0."""
    numerator, *denominator = SIGNALS[name]
    return counts[numerator] / (
        greatest(counts[denominator[0]], lit(1)) if denominator else lit(1)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it per array element."""
    return transform(array(value), body)[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by sliding windows (word n-grams) that repeat in the text, including first occurrences.

    Comparing hashes rules out most texts, and most windows in the rest. The remaining candidates are compared as text.
    """

    def window_at(start: Column) -> Column:
        window = concat_ws(
            " ", *[get(words, start + offset) for offset in range(REPEAT_WINDOW_WORDS)]
        )
        return struct(window.alias("text"), start.alias("start"))

    def count_repeated_words(hashes: Column) -> Column:
        packed_keys = transform(
            hashes,
            lambda window_hash, start: shiftleft(window_hash, 32).bitwiseOR(start),
        )
        candidates = _keep_duplicates(packed_keys, lambda key: shiftright(key, 32))
        windows = transform(
            candidates,
            lambda key: _let(key.bitwiseAND(0xFFFFFFFF).cast("int"), window_at),
        )
        starts = sort_array(
            _keep_duplicates(windows, lambda window: window["text"])["start"]
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            _let(starts, _count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW_WORDS,
        _let(_window_hashes(words), count_repeated_words),
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each window by combining adjacent words into 2-grams, then 4-grams, then 8-grams."""

    def make_pair_hasher(width: int) -> Callable[[Column], Column]:
        def hash_pairs(ngrams: Column) -> Column:
            left, right = (
                F.slice(ngrams, start, size(ngrams) - width) for start in (1, width + 1)
            )
            return zip_with(left, right, lambda x, y: xxhash64(x, y))

        return hash_pairs

    return _let(
        _let(make_pair_hasher(1)(words), make_pair_hasher(2)), make_pair_hasher(4)
    )


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key`` must be the items' leading sort key."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *[key(get(ordered, i + step)) for step in (-1, 1)]
            ),
        )

    return _let(sort_array(items), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    lengths = transform(
        starts,
        lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
