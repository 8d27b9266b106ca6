"""Text tokenization and token matching."""

import unicodedata
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    concat,
    get,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring_index,
    when,
)

_TOKEN = r"[\p{L}\p{N}]+"
_WILDCARD_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters and numbers, preserving order."""
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def tokenize_query(text: str) -> list[str]:
    """Tokenize a query string using the same rules as :func:`tokens`."""
    runs = groupby(text.lower(), key=lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(run) for is_token, run in runs if is_token]


def wildcard_match(value: Column, pattern: str) -> Column:
    """Check for a full match, where ``*`` matches zero or more characters, ``?`` matches one and the rest is literal."""
    return value.like(pattern.translate(_WILDCARD_TO_LIKE))


def term_frequency(words: Column, term: str) -> Column:
    return array_size(words) - array_size(array_remove(words, term))


def terms_found(words: Column, terms: Sequence[str]) -> Column:
    """Return the distinct ``terms`` that occur in ``words``."""
    return array_intersect(words, lit(list(terms)).cast("array<string>"))


def contains_phrase(words: Column, phrase: Sequence[str]) -> Column:
    return _join_with_padding(words).contains(f" {' '.join(phrase)} ")


def phrase_count(words: Column, phrase: Sequence[str]) -> Column:
    """Count the occurrences of ``phrase`` as consecutive tokens, including overlapping matches."""
    return regexp_count(_join_with_padding(words), lit(f" (?={' '.join(phrase)} )"))


def phrase_position(words: Column, phrase: Sequence[str]) -> Column:
    """Return the 1-based token position of the first occurrence of ``phrase``, which must be present."""
    prefix = substring_index(_join_with_padding(words), f" {' '.join(phrase)} ", 1)
    return array_size(split(prefix, " "))


def _join_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def edit_distance(
    word: Column, target: str, max_distance: int, transpositions: bool = True
) -> Column:
    """Return the edit distance between ``word`` and ``target``, or null if it exceeds ``max_distance``.

    With ``transpositions``, swapping two adjacent characters counts as one edit. Spark's ``levenshtein``
    counts it as two, so it runs with twice the threshold as a cheap prefilter before the exact computation.
    """
    if not transpositions:
        return nullif(levenshtein(word, lit(target), max_distance), lit(-1))
    distance = _alignment_distance(word, target)
    return when(
        levenshtein(word, lit(target), 2 * max_distance) >= 0,
        when(distance <= max_distance, distance),
    )


def _alignment_distance(word: Column, target: str) -> Column:
    """Compute the optimal string alignment distance by folding over ``word`` with the last two rows of the DP table."""
    if not target:
        return length(word)
    target_chars = lit(list(target))
    first_row = sequence(lit(0), lit(len(target))).cast("array<int>")

    def make_state(prev_row: Column, row: Column, char: Column) -> Column:
        return struct(prev_row.alias("older"), row.alias("row"), char.alias("letter"))

    def advance_row(state: Column, char: Column) -> Column:
        def append_cell(row: Column, j: Column) -> Column:
            is_transposition = (char == get(target_chars, j - 2)) & (
                state["letter"] == get(target_chars, j - 1)
            )
            cost = least(
                get(state["row"], j) + 1,
                get(row, j - 1) + 1,
                get(state["row"], j - 1)
                + (char != get(target_chars, j - 1)).cast("int"),
                when(is_transposition, get(state["older"], j - 2) + 1),
            )
            return concat(row, array(cost))

        initial = array(get(state["row"], 0) + 1)
        return make_state(
            state["row"],
            aggregate(F.slice(first_row, 2, len(target)), initial, append_cell),
            char,
        )

    word_chars = regexp_extract_all(word, lit("(?s)."), 0)
    final_state = aggregate(
        word_chars, make_state(first_row, first_row, lit("")), advance_row
    )
    return get(final_state["row"], len(target))
