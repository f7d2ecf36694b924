"""Column expressions that measure a text; a null text counts as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words, and the pattern of a word.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.translate(text, characters, ""))


def count_matching(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` lie in matches of the regular expression."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def lines_with_words(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.filter(lines, lambda line: F.length(F.translate(line, BLANKS, "")) > 0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(
        lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def words_in_repeats(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found more than once in the text.

    Windows are compared by a 64-bit hash. Only texts with a repeated window are sorted.
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.when(
            F.size(hashes) > width,
            F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(width)])),
        ).otherwise(F.array().cast("array<bigint>"))

    def repeated_starts(keys: Column) -> Column:
        placed = F.sort_array(
            F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        )

        def pick(order: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(order, j)["key"] == x["key"], F.lit(False))

            found = F.transform(
                order, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["at"])
            )
            return F.sort_array(F.filter(found, lambda at: at.isNotNull()))

        return bind(placed, pick)

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts, lambda at, i: F.least(F.lit(width), F.get(starts, i + 1) - at)
        )
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    def count(keys: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), bind(repeated_starts(keys), covered)
        ).otherwise(0)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return bind(bind(hashes, windows), count)
