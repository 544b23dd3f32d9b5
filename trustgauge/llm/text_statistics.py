"""Counts that describe a text, computed within its row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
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

from trustgauge.functions.columns import (
    pushdown_barrier,
    bind_once,
    generate_temp_column_names,
)
from trustgauge.llm.corpus import WORD_PATTERN, null_to_empty, words

_SYMBOL_PATTERN = "[#*$%&|<>]"
_CAPITAL_RUN_PATTERN = r"\p{Lu}\p{Lu}+"
_NGRAM_SIZE = 3
_POSITION_BITS = 32


def with_statistics(docs: DataFrame, output: str) -> DataFrame:
    """Set `output` to a struct of counts over the whole `text`, all 0 for a null or empty one:

    - n_words, n_distinct_words, and word_chars, the code points in words;
    - n_symbols, the characters among # * $ % & | < >, and n_capital_runs, the runs of two or more capitals;
    - n_lines, the lines that have a word, and n_dup_lines, those of them that equal an earlier line;
    - n_repeat_words, the words in windows of three that are found twice or more, the first time included.
    """
    text, (listed, windows) = null_to_empty("text"), generate_temp_column_names(
        docs, "words", "windows"
    )
    all_words = col(listed)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(all_words),
        "n_distinct_words": size(array_distinct(all_words)),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capital_runs": regexp_count(text, lit(_CAPITAL_RUN_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(all_words, col(windows)),
    }
    statistics = struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    staged = docs.withColumn(listed, words(text)).withColumn(
        windows, _sorted_ngram_hashes(all_words)
    )
    return staged.withColumn(output, pushdown_barrier(statistics)).drop(listed, windows)


def _ngram_at(all_words: Column, place: Column) -> list[Column]:
    return [
        get(all_words, place + shift if shift else place)
        for shift in range(_NGRAM_SIZE)
    ]


def _sorted_ngram_hashes(all_words: Column) -> Column:
    """A number for each window, with its hash above its place, sorted. Numbers sort much faster than texts."""

    def number(_word: Column, place: Column) -> Column:
        return shiftleft(
            xxhash64(*_ngram_at(all_words, place)), _POSITION_BITS
        ).bitwiseOR(place)

    firsts = F.slice(
        all_words, 1, greatest(size(all_words) - (_NGRAM_SIZE - 1), lit(0))
    )
    return sort_array(transform(firsts, number))


def _filter_to_duplicate_keys(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    def has_one(element: Column, index: Column) -> Column:
        return (key(element) == key(get(ordered, index - 1))) | (
            key(element) == key(get(ordered, index + 1))
        )

    return F.filter(ordered, has_one)


def _count_words_in_repeated_ngrams(all_words: Column, windows: Column) -> Column:
    """Equal hashes find the few suspects, and their words decide."""

    def spelled(number: Column) -> Column:
        place = number.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *_ngram_at(all_words, place)).alias("words"),
            place.alias("place"),
        )

    def covered(places: Column) -> Column:
        added = transform(
            places,
            lambda place, index: least(
                place - get(places, index - 1), lit(_NGRAM_SIZE)
            ),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    suspects = _filter_to_duplicate_keys(
        windows, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeated = bind_once(
        sort_array(transform(suspects, spelled)),
        lambda ordered: _filter_to_duplicate_keys(
            ordered, lambda window: window["words"]
        ),
    )
    return bind_once(sort_array(repeated["place"]), covered)
