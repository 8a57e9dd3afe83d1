"""Text quality metrics, computed as a single column expression without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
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

from backtrail.llm.documents import let, extract_words

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 30


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the following counts for a non-null text:

    - ``n_words``: whitespace-separated words; ``word_chars``: code points in those words
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: uppercase letters
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Only the few with equal hashes are compared as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_entries(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, resolve_ngram), lambda entry: entry["text"]
    )
    n_covered = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. The key must be a prefix of their sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return key_fn(entry).isin(prev_key, next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_adjacent_duplicates)
