"""Deduplicate line sequences across the corpus, such as menus, footers and copied pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from backtrail.llm.documents import join_results, sanitized_text, keyed_texts, let
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize

_LINE_PADDING = " \t\v\f\r"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_duplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines covered by duplicate line windows.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace; it
    also covers any blank lines between them. The first occurrence, ordered by id and line number,
    triggers no removal. All later ones do, even within the same document. Duplicates are detected
    on the original input.

    Rewrites ``text`` and adds ``n_lines`` and ``removed_lines`` (zero-based line numbers). Rows
    with a null id cannot be ordered, so they are left unchanged and do not affect other rows. Rows
    tied on id and line number all count as the first occurrence. Null text stays null; both null
    and empty texts have zero lines.
    """
    if window_lines < 1:
        raise ValueError(f"a window needs at least one line, got {window_lines}")
    windows = materialize(
        keyed_texts(docs)
        .filter(col("key.doc_id").isNotNull())
        .select("key", inline(_hash_line_windows(col("text"), window_lines)))
    )
    position = struct("key.doc_id", "first_line")
    duplicate_windows = (
        windows.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(position).alias("first_place"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .drop("occurrences")
    )
    covered_lines = flatten(collect_set(sequence("first_line", "last_line")))
    removals = (
        LookupTable(materialize(duplicate_windows), _DIGEST_COLUMNS)
        .join_to(windows, few_match=True)
        .filter(position > col("first_place"))
        .groupBy("key")
        .agg(sort_array(array_distinct(covered_lines)).alias("removed_lines"))
    )
    removed_lines = col("removed_lines")
    lines = split(sanitized_text(), "\n")
    return join_results(docs, removals).withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _drop_lines(lines, removed_lines)
            ),
            "n_lines": when(sanitized_text() == "", 0)
            .otherwise(F.size(lines))
            .cast("long"),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return the first and last line numbers and a 128-bit digest for each window in the text."""
    numbered_lines = transform(
        split(text, "\n"),
        lambda line, line_number: struct(
            line_number.alias("number"),
            btrim(line, lit(_LINE_PADDING)).alias("content"),
        ),
    )

    def hash_window(window: Column) -> Column:
        return struct(
            window[0]["number"].alias("first_line"),
            window[size - 1]["number"].alias("last_line"),
            *(
                xxhash64(lit(name), window["content"]).alias(name)
                for name in _DIGEST_COLUMNS
            ),
        )

    def hash_sliding_windows(lines: Column) -> Column:
        starts = F.slice(lines, 1, greatest(F.size(lines) - size + 1, lit(0)))
        return transform(
            starts, lambda _, i: let(F.slice(lines, i + 1, size), hash_window)
        )

    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""),
        hash_sliding_windows,
    )


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(all_lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: all_lines[i]), "\n")

    return let(lines, join_remaining_lines)
