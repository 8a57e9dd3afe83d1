"""Column expressions for document keys and tokenization, and helpers for joining results back."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sources.tables import require_columns

# In Java regexes, \s matches only ASCII whitespace: space and code points 9 to 13.
WORD_PATTERN = r"\S+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key() -> Column:
    """Return a 16-byte document join key. It is never null, so rows with a null id still join."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select only ``key``, ``text`` and ``columns`` to avoid collisions with caller columns."""
    require_columns(docs, ("doc_id", "text"))
    return docs.select(
        document_key().alias("key"), sanitized_text().alias("text"), *columns
    )


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a config table without starting Python workers, unlike ``createDataFrame``."""
    entries = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(entries))


def join_results(
    df: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``results``, which has one row per ``key``, back to ``df``.

    ``key`` is evaluated on ``df`` and defaults to :func:`document_key`. Result columns replace
    input columns of the same name. The strategy depends on the measured size of ``results``: if it
    is small, ``df`` is not shuffled. Otherwise, rows that may match are shuffled and hot keys are
    salted.
    """
    result_cols = [name for name in results.columns if name != "key"]
    input_cols = df.drop(*result_cols).columns
    temp_cols = [f"column_{i}" for i in range(len(input_cols))]
    keyed = df.select("*", (document_key() if key is None else key).alias("key")).drop(
        *result_cols
    )
    lookup = LookupTable(materialize(results), ["key"])
    joined = lookup.join_to(keyed.toDF(*temp_cols, "key"), how, few_match=True)
    return joined.select(*temp_cols, *result_cols).toDF(*input_cols, *result_cols)
