"""Detect licenses by hashing their canonicalized text.

Canonicalization normalizes case and spelling variants and strips punctuation, whitespace, list
numbers and copyright lines, similar to the SPDX matching guidelines. Any other difference prevents
a match, so a license with an added clause or a sentence that merely mentions one does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from backtrail.llm.documents import (
    join_results,
    sanitized_text,
    keyed_texts,
    let,
    literal_table,
)
from backtrail.llm.license_catalog import iter_license_texts
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sources.tables import require_columns

# Ordered from least to most restrictive. Unknown categories rank above all of these.
CATEGORIES = ("permissive", "copyleft", "restricted", "proprietary")

# Equivalent spellings, mapped to their canonical form.
_EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
}
_LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}\n]{0,20}?"
_COPYRIGHT_PATTERN = r"(?:copyright[ :]{0,3}(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) ?\d{4})"
_LIST_NUMBER_PATTERN = r"\d[.)] (?=\p{L})"
_CATALOG_COLUMNS = ("license_id", "category", "text")


def default_catalog(spark: SparkSession) -> DataFrame:
    rows = (dict(zip(_CATALOG_COLUMNS, entry)) for entry in iter_license_texts())
    return literal_table(spark, rows, "license_id string, category string, text string")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add a sorted ``licenses`` array and the most restrictive ``license_category`` to each row.

    The full text (e.g. a license file) is looked up in ``catalog`` (``license_id, category,
    text``). If it has no match, whole paragraphs and lines (e.g. headers or notices) are matched
    instead. Unmatched rows, including null and empty texts, get an empty array and a null category.
    Catalog entries with a null id or empty canonical text are ignored. Entries with the same
    canonical text all match.
    """
    catalog = default_catalog(docs.sparkSession) if catalog is None else catalog
    require_columns(catalog, _CATALOG_COLUMNS)
    canonical_text = col("wording")
    rank = nullif(array_position(lit(list(CATEGORIES)), col("category")), lit(0))
    strictness = struct(coalesce(rank, lit(len(CATEGORIES) + 1)), "category")
    catalog_digests = materialize(
        catalog.select(
            "license_id",
            "category",
            _remove_newlines(_canonicalize(sanitized_text())).alias("wording"),
        )
        .filter(col("license_id").isNotNull() & (canonical_text != ""))
        .groupBy(
            sha2(canonical_text, 256).alias("digest"),
            octet_length(canonical_text).alias("size"),
        )
        .agg(
            collect_set("license_id").alias("ids"),
            F.max(strictness).alias("strictness"),
        )
    )
    max_bytes = catalog_digests.agg(F.max("size")).first()[0] or 0
    match_units = (
        keyed_texts(docs)
        .select(
            "key",
            posexplode(let(_canonicalize(col("text")), _split_match_units)).alias(
                "no", "wording"
            ),
        )
        .filter(octet_length(canonical_text).between(1, max_bytes))
        .select(
            "key",
            (col("no") == 0).alias("is_entire"),
            sha2(canonical_text, 256).alias("digest"),
        )
    )
    match = struct("ids", "strictness")
    full_text_match = F.max(when(col("is_entire"), array(match)))
    matches = coalesce(full_text_match, collect_set(match))
    detected_licenses = (
        LookupTable(catalog_digests, ["digest"])
        .join_to(match_units, few_match=True)
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(matches["ids"]))).alias("licenses"),
            array_max(matches["strictness"])["category"].alias("license_category"),
        )
    )
    empty_array = array().cast("array<string>")
    return join_results(docs, detected_licenses).withColumn(
        "licenses", coalesce("licenses", empty_array)
    )


def _canonicalize(text: Column) -> Column:
    """Canonicalize the text, preserving line breaks."""
    ignore_pattern = f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}.*?(?=all rights reserved|$)|{_LIST_NUMBER_PATTERN})"
    text = regexp_replace(lower(text), ignore_pattern, "")
    for variant, canonical in _EQUIVALENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _split_match_units(lines: Column) -> Column:
    """Return the full text, its paragraphs and its lines. Empty lines delimit paragraphs."""
    paragraphs = transform(split(lines, "\n\n"), _remove_newlines)
    return array_distinct(
        concat(array(_remove_newlines(lines)), paragraphs, split(lines, "\n"))
    )
