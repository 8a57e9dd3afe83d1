"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    trim,
)

from backtrail.llm import urls
from backtrail.llm.decontamination import find_contamination
from backtrail.llm.documents import join_results, sanitized_text
from backtrail.llm.licenses import scan_licenses
from backtrail.llm.lines import remove_duplicate_lines
from backtrail.llm.mixing import LEVELS, MixingRecipe, lookup_by_name, mix_sources
from backtrail.llm.quality_classifier import train_quality_model
from backtrail.llm.quality_rules import QualityRules
from backtrail.llm.simhash import find_near_duplicates
from backtrail.llm.substrings import remove_duplicate_passages
from backtrail.llm.token_store import read_documents, write_tokens
from backtrail.session import scratch_path
from backtrail.sources.tables import read_table

# The domain of each curated source. All others are "web".
SOURCE_DOMAINS = {
    **{f"src{number}": "news" for number in range(10, 15)},
    **{f"src{number}": "books" for number in range(15, 18)},
    **{f"src{number}": "science" for number in range(18, 20)},
}
TRAINING_MIX = MixingRecipe(
    weights={
        "domain": {"web": 40, "news": 20, "books": 25, "science": 15},
        "lang": {"en": 50, "de": 17, "fr": 17, "es": 16},
    },
    corpus_share=0.8,
    max_epochs=2,
)
SITE_VERDICTS = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}
# Words that mark a host as gambling, pornography, drug selling or advertising.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and its position."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Sample documents according to ``TRAINING_MIX``, deriving each domain from the source."""
    domain = lookup_by_name(col("source"), SOURCE_DOMAINS, "web")
    return mix_sources(docs.withColumn("domain", domain), TRAINING_MIX)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the training mix."""
    sampled = sample_training_mix(_read_documents(spark, data_dir))
    return sampled.select("doc_id", *LEVELS, "epoch", "draw", "n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule.

    Rules are mined from two label sources: unwanted words in the host, and the labels of the
    document whose id appears at the end of the path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url = col("url")
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy(col("doc_id").cast("long").alias("key"))
        .agg(bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad"))
    )
    doc_id = regexp_extract(urls.extract_path(url), r"/(\d+)(?:/|\.\w+)?$", 1).try_cast(
        "long"
    )
    is_unwanted = urls.host_has_word(url, UNWANTED_HOST_WORDS) | col("is_bad")
    rules = urls.mine_rules(
        join_results(pages, doc_labels, key=doc_id).withColumn("unwanted", is_unwanted)
    )
    classified = urls.classify_urls(
        pages, urls.build_site_list(spark, SITE_VERDICTS), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def store_and_verify_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back ``doc_id, start, n_tokens, ids_crc32`` for each document.

    The store is written to ``path``, which defaults to a new path in the shared scratch directory.
    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = docs.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    path = path or scratch_path(spark, "tokens")
    write_tokens(
        docs, path, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return read_documents(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new compressed token store and return each document's offset and checksum."""
    return store_and_verify_tokens(_read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. 20% of the ids are held out of training."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the rest."""
    normalized_text = trim(
        regexp_replace(regexp_replace(sanitized_text(), r"[\t-\r]", " "), "  +", " ")
    )
    return remove_duplicate_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurs earlier in the corpus."""
    return remove_duplicate_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER own AS last_place,
           [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM trimmed WHERE content <> '' WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS gone
    FROM repeats)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
       CASE WHEN count(text) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')
       END AS text
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the base and calibrated rules."""
    labels = read_table(spark, data_dir, "labels")
    return QualityRules(_read_documents(spark, data_dir), labels).verdicts()
