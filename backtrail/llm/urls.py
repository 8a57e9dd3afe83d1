"""Filter pages by URL using a site allow/block list, falling back to rules mined from labels.

A mined rule is a set of URL tokens, such as ``host:free`` and ``path:bets``, that is associated
with unwanted pages. FP-growth generates candidate itemsets from the unwanted URLs. Each candidate
is then evaluated on all labelled URLs and kept if it meets the support and confidence thresholds.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from backtrail.llm.documents import join_results, let, literal_table
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TOKENS_PER_CHUNK = 3


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the unwanted URLs. It must also match
    ``min_count`` of them per token, since there are many long rules and some hold by chance. Of all
    labelled URLs that it matches, at least a ``min_confidence`` fraction must be unwanted.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.9
    max_rule_tokens: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.min_support <= 1 and 0 < self.min_confidence <= 1):
            raise ValueError(f"support and confidence must lie in (0, 1]: {self}")
        if min(self.min_count, self.max_rule_tokens) < 1:
            raise ValueError(f"all counts must be positive: {self}")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphabetic tokens of the host, path and query, prefixed by URL part."""

    def tokenize_part(group: int, prefix: str) -> Column:
        matches = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(matches, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def host_has_word(url: Column, words: Sequence[str]) -> Column:
    """Check whether any of ``words`` is a host token, as a weak label for unlabelled URLs."""
    return arrays_overlap(tokenize_url(url), lit([f"host:{word}" for word in words]))


def build_site_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build ``host, path, verdict`` rows from entries such as ``{"example.org/es/": "block"}``."""
    if not set(verdicts.values()) <= {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, got {sorted(set(verdicts.values()))}"
        )
    rows = []
    for entry, verdict in verdicts.items():
        host, slash, path = entry.partition("/")
        rows.append({"host": host.lower(), "path": slash + path, "verdict": verdict})
    return literal_table(spark, rows, "host string, path string, verdict string")


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine blocking rules from ``labelled_urls`` (``url, unwanted``).

    Each rule has sorted ``tokens``, ``support`` (the number of matching unwanted URLs),
    ``confidence`` and ``anchor`` (its rarest token).

    URLs are deduplicated and count as unwanted if most of their labels say so. Null URLs and labels
    are ignored. A superset of another rule is redundant and is dropped. Tokens that always
    co-occur, such as those of one URL template, are represented by the first in sort order.
    """
    require_columns(labelled_urls, ("url", "unwanted"))
    urls = materialize(
        labelled_urls.select("url", col("unwanted").cast("int"))
        .dropna()
        .groupBy("url")
        .agg((avg("unwanted") > 0.5).alias("unwanted"))
        .withColumn("own", tokenize_url(col("url")))
    )
    unwanted_urls = urls.filter("unwanted")
    min_support_count = max(
        settings.min_count, settings.min_support * unwanted_urls.count()
    )
    support = count_if("unwanted").alias("support")
    confidence = avg(col("unwanted").cast("int")).alias("confidence")
    frequent_tokens = materialize(
        urls.withColumn("token", explode("own"))
        .groupBy("token")
        .agg(
            support,
            count("*").alias("urls"),
            bit_xor(xxhash64("url")).alias("which_urls"),
        )
        .filter(col("support") >= min_support_count)
        .groupBy("urls", "which_urls")
        .agg(F.min("token").alias("token"))
    )
    candidates = _mine_frequent_itemsets(
        unwanted_urls, frequent_tokens, min_support_count, settings.max_rule_tokens
    )
    rules = materialize(
        _join_matching_rules(urls, candidates)
        .groupBy("tokens", "anchor")
        .agg(support, confidence)
        .filter(
            col("support")
            >= greatest(lit(min_support_count), settings.min_count * size("tokens"))
        )
        .filter(col("confidence") >= settings.min_confidence)
    )
    redundant_rules = _join_matching_rules(
        rules.select(col("tokens").alias("own")), rules
    ).filter(size("tokens") < size("own"))
    return materialize(
        rules.join(redundant_rules.select(col("own").alias("tokens")), "tokens", "anti")
    )


def _mine_frequent_itemsets(
    unwanted_urls: DataFrame,
    frequent_tokens: DataFrame,
    min_support_count: float,
    max_size: int,
) -> DataFrame:
    """Return ``tokens, anchor`` for the frequent itemsets of up to ``max_size`` tokens.

    Includes every itemset found in at least ``min_support_count`` URLs, plus some false positives.
    """
    token_lookup = LookupTable(frequent_tokens, ["token"])
    tokens_per_url = (
        token_lookup.join_to(unwanted_urls.select("url", explode("own").alias("token")))
        .groupBy("url")
        .agg(sort_array(collect_list("token")).alias("own"))
    )
    baskets = materialize(_build_bounded_baskets(tokens_per_url, max_size))
    min_support = min(1.0, (min_support_count - 0.5) / max(baskets.count(), 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    itemset_tokens = itemsets.filter(size("items") <= max_size).select(
        sort_array("items").alias("tokens"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("urls", "token"))["token"]
    return (
        token_lookup.join_to(itemset_tokens)
        .groupBy("tokens")
        .agg(rarest_token.alias("anchor"))
    )


def _build_bounded_baskets(urls: DataFrame, itemset_size: int) -> DataFrame:
    """Build small ``items`` baskets that cover every set of ``itemset_size`` tokens of a URL.

    FP-growth enumerates all subsets of a frequent itemset, which is intractable for long baskets.
    Tokens are therefore split into chunks, and each combination of ``itemset_size`` chunks forms a
    basket. A typical URL produces a single basket.
    """
    n_chunks = greatest(ceil(size("own") / _TOKENS_PER_CHUNK), lit(itemset_size)).cast(
        "int"
    )
    chunk = F.slice("own", col("chunk_no") * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK)
    baskets = urls.withColumns({"chunk_no": lit(-1), "items": array()})
    for n_remaining in range(itemset_size, 0, -1):
        next_chunk_no = explode(sequence(col("chunk_no") + 1, n_chunks - n_remaining))
        baskets = baskets.withColumn("chunk_no", next_chunk_no)
        baskets = baskets.withColumn("items", concat("items", chunk))
    return baskets.select("items")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules contained in their ``own`` tokens, via an inverted anchor index."""
    postings = df.withColumn("anchor", explode("own"))
    return (
        LookupTable(materialize(rules), ["anchor"])
        .join_to(postings, few_match=True)
        .filter(forall("tokens", lambda token: array_contains("own", token)))
    )


def classify_urls(pages: DataFrame, sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` based on each page's URL.

    A ``sites`` entry matches its host and all subdomains, by path prefix. The longest match becomes
    ``rule`` and sets the verdict; ties go to a blocking entry. If no entry matches, a page is
    blocked if it has a ``mined_rule``: the tokens of the highest-confidence match in ``rules``.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries of
    ``sites`` that contain a null are ignored.
    """
    require_columns(pages, ("url",))
    require_columns(sites, ("host", "path", "verdict"))
    url = coalesce(col("url"), lit(""))
    urls = materialize(pages.select(url.alias("key")).distinct())
    best_rule = F.max(struct("confidence", "support", "tokens"))["tokens"]
    mined_matches = (
        _join_matching_rules(urls.withColumn("own", tokenize_url(col("key"))), rules)
        .groupBy("key")
        .agg(array_join(best_rule, " ").alias("mined_rule"))
    )
    matches = _match_site_list(urls, sites).join(mined_matches, "key", "full")
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return join_results(pages, matches, key=url).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "verdict": coalesce("verdict", mined_verdict),
        }
    )


def _match_site_list(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``key, rule, verdict`` for URLs matching an entry, joining on each parent domain."""
    entries = materialize(sites.select("host", "path", "verdict").dropna().distinct())
    max_depth = entries.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    def get_domain_suffixes(labels: Column) -> Column:
        depths = sequence(lit(1), least(size(labels), lit(max_depth)))
        return transform(
            depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

    url, rule = col("key"), concat("host", "path")
    candidates = urls.withColumn(
        "host", explode(let(split(extract_host(url), r"\."), get_domain_suffixes))
    )
    longest_match = F.max(struct(length(rule), "verdict", rule.alias("rule")))
    return (
        LookupTable(entries, ["host"])
        .join_to(candidates.filter(col("host") != ""), few_match=True)
        .filter(extract_path(url).startswith(col("path")))
        .groupBy("key")
        .agg(
            longest_match["rule"].alias("rule"),
            longest_match["verdict"].alias("verdict"),
        )
    )
