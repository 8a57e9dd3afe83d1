"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import lit

from backtrail.llm.queries import SITE_VERDICTS, url_verdicts
from backtrail.llm.urls import (
    MiningSettings,
    classify_urls,
    mine_rules,
    build_site_list,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus


def make_labelled_urls(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, unwanted boolean")


def match_site_list(url: str | None) -> tuple:
    """Return the URL's host, path and longest matching site list entry."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        entry
        for entry in SITE_VERDICTS
        for domain, _, path_prefix in [entry.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    return host, path, max(matches, key=len, default=None)


def test_verdicts_apply_site_list_before_mined_rules(spark, large_sample_dir):
    pages = dict(corpus.read_stored_rows(large_sample_dir, "pages", "page_id", "url"))
    result = rows_of(url_verdicts(spark, large_sample_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(n, *match_site_list(url)) for n, url in pages.items()],
    )
    assert all(row[4] == SITE_VERDICTS[row[3]] for row in result if row[3])
    # In the sample data, the unwanted hosts are those that contain a hyphen.
    blocked = defaultdict(list)
    for _, host, _, _, verdict, _ in (row for row in result if not row[3]):
        blocked["-" in host].append(verdict == "block")
    assert all(blocked[True]) and len(blocked[True]) > 20
    assert sum(blocked[False]) < 0.01 * len(blocked[False])


def test_mined_rules_match_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    rows = []
    labels_by_subset = defaultdict(list)
    for i in range(800):
        host, path = rng.sample("abcde", 2), rng.sample("uvwxyz", 2)
        path += rng.sample("fghijklmnopq", 11) if i % 3 == 0 else []
        unwanted = "a" in host and "u" in path or {*host} == {"b", "c"} and "x" in path
        unwanted = rng.random() < (0.97 if unwanted else 0.05)
        rows.append((f"http://{'.'.join(host)}/{'/'.join(path)}/{i}", unwanted))
        tokens = sorted(
            [f"host:{name}" for name in host] + [f"path:{name}" for name in path]
        )
        for subset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            labels_by_subset[subset].append(unwanted)
    candidates = {
        subset: (list(subset), sum(labels), sum(labels) / len(labels))
        for subset, labels in labels_by_subset.items()
        if sum(labels) >= 5 * len(subset) and sum(labels) / len(labels) >= 0.8
    }
    minimal = [
        rule
        for s, rule in candidates.items()
        if not any({*t} < {*s} for t in candidates)
    ]
    assert {len(rule[0]) for rule in minimal} == {2, 3} and len(candidates) > len(
        minimal
    )
    noisy = [*rows, *rows[:5] * 100, (None, True), ("http://a/u", None)]
    rules = mine_rules(
        make_labelled_urls(spark, noisy),
        MiningSettings(min_count=5, min_confidence=0.8),
    )
    assert_same_rows(rules.drop("anchor"), minimal)


def test_edge_case_urls(spark):
    long_path = corpus.random_text(0, 300).replace(" ", "/")
    training = [(f"http://bets.net/{long_path}/{n}", True) for n in range(5)]
    training += [(f"http://news.net/{long_path}/{n}", False) for n in range(5)]
    verdicts = [
        (None, "allow"),
        ("", "allow"),
        ("bets.com/de/", "allow"),
        ("HTTP://WWW.Example.ORG/es/Á?x#y", "block"),
        ("http://example.org/ES/", "allow"),
        ("http://Éxample.org/es/", "allow"),
        ("http://notexample.org/es/", "allow"),
        ("http://example.org/en/17", "block"),
        ("http://example.org/en/17", "block"),
        ("http://example.org:80/es/", "allow"),
        ("http://bets.org", "block"),
        ("http://bets.org/", "allow"),
        ("http://com/de/\nx", "block"),
        ("http://a.net?to=http://b.com/de/", "allow"),
        ("://#bets", "allow"),
        ("http://" + "a." * 20_000 + "com/de/", "block"),
    ]
    pages = spark.createDataFrame([(url,) for url, _ in verdicts], "url string")
    pages = corpus.with_clashing_columns(pages).withColumns(
        {"host": lit(1), "verdict": lit(1)}
    )
    rules = mine_rules(make_labelled_urls(spark, training))
    result = (
        classify_urls(pages, build_site_list(spark, SITE_VERDICTS), rules)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(
        [
            tuple(row[name] for name in ("url", "verdict", "host", "path", "rule"))
            for row in result
        ],
        [(url, verdict, *match_site_list(url)) for url, verdict in verdicts],
    )
    assert {row["mined_rule"] for row in result} == {None, "host:bets"}
    corpus.assert_keeps_clashing_columns(result)


def test_empty_tables(spark):
    sites = build_site_list(spark, {})
    rules = mine_rules(make_labelled_urls(spark, []))
    pages = make_labelled_urls(spark, [("http://a.org/", None)])
    assert rows_of(classify_urls(pages, sites, rules).select("verdict")) == [("allow",)]
    assert classify_urls(pages.limit(0), sites, rules).count() == 0
