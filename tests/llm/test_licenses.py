from __future__ import annotations

import textwrap

from pyspark.sql.functions import array, col, lit, size

from backtrail.llm.license_catalog import (
    FULL_TEXTS,
    RIGHTS_RESERVED,
    iter_license_texts,
)
from backtrail.llm.licenses import scan_licenses
from backtrail.llm.queries import document_licenses
from tests.compare import assert_same_rows
from tests.llm import corpus

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_sample_licenses_match_notices(spark, large_sample_dir):
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in corpus.read_stored_rows(
            large_sample_dir, "documents", "doc_id", "text"
        )
    ]
    assert len({name for _, names in expected for name in names}) == len(NOTICES)
    assert_same_rows(
        document_licenses(spark, large_sample_dir).drop("license_category"), expected
    )


def test_matching_ignores_formatting_but_rejects_changed_terms(spark):
    # The copyright holders and modified licenses are fictional.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 33), " * ").replace("\n", "\r\n")
    bulleted = bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    cases = [
        (
            f"The MIT Licence\n\nCopyright (c) 2020 Ann Example\n{mit}",
            ["MIT"],
            "permissive",
        ),
        (f"/* © Example Ltd.\n{commented.upper()}\n */", ["MIT"], "permissive"),
        (
            mit.replace("sublicense", "sub-licence").replace(" and ", " & "),
            ["MIT"],
            "permissive",
        ),
        (bulleted.replace("HOLDER OR", "OWNER OR"), ["BSD-3-Clause"], "permissive"),
        (
            f"Copyright 1999 Bo\nAll rights reserved.\n{bsd}",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (bsd + "It shall be used for good.", [], None),
        (mit + "\nIt shall be used for good.", [], None),
        (bsd.replace("are permitted", "are not permitted"), [], None),
        ("This is not released under the MIT License.", [], None),
        (
            "text\n(C) 2001 Bo. All Rights Reserved\ntext",
            [RIGHTS_RESERVED],
            "proprietary",
        ),
        (
            "# SPDX-License-Identifier: MIT\ncode\n\nThis file is licensed\nunder the GPLv3.",
            ["GPL-3.0", "MIT"],
            "copyleft",
        ),
    ]
    docs = corpus.make_documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_same_rows(scan_licenses(docs).drop("text"), expected)


def test_each_catalog_text_matches_only_its_own_license(spark):
    rows = [
        (doc_id, text, name)
        for doc_id, (name, _, text) in enumerate(iter_license_texts())
    ]
    scanned = scan_licenses(corpus.make_documents(spark, rows, "name string"))
    assert scanned.filter(col("licenses") != array("name")).count() == 0


def test_edge_cases_with_custom_catalog(spark, as_if_huge):
    entries = [("A", None, "two, words"), ("B", "copyleft", "TwoWords")]
    entries += [("B", "copyleft", "two words")]
    entries += [
        ("C", "permissive", None),
        ("D", "permissive", "..."),
        (None, "permissive", "one"),
    ]
    catalog = spark.createDataFrame(
        entries, "license_id string, category string, text string"
    )
    rows = [
        *corpus.edge_case_rows(),
        (6, "Two WORDS"),
        (None, "two words"),
        (6, "other"),
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    result = (
        scan_licenses(docs.withColumn("Licenses", lit(1)), catalog)
        .toArrow()
        .to_pylist()
    )
    matches = [
        (r["doc_id"], r["licenses"], r["license_category"])
        for r in result
        if r["licenses"]
    ]
    assert_same_rows(matches, [(doc_id, ["A", "B"], None) for doc_id in (6, 6, None)])
    assert len(result) == len(rows)
    corpus.assert_keeps_clashing_columns(result)
    assert (
        scan_licenses(docs, catalog.limit(0)).filter(size("licenses") > 0).count() == 0
    )


def test_empty_table(spark):
    assert scan_licenses(corpus.make_documents(spark, [])).count() == 0
