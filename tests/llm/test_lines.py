from __future__ import annotations

from backtrail.llm.lines import remove_duplicate_lines
from backtrail.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.compare import assert_same_rows
from tests.llm import corpus


def test_sample_matches_sql(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = corpus.run_sql(REPEATED_LINES_SQL, rows)
    assert sum(expected["n_removed"].to_pylist()) > 500
    assert_same_rows(repeated_lines(spark, sample_dir), expected)


def test_removes_duplicate_line_windows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n a\r\n\nb\nc\nd\n\nend"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\ny\nz\nx\ny\nz"),
        (5, "same\nsame\nsame\nsame"),
        (6, "b\nc\nd"),
        (7, "ab\nc\nd"),
    ]
    assert_same_rows(
        remove_duplicate_lines(corpus.make_documents(spark, rows)),
        [
            (1, "a\nb\nc\nd", [], 4),
            (2, "new\n\nend", [1, 2, 3, 4, 5], 8),
            (3, "a\nb\nother\nc\nd", [], 5),
            (4, "x\ny\nz", [3, 4, 5], 6),
            (5, "same", [1, 2, 3], 4),
            (6, "", [0, 1, 2], 3),
            (7, "ab\nc\nd", [], 3),
        ],
    )


def test_edge_cases_and_skewed_window(spark, as_if_huge):
    rows = corpus.edge_case_rows() + [
        (n, f"own {n}\nhome\nabout\ncontact") for n in range(100, 400)
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    result = remove_duplicate_lines(docs).toArrow().to_pylist()
    removed_counts = [
        (row["doc_id"], len(row["removed_lines"]))
        for row in result
        if row["removed_lines"]
    ]
    assert sorted(removed_counts) == [(7, 10), (7, 10), (9, 10), (10, 19)] + [
        (n, 3) for n in range(101, 400)
    ]
    unchanged_rows = [
        (row["doc_id"], row["text"]) for row in result if not row["removed_lines"]
    ]
    assert len(result) == len(rows) and set(unchanged_rows) <= set(rows)
    corpus.assert_keeps_clashing_columns(result)


def test_empty_table(spark):
    assert remove_duplicate_lines(corpus.make_documents(spark, [])).count() == 0
