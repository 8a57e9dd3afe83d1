"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns or need escaping.
CLASHING_NAMES = (
    "key",
    "count",
    "slices",
    "slice_no",
    "column_0",
    "fingerprint",
    "Level",
    "leaf",
    "row",
    "document",
    "page",
    "words",
    "stratum",
    "a.b",
    "with `ticks`",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: int, n_words: int, vocabulary: int = 5000, line_words: int = 0
) -> str:
    """Generate random lowercase words, with ``line_words`` words per line if set."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, n_words + 1):
        word = "".join(
            "tenasirold"[int(digit)] for digit in str(1000 + rng.randrange(vocabulary))
        )
        parts += [
            word + "a",
            "\n" if line_words and position % line_words == 0 else " ",
        ]
    return "".join(parts[:-1])


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long text, unusual characters, and duplicate rows and IDs."""
    duplicate_text = random_text(1, 90, line_words=9)
    return [
        (1, duplicate_text),
        (2, None),
        (3, ""),
        (4, " \t\n\v\f\r "),
        (5, "one"),
        (6, "Two WORDS"),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, random_text(2, 70, line_words=9)),
        (None, duplicate_text),
        (None, random_text(3, 60)),
        (None, None),
        (8, "x" * 70_000),
        (9, random_text(4, 30_000, line_words=50) + "\n" + duplicate_text),
        (10, "É é   İ ß Σ😀 a\x00b \x1c\x85 J̌.\r\n" * 20),
        (-(2**63), random_text(5, 60)),
        (2**63 - 1, random_text(5, 60).replace(" ", " \t")),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the ``extra_schema`` columns."""
    return spark.createDataFrame(
        rows, "doc_id long, text string" + (extra_schema and f", {extra_schema}")
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_keeps_clashing_columns(result: DataFrame | list[dict]) -> None:
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(sql: str, rows: list[tuple]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table(list(zip(*rows)), names=["doc_id", "text"])
        )
        return connection.sql(sql).to_arrow_table()
