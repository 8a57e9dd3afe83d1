from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from backtrail.llm.token_store import read_documents
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

BENCHMARK_ITEM = corpus.random_text(50, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write input tables with edge cases, clean documents (IDs 100-299) and synthetic cases per filter."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    long_text = corpus.random_text(51, 3000)
    rows = corpus.edge_case_rows() + [
        (n, corpus.random_text(n, 60)) for n in range(100, 300)
    ]
    rows += [(20, corpus.random_text(52, 80).replace(" ", "### "))]
    rows += [
        (21, f"{corpus.random_text(53, 60)} {BENCHMARK_ITEM}"),
        (22, long_text),
        (23, long_text + " more"),
    ]
    null_string = lit(None).cast("string")
    docs = corpus.make_documents(spark, rows).withColumns(
        {"lang": null_string, "source": when(col("doc_id").between(100, 119), "src15")}
    )
    docs = corpus.with_clashing_columns(docs).withColumns(
        {"epoch": null_string, "domain": null_string}
    )
    labels = [(20, 0), *((n, 1) for n in range(100, 300))]
    for name, df in {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_pipeline_applies_every_stage(spark, tables, out):
    result = corpus_pipeline.run(spark, tables, out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    id_counts = [
        Counter(row[0] for row in rows_of(df.select("doc_id")))
        for df in [input_df, *stage_dfs]
    ]

    assert id_counts[0] - id_counts[1] == Counter([2, 3, 4, 5, 6, None, 8, 10, 20])
    assert id_counts[1] - id_counts[2] == Counter([7, 7, None, 2**63 - 1, 23])
    assert id_counts[2] - id_counts[3] == Counter([21])
    assert all(id_counts[4][upsampled_id] == 2 for upsampled_id in range(100, 120))
    assert id_counts[4].keys() < id_counts[3].keys()
    assert stage_dfs[-1].distinct().exceptAll(input_df).count() == 0
    assert Counter(row[0] for row in rows_of(result)) == id_counts[4]
    assert_same_rows(
        read_documents(spark, f"{out}/tokens").drop("ids"), result.drop("ids_crc32")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id = 99")
    assert stage(spark, docs, tables).count() == 0
