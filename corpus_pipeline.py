"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mix and encode.

Each stage writes Parquet to shared storage for the next stage to read, so losing an executor costs
at most part of one stage. Each stage handles nulls, ties and duplicate rows the same way as the
:mod:`backtrail.llm` operator it calls. All stages but the last preserve their input columns.

    python corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from backtrail.llm.decontamination import drop_contaminated
from backtrail.llm.quality_rules import QualityRules
from backtrail.llm.queries import sample_training_mix, store_and_verify_tokens
from backtrail.llm.simhash import drop_near_duplicates
from backtrail.session import build_session, scratch_path
from backtrail.sinks.files import require_absent, write_table
from backtrail.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using per-language thresholds calibrated on labeled good ones."""
    return QualityRules(docs, read_table(spark, sf_dir, "labels")).kept()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the target mix. Copies keep the original ID."""
    packed = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return sample_training_mix(packed).select("document.*")


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store and return the location and checksum of each row in it."""
    return store_and_verify_tokens(docs, store)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    One table per stage and the ``tokens`` store are written to ``output_dir``, which defaults to a
    new path in shared storage.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    require_absent(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"store": f"{output_dir}/tokens"} if stage is encode_tokens else {}
        docs = write_table(
            stage(spark, docs, sf_dir, **options), f"{output_dir}/{name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the stages and the token store")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.out)
