"""Load event text into a typed table, quarantining malformed lines or rejecting whole files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from backtrail.operators.skew import LookupTable
from backtrail.session import materialize, run_concurrently
from backtrail.sinks.files import (
    drafts_for,
    require_absent,
    working_folder,
    write_table,
)
from backtrail.sources.lines import (
    EVENT_FIELDS,
    valid_lines,
    parse_lines,
    rejected_lines,
)
from backtrail.sources.tables import require_columns


class LoadedLines(NamedTuple):
    events: DataFrame
    quarantine: DataFrame


@contextmanager
def staged(parsed: DataFrame) -> Iterator[DataFrame]:
    """Stage parsed lines in a temporary table to avoid reparsing the text on every pass.

    The raw text is retained only for malformed lines.
    """
    malformed_text = when(col("reason").isNotNull(), col("line"))
    with working_folder(parsed.sparkSession, "parsed-lines") as staging_dir:
        yield write_table(parsed.withColumn("line", malformed_text), staging_dir)


def load_lines(
    lines: DataFrame, output_dir: str, time_zone: str = "UTC"
) -> LoadedLines:
    """Write valid lines to ``<output_dir>/events`` and the rest to ``<output_dir>/quarantine``."""
    spark = lines.sparkSession
    names = LoadedLines._fields
    with (
        drafts_for(spark, output_dir, *names) as tmp_paths,
        staged(parse_lines(lines, time_zone)) as parsed,
    ):
        dfs = [valid_lines(parsed).select(*EVENT_FIELDS), rejected_lines(parsed)]
        run_concurrently(
            spark, [partial(df.write.parquet, path) for df, path in zip(dfs, tmp_paths)]
        )
    return LoadedLines._make(
        spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for df, name in zip(dfs, names)
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write only the malformed lines, with their source and rejection reason."""
    return write_table(rejected_lines(parse_lines(lines)), path)


def load_valid_files(lines: DataFrame, path: str, time_zone: str = "UTC") -> DataFrame:
    """Write events from files with no malformed lines and return a load report for every file.

    If the input has a ``line_id`` column, the report includes ``first_bad_line_id``. Text files
    have no line ids, so their report includes a sample ``bad_line`` instead.
    """
    require_columns(lines, ["file_name", "line"])
    require_absent(lines.sparkSession, path)
    source_cols = [name for name in ("file_name", "line_id") if name in lines.columns]
    sample_col = "line_id" if "line_id" in source_cols else "line"
    sample_alias = {"line_id": "first_bad_line_id", "line": "bad_line"}[sample_col]
    is_malformed = col("reason").isNotNull()
    with staged(parse_lines(lines, time_zone)) as parsed:
        file_stats = materialize(
            parsed.groupBy("file_name")
            .agg(
                count("*").alias("total_lines"),
                count_if(is_malformed).alias("bad_lines"),
                F.min(when(is_malformed, col(sample_col))).alias(sample_alias),
            )
            .withColumn("accepted", col("bad_lines") == 0)
        )
        accepted = LookupTable(
            file_stats.filter("accepted").select("file_name"), on=["file_name"]
        )
        events = parsed.select(*source_cols, *EVENT_FIELDS)
        stored = write_table(accepted.join_to(events, "left_semi"), path)
    loaded_counts = stored.groupBy("file_name").agg(count("*").alias("loaded_rows"))
    return file_stats.join(loaded_counts, "file_name", "left").fillna(
        {"loaded_rows": 0}
    )
