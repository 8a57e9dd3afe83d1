"""Run NumPy code on Arrow batches, in chunks sized independently of the session's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from backtrail.session import add_library_to_worker_path

CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Mapping]], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to list or array."""
    add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def process_partition(batches: Batches) -> Batches:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""
    add_library_to_worker_path(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in _get_chunk_slices(columns[0], CHUNK_BYTES)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(run, return_type)


def chunk_text_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of at most ``chunk_bytes`` of text plus one document."""
    for batch in batches:
        for chunk_slice in _get_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def _get_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def rebatch_by_group(batches: Batches, group_col: str) -> Batches:
    """Rebatch input sorted by ``group_col`` so that no group is split across batches."""
    buffered = None
    for batch in batches:
        combined = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = combined[group_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        buffered = combined[last_group_start:]
    if buffered is not None:
        yield buffered


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()
