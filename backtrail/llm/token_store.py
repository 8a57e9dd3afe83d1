"""Store a corpus as one stream of token ids, in grammar-compressed shards with random access.

A store is a directory of two Parquet tables, so it works on any filesystem Spark can write to, and
a lost executor leaves no partial files behind.

``shards``
    One row per shard of whole documents. ``part`` and ``offset`` locate it in the stream, and
    ``doc_ids`` and ``doc_tokens`` list its documents. ``terminals``, ``rules``, ``lengths`` and
    ``sequence`` hold its :class:`~backtrail.llm.grammar.Grammar`, with the arrays bit-packed.
``parts``
    The stream offset of each ``part`` (the output of one task). This table is written last, so its
    presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from backtrail.llm.batches import Batches, map_batches, chunk_text_batches, utf8_bytes
from backtrail.llm.documents import keyed_texts
from backtrail.llm.grammar import Grammar, compress, pack_bits, unpack_bits
from backtrail.llm.tokenizing import as_binary_values, shared_encoder
from backtrail.sinks.files import require_absent, write_table

_SHARDS_SCHEMA = """
    part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    terminals long, rules binary, lengths binary, sequence binary
"""


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 1 << 21,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``tokenizer_file`` is a local ``tokenizers`` file and is only read on the driver. A shard holds
    about ``shard_bytes`` of text, or more if a single document is longer.

    All rows are stored, including duplicates. Null ids sort first, and texts with the same id are
    ordered by hash. A null or empty text is stored as just ``end_id``. ``path`` must not exist.
    """
    if not 0 <= end_id < 1 << 24 or shard_bytes < 1:
        raise ValueError("end_id must be from 0 to 2^24 - 1, and shard_bytes positive")
    spark = docs.sparkSession
    require_absent(spark, path)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # Adding the input partition to the sort key lets duplicate rows spread across several tasks.
    sorted_texts = (
        keyed_texts(docs)
        .select("key.*", "text", spark_partition_id().alias("origin"))
        .sort("doc_id", "text_hash", "origin")
        .select("doc_id", "text")
    )
    encode = partial(
        _encode_shards, definition=definition, end_id=end_id, shard_bytes=shard_bytes
    )
    shards = write_table(
        map_batches(sorted_texts, encode, _SHARDS_SCHEMA), f"{path}/shards"
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    write_table(
        parts.withColumn("start", cumulative_tokens - col("n_tokens")), f"{path}/parts"
    )


def _encode_shards(
    batches: Batches, definition: Broadcast, end_id: int, shard_bytes: int
) -> Iterator[dict]:
    offset = 0
    for chunk in chunk_text_batches(batches, shard_bytes):
        ids, end_offsets = shared_encoder(definition.value).encode(
            utf8_bytes(chunk["text"])
        )
        ids = np.insert(ids, end_offsets, end_id)
        grammar = compress(ids)
        yield {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "doc_tokens": [np.diff(end_offsets, prepend=0) + 1],
            "terminals": [grammar.terminals],
            "rules": [pack_bits(grammar.rules)],
            "lengths": [pack_bits(grammar.lengths)],
            "sequence": [pack_bits(grammar.sequence)],
        }
        offset += len(ids)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; decode with ``np.frombuffer(ids, "<u4")``.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards(spark, path), _decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one ``start, ids`` row per overlapping shard."""
    shard_stop = col("start") + col("n_tokens")
    overlaps_range = greatest("start", lit(start)) < least(shard_stop, lit(stop))
    # Literal bounds can be pushed down to the scan, which then skips the files of other parts.
    min_part, max_part = (
        _read_parts(spark, path)
        .filter(overlaps_range)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    shards = _read_shards(spark, path).filter(
        col("part").between(min_part, max_part) & overlaps_range
    )
    decode = partial(_decode_range, start=start, stop=stop)
    return map_batches(shards, decode, "start long, ids binary")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, n_tokens long, start long").parquet(
        f"{path}/parts"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their ``start``. ``parts`` has one row per task, so it can be broadcast."""
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    parts = broadcast(_read_parts(spark, path).select("part", "start"))
    return shards.join(parts, "part").withColumn("start", col("start") + col("offset"))


def _iter_shard_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            rules = unpack_bits(shard["rules"]).reshape(-1, 2)
            lengths = unpack_bits(shard["lengths"])
            sequence = unpack_bits(shard["sequence"])
            yield shard, Grammar(shard["terminals"], rules, lengths, sequence)


def _decode_documents(batches: Batches) -> Iterator[dict]:
    for shard, grammar in _iter_shard_grammars(batches):
        ids = grammar.decode(0, shard["n_tokens"]).astype("<u4", copy=False)
        token_counts = np.array(shard["doc_tokens"])
        yield {
            "doc_id": shard["doc_ids"],
            "start": shard["start"] + np.cumsum(token_counts) - token_counts,
            "n_tokens": token_counts,
            "ids": as_binary_values(ids, token_counts),
        }


def _decode_range(batches: Batches, start: int, stop: int) -> Iterator[dict]:
    for shard, grammar in _iter_shard_grammars(batches):
        local_start, local_stop = np.clip(
            [start - shard["start"], stop - shard["start"]], 0, shard["n_tokens"]
        )
        ids = grammar.decode(local_start, local_stop).astype("<u4").tobytes()
        yield {"start": [shard["start"] + local_start], "ids": [ids]}
