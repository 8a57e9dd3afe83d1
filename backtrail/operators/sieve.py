"""Use a Bloom filter to drop rows with no matching join key before the shuffle.

The filter is a bitmap of the build side's join keys. It needs two bytes per key where the table
needs a hundred, so it can be broadcast even when the table is far too large. There are no false
negatives, and the join removes the few false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from backtrail.functions.series import collect_entries, densify
from backtrail.functions.time import floor_divide
from backtrail.session import broadcast_bytes, materialize

# Four keys per 64-bit word give a 2% false positive rate. Above 32, filtering is not worthwhile.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_WORDS_PER_PAGE = 256


def bloom_filter(
    df: DataFrame,
    join_key: Sequence[Column | str],
    build_keys: DataFrame,
    num_keys: int,
) -> DataFrame:
    """Return all rows whose ``join_key`` is in ``build_keys``, plus a few false positives.

    ``num_keys`` is the row count of ``build_keys``. The bitmap size is capped at the broadcast
    limit. If that limit is too small, all rows are returned.
    """
    return split_by_bloom_filter(df, join_key, build_keys, num_keys)[0]


def split_by_bloom_filter(
    df: DataFrame,
    join_key: Sequence[Column | str],
    build_keys: DataFrame,
    num_keys: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`bloom_filter` and rows that cannot match."""
    num_words = min(
        num_keys // _KEYS_PER_WORD + 1, broadcast_bytes(df.sparkSession) // 8
    )
    key_types_match = _column_types(df.select(*join_key)) == _column_types(build_keys)
    if num_words * _MAX_KEYS_PER_WORD <= num_keys or not key_types_match:
        return df, df.limit(0)

    page, word_index, mask = _bloom_position(build_keys.columns, num_words)
    pages = (
        build_keys.groupBy(page.alias("page"), word_index.alias("word_no"))
        .agg(bit_or(mask).alias("word"))
        .groupBy("page")
        .agg(collect_entries(col("word_no"), col("word")).alias("words"))
        .withColumn(
            "words", densify(col("words"), _WORDS_PER_PAGE, lit(0).cast("long"))
        )
    )
    bitmap = broadcast(materialize(pages))
    page, word_index, mask = _bloom_position(join_key, num_words)
    might_contain = (bitmap["page"] == page) & (
        bitmap["words"][word_index].bitwiseAND(mask) == mask
    )
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def _bloom_position(
    join_key: Sequence[Column | str], num_words: int
) -> tuple[Column, Column, Column]:
    """Return a key's page, its word index within that page, and the mask of its two bits."""
    key_hash = xxhash64(*join_key)
    global_word_index = pmod(shiftright(key_hash, 12), lit(num_words))

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = (global_word_index % _WORDS_PER_PAGE).cast("int")
    return (
        floor_divide(global_word_index, _WORDS_PER_PAGE),
        word_index,
        bit_mask(0).bitwiseOR(bit_mask(6)),
    )


def _column_types(df: DataFrame) -> list[str]:
    return [column_type for _, column_type in df.dtypes]
