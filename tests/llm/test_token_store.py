from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from backtrail.llm import grammar, tokenizing
from backtrail.llm.queries import TOKENIZER_FILE, stored_tokens
from backtrail.llm.token_store import read_documents, read_range, write_tokens
from backtrail.session import changed_settings
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

# Synthetic fragments that cover edge cases in per-word encoding.
FRAGMENTS = [
    *" \n\t.,!#'~AaJsΣß̌ \x1c\x001é😀",
    "The",
    "'ll",
    "<|endoftext|>",
    "<|Endoftext|>",
]


def vocabulary_file(name: str = TOKENIZER_FILE) -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(vocabulary_file().read_text())


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_partitions_and_shards(
    spark, out, library_ids
):
    rows = corpus.edge_case_rows() + [
        (n, corpus.random_text(n, 40)) for n in range(200, 100, -1)
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(docs, out, str(vocabulary_file()), end_id=70_000, shard_bytes=1000)
    assert spark.read.parquet(f"{out}/parts").count() > 4

    stored = rows_of(read_documents(spark, out).sort("start"))
    assert_same_rows(
        [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in stored],
        [(doc_id, [*library_ids(text), 70_000]) for doc_id, text in rows],
    )
    doc_ids, starts, sizes, ids = zip(*stored)
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:])
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    for start, stop in [
        (0, 1),
        (5, 5),
        (starts[20] - 3, starts[90] + 3),
        (starts[-1], 10**12),
    ]:
        chunks = rows_of(read_range(spark, out, start, stop).sort("start"))
        assert (
            b"".join(chunk for _, chunk in chunks)
            == b"".join(ids)[4 * start : 4 * stop]
        )
    with pytest.raises(FileExistsError):
        write_tokens(docs, out, str(vocabulary_file()), end_id=1)


def test_duplicate_rows_are_distributed_across_partitions(spark, out):
    columns = lit(7).alias("doc_id"), lit("the same again").alias("text")
    docs = spark.range(4000, numPartitions=16).select(*columns)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(docs, out, str(vocabulary_file()), end_id=1)
    sizes = [
        size
        for (size,) in rows_of(spark.read.parquet(f"{out}/parts").select("n_tokens"))
    ]
    assert max(sizes) <= sum(sizes) / 4
    starts = range(0, sum(sizes), sum(sizes) // 4000)
    assert_same_rows(
        read_documents(spark, out).select("start"), [(start,) for start in starts]
    )


def test_empty_table(spark, out):
    write_tokens(
        corpus.make_documents(spark, []), out, str(vocabulary_file()), end_id=1
    )
    assert (
        read_documents(spark, out).count() == read_range(spark, out, 0, 9).count() == 0
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, ends = encoder.encode([text.encode() for text in texts])
    assert encoder.works_by_word
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == list(
        map(library_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOTS", 64)
    encoder = tokenizing.TextEncoder(vocabulary_file().read_text())
    assert encoder.works_by_word
    for seed in range(3):
        text = corpus.random_text(seed, 200, vocabulary=80)
        assert encoder.encode([text.encode()])[0].tolist() == library_ids(text)


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    file = vocabulary_file("byte_bpe_50k.json")
    text = "Kept  As it is,\n too."
    ids, _ = tokenizing.TextEncoder(file.read_text()).encode([text.encode()])
    assert ids.tolist() == Tokenizer.from_file(str(file)).encode(text).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 1, 2, 70_000])), st.integers(1, 9), st.data())
def test_grammar_decodes_arbitrary_ranges(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    compressed = grammar.compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert compressed.decode(0, len(ids)).tolist() == ids.tolist()
    assert compressed.decode(start, stop).tolist() == ids[start:stop].tolist()
    pair_counts = Counter(
        pair for pair in pairwise(compressed.sequence) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < grammar.MIN_USES


@pytest.mark.parametrize("unit", [np.arange(5000), np.zeros(5000)])
def test_repeated_sequences_compress_to_few_symbols(unit):
    compressed = grammar.compress(np.tile(unit, 8).astype(np.uint32))
    assert len(compressed.sequence) < 30 and len(compressed.rules) < 5100


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trips(values):
    assert (
        grammar.unpack_bits(grammar.pack_bits(np.array(values, np.int64))).tolist()
        == values
    )
