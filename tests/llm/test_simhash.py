from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from backtrail.llm.components import connected_components
from backtrail.llm.queries import near_duplicate_groups
from backtrail.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from backtrail.session import changed_settings
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in corpus.words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    bits = [f"{xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}" for i in starts]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def groups(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        src_component, dst_component = (
            component_by_node.setdefault(node, {node}) for node in (src, dst)
        )
        if src_component is not dst_component:
            src_component |= dst_component
            component_by_node.update(dict.fromkeys(dst_component, src_component))
    return set(map(frozenset, component_by_node.values()))


def near_duplicate_pairs(fingerprints, max_distance: int = 3) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = {
        fp: group
        for group in groups(near_duplicate_pairs(fp for _, fp in fingerprints))
        for fp in group
    }
    ids_by_cluster = defaultdict(list)
    for doc_id, simhash in fingerprints:
        ids_by_cluster[clusters.get(simhash, simhash)] += (
            [] if doc_id is None else [doc_id]
        )
    return [
        (i, f"{fp:016x}", min(ids_by_cluster[clusters.get(fp, fp)], default=None))
        for i, fp in fingerprints
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_edge_cases_and_overlapping_documents_match_brute_force(spark):
    source_words = corpus.random_text(8, 1000).split()
    rows = corpus.edge_case_rows() + [
        (n, " ".join(source_words[n : n + 500])) for n in range(100, 400, 3)
    ]
    expected = brute_force_clusters(rows)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    assert_same_rows(find_near_duplicates(docs), expected)


@pytest.mark.parametrize("distance, cell_size", [(3, 60), (1, 4), (5, 1024)])
def test_splitting_cells_preserves_connected_components(spark, distance, cell_size):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(40)] + [rng.getrandbits(64)] * 60
    fingerprints = set()
    for center in centers * 8:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        fingerprints.add((center ^ flip_mask) - 2**63)
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    settings = SimHashSettings(max_distance=distance, cell_size=cell_size)
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = rows_of(link_fingerprints(df, settings))
    assert groups(edges) == groups(near_duplicate_pairs(fingerprints, distance))


def test_connected_components_of_chain_and_star_spanning_batches(spark):
    chain = random.Random(0).sample(range(-(10**6), 0), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(100, 500)),
        (1, 2),
        (2, 1),
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        edges_df = spark.createDataFrame(edges, "node long, other long")
        assignments = rows_of(connected_components(edges_df, links_per_task=200))
    assert (
        len(assignments) == 703
        and len({component for _, component in assignments}) == 3
    )
    assert groups(assignments) == groups(edges)


def test_keeps_one_row_per_cluster(spark, as_if_huge):
    long_text = corpus.random_text(9, 3000)
    rows = [*corpus.edge_case_rows(), (21, long_text), (20, long_text + " more")]
    deduplicated = drop_near_duplicates(
        corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    )
    deduplicated = deduplicated.toArrow().to_pylist()
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == sorted(
        [1, 2, 5, 6, 7, None, 8, 9, 10, -(2**63), 20], key=str
    )
    corpus.assert_keeps_clashing_columns(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(corpus.make_documents(spark, [])).count() == 0
