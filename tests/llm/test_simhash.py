"""Test SimHash fingerprints against a reference implementation, and clusters against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sensorgrid.llm import queries
from sensorgrid.llm.hamming_join import find_spanning_edges
from sensorgrid.llm.simhash import drop_simhash_duplicates, cluster_by_simhash
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_multiset, collect_rows


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))


def brute_force_components(simhashes, distance=3):
    fingerprints = np.array(simhashes, np.uint64)
    edges = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance)
    )
    return find_connected_components(len(fingerprints), edges.tolist())


def expected_components(rows):
    simhashes = [simhash(text) for _, text in rows]
    components = brute_force_components(simhashes)
    min_doc_ids = {}
    for (doc_id, _), component in zip(rows, components, strict=True):
        if doc_id is not None:
            min_doc_ids[component] = min(doc_id, min_doc_ids.get(component, doc_id))
    return Counter(
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(component))
        for (doc_id, _), fingerprint, component in zip(
            rows, simhashes, components, strict=True
        )
    )


def compute_links(spark, simhashes, distance, bucket_size):
    signed_hashes = np.array(simhashes, np.uint64).view(np.int64).tolist()
    nodes_df = create_local_df(
        spark, enumerate(signed_hashes), "id int, simhash bigint"
    )
    edges_df = find_spanning_edges(
        nodes_df.selectExpr("struct(*) AS node"), distance, bucket_size
    )
    return collect_rows(edges_df.selectExpr("node.id AS node", "parent.id AS parent"))


@pytest.fixture(scope="module")
def rows():
    words = generate_text(11, 400).split()
    near_duplicates = [
        " ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 400, 4)
    ]
    short_texts = ["A b", "a  B\n", "É b", "é b", "a b c", "a b c a b c"]
    return [
        *enumerate([*near_duplicates, *short_texts, *[generate_text(12, 50)] * 60], 10),
        (None, near_duplicates[0]),
        *make_edge_case_rows(),
    ]


def test_components_match_brute_force(either_spark, rows, tmp_path):
    create_documents_df(either_spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.simhash_components(either_spark, str(tmp_path))
    assert collect_multiset(result_df) == expected_components(rows)


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_rows(
        queries.read_corpus_table(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    assert collect_multiset(
        queries.simhash_components(spark, small_dir)
    ) == expected_components(rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 512), (3, 6), (1, 1), (4, 40)]
)
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, distance, bucket_size
):
    rng, simhashes = random.Random(distance), set()
    for _ in range(12):
        variants, mutable_bits = [rng.getrandbits(64)], [
            0,
            31,
            32,
            63,
            *rng.sample(range(64), 26),
        ]
        while len(variants) < 50:
            flip_masks = {
                1 << bit
                for bit in rng.sample(mutable_bits, rng.randint(1, distance + 2))
            }
            variants.append(rng.choice(variants) ^ sum(flip_masks))
        simhashes.update(variants)
    simhashes = list(simhashes)
    edges = compute_links(spark, simhashes, distance, bucket_size)
    expected = brute_force_components(simhashes, distance)
    assert (
        find_connected_components(len(simhashes), edges) == expected
        and 12 < len(set(expected)) < 500
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    hypercube = [i << 10 for i in range(2**12)]
    edges = compute_links(spark, hypercube, 3, 512)
    assert set(find_connected_components(len(hypercube), edges)) == {0} and len(
        edges
    ) < 25 * len(hypercube)


def test_deduplication_keeps_one_complete_row_per_cluster(spark, rows):
    deduplicated_rows = collect_rows(
        drop_simhash_duplicates(create_documents_df(spark, rows))
    )
    rows_by_component = {}
    for row, component in zip(
        rows, brute_force_components([simhash(text) for _, text in rows])
    ):
        rows_by_component.setdefault(component, []).append(row)
    representatives = [
        min(members, key=lambda row: (row[0] is None, row[0] or 0))
        for members in rows_by_component.values()
    ]
    assert Counter(deduplicated_rows) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in representatives
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).count() == 0
