"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sensorgrid.llm import jaccard, sparse_product
from sensorgrid.llm.components import connected_components
from sensorgrid.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components_with_degree,
    similarity_components,
)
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


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def build_corpus():
    """Build borderline near-duplicates, a chain, a large cluster, boilerplate and a concatenation."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate((8, 25, 70, 200, 900, 3000), 10):
        texts += [
            apply_random_edits(
                generate_text(seed, length), n * length // 200 + n % 2, rng
            )
            for n in range(12)
        ]
    chain = generate_text(20, 600).split()
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 12)]
    texts += [
        apply_random_edits(generate_text(21, 150), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(22, 90)} {generate_text(100 + n, 2 * n)}" for n in range(40)
    ]
    texts += [generate_text(200 + n, 60, vocabulary=2) for n in range(20)]
    texts += [" ".join(texts[:48])]
    texts += ["one  TWO", "One\ntwo", "two one", "Ä", "ä", "a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, texts[0])]


def make_shingles(text, n):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def links_of(rows, similarity):
    shingle_sets = [make_shingles(text, similarity.n) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap
        and 100 * overlap
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def find_connected_components(n_nodes, links):
    components = [{node} for node in range(n_nodes)]
    for a, b in links:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def min_doc_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


@pytest.mark.parametrize(
    ("session", "similarity", "strip_rows"),
    [("spark", JaccardConfig(4, 85), 256), ("shuffling_spark", JaccardConfig(), 16)],
)
def test_components_and_degrees_match_brute_force(
    request, session, similarity, strip_rows
):
    rows = build_corpus()
    links = links_of(rows, similarity)
    degrees = Counter(node for link in links for node in link)
    expected_components = find_connected_components(len(rows), links)
    expected = Counter(
        (
            doc_id,
            len(make_shingles(text, similarity.n)),
            min_doc_id(rows[i] for i in component),
            degrees[node],
        )
        for node, ((doc_id, text), component) in enumerate(
            zip(rows, expected_components)
        )
    )
    docs = create_documents_df(request.getfixturevalue(session), rows)
    assert (
        collect_multiset(
            similarity_components_with_degree(docs, similarity, strip_rows=strip_rows)
        )
        == expected
    )
    components = similarity_components(docs, similarity, strip_rows=strip_rows // 4)
    assert collect_multiset(components) == Counter(
        row[:3] for row in expected.elements()
    )


def test_chain_spanning_multiple_strips_forms_one_component(spark):
    words = generate_text(30, 500).split()
    rows = [
        (start, " ".join(words[start : start + 200])) for start in range(0, 300, 12)
    ]
    actual = similarity_components(create_documents_df(spark, rows), strip_rows=2)
    assert collect_multiset(actual) == Counter((doc_id, 196, 0) for doc_id, _ in rows)


def test_tile_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_multiply = jaccard._multiply
    tile_counts = Counter()

    def multiply_spy(tiles, *args):
        tile_counts[n_copies] += tiles.count()
        return original_multiply(tiles, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    for n_copies in (400, 1600):
        rows = [(n, f"{generate_text(31, 100)} copy{n}") for n in range(n_copies)]
        rows += [(-1, f"{generate_text(31, 90)} {generate_text(32, 20)}")]
        actual = similarity_components(create_documents_df(spark, rows), strip_rows=64)
        assert collect_multiset(actual.select("component_id")) == {
            (0,): n_copies,
            (-1,): 1,
        }
    assert tile_counts[1600] < 6 * tile_counts[400]


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    rows = list(enumerate(dict.fromkeys(text for _, text in build_corpus() if text)))
    similarity = JaccardConfig(3, 50)
    actual = find_similar_pairs(
        create_documents_df(spark, rows), similarity, strip_rows=40
    ).drop("jaccard")
    assert sorted(collect_rows(actual)) == [
        (*link, n) for link, n in links_of(rows, similarity).items()
    ]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 204)
    other_text = generate_text(2, 50)
    at_threshold, below_threshold = (" ".join(text.split()[:n]) for n in (164, 163))
    rows = [
        (5, text),
        (3, at_threshold),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    rows += [(None, "alone"), (10, " ".join(text.split()[41:]))]
    assert not links_of([(0, text), (1, below_threshold)], JaccardConfig())
    expected = [rows[1], rows[3], *rows[5:]]
    actual = drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_multiset(actual) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_has_no_components(spark):
    assert (
        collect_rows(similarity_components_with_degree(create_documents_df(spark, [])))
        == []
    )
    assert collect_rows(similarity_components(create_documents_df(spark, []))) == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardConfig(percent=0)


def test_connected_components_of_long_path_and_star_centered_on_max_node(spark):
    path = random.Random(1).sample(range(100), 100)
    links = [*zip(path, path[1:]), *((leaf, 199) for leaf in range(100, 199))]
    edges = create_local_df(
        spark, [sorted(link) for link in links], "parent bigint, node bigint"
    )
    expected = {node: node // 100 * 100 for node in range(200) if node % 100}
    assert dict(collect_rows(connected_components(edges))) == expected


def test_sparse_product_matches_dense_product_for_frequent_and_rare_columns(
    monkeypatch,
):
    monkeypatch.setattr(sparse_product, "_CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n, 400)) < np.geomspace(0.002, 0.9, 400) for n in (70, 50)
    )
    actual = sparse_product.overlap_counts(
        *(list(map(np.flatnonzero, m)) for m in (left, right))
    )
    assert (actual == left.astype(int) @ right.T).all()
