"""Test benchmark contamination detection against brute-force n-gram matching."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid import runtime
from sensorgrid.llm import steps
from sensorgrid.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from sensorgrid.llm.suffix_automaton import SuffixAutomaton
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def make_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 4)), max_size=4),
    st.lists(st.integers(0, 3)),
)
@settings(deadline=None)
def test_automaton_finds_longest_match_and_all_windows(items, text):
    automaton = SuffixAutomaton((item_id, *item) for item_id, item in enumerate(items))
    for end, step in enumerate(automaton.walk(text), 1):
        matches = [
            (length, item_id)
            for length in range(1, end + 1)
            for item_id, (sequence, _) in enumerate(items)
            if tuple(text[end - length : end]) in make_ngrams(sequence, length)
        ]
        assert step[1] == max(matches, default=[0])[0]
        actual = [
            (size, item_id)
            for size, item_ids in automaton.windows_ending(*step)
            for item_id in item_ids
        ]
        assert sorted(actual) == [
            (size, item_id) for size, item_id in matches if size == items[item_id][1]
        ]


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [(MatchThresholds(), 10**6), (MatchThresholds(6, coverage=0.5), 300)],
)
def test_contamination_matches_brute_force(spark, limits, shard_bytes):
    texts = [
        generate_text(seed, length, vocabulary=3)
        for seed, length in enumerate((9, 10, 11, 30, 60))
    ]
    edge_case_items = [texts[3], "ONE!", "Ünï çode", "...", "", None]
    items = [*enumerate(texts + edge_case_items, 5), (None, "wa, wn")]
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, rng.randrange(40), vocabulary=3).title())
        for n in range(100, 160)
    ]
    rows += [
        (n, f"(x) {text.replace(' ', ',\n')}: y") for n, text in enumerate(texts)
    ] + make_edge_case_rows()

    expected = Counter()
    for doc_id, text in rows:
        words, matched_positions, item_ids = tokenize(text), set(), set()
        for item_id, item in items:
            length = limits.window(len(tokenize(item)))
            item_ngrams = set(make_ngrams(tokenize(item), length))
            for start, ngram in enumerate(make_ngrams(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    item_ids.add(str(item_id))
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(item_ids - {"None"})),
        ] += 1

    benchmark = create_local_df(spark, items, ITEM_SCHEMA)
    actual = find_contamination(
        create_documents_df(spark, rows), benchmark, limits, shard_bytes=shard_bytes
    )
    actual = collect_rows(actual.select("doc_id", "n_words", "n_hit", "items"))
    assert Counter((*row, tuple(item_ids)) for *row, item_ids in actual) == expected


def test_sharding_preserves_results_without_materializing_text(spark, monkeypatch):
    items = [generate_text(seed, 40) for seed in range(6)]
    rows = [(1, " ".join(items)), (1, " ".join(items)), (2, None), (3, "other words")]
    rows += [(10 + n, " ".join(item.split()[: 4 + n])) for n, item in enumerate(items)]
    docs = create_documents_df(spark, rows)
    benchmark = create_local_df(spark, enumerate(items), ITEM_SCHEMA)
    materialize_spy = Mock(wraps=runtime.materialize)
    for module in (runtime, steps):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    unsharded, sharded = (
        find_contamination(docs, benchmark, shard_bytes=n) for n in (10**6, 600)
    )
    assert sorted(map(repr, sharded.collect())) == sorted(
        map(repr, unsharded.collect())
    )
    materialized_columns = {
        name for call in materialize_spy.call_args_list for name in call.args[0].columns
    }
    assert materialized_columns == {"digest", "longest_match", "spans", "items"}


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_text(1, 12)
    prefix = generate_text(2, 30)
    suffix = generate_text(3, 5)
    partial_match = " ".join(item.split()[:9])
    rows = [
        (1, f"{prefix}\n{item}. {suffix}"),
        (2, f"{item} {suffix}"),
        (3, partial_match),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = create_local_df(spark, [(7, item)], ITEM_SCHEMA)
    longest_matches = find_contamination(docs, benchmark).select(
        "doc_id", "longest_match"
    )
    assert dict(collect_rows(longest_matches)) == {1: 12, 2: 12, 3: 9, 4: 0}
    expected = [(1, f"{prefix}\n. {suffix}"), *rows[2:]]
    assert sorted(collect_rows(decontaminate(docs, benchmark))) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_inputs_have_no_matches_and_corpus_is_not_shuffled(spark):
    docs = create_local_df(spark, [(1, "some words")], "doc_id bigint, text string")
    actual = find_contamination(docs, create_local_df(spark, [], ITEM_SCHEMA))
    assert collect_rows(actual) == [(1, "some words", 2, 0, 0, [], [], None)]
    assert "Exchange" not in get_physical_plan(actual)
    assert (
        decontaminate(
            docs.limit(0), create_local_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
