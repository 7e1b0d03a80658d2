"""Test repeated passage removal against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from sensorgrid.llm.repeats import remove_repeats
from sensorgrid.runtime import ARROW_BATCH_SETTING
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import temporary_conf, collect_rows


def build_corpus():
    """Build rows with overlapping excerpts of varying length, shared boilerplate and internal repeats."""
    rng = random.Random(0)
    source_words = generate_text(10, 400).split()
    texts = []
    for i in range(120):
        start = rng.randrange(350)
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randrange(50)]
        )
        texts.append(
            f"{generate_text(11, 20)} {generate_text(100 + i, rng.randrange(30))} {excerpt}"
        )
    texts += [generate_text(300 + i, 80, vocabulary=2) for i in range(30)]
    texts += [
        "la " * 35,
        "lo " * 36,
        "tick tock " * 300,
        f"{generate_text(12, 35)} and {generate_text(12, 35)}",
    ]
    texts += [
        generate_text(13, 40),
        generate_text(13, 40).upper(),
        *[generate_text(14, 50)] * 40,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("session", "window", "anchor_words", "seeds_per_part"),
    [
        ("spark", 35, 12, 512),
        ("shuffling_spark", 35, 12, 4),
        ("spark", 9, 2, 30),
        ("spark", 3, 8, 50),
    ],
)
def test_removed_words_match_brute_force(
    request, session, window, anchor_words, seeds_per_part
):
    rows = [(doc_id, split_words(text)) for doc_id, text in build_corpus()]

    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, words in rows for ngram in get_ngrams(words))
    expected = Counter()
    for doc_id, words in rows:
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc_id, len(words), len(removed_indices), remaining_words] += 1

    spark = request.getfixturevalue(session)
    with temporary_conf(spark, {ARROW_BATCH_SETTING: "50"}):
        docs_df = create_documents_df(spark, build_corpus())
        actual = collect_rows(
            remove_repeats(docs_df, window, anchor_words, seeds_per_part=seeds_per_part)
        )
    assert Counter((*row[:3], tuple(split_words(row[4]))) for row in actual) == expected


def test_repeat_spans_are_maximal_and_surrounding_whitespace_is_preserved(spark):
    passage = generate_text(1, 60)
    rows = [(1, f"Title\n\n{passage}\nThe end."), (2, passage)]
    assert sorted(collect_rows(remove_repeats(create_documents_df(spark, rows)))) == [
        (1, 63, 60, [{"start": 1, "end": 61}], "Title\n\n\nThe end."),
        (2, 60, 60, [{"start": 0, "end": 60}], ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(create_documents_df(spark, []))) == []
