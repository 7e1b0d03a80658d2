"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from sensorgrid.llm.periodic_runs import RunThresholds, find_runs
from sensorgrid.llm.queries import summarise_runs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, collect_rows


def brute_force_runs(words, limits=RunThresholds()):
    smallest_period = {}
    for period in range(1, len(words) // limits.repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_length = len(list(group))
            if is_match and group_length + period >= max(
                limits.words, limits.repeats * period
            ):
                smallest_period.setdefault((start, group_length + period), period)
            start += group_length
    runs = [(*span, period) for span, period in smallest_period.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_report(words):
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)),
    )


def generate_nested_repeats(seed):
    rng, words = random.Random(seed), []
    while len(words) < 300:
        words += rng.choices("abc"[: 2 + seed % 2], k=rng.randrange(1, 6))
        words += (words[-rng.randrange(1, 70) :] * 6)[: rng.randrange(300)]
    return " ".join(words)


def fibonacci_text(min_words):
    previous, current = "a", "ab"
    while len(current) < min_words:
        previous, current = current, current + previous
    return " ".join(current)


def find_runs_with_spark(spark, texts, limits=RunThresholds()):
    runs_df = find_runs(
        create_documents_df(spark, list(enumerate(texts))), limits
    ).orderBy("doc_id")
    return [
        [tuple(run.values()) for run in runs]
        for (runs,) in collect_rows(runs_df.select("runs"))
    ]


@pytest.mark.parametrize(
    "limits", [RunThresholds(), RunThresholds(2, 2), RunThresholds(25, 3)]
)
def test_nested_and_overlapping_runs_match_brute_force(spark, limits):
    texts = [
        *map(generate_nested_repeats, range(120)),
        fibonacci_text(600),
        "a a a",
        "a a a",
        "a b",
    ]
    expected = [brute_force_runs(text.split(), limits) for text in texts]
    assert find_runs_with_spark(spark, texts, limits) == expected
    assert max(period for runs in expected for *_, period in runs) > 57


def test_report_breaks_ties_by_start_and_hashes_collapsed_text(spark):
    texts = [
        "x x x x x x y z z z z z z",
        "X x x x x x",
        "a\tb\n" * 4 + "a c",
        generate_nested_repeats(1),
    ]
    rows = [
        *enumerate(texts),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 9999),
    ]
    expected = [(doc_id, *expected_report(split_words(text))) for doc_id, text in rows]
    assert sorted(
        collect_rows(summarise_runs(create_documents_df(spark, rows))), key=str
    ) == sorted(expected, key=str)
    assert expected[0][:6] == (0, 2, 0, 6, 1, 6000) and expected[1][1] == 0


def test_very_long_runs_are_detected_in_full(spark):
    passage = generate_text(7, 20_000)
    texts = [
        "again " * 300_000,
        f"before {' '.join([passage] * 4)} after",
        f"{passage} " * 3,
    ]
    assert find_runs_with_spark(spark, texts) == [
        [(0, 300_000, 1)],
        [(1, 80_000, 20_000)],
        [],
    ]


def test_collapsing_preserves_whitespace_and_other_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "Title\n\nno no no no no no no\tend "), *make_edge_case_rows()]
    )
    result_df = find_runs(docs_df.withColumn("runs", docs_df.doc_id))
    assert result_df.columns == [
        *docs_df.columns,
        "n_words",
        "runs",
        "n_dropped",
        "collapsed",
    ]
    rows = collect_rows(result_df)
    assert len(rows) == docs_df.count() and {row[2:-4] for row in rows} == {
        CONFLICTING_COLUMNS
    }
    changed = [row[-2:] for row in rows if row[-1] != (row[1] or "")]
    assert changed == [(6, "Title\n\nno \tend ")]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert summarise_runs(create_documents_df(spark, [])).count() == 0
    assert "Exchange" not in get_physical_plan(
        find_runs(spark.range(3).selectExpr("string(id) AS text"))
    )


def test_thresholds_require_at_least_two_repeats():
    with pytest.raises(ValueError, match="twice"):
        RunThresholds(repeats=1)
