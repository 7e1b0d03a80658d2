"""Test toxicity lexicon matching and training. The insults and their obfuscations are synthetic test data."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from sensorgrid.llm import queries
from sensorgrid.llm.folding import TextNormalizer
from sensorgrid.llm.lexicon import ENGLISH_LEXICON, Lexicon, LexiconMatcher
from sensorgrid.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"loser": 2.0, "idiot*": 3.0, "get lost": 1.0}, ("idiot proof",), bias=-2.0
)


@pytest.fixture(scope="module")
def folder():
    return TextNormalizer()


def test_normalization_returns_words_delimited_by_single_spaces(folder):
    texts = ["", "...", "Ｈéllo,\n W0R​LD!", "é 𝐀 中 \U00020000"]
    assert folder.fold(texts) == [" ", " ", " héllo world ", " é a 中 \U00020000 "]


@pytest.mark.parametrize(
    ("text", "n_hits"),
    [
        ("LOSER! l0$3r, 1oser; lоsеr lo­ser ｌo\u0336ser", 6),
        ("1d10t idiots ΙDΙΟΤ", 3),
        ("get\n  lost, get lostness", 1),
        ("closer losers anidiot löser", 0),
        ("an idiot-proof plan", 0),
        ("@idiot loser$ $@lo$er@@ iosers ldiot aloser loser@home", 3),
        ("idiot idiot proof idiot proofs", 2),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(
    folder, text, n_hits
):
    assert LexiconMatcher(LEXICON, folder).scores(pa.array([text]))[1] == [n_hits]


def test_digit_one_matches_any_i_or_l_in_a_term(folder):
    term = "silly little illiterate idiot"
    texts = [
        f"{term[:i]}1{term[i + 1 :]}" for i, letter in enumerate(term) if letter in "il"
    ]
    texts.append(re.sub("[il]", "1", term))
    assert set(
        LexiconMatcher(Lexicon({term: 1.0}), folder).scores(pa.array(texts))[1]
    ) == {1}


def test_hit_counts_match_brute_force(folder):
    char_patterns = {"a": "[a@4]", "s": "[s$5]", "i": "[i1]", "l": "[l1]", " ": " +"}

    def find_spans(term, text):
        term_regex = "".join(char_patterns[letter] for letter in term.rstrip("*"))
        pattern = re.compile(
            term_regex + ("" if term.endswith("*") else r"(?=[@$]*( |$))")
        )
        word_starts = [
            i for i in range(len(text)) if re.search(r"(^| )[@$]*$", text[:i])
        ]
        return [
            match.span()
            for start in word_starts
            if (match := pattern.match(text, start))
        ]

    def count_hits(text):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        return Counter(
            term_index
            for term_index, term in enumerate(lexicon.weights)
            for start, end in find_spans(term, text)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        )

    lexicon = Lexicon(
        dict.fromkeys(["as", "il*", "li", "s a", "a"], 1.0), ("a i", "ila")
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices("a@4s$il1   ", k=30)) for _ in range(1000)]
    assert LexiconMatcher(lexicon, folder).count(pa.array(texts))[1] == list(
        map(count_hits, texts)
    )


def test_learns_very_long_terms(spark):
    insult = "harmless" * 8
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 40, 100)} harmless {insult * toxic}")
        for doc_id, toxic in labels
    ]
    lexicon = learn_lexicon(
        create_documents_df(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert insult in lexicon.weights


def test_score_uses_term_weight_per_hundred_words(spark):
    rows = [
        (1, "loser idiot " + generate_text(1, 98)),
        (2, generate_text(2, 9899) + " loser"),
        (3, None),
        (4, ""),
    ]
    actual = dict(
        collect_rows(
            score_toxicity(create_documents_df(spark, rows), LEXICON)[
                "doc_id", "toxicity"
            ]
        )
    )
    log_odds = {1: -2 + 5 / 2, 2: -2 + 2 / 100, 3: -2, 4: -2}
    assert actual == pytest.approx(
        {doc_id: 1 / (1 + math.exp(-logit)) for doc_id, logit in log_odds.items()}
    )


def test_drops_toxic_rows_and_preserves_clean_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "You stupid m0r0n"), *make_edge_case_rows()]
    ).selectExpr("*", "7 AS toxicity")
    assert collect_multiset(drop_toxic(docs_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS, 7) for row in make_edge_case_rows()
    )
    assert drop_toxic(docs_df.limit(0), Lexicon({})).count() == 0
    assert drop_toxic(docs_df, Lexicon({})).count() == docs_df.count()


def test_learns_terms_and_stems_despite_near_duplicate_toxic_documents(spark):
    rng = random.Random(0)

    def make_text(doc_id, toxic):
        insults = [
            rng.choice(["zorg", f"blarg{generate_text(doc_id, 1)}"])
            for _ in range(2 * toxic)
        ]
        return " ".join([generate_text(doc_id, 80, vocabulary=300), *insults])

    rows = [(doc_id, make_text(doc_id, doc_id % 8 == 0)) for doc_id in range(600)]
    duplicated_text = " ".join(
        f"x{word}" for word in generate_text(7, 4000, vocabulary=10**5).split()
    )
    rows += [
        (8 * i, f"{duplicated_text} {i}") for i in range(100, 200)
    ] + make_edge_case_rows()
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id in [*range(400), *range(800, 1600, 8)]
    ]
    labels += [(None, 1), (401, None), (0, 0), (9000, 0), (9001, 0), (9050, 0)]
    docs_df = create_documents_df(spark, rows)
    lexicon = learn_lexicon(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    held_out_df = score_toxicity(docs_df.where("doc_id BETWEEN 400 AND 599"), lexicon)
    flagged_df = held_out_df.where("toxicity >= 0.5").select("doc_id")
    assert sorted(collect_rows(flagged_df)) == [
        (doc_id,) for doc_id in range(400, 600, 8)
    ]


def test_learned_term_does_not_flag_words_with_a_shared_prefix(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    rows = [
        (doc_id, generate_text(doc_id, 40, 100) + " pathetic" * toxic)
        for doc_id, toxic in labels
    ]
    lexicon = learn_lexicon(
        create_documents_df(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    held_out_df = create_documents_df(
        spark, [(1, "how pathetic"), (2, "the garden path"), (3, "plant pathology")]
    )
    assert sorted(collect_rows(drop_toxic(held_out_df, lexicon).select("doc_id"))) == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)], [(1, 1), (2, 0)]])
def test_insufficient_labels_return_default_lexicon(spark, labels):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    assert (
        learn_lexicon(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
        == ENGLISH_LEXICON
    )


def test_query_is_accurate_on_held_out_labels(spark, small_dir):
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, small_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] and confusion_matrix[0, 0]
