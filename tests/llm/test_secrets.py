"""Test secret scanning against reference Python regexes and held-out tokens.

All credentials in this module are synthetic test data.
"""

import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import avg, lit, size

from sensorgrid.llm import queries
from sensorgrid.llm.secrets import (
    RANDOM_KIND,
    RandomnessModel,
    build_labelled_samples,
    redact_secrets,
    scan_secrets,
)
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import collect_multiset, get_physical_plan, collect_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
HEX = "0123456789abcdef"
ACCESS = "AKIAEXAMPLE0000000"
KEY = "q7Zx0Kp3VwB9mJ2fYc8LdR5g"


def expected_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, regex, group, min_length) in enumerate(REFERENCE_RULES)
        for match in regex.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    docs_df = queries.read_corpus_table(spark, tiny_dir, "documents")
    return RandomnessModel.fit(
        build_labelled_samples(docs_df.where("doc_id < 100"), max_docs=60)
    )


def test_known_patterns_are_reported_with_code_point_offsets(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "secret",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    fragments += [
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
        "AKIA",
        "short",
        "😀",
        "é",
        "\n",
        ".",
        "token=",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    texts += [
        "token: secret: abcdefghijklm",
        f"😀{HEX} " * 5000,
        *(text for _, text in make_edge_case_rows()),
    ]
    scanned_df = scan_secrets(create_documents_df(spark, list(enumerate(texts))), model)
    secrets_by_doc = dict(collect_rows(scanned_df.select("doc_id", "secrets")))
    for doc_id, text in enumerate(texts):
        spans = [
            tuple(span.values())
            for span in secrets_by_doc[doc_id]
            if span["kind"] != RANDOM_KIND
        ]
        assert spans == expected_spans(text), text


def test_model_distinguishes_held_out_keys_from_identifiers(spark, tiny_dir, model):
    held_out_docs = (
        queries.read_corpus_table(spark, tiny_dir, "documents")
        .where("doc_id >= 100")
        .collect()
    )
    words = re.findall(r"\b[a-z]{5,}\b", " ".join(row.text for row in held_out_docs))
    rng = random.Random(1)
    styles = ["_".join, "-".join, "".join, lambda parts: "".join(map(str.title, parts))]
    identifiers = [
        style(rng.choices(words, k=4)) for style in styles for _ in range(100)
    ]
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_letters + "0123456789+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows = [(0, f"see {token} here") for token in identifiers] + [
        (1, f"use {key}.") for key in keys
    ]
    grouped_by_label = scan_secrets(create_documents_df(spark, rows), model).groupBy(
        "doc_id"
    )
    detection_rates = dict(collect_rows(grouped_by_label.agg(avg(size("secrets")))))
    assert detection_rates[0] < 0.01 and detection_rates[1] > 0.98


def test_model_detects_keys_without_duplicating_pattern_matches(spark, model):
    scanned_df = scan_secrets(
        create_documents_df(spark, [(1, f"é {KEY} token={HEX}")]), model
    )
    spans = [tuple(span) for span in scanned_df.first().secrets]
    assert spans == [(RANDOM_KIND, 2, 26), ("assign", 33, 49), ("hex", 33, 49)]


def test_redaction_merges_overlapping_secrets_and_preserves_other_content(spark, model):
    redacted_by_text = {
        f"😀 token = '{HEX}.x'\n{KEY}": "😀 token = '[SECRET]'\n[SECRET]",
        f"{ACCESS}{HEX} and é": "[SECRET] and é",
        f"{HEX} " * 3000: "[SECRET] " * 3000,
    }
    rows = [*enumerate(redacted_by_text), *make_edge_case_rows()]
    expected = Counter(
        (doc_id, redacted_by_text.get(text, text), *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    )
    assert (
        collect_multiset(redact_secrets(create_documents_df(spark, rows), model))
        == expected
    )


def test_only_known_patterns_are_detected_without_training_samples(spark):
    samples_df = create_local_df(
        spark, [(None, True), ("", False)], "token string, is_random boolean"
    )
    empty_model = RandomnessModel.fit(
        samples_df.union(build_labelled_samples(create_documents_df(spark, [])))
    )
    scanned_df = scan_secrets(
        create_documents_df(spark, [(1, f"{KEY} {HEX}")]), empty_model
    )
    assert [span.kind for span in scanned_df.first().secrets] == ["hex"]
    assert scan_secrets(create_documents_df(spark, []), empty_model).count() == 0


def test_query_finds_known_patterns_without_python_udfs_or_shuffle(spark, small_dir):
    findings_df = queries.secret_findings(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings_df))
    texts = dict(
        collect_rows(
            queries.read_corpus_table(spark, small_dir, "documents")["doc_id", "text"]
        )
    )
    for doc_id, *counts, _, spans in collect_rows(findings_df):
        expected = expected_spans(texts.pop(doc_id), whole_matches=True)
        assert counts == [
            sum(span[0] == rule[0] for span in expected) for rule in REFERENCE_RULES
        ]
        assert spans == ",".join(":".join(map(str, span)) for span in expected)
    assert not texts


def test_query_includes_random_key_in_spans_but_not_in_digest(
    spark, small_dir, tmp_path
):
    samples_df = queries.read_corpus_table(spark, small_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df = samples_df.union(
        create_documents_df(spark, [(-1, f"{HEX} then {KEY}")]).select(
            samples_df.columns
        )
    )
    docs_df.withColumn("secrets", lit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).where("doc_id = -1").first()
    assert actual.spans == f"hex:0:16,{RANDOM_KIND}:22:46"
    assert actual.base_sha256 == sha256(b"hex:0:16").hexdigest()


def test_query_starts_assignment_span_at_keyword_but_applies_min_length_to_value(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark, [(1, f"😀 Token = '{HEX}' password = 'too_short'")]
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).first()
    assert (actual.n_assign, actual.n_access, actual.n_hex) == (1, 0, 1)
    assert actual.spans == "assign:2:27,hex:11:27"
    assert actual.base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()
