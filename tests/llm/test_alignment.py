"""Test token alignment against a token-by-token comparison of full texts from both tokenizers."""

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorgrid.llm import queries
from sensorgrid.llm.alignment import ALIGNMENT_COLUMNS, TokenAligner
from sensorgrid.llm.tokenization import (
    DEFAULT_SENTENCEPIECE_MODEL,
    DEFAULT_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import collect_multiset, collect_rows

FRAGMENTS = (
    *(
        " ",
        " ",
        "   ",
        " " * 40,
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x00",
        "\x85",
        "\u00ad",
    ),
    *("the", "ing", "It's", "'ll", "1234", ".", ");", "é", "ﬁ", "中文", "🙂", "\ufffd"),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
)


@pytest.fixture(scope="module")
def groups_of():
    tokenizer_a = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, DEFAULT_TOKENIZER))
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, DEFAULT_SENTENCEPIECE_MODEL))
    )

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("\u2581", " ")
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    piece_bytes = list(map(get_piece_bytes, range(tokenizer_b.vocab_size())))

    def align_tokens(text):
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(piece_bytes[n] for n in ids_b) != f" {text}".encode():
            return []
        # A byte-level token has one character per byte.
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids_a = encoded.ids
        ends_a = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        ends_b = accumulate((len(piece_bytes[n]) for n in ids_b), initial=0)
        boundaries = [(ends_a[end], n) for n, end in enumerate(ends_b) if end in ends_a]
        return [
            (ids_a[i:k], ids_b[j:m])
            for (i, j), (k, m) in zip(boundaries, boundaries[1:])
        ]

    return align_tokens


def expected_summary(rows, align_tokens):
    grouped = [(doc_id, align_tokens(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = {id_b: n for (_, id_b), n in reversed(counts.most_common())}
    summary = Counter()
    for doc_id, groups in grouped:
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        support = sum(n == max_count for n, max_count in links), sum(
            n for n, _ in links
        )
        digest = sha256(text.encode()).hexdigest() if groups else ""
        summary[doc_id, *sizes, len(groups), len(links), *support, digest] += 1
    return summary


def test_edge_case_texts_match_reference_alignment(spark, groups_of, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 30))) for _ in range(1500)
    ]
    rows = [
        *enumerate([*texts, " ", "a ", "a\u2581b", "x" * 5000, "🙂" * 700]),
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.tokenizer_agreement(spark, str(tmp_path))
    assert collect_multiset(actual) == expected_summary(rows, groups_of)


def test_sample_data_matches_reference_alignment(spark, groups_of, tiny_dir):
    rows = collect_rows(
        queries.read_corpus_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    assert collect_multiset(
        queries.tokenizer_agreement(spark, tiny_dir)
    ) == expected_summary(rows, groups_of)


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(spark)


def test_align_adds_token_groups_and_preserves_input_columns(spark, aligner, groups_of):
    docs = create_documents_df(
        spark, [(1, None), (2, ""), (3, "a\u2581b"), (4, "Tokenizers: 2024 中文")]
    )
    aligned = aligner.align(docs.withColumn("ids_a", docs.doc_id))
    assert aligned.columns == [*docs.columns, *ALIGNMENT_COLUMNS]
    for doc_id, text, *extra_values, ids_a, ids_b, sizes_a, sizes_b in collect_rows(
        aligned
    ):
        groups = groups_of(text)
        assert extra_values == list(CONFLICTING_COLUMNS) and bool(groups) == (
            doc_id == 4
        )
        assert [ids_a, ids_b] == [
            sum((group[side] for group in groups), []) for side in (0, 1)
        ]
        assert list(zip(sizes_a, sizes_b)) == [(len(a), len(b)) for a, b in groups]


def test_unseen_links_have_zero_count(spark, aligner):
    counts = aligner.link_counts(create_documents_df(spark, [(1, "the the the")]))
    summary = aligner.summarize(create_documents_df(spark, [(2, "of the and")]), counts)
    assert collect_rows(summary.select("n_links", "n_best", "count_sum")) == [(3, 1, 3)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_returns_zero_counts(spark, aligner, rows):
    docs = create_documents_df(spark, rows)
    summary = aligner.summarize(docs, aligner.link_counts(docs))
    assert collect_rows(summary) == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
