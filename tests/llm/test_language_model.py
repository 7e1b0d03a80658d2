"""Test the language model's exact counts, normalised probabilities and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorgrid.llm import queries
from sensorgrid.llm.language_model import (
    END_TOKEN,
    LanguageModel,
    VocabularyConfig,
    get_trigram_contexts,
)
from sensorgrid.llm.log_bilinear import LogBilinear, NoiseDistribution, TrainingConfig
from sensorgrid.llm.parameter_mixing import dealt, fit_network
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, collect_rows

SHAPE = VocabularyConfig(own_symbols=40, broadcast_words=100)
TRIGRAM_SCHEMA = "trigram bigint, n bigint"


def tokens(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def generate_sentences(seed):
    """Generate text of mostly ascending numbered words, mixed with a few rare words."""
    rng, number, words = random.Random(seed), 0, []
    for _ in range(60):
        number = (number + rng.choice([1, 1, 1, 2])) % 30
        words.append(
            f"N{number}" if rng.random() < 0.95 else generate_text(rng.random(), 1, 400)
        )
    return " ".join(words)


TRAINING_ROWS = [(n, generate_sentences(n)) for n in range(200)] + [
    (None, None),
    (1, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_documents_df(spark, TRAINING_ROWS), SHAPE)


def test_gradient_matches_finite_differences_of_contrastive_loss():
    rng = np.random.default_rng(0)
    noise = NoiseDistribution(np.array([1, 2, 3, 4]))
    contexts = rng.integers(0, 4, (2, 30))
    symbols = rng.integers(0, 4, (6, 30))
    weights, network = rng.random(30), LogBilinear.initial(
        noise, TrainingConfig(dimensions=3)
    )
    network = network.with_values(rng.normal(0, 0.5, len(network.values)))
    log_normalisers = rng.normal(size=(4, 4))

    def compute_loss():
        prev1, prev2 = contexts
        predicted = (
            network.inputs[prev1] @ network.maps[0]
            + network.inputs[prev2] @ network.maps[1]
        )
        scores = (network.outputs[symbols] * predicted).sum(axis=2) + network.biases[
            symbols
        ]
        model_probs = np.exp(scores - log_normalisers[prev1, prev2])
        data_posterior = model_probs / (model_probs + 5 * noise.shares[symbols])
        return -weights @ (
            np.log(data_posterior[0]) + np.log(1 - data_posterior[1:]).sum(axis=0)
        )

    base_loss = compute_loss()
    for index, derivative in enumerate(
        network.gradient(contexts, symbols, weights, noise, log_normalisers)
    ):
        network.values[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            derivative, abs=1e-4
        )
        network.values[index] -= 1e-7
    assert index == len(network.values) - 1


@pytest.mark.parametrize("n_symbols", [5, 12])
def test_fitted_network_is_normalised_and_uses_both_context_symbols(spark, n_symbols):
    prev1, prev2, symbol = np.indices([n_symbols] * 3)
    counts = 1000 * 4 ** (symbol == prev1) * 3 ** (symbol == prev2)
    trigrams = create_local_df(
        spark, enumerate(counts.ravel().tolist()), TRIGRAM_SCHEMA
    )
    network = fit_network(trigrams, NoiseDistribution(counts.sum(axis=(0, 1))))
    actual = 10 ** network.log10_probabilities(np.stack([prev1, prev2]), symbol)
    assert actual.sum(axis=2) == pytest.approx(1, abs=1e-5)
    assert actual == pytest.approx(counts / counts.sum(axis=2, keepdims=True), abs=0.03)


def test_shard_averaging_fits_counts_regardless_of_partitioning(spark):
    """As with the default sizes, each shard has several times more trigrams than model parameters."""
    prev1, prev2, symbol = np.indices((40, 40, 40))
    counts = 1000 * 4 ** (symbol % 4 == prev1 % 4) * 3 ** (symbol % 4 == prev2 % 4)
    trigrams = create_local_df(
        spark, enumerate(counts.ravel().tolist()), TRIGRAM_SCHEMA
    )
    noise = NoiseDistribution(counts.sum(axis=(0, 1)))
    config = TrainingConfig(shard_trigrams=22_000)
    network = fit_network(trigrams, noise, config)
    actual = 10 ** network.log10_probabilities(np.stack([prev1, prev2]), symbol)
    expected = counts / counts.sum(axis=2, keepdims=True)
    assert np.abs(actual - expected).max() < 0.03
    assert (
        np.abs(actual - expected).mean() < 0.2 * np.abs(noise.shares - expected).mean()
    )
    assert (
        fit_network(trigrams.repartition(5), noise, config).values == network.values
    ).all()


def test_sharding_preserves_counts_and_splits_hot_trigram_evenly(spark):
    counts = {trigram_id: 1 + trigram_id % 30 for trigram_id in range(900)} | {
        2**40: 10_001
    }
    actual = Counter()
    shards = dealt(
        create_local_df(spark, counts.items(), TRIGRAM_SCHEMA), 3, 20
    ).collect()
    for shard in shards:
        trigram_ids = np.frombuffer(shard.trigrams, "i8")
        weights = np.frombuffer(shard.weights, "f4")
        assert weights.max() <= 20 and weights[
            trigram_ids == 2**40
        ].sum() == pytest.approx(3333, abs=2)
        for trigram_id, weight in zip(trigram_ids.tolist(), weights.tolist()):
            actual[trigram_id] += weight
    assert len(shards) == 3 and dict(actual) == pytest.approx(counts)


def test_counts_and_base_scores_match_reference(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    rows = [(n, generate_sentences(n)) for n in range(195, 205)] + make_edge_case_rows()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            *(
                doc_id,
                len(tokens(text)),
                sum(token in counts for token in tokens(text)),
            ),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]
    actual = collect_rows(model.score(create_documents_df(spark, rows)))
    assert Counter((*row[:3], round(row[3], 4)) for row in actual) == Counter(
        (*row[:3], round(row[3], 4)) for row in expected
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_first_word_probabilities_sum_to_one(spark, model):
    """Each word's score excludes the score of the end token that follows it."""
    vocabulary = sorted({token for _, text in TRAINING_ROWS for token in tokens(text)})
    scores = dict(
        collect_rows(
            model.score(create_documents_df(spark, list(enumerate(vocabulary))))[
                "doc_id", "score"
            ]
        )
    )
    symbols = model.scorer.common.look_up(pa.array(vocabulary))[1]
    contexts = get_trigram_contexts(np.column_stack([symbols, 0 * symbols]).ravel())[
        :, 1::2
    ]
    end_scores = model.scorer.network.log10_probabilities(contexts, 0 * symbols) * (
        symbols > 0
    )
    seen_probability = sum(
        10 ** (scores[doc_id] - end_score)
        for doc_id, end_score in enumerate(end_scores)
    )
    classes = np.arange(SHAPE.own_symbols, SHAPE.n_symbols)
    class_log_probs = model.scorer.network.log10_probabilities(
        get_trigram_contexts(0 * classes), classes
    )
    unseen_probability = (
        10 ** (class_log_probs - model.scorer.log_masses[classes])
    ).sum()
    assert seen_probability + unseen_probability == pytest.approx(1, abs=1e-4)


def test_score_matches_token_by_token_softmax(spark, model):
    text = f"{generate_sentences(500)} never seen."
    network = model.scorer.network
    counts = Counter(
        token for _, training_text in TRAINING_ROWS for token in tokens(training_text)
    )
    words = [*counts, *tokens(text)]
    symbols = dict(zip(words, model.scorer.common.look_up(pa.array(words))[1]))
    expected, context = 0.0, (0, 0)
    for token in tokens(text):
        predicted = sum(
            network.inputs[prev] @ projection
            for prev, projection in zip(context, network.maps)
        )
        weights, symbol = (
            np.exp(network.outputs @ predicted + network.biases),
            symbols[token],
        )
        expected += math.log10(weights[symbol] / weights.sum())
        if symbol >= SHAPE.own_symbols:
            smoothed_total = 1 + sum(
                n + 1 for word, n in counts.items() if symbols[word] == symbol
            )
            expected += math.log10((counts[token] + 1) / smoothed_total)
        context = symbol, context[0]
    actual = model.score(create_documents_df(spark, [(1, text)])).first().score
    assert actual == pytest.approx(expected, rel=1e-5)


def test_frequent_long_word_in_long_text_gets_dedicated_symbol(spark):
    word = "long" * 40
    fitted_model = LanguageModel.fit(
        create_documents_df(spark, [(1, f"{word} " * 50_000), *make_edge_case_rows()]),
        SHAPE,
    )
    assert fitted_model.scorer.common.look_up(pa.array([word]))[1].tolist() == [1]


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_sentences(999).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    ordered, shuffled = (
        model.score(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.6 * ordered.base_score > shuffled.score
    assert ordered.perplexity < 8 < shuffled.perplexity


def test_scores_are_independent_of_partitioning_and_broadcasts(
    spark, shuffling_spark, model
):
    docs = create_documents_df(shuffling_spark, TRAINING_ROWS[::-1]).repartition(7)
    no_broadcast_model = LanguageModel.fit(
        docs, VocabularyConfig(own_symbols=40, broadcast_words=0)
    )
    assert_tables_equal(
        no_broadcast_model.score(docs),
        model.score(create_documents_df(spark, TRAINING_ROWS)),
    )


def test_model_fitted_on_empty_corpus_can_score(spark):
    empty_model = LanguageModel.fit(create_documents_df(spark, []), SHAPE)
    (row,) = empty_model.score(create_documents_df(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0) and row.perplexity == pytest.approx(
        SHAPE.n_symbols, rel=0.3
    )
    assert empty_model.score(create_documents_df(spark, [])).count() == 0


def test_query_fits_on_training_fold_only(spark, small_dir):
    by_fold = queries.language_model_scores(spark, small_dir).groupBy(
        "held_out", "train_tokens"
    )
    totals = by_fold.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        )
    )
    train, held_out = totals.orderBy("held_out").collect()
    assert train.train_tokens == train.n_tokens == train.n_known
    assert held_out.n_known < held_out.n_tokens and held_out.score > held_out.base_score
