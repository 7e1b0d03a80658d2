"""Score texts with a class-based language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The most
frequent words (the shortlist) get dedicated symbols; every other word maps to its spelling class.
A `LogBilinear` model predicts the symbol, and add-one smoothed counts predict the word within its
class. Probabilities sum to one over the full vocabulary plus one unseen word per class.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from sensorgrid.llm.log_bilinear import LogBilinear, NoiseDistribution, TrainingConfig
from sensorgrid.llm.parameter_mixing import fit_network
from sensorgrid.llm.steps import map_slices, quoted_col, stored, text_or_empty
from sensorgrid.llm.words import Words, to_utf8_buffer, sizes_to_offsets
from sensorgrid.runtime import broadcast_object

END_TOKEN = ""

_N_PREFIX_BUCKETS = 64
# Last-byte groups: sentence terminators, clause separators and digits. The rest form a fourth group.
_SUFFIX_GROUPS = (b".!?", b",;:", b"0123456789")
_N_SPELLING_CLASSES = _N_PREFIX_BUCKETS * (len(_SUFFIX_GROUPS) + 1)
_MAX_COMMON_WORD_LENGTH = 48


@dataclass(frozen=True)
class VocabularyConfig:
    """Size limits for the shortlist and the broadcast vocabulary.

    `own_symbols` tokens, starting with the end token, are predicted directly. Both context
    positions use the full symbol set. Counts for at most `broadcast_words` additional words of up
    to 48 bytes are broadcast; the rest are looked up with a join. This does not affect scores.
    """

    own_symbols: int = 768
    broadcast_words: int = 300_000

    @property
    def n_symbols(self) -> int:
        """Total number of shortlist symbols and spelling classes."""
        return self.own_symbols + _N_SPELLING_CLASSES


def get_trigram_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return the two symbols preceding each token of complete texts, padded with end symbol 0."""
    prev1 = np.roll(symbols, 1)
    return np.stack([prev1, np.where(prev1 == 0, 0, np.roll(prev1, 1))])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return dictionary-encoded tokens, the token dictionary and the token offsets of each text."""
    words = Words.of(texts)
    codes, dictionary = words.encoded(lower=True)
    codes = np.insert(codes, words.offsets[1:], len(dictionary))
    dictionary = pa.concat_arrays([dictionary, pa.array([END_TOKEN], dictionary.type)])
    return codes, dictionary, sizes_to_offsets(words.counts + 1)


def _spelling_classes(words: pa.Array) -> np.ndarray:
    """Classify words by suffix group and a hash of the first two bytes (a proxy for language)."""
    data, offsets = to_utf8_buffer(words)
    data = np.frombuffer(data + b"  ", np.uint8)
    second_byte = np.where(np.diff(offsets) > 1, data[offsets[:-1] + 1], 0)
    prefix_bucket = (
        data[offsets[:-1]].astype(np.int32) * 27 + second_byte
    ) % _N_PREFIX_BUCKETS
    last_byte = data[offsets[1:] - 1]
    suffix_group = sum(
        group * np.isin(last_byte, list(chars))
        for group, chars in enumerate(_SUFFIX_GROUPS, 1)
    )
    return suffix_group * _N_PREFIX_BUCKETS + prefix_bucket


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens and their counts. The first `n_own` entries form the shortlist."""

    shape: VocabularyConfig
    words: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if missing) and its symbol."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        class_symbols = self.shape.own_symbols + _spelling_classes(words)
        return indices, np.where(
            (indices >= 0) & (indices < self.n_own), indices, class_symbols
        )


@dataclass(frozen=True)
class _Scorer:
    """Scoring state broadcast to executors. `log_masses` holds log10 add-one totals per symbol."""

    common: _Vocabulary
    network: LogBilinear
    log_masses: np.ndarray

    def partial_sums(self, texts: pa.Array) -> list:
        """Return per-text token count, known common-token count, log counts, symbol score and rare words."""
        codes, dictionary, offsets = _tokenize(texts)
        indices, symbols = self.common.look_up(dictionary)
        counts = np.where(indices >= 0, self.common.counts[indices], 0)
        symbols = symbols[codes]
        is_rare = (indices < 0)[codes]
        log_probs = self.network.log10_probabilities(
            get_trigram_contexts(symbols), symbols
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1])

        return [
            np.diff(offsets),
            sum_per_text((counts > 0)[codes]),
            sum_per_text(np.log10(counts + 1)[codes]),
            sum_per_text(log_probs - self.log_masses[symbols]),
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(sum_per_text(is_rare)), dictionary.take(codes[is_rare])
            ),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized token `counts`, total and distinct token counts, and a scorer."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocab_config: VocabularyConfig = VocabularyConfig(),
        training: TrainingConfig = TrainingConfig(),
        text_col: str = "text",
    ) -> "LanguageModel":
        """Fit on all tokens in `docs`. Null texts count as empty; rows are not deduplicated.

        One pass counts words and a second counts symbol trigrams, which are used to train the
        network on the executors. The result does not depend on how the corpus is partitioned.
        """
        texts = docs.select(text_or_empty(text_col).alias("text"))
        word_counts = stored(_count_words(texts))
        vocab = _build_vocabulary(word_counts, vocab_config)

        shortlist = vocab.words.slice(0, vocab.n_own).to_pylist()
        class_key = when(~col("word").isin(shortlist), col("spelling"))
        class_totals = (
            word_counts.groupBy(class_key).agg(F.sum("n"), count("*")).collect()
        )
        symbol_counts = np.zeros(vocab_config.n_symbols)
        pseudocounts = np.ones(vocab_config.n_symbols)
        symbol_counts[: vocab.n_own] = vocab.counts[: vocab.n_own]
        for spelling_class, n_tokens, n_words in class_totals:
            if spelling_class is not None:
                symbol_counts[vocab_config.own_symbols + spelling_class] = n_tokens
                pseudocounts[vocab_config.own_symbols + spelling_class] += n_words
        network = fit_network(
            _count_trigrams(texts, vocab), NoiseDistribution(symbol_counts), training
        )
        scorer = _Scorer(vocab, network, np.log10(symbol_counts + pseudocounts))
        n_tokens, n_distinct = (sum(row[i] for row in class_totals) for i in (1, 2))
        return cls(word_counts, n_tokens, n_distinct, scorer)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

        `score` is the log10 probability of the text under the model, and `base_score` is the same
        under an add-one unigram baseline. A null or empty text contains only the end token. Each
        row is scored independently and without truncation, even if its id is null or duplicated.
        Other columns are ignored, and empty input produces empty output.
        """
        scorer_bc = broadcast_object(docs.sparkSession, self.scorer)
        partial_sums = map_slices(
            docs.select(
                text_or_empty(text_col).alias("text"),
                quoted_col(id_col).cast("bigint").alias("id"),
            ),
            lambda texts, ids: [ids, *scorer_bc.value.partial_sums(texts)],
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double,"
            " log_symbols double, rare array<string>",
        )
        partial_sums = stored(
            partial_sums.withColumn("row", monotonically_increasing_id())
        )
        rare_df = partial_sums.select("row", explode("rare").alias("word"))
        rare_df = rare_df.join(self.counts.hint("shuffle_hash"), "word").groupBy("row")
        rare_df = rare_df.agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("logs")
        )
        log_counts = col("log_counts") + coalesce("logs", lit(0.0))
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        scored_df = partial_sums.join(rare_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_symbols")).alias("score"),
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(texts: pa.Array) -> list:
        codes, dictionary, _ = _tokenize(texts)
        return [dictionary, _spelling_classes(dictionary), np.bincount(codes)]

    partial_counts = map_slices(
        texts, count_batch, "word string, spelling int, n bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.max("spelling").alias("spelling"), F.sum("n").alias("n")
    )


def _build_vocabulary(word_counts: DataFrame, config: VocabularyConfig) -> _Vocabulary:
    top_words = word_counts.orderBy(col("word") != END_TOKEN, desc("n"), "word").limit(
        config.own_symbols
    )
    shortlist = {END_TOKEN: 0} | dict(top_words.select("word", "n").collect())
    short_words = word_counts.where(
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    ).select("word", "n")
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    histogram = sorted(short_words.groupBy("n").count().collect(), reverse=True)
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    n_bins = len(
        list(
            takewhile(
                lambda n_words: n_words <= config.broadcast_words, cumulative_words
            )
        )
    )
    frequent_words = short_words.where(
        col("n") >= histogram[n_bins - 1][0] if n_bins else lit(False)
    )
    frequent_words = frequent_words.toArrow()
    # Shortlist words may appear twice; lookups return the first index.
    words = pa.array(
        [*shortlist, *frequent_words["word"].to_numpy()], pa.large_string()
    )
    counts = np.concatenate([list(shortlist.values()), frequent_words["n"].to_numpy()])
    return _Vocabulary(config, words, counts, len(shortlist))


def _count_trigrams(texts: DataFrame, vocab: _Vocabulary) -> DataFrame:
    """Count the occurrences of each observed `trigram` (context plus symbol) across all texts."""
    vocab_bc = broadcast_object(texts.sparkSession, vocab)
    trigram_shape = [vocab.shape.n_symbols] * 3

    def count_batch(texts: pa.Array) -> list:
        codes, dictionary, _ = _tokenize(texts)
        symbols = vocab_bc.value.look_up(dictionary)[1][codes]
        trigrams = np.ravel_multi_index(
            (*get_trigram_contexts(symbols), symbols), trigram_shape
        )
        return list(np.unique(trigrams, return_counts=True))

    partial_counts = map_slices(texts, count_batch, "trigram bigint, n bigint")
    return partial_counts.groupBy("trigram").agg(F.sum("n").alias("n"))
