"""Score text toxicity with a weighted lexicon, and train the lexicon on labelled texts."""

import math
from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, xxhash64

from sensorgrid.llm.folding import TextNormalizer
from sensorgrid.llm.jaccard import JaccardConfig
from sensorgrid.llm.lexicon import (
    ENGLISH_LEXICON,
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    term_densities,
    sigmoid,
)
from sensorgrid.llm.steps import (
    hash_sample,
    map_slices,
    with_positional_names,
    quoted_col,
    stored,
    text_or_empty,
    with_computed_columns,
)
from sensorgrid.llm.words import Words
from sensorgrid.runtime import broadcast_object, log_metrics, scratch_scope

SAMPLE_PER_CLASS = 15_000
TOXICITY_THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6)
# Minimum ratio of a candidate term's relative document frequency in toxic versus clean texts.
_MIN_LIFT = 5
_CANDIDATES_PER_ROUND = 2000
# A high-confidence candidate starts at this weight instead of 0. To qualify, at least 90% of its
# texts must be toxic, and the probability of its counts arising by chance must be at most e^-8.
_SURE_WEIGHT = 10.0
_SURE_SHARE = 0.9
_SURE_NATS = 8
_FIT_STEPS = 400
_PENALTY = 0.1


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity` (0 to 1) and `n_toxic_terms`, replacing existing columns with those names.

    The score depends only on the row's full text. Null and empty texts are scored from the
    lexicon's bias alone. All rows, including duplicates and very long texts, are scored
    independently without a shuffle. Other columns pass through. Empty input produces no rows.
    """
    matcher = broadcast_object(
        docs.sparkSession, LexiconMatcher(lexicon, TextNormalizer())
    )
    return with_computed_columns(
        docs,
        [text_col],
        lambda texts: matcher.value.scores(texts),
        "toxicity double, n_toxic_terms bigint",
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose toxicity is below `threshold`, leaving all columns unchanged."""
    renamed_df = with_positional_names(docs)
    scored_df = score_toxicity(
        renamed_df, lexicon, renamed_df.columns[docs.columns.index(text_col)]
    )
    return (
        scored_df.where(col("toxicity") < threshold)
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = ENGLISH_LEXICON,
    sample_per_class: int = SAMPLE_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend a lexicon and fit its term weights using `labels` (`doc_id`, `toxic` as 0 or 1).

    Training uses up to `sample_per_class` documents per class, sampled by a hash of their IDs.
    Words and stems that are predictive of the current false negatives become candidate terms.
    Sparse logistic regression keeps high-confidence candidates unless they worsen the fit, and
    other candidates only if they improve it. This repeats, best candidates first, until false
    negatives stop decreasing or the false negative rate is at most 1%.

    Label rows containing a null are ignored, and an ID with conflicting labels is treated as toxic.
    Texts are deduplicated by their minimum shingle, which removes exact duplicates and most
    near-duplicates. If either class is missing, `initial_lexicon` is returned. A text with no
    matching terms never reaches `TOXICITY_THRESHOLD`.
    """
    lexicon = initial_lexicon
    priors = dict(initial_lexicon.weights)
    normalizer = TextNormalizer()
    with scratch_scope():
        sample_df = stored(
            _sample_labelled_docs(docs, labels, sample_per_class, id_col, text_col)
        )
        class_sizes = dict(sample_df.groupBy("toxic").count().collect())
        n_missed = class_sizes.get(True, 0)
        while len(class_sizes) == 2:
            candidates = _find_candidate_terms(
                sample_df, class_sizes, lexicon, normalizer
            )
            if not candidates:
                break
            priors |= candidates
            expanded = replace(lexicon, weights={**candidates, **lexicon.weights})
            prev_n_missed, (lexicon, n_missed) = n_missed, _refit_weights(
                sample_df, expanded, priors, normalizer
            )
            if not class_sizes[True] // 100 < n_missed < prev_n_missed:
                break
    log_metrics(
        "lexicon",
        terms=len(lexicon.weights),
        texts=sum(class_sizes.values()),
        missed=n_missed,
    )
    return lexicon


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_df, clean_df = (
        hash_sample(valid_labels.where(condition), "doc_id", sample_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts_df = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    labelled_docs = texts_df.join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    ).groupBy("doc_id", "toxic")
    labelled_docs = labelled_docs.agg(F.max("text").alias("text"))

    def compute_min_shingle(texts: pa.Array) -> list:
        return [
            [shingles[:1].sum() for shingles in JaccardConfig().shingle_sets(texts)]
        ]

    shingled_df = with_computed_columns(
        labelled_docs, ["text"], compute_min_shingle, "shingle bigint"
    )
    return shingled_df.groupBy("shingle", "toxic").agg(F.max("text").alias("text"))[
        "text", "toxic"
    ]


def _find_candidate_terms(
    sample_df: DataFrame,
    class_sizes: dict[bool, int],
    lexicon: Lexicon,
    normalizer: TextNormalizer,
) -> dict[str, float]:
    """Return the new words and stems most predictive of false negatives, with initial weights."""
    broadcast = broadcast_object(
        sample_df.sparkSession, (LexiconMatcher(lexicon, normalizer), normalizer)
    )

    def count_doc_frequencies(texts: pa.Array, is_toxic: pa.Array) -> list:
        matcher, normalizer = broadcast.value
        is_toxic = is_toxic.to_numpy(zero_copy_only=False)
        is_missed = is_toxic & (matcher.scores(texts)[0] < TOXICITY_THRESHOLD)
        words = Words.of(pa.array(normalizer.fold(texts), pa.large_string()))
        codes, vocabulary = words.encoded()
        forms = [vocabulary.cast(pa.string())]
        forms += [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(forms[0], 0, length), STEM_WILDCARD, ""
            )
            for length in _STEM_LENGTHS
        ]
        terms = pa.concat_arrays(forms).dictionary_encode()
        occurrences = (
            terms.indices.to_numpy().reshape(len(forms), -1)[:, codes].astype(np.int64)
        )
        occurrences = np.sort(occurrences * len(texts) + words.owners, axis=None)
        term_idx, text_idx = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], len(texts)
        )
        n_terms = len(terms.dictionary)
        doc_counts = [
            np.bincount(term_idx[mask[text_idx]], minlength=n_terms)
            for mask in (is_toxic, is_missed)
        ]
        return [
            terms.dictionary,
            *doc_counts,
            np.bincount(term_idx, minlength=n_terms) - doc_counts[0],
        ]

    def sum_col(name: str) -> Column:
        return F.sum(name).alias(name)

    counts_df = map_slices(
        sample_df,
        count_doc_frequencies,
        "term string, toxic int, missed int, clean int",
    )
    terms_df = counts_df.groupBy("term").agg(
        sum_col("toxic"), sum_col("missed"), sum_col("clean")
    )
    lift = (col("toxic") / class_sizes[True]) / (
        (col("clean") + 0.5) / class_sizes[False]
    )
    candidates_df = terms_df.where(
        (col("toxic") > 1) & (col("missed") > 0) & (lift >= _MIN_LIFT)
    )
    ranked_df = candidates_df.orderBy(desc(col("missed") * log(lift)), desc("term"))
    top_terms = ranked_df.limit(_CANDIDATES_PER_ROUND + len(lexicon.weights)).collect()
    new_terms = [
        row
        for row in _drop_redundant_stems(top_terms)
        if row.term not in lexicon.weights
    ]
    toxic_fraction = class_sizes[True] / sum(class_sizes.values())
    return {
        row.term: _initial_weight(row.toxic, row.clean, toxic_fraction)
        for row in new_terms
    }


def _drop_redundant_stems(terms: list[Row]) -> list[Row]:
    """Drop stems that occur in no more toxic texts than one of the longer terms they match.

    In that case the labels give no evidence that the stem's other words are toxic. For example,
    'pathetic' says nothing about 'path'.
    """
    redundant_stems = {
        (stem, row.toxic)
        for row in terms
        for length in _STEM_LENGTHS
        if (stem := row.term.removesuffix(STEM_WILDCARD)[:length] + STEM_WILDCARD)
        != row.term
    }
    return [row for row in terms if (row.term, row.toxic) not in redundant_stems]


def _initial_weight(n_toxic: int, n_clean: int, toxic_fraction: float) -> float:
    null_log_prob = math.log(math.comb(n_toxic + n_clean, n_clean))
    null_log_prob += n_toxic * math.log(toxic_fraction) + n_clean * math.log(
        1 - toxic_fraction
    )
    is_high_confidence = null_log_prob <= -_SURE_NATS and n_toxic >= _SURE_SHARE * (
        n_toxic + n_clean
    )
    return _SURE_WEIGHT if is_high_confidence else 0.0


def _refit_weights(
    sample_df: DataFrame,
    lexicon: Lexicon,
    priors: Mapping[str, float],
    normalizer: TextNormalizer,
) -> tuple[Lexicon, int]:
    """Fit the lexicon to the sample and return it with its false negative count on that sample."""
    matcher = broadcast_object(
        sample_df.sparkSession, LexiconMatcher(lexicon, normalizer)
    )

    def count(texts: pa.Array, *passthrough_cols: pa.Array) -> list:
        n_words, hits = matcher.value.count(texts)
        return [
            *passthrough_cols,
            n_words,
            [list(row) for row in hits],
            [list(row.values()) for row in hits],
        ]

    schema = "toxic boolean, order bigint, n_words bigint, terms array<int>, counts array<int>"
    features = map_slices(
        sample_df.withColumn("order", xxhash64("text")), count, schema
    )
    features = features.toArrow().sort_by("order").combine_chunks()
    text_idx = pc.list_parent_indices(features["terms"]).to_numpy()
    term_idx, count = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "counts")
    )
    is_toxic = features["toxic"].to_numpy()
    prior_weights = np.array([priors[term] for term in lexicon.weights])
    densities = term_densities(count, features["n_words"].to_numpy()[text_idx])
    weights, bias, log_odds = _fit_sparse_logistic(
        text_idx, term_idx, densities, is_toxic, prior_weights
    )
    nonzero_weights = {
        term: float(weight)
        for term, weight in zip(lexicon.weights, weights)
        if weight > 0
    }
    return replace(lexicon, weights=nonzero_weights, bias=bias), int(
        (is_toxic & (log_odds < 0)).sum()
    )


def _fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit logistic regression to a sparse COO matrix by greedy coordinate descent.

    Return non-negative weights, a negative bias and per-row log-odds. An L1 penalty shrinks the
    weights towards the priors. Each step updates only the weight that reduces the loss most, so a
    term that explains many texts is selected before terms that merely co-occur with it.
    """
    weights, bias = priors.copy(), -2.0
    log_odds = bias + np.bincount(rows, values * weights[columns], len(labels))
    for _ in range(_FIT_STEPS):
        probs = sigmoid(log_odds)
        error = probs - labels
        variance = probs * (1 - probs)
        gradient = np.bincount(columns, values * error[rows], len(weights))
        hessian_diag = (
            np.bincount(columns, values**2 * variance[rows], len(weights)) + 1e-3
        )
        proposal = weights - gradient / hessian_diag - priors
        proposal = priors + np.sign(proposal) * np.maximum(
            np.abs(proposal) - _PENALTY / hessian_diag, 0
        )
        step = np.clip(np.maximum(proposal, 0) - weights, -1, 1)
        penalty_delta = _PENALTY * (
            np.abs(weights + step - priors) - np.abs(weights - priors)
        )
        best_col = np.argmin(
            step * gradient + step**2 * hessian_diag / 2 + penalty_delta
        )
        weights[best_col] += step[best_col]
        col_mask = columns == best_col
        log_odds[rows[col_mask]] += step[best_col] * values[col_mask]
        bias_step = min(
            np.clip(-error.sum() / (variance.sum() + 1), -0.5, 0.5), -1 - bias
        )
        bias = bias + bias_step
        log_odds = log_odds + bias_step
    return weights, float(bias), log_odds
