"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

See Mnih and Hinton (2007) for the model, and Mnih and Teh (2012) for the training method.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MIN_BATCH_SIZE = 2**14
_WARM_UP_STEPS = 8
_STEPS_PER_NORMALISER = 8
_NOISE_TABLE_SIZE = 2**18
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    `noise_ratio` is the number of noise samples per observed symbol. `prior` is the precision of a
    Gaussian prior on the embeddings, whose effect shrinks as the corpus grows. Each of the `rounds`
    is a full pass over the trigrams, in shards of about `shard_trigrams` trained for `steps` steps.
    """

    dimensions: int = 32
    noise_ratio: int = 10
    prior: float = 20.0
    rounds: int = 3
    steps: int = 64
    learning_rate: float = 0.04
    shard_trigrams: int = 2**21
    seed: int = 0


class NoiseDistribution:
    """Unigram noise from a sampling table containing every symbol, roughly in proportion to its count."""

    def __init__(self, counts: np.ndarray) -> None:
        self._copies = np.ceil(
            (counts + 1) / (counts + 1).sum() * _NOISE_TABLE_SIZE
        ).astype(np.int64)
        self.shares = self._copies / self._copies.sum()

    def urn(self) -> np.ndarray:
        """Return the sampling table. Uniform draws from it have exactly the probabilities in `shares`."""
        return np.repeat(np.arange(len(self._copies), dtype=np.int32), self._copies)


class LogBilinear:
    """Predicts the next embedding linearly from the previous two and scores symbols by dot product.

    Context arrays have two rows: the symbols at t-1 and at t-2. All parameters are views into the
    flat vector `values`.
    """

    def __init__(self, values: np.ndarray, n_symbols: int, width: int) -> None:
        shapes = (n_symbols, width), (2, width, width), (n_symbols, width), (n_symbols,)
        split_points = np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        params = map(np.reshape, np.split(values, split_points), shapes)
        self.inputs, self.maps, self.outputs, self.biases = params
        self.values = values
        self._under_prior = slice(split_points[2])

    @classmethod
    def initial(
        cls, noise: NoiseDistribution, training: TrainingConfig
    ) -> "LogBilinear":
        """Initialize with small random embeddings and biases that approximate the noise distribution."""
        n_symbols = len(noise.shares)
        width = training.dimensions
        inputs, outputs = np.random.default_rng(training.seed).normal(
            0, 0.1, (2, n_symbols, width)
        )
        params = inputs, [np.eye(width)] * 2, outputs, np.log(noise.shares)
        return cls(
            np.concatenate(params, axis=None, dtype=np.float32), n_symbols, width
        )

    def with_values(self, values: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with the given parameters."""
        return LogBilinear(values, *self.inputs.shape)

    def gradient(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        weights: np.ndarray,
        noise: NoiseDistribution,
        log_normalisers: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the weighted NCE loss with respect to `values`.

        The first row of `symbols` holds the observed targets for `contexts`; the rest are noise
        samples. `log_normalisers` from an earlier step are constants, avoiding a sum over all symbols.
        """
        projected = self.inputs @ self.maps
        n_symbols = len(self.biases)
        scores = projected @ self.outputs.T
        scores[0] += self.biases - np.log((len(symbols) - 1) * noise.shares).astype(
            scores.dtype
        )
        flat_indices = contexts[:, None] * n_symbols + symbols
        log_odds = (
            scores[0].take(flat_indices[0])
            + scores[1].take(flat_indices[1])
            - log_normalisers[*contexts]
        )
        errors = 0.5 + 0.5 * np.tanh(0.5 * log_odds)
        errors[0] -= 1
        errors *= weights
        d_scores = np.zeros_like(scores)
        for position_grad, position_indices in zip(d_scores, flat_indices):
            np.add.at(position_grad.ravel(), position_indices.ravel(), errors.ravel())
        d_projected = d_scores @ self.outputs
        d_inputs = (d_projected @ self.maps.mT).sum(axis=0)
        d_outputs = (d_scores.mT @ projected).sum(axis=0)
        grads = (
            d_inputs,
            self.inputs.T @ d_projected,
            d_outputs,
            d_scores[0].sum(axis=0),
        )
        return np.concatenate(grads, axis=None)

    def trained(
        self,
        trigrams: np.ndarray,
        weights: np.ndarray,
        noise: NoiseDistribution,
        training: TrainingConfig,
        n_tokens: int,
        round_and_shard: tuple[int, int],
    ) -> "LogBilinear":
        """Return a copy of the model trained for one round on one shard of a corpus of `n_tokens`.

        `trigrams` are flat indices into a 3-D array with axes (t-1, t-2, target). Each is used at
        least once. `round_and_shard` seeds the random number generator.
        """
        model = self.with_values(self.values.copy())
        noise_table = noise.urn()
        rng = np.random.default_rng([training.seed, *round_and_shard])
        order = rng.permutation(len(trigrams))
        moments = np.zeros((2, len(self.values)))
        # Repeat small shards to fill a batch, which gives each trigram more noise samples.
        order = np.tile(order, math.ceil(_MIN_BATCH_SIZE / len(order)))
        n_batches = min(training.steps, len(order) // _MIN_BATCH_SIZE)
        for step in range(training.steps):
            if step % _STEPS_PER_NORMALISER == 0:
                log_normalisers = _compute_log_normalisers(model._scores())
            batch = np.sort(order[step % n_batches :: n_batches])
            *contexts, targets = np.unravel_index(
                trigrams[batch], [len(self.biases)] * 3
            )
            noise_samples = noise_table.take(
                rng.integers(len(noise_table), size=(training.noise_ratio, len(batch)))
            )
            symbols = np.vstack([targets, noise_samples])
            batch_weights = weights[batch] / weights[batch].sum()
            grad = model.gradient(
                np.stack(contexts), symbols, batch_weights, noise, log_normalisers
            )
            grad[self._under_prior] += (
                training.prior / n_tokens * model.values[self._under_prior]
            )
            lr_decay = (
                1 - (round_and_shard[0] + step / training.steps) / training.rounds
            )
            lr = training.learning_rate * lr_decay * min(1, (step + 1) / _WARM_UP_STEPS)
            model.values -= lr * _adam_direction(moments, grad, step + 1)
        return model

    def _scores(self) -> np.ndarray:
        """Return each context position's contribution (t-1, then t-2) to every target's score."""
        scores = self.inputs @ self.maps @ self.outputs.T
        scores[0] += self.biases
        return scores

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self._scores()
        return *scores, _compute_log_normalisers(scores)

    def log10_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given its context, normalised over all symbols."""
        (prev1_scores, prev2_scores, log_normalisers), (prev1, prev2) = (
            self._tables,
            contexts,
        )
        log_probs = (
            prev1_scores[prev1, symbols]
            + prev2_scores[prev2, symbols]
            - log_normalisers[prev1, prev2]
        )
        return log_probs.astype(np.float64) / np.log(10)


def _compute_log_normalisers(scores: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp of the scores over all targets, for every pair of context symbols.

    Exponentiated scores factorize by context position, so one matrix product gives all the sums.
    """
    max_scores = scores.max(axis=2, keepdims=True)
    exp_prev1, exp_prev2 = np.exp(scores - max_scores)
    return np.log(exp_prev1 @ exp_prev2.T) + max_scores[0] + max_scores[1].T


def _adam_direction(moments: np.ndarray, grad: np.ndarray, step: int) -> np.ndarray:
    """Update the Adam moment estimates in place and return the bias-corrected update direction."""
    for moment, beta, value in zip(
        moments, _ADAM_BETAS, (grad, np.square(grad, dtype=float))
    ):
        moment += (1 - beta) * (value - moment)
    m_hat, v_hat = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-12)
