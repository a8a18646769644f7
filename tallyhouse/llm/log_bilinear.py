"""NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007; trained as in Mnih and Teh, 2012).

The context embeddings are multiplied by per-position matrices and summed to give a predicted embedding. A token's
score is the dot product of its output embedding with that prediction, plus its bias and its log frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.words import factorize

BATCH_TOKENS = 1024
# Number of tokens that share one set of noise samples, so the noise can be scored with matrix multiplications.
_TOKENS_PER_DRAW = 32
_CONTEXTS_PER_PRODUCT = 256


@dataclass(frozen=True)
class LogBilinear:
    """A model with vocabulary size ``len(frequencies)``. Weights are one flat vector so that models can be averaged."""

    frequencies: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution."""
        n_weights = len(frequencies) * (2 * dimensions + 1) + context * dimensions**2
        model = cls(frequencies, context, dimensions, np.zeros(n_weights, np.float32))
        input_emb, projection, _, _ = model._parts()
        input_emb[:] = np.random.default_rng(0).normal(0, 0.1, input_emb.shape)
        projection[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        return model

    def _parts(self) -> tuple[np.ndarray, ...]:
        """Return views of the weights: input embeddings, stacked position matrices, output embeddings and biases."""
        vocab_size = len(self.frequencies)
        matrix = self.weights[:-vocab_size].reshape(-1, self.dimensions)
        return (
            matrix[:vocab_size],
            matrix[vocab_size:-vocab_size],
            matrix[-vocab_size:],
            self.weights[-vocab_size:],
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, computing the softmax normalizer once per distinct context."""
        input_emb, projection, output_emb, biases = self._parts()
        context_ids, unique_indices = factorize(
            np.ravel_multi_index(contexts.T, [len(biases)] * self.context)
        )
        predicted = (
            input_emb.take(contexts[unique_indices], axis=0).reshape(
                len(unique_indices), -1
            )
            @ projection
        )
        predicted = np.column_stack([predicted, np.ones(len(predicted), np.float32)])
        output_emb = np.column_stack(
            [output_emb, biases + np.log(self.frequencies).astype(np.float32)]
        )
        log_normalizers = np.empty(len(predicted))
        for start in range(0, len(predicted), _CONTEXTS_PER_PRODUCT):
            block = slice(start, start + _CONTEXTS_PER_PRODUCT)
            scores = output_emb @ predicted[block].T
            max_scores = scores.max(axis=0)
            scores -= max_scores
            log_normalizers[block] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=0)
            )
        scores = np.einsum(
            "td,td->t",
            predicted.take(context_ids, axis=0),
            output_emb.take(targets, axis=0),
        )
        return scores - log_normalizers[context_ids]

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying targets against unigram noise samples.

        The targets are split into equal groups, each sharing one row of ``noise``.
        """
        input_emb, projection, output_emb, biases = self._parts()
        n_draws, n_samples = noise.shape
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_emb @ projection
        predicted_by_draw = predicted.reshape(n_draws, -1, self.dimensions)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)

        def nce_posterior(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(n_samples))))

        target_errors = (
            nce_posterior(
                np.einsum("td,td->t", predicted, target_emb) + biases[targets]
            )[:, None]
            - 1
        )
        noise_errors = nce_posterior(
            predicted_by_draw @ noise_emb.transpose(0, 2, 1) + biases[noise][:, None, :]
        )
        grad_predicted = target_errors * target_emb + (
            noise_errors @ noise_emb
        ).reshape(predicted.shape)
        grad_noise = noise_errors.transpose(0, 2, 1) @ predicted_by_draw
        return np.concatenate(
            [
                self._sum_by_symbol(contexts, grad_predicted @ projection.T),
                (context_emb.T @ grad_predicted).ravel(),
                self._sum_by_symbol(targets, target_errors * predicted)
                + self._sum_by_symbol(noise, grad_noise),
                self._sum_by_symbol(targets, target_errors)
                + self._sum_by_symbol(noise, noise_errors.sum(axis=1)),
            ],
            dtype=np.float32,
        )

    def _sum_by_symbol(self, symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
        width = values.size // symbols.size
        flat_indices = np.arange(len(self.frequencies) * width).reshape(-1, width)
        return np.bincount(
            flat_indices.take(symbols, axis=0).ravel(),
            values.ravel(),
            flat_indices.size,
        )


class Trainer:
    """Trains a copy of a model using noise-contrastive estimation (NCE) and AdaGrad."""

    def __init__(self, model: LogBilinear, noise_samples: int, learning_rate: float):
        self.model = LogBilinear(
            model.frequencies, model.context, model.dimensions, model.weights.copy()
        )
        self.noise_samples = noise_samples
        self.learning_rate = learning_rate
        self.tokens_seen = 0
        self._squares = np.ones_like(model.weights)

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the given tokens in shuffled mini-batches."""
        order = rng.permutation(len(targets))
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            n_draws = len(batch) // np.gcd(len(batch), _TOKENS_PER_DRAW)
            noise = rng.choice(
                len(self.model.frequencies),
                (n_draws, self.noise_samples),
                p=self.model.frequencies,
            )
            gradient = self.model.gradient(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            self._squares += gradient * gradient
            self.model.weights[:] -= (
                self.learning_rate * gradient / np.sqrt(self._squares)
            )
        self.tokens_seen += len(targets)
