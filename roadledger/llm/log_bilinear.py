"""A log-bilinear language model (Mnih and Hinton, ICML 2007) over a fixed vocabulary.

The predicted embedding is the sum of the two preceding symbols' embeddings, each multiplied by its position
matrix. A symbol's logit is its bias plus the dot product of that prediction with its output embedding.
"""

from typing import NamedTuple

import numpy as np

_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.05
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0
_CONTEXTS_PER_MATMUL = 256


class Parameters(NamedTuple):
    """Model weights: ``inputs`` and ``outputs`` have shape ``[dimension, symbol]``; ``positions`` holds two matrices."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, embedding_dim: int) -> "Parameters":
        """Initialize the parameters to approximate the unigram distribution."""
        inputs, outputs = np.random.default_rng(0).normal(
            0, 0.05, (2, embedding_dim, len(frequencies))
        )
        positions = np.stack([np.eye(embedding_dim)] * 2)
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, positions, outputs, np.log(frequencies))
            )
        )


class Trainer:
    """Trains the model with noise-contrastive estimation (NCE; Mnih and Teh, ICML 2012) and Adagrad.

    The model learns to distinguish observed symbols from unigram noise samples, which avoids summing over the
    vocabulary. All examples in a batch share the noise samples, so one matrix multiplication scores them.
    """

    def __init__(self, parameters: Parameters, frequencies: np.ndarray, seed: int):
        self.parameters = Parameters(*(param.copy() for param in parameters))
        self._squares = [
            np.full_like(param, _ADAGRAD_INITIAL_ACCUMULATOR) for param in parameters
        ]
        self._cumulative = np.cumsum(frequencies)
        self._log_noise = np.log(_NOISE_SAMPLES * frequencies).astype(np.float32)
        self._random = np.random.default_rng(seed)

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training step on ``targets`` and their ``contexts`` of shape ``[position, example]``."""
        quantiles = (
            np.arange(_NOISE_SAMPLES) + self._random.random(_NOISE_SAMPLES)
        ) / _NOISE_SAMPLES
        noise = np.searchsorted(self._cumulative, quantiles * self._cumulative[-1])
        for param, accumulator, gradient in zip(
            self.parameters, self._squares, self.gradients(contexts, targets, noise)
        ):
            accumulator += gradient * gradient
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> Parameters:
        """Compute the gradient of the NCE log-likelihood, with ``targets`` as positives and ``noise`` as negatives."""
        inputs, positions, outputs, biases = self.parameters
        offsets = biases - self._log_noise
        vocab_size = len(biases)
        context_vectors = [inputs.take(context, axis=1) for context in contexts]
        predicted = (
            positions[0] @ context_vectors[0] + positions[1] @ context_vectors[1]
        )
        target_vectors = outputs.take(targets, axis=1)
        noise_vectors = outputs[:, noise]
        target_grad = _sigmoid(
            -np.einsum("de,de->e", predicted, target_vectors) - offsets[targets]
        )
        noise_grad = -_sigmoid(noise_vectors.T @ predicted + offsets[noise, None])

        prediction_grad = target_vectors * target_grad + noise_vectors @ noise_grad
        input_grad = np.hstack([matrix.T @ prediction_grad for matrix in positions])
        output_ids = np.concatenate([targets, noise])
        return Parameters(
            inputs=_sum_by_symbol(contexts.ravel(), input_grad, vocab_size),
            positions=np.stack(
                [prediction_grad @ vectors.T for vectors in context_vectors]
            ),
            outputs=_sum_by_symbol(
                output_ids,
                np.hstack([predicted * target_grad, predicted @ noise_grad.T]),
                vocab_size,
            ),
            biases=_sum_by_symbol(
                output_ids,
                [np.concatenate([target_grad, noise_grad.sum(axis=1)])],
                vocab_size,
            )[0],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _sum_by_symbol(
    symbols: np.ndarray, rows: np.ndarray | list, vocab_size: int
) -> np.ndarray:
    return np.array([np.bincount(symbols, row, vocab_size) for row in rows], np.float32)


class Scorer:
    """Computes exactly normalised log-probabilities.

    An exponentiated logit factorizes into one term per position. The softmax denominators of all contexts are
    therefore the product of two factor matrices, and are precomputed once instead of per token.
    """

    def __init__(self, parameters: Parameters):
        self._predictions = np.ascontiguousarray(
            (parameters.positions @ parameters.inputs).transpose(0, 2, 1)
        )
        self._outputs = np.ascontiguousarray(parameters.outputs.T)
        self._biases = parameters.biases
        near_factors, near_max_logits = self._factors(
            self._predictions[1], self._biases
        )
        self._log_sums = np.empty((len(self._biases),) * 2, np.float32)
        for start in range(0, len(self._biases), _CONTEXTS_PER_MATMUL):
            batch = slice(start, start + _CONTEXTS_PER_MATMUL)
            far_factors, far_max_logits = self._factors(self._predictions[0, batch], 0)
            self._log_sums[batch] = (
                np.log(far_factors @ near_factors.T)
                + far_max_logits
                + near_max_logits.T
            )

    def _factors(
        self, predictions: np.ndarray, biases: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = predictions @ self._outputs.T + biases
        max_logits = logits.max(axis=1, keepdims=True)
        return np.exp(logits - max_logits, dtype=np.float64), max_logits

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability given its context."""
        far_ids, near_ids = contexts
        predicted = self._predictions[0].take(far_ids, axis=0) + self._predictions[
            1
        ].take(near_ids, axis=0)
        logits = (
            np.einsum("ed,ed->e", predicted, self._outputs.take(targets, axis=0))
            + self._biases[targets]
        )
        return np.minimum(logits - self._log_sums[far_ids, near_ids], 0)
