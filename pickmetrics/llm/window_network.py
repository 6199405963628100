"""A small neural network that predicts a word from its left and right context.

The context embeddings feed one hidden layer (Bengio et al., 2003). The output is a hierarchical
softmax over the digits of the word ID: each digit's softmax combines the network's logits with a
prior, the corpus frequency of that digit given the preceding ones. This yields a normalized
distribution over the whole vocabulary at a tiny fraction of a full softmax's cost. With zero output
weights it reduces to the unigram model.
"""

import numpy as np

CONTEXT_RADIUS = 2
DIGITS, BASE = 3, 32
VOCABULARY_SIZE = BASE**DIGITS
# Token ID used to pad positions beyond either end of a text.
PADDING_ID = VOCABULARY_SIZE

_EMBEDDING, _HIDDEN = 12, 32
_WEIGHT_SHAPES = (
    (PADDING_ID + 1, _EMBEDDING),
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    (_HIDDEN, DIGITS * BASE),
)
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_BATCH_SIZE = 1024
_RATE, _EMBEDDING_RATE = 0.05, 0.3


def initialize_weights() -> np.ndarray:
    """Return a flat vector of small random weights, with zeros for the output layer."""
    rng = np.random.default_rng(0)
    embedding_shape, hidden_shape, output_shape = _WEIGHT_SHAPES
    layers = (
        rng.normal(0, 0.3, embedding_shape),
        rng.normal(0, 0.15, hidden_shape),
        np.zeros(output_shape),
    )
    return np.concatenate([layer.ravel() for layer in layers]).astype(np.float32)


class WindowNetwork:
    """A context-window model built from flat ``weights`` and corpus ``word_counts`` by word ID."""

    def __init__(self, weights: np.ndarray, word_counts: np.ndarray) -> None:
        self.weights = weights.copy()
        layers = np.split(
            self.weights, np.cumsum([np.prod(shape) for shape in _WEIGHT_SHAPES])
        )
        self._embeddings, self._hidden, self._output = map(
            np.reshape, layers, _WEIGHT_SHAPES
        )
        self._squares = [np.zeros_like(self._hidden), np.zeros_like(self._output)]

        word_probs = np.pad(
            word_counts / word_counts.sum(), (0, VOCABULARY_SIZE - len(word_counts))
        )
        prefixes = np.arange(VOCABULARY_SIZE // BASE)
        digit_probs = [
            word_probs.reshape(BASE**i, BASE, -1).sum(axis=2) for i in range(DIGITS)
        ]
        priors = [
            table[prefixes // BASE ** (DIGITS - 1 - i)]
            for i, table in enumerate(digit_probs)
        ]
        self._priors = np.concatenate(priors, axis=1).astype(np.float32)
        digits = np.unravel_index(np.arange(VOCABULARY_SIZE), (BASE,) * DIGITS)
        self._columns = np.column_stack(digits) + BASE * np.arange(DIGITS)
        # Frequent words get many updates per batch, so they need a lower learning rate.
        expected_counts = _BATCH_SIZE * np.append(word_probs, 0.01)
        self._embedding_rates = (
            _EMBEDDING_RATE / (1 + expected_counts) ** 0.75
        ).astype(np.float32)

    def log_chances(
        self, token_ids: np.ndarray, target_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the word at each of ``target_indices`` in ``token_ids``."""
        log_probs = np.empty(len(target_indices))
        for start in range(0, len(target_indices), _BATCH_SIZE):
            batch = target_indices[start : start + _BATCH_SIZE]
            context_ids = token_ids[batch[:, None] + _CONTEXT_OFFSETS]
            *_, scores, normalizers, label_indices = self._forward(
                context_ids, token_ids[batch]
            )
            probs = scores.ravel().take(label_indices) / normalizers
            log_probs[start : start + _BATCH_SIZE] = np.log(probs).reshape(
                -1, DIGITS
            ) @ np.ones(DIGITS)
        return log_probs

    def learn(self, token_ids: np.ndarray, target_indices: np.ndarray) -> None:
        """Run one epoch of gradient descent, using strided mini-batches to mix the texts."""
        num_batches = -(-len(target_indices) // _BATCH_SIZE)
        layers = (self._hidden, self._output)
        for offset in range(num_batches):
            batch = target_indices[offset::num_batches]
            context_ids = token_ids[batch[:, None] + _CONTEXT_OFFSETS]
            embedding_grad, *layer_grads = self.gradients(context_ids, token_ids[batch])
            for layer, grad, squared_grad_sum in zip(
                layers, layer_grads, self._squares
            ):
                squared_grad_sum += grad * grad
                layer -= _RATE * grad / np.sqrt(squared_grad_sum + 1)
            embedding_grad *= self._embedding_rates.take(context_ids.ravel())[:, None]
            weight_indices = context_ids.reshape(-1, 1) * _EMBEDDING + np.arange(
                _EMBEDDING
            )
            np.subtract.at(self.weights, weight_indices.ravel(), embedding_grad.ravel())

    def gradients(
        self, context_ids: np.ndarray, target_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return negative log-likelihood gradients for each context embedding and both layers."""
        embedded, hidden, scores, normalizers, label_indices = self._forward(
            context_ids, target_ids
        )
        logit_grad = scores.reshape(-1, BASE) / normalizers[:, None]
        logit_grad.ravel()[label_indices] -= 1
        logit_grad = logit_grad.reshape(scores.shape)
        hidden_grad = (logit_grad @ self._output.T) * (1 - hidden * hidden)
        embedding_grad = (hidden_grad @ self._hidden.T).reshape(-1, _EMBEDDING)
        return embedding_grad, embedded.T @ hidden_grad, hidden.T @ logit_grad

    def _forward(
        self, context_ids: np.ndarray, target_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embedded = self._embeddings.take(context_ids, axis=0).reshape(
            len(target_ids), -1
        )
        hidden = np.tanh(embedded @ self._hidden)
        scores = hidden @ self._output
        np.exp(scores, out=scores)
        scores *= self._priors.take(target_ids // BASE, axis=0)
        normalizers = scores.reshape(-1, BASE) @ np.ones(BASE, np.float32)
        label_indices = (
            self._columns.take(target_ids, axis=0)
            + np.arange(0, scores.size, DIGITS * BASE)[:, None]
        )
        return embedded, hidden, scores, normalizers, label_indices.ravel()
