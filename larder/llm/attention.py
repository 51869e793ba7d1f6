"""A small causal self-attention network in NumPy, with manual backpropagation.

One attention layer with a learned relative position bias feeds a tanh layer, which predicts the
next token's class with a two-level hierarchical softmax: first the group, then the slot within
it. Each group has a gate that scales the hidden units for the second level.

Texts are split into sliding windows with 50% overlap. Only the second half of each window is
predicted, so every token is scored once and has at least half a window of context.

The matrices are so small that copying them costs as much as multiplying them, so arrays are
updated in place where possible.
"""

from collections.abc import Iterator

import numpy as np

from larder.llm.words import lengths_to_offsets

STRIDE = 16
WINDOW = 2 * STRIDE
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
NUM_GROUPS = 64
SLOTS_PER_GROUP = 16
NUM_CLASSES = NUM_GROUPS * SLOTS_PER_GROUP
BATCH_WINDOWS = 64
LEARNING_RATE = 0.2
MAX_LOGIT = 30.0
PAD_TOKEN_ID = -1
# Query position minus key position; negative for future tokens.
DISTANCES = np.arange(STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
CAUSAL_MASK = (DISTANCES >= 0).astype(np.float32)
BIAS_INDEX = DISTANCES.clip(min=0)
ONES = np.ones(max(WINDOW, NUM_GROUPS, SLOTS_PER_GROUP), np.float32)
ONE_HOT = np.eye(NUM_GROUPS, dtype=np.float32)
# Views an embedding row as a single element, so NumPy copies it as one block.
EMBEDDING_ROW_DTYPE = np.dtype((np.void, EMBEDDING_DIM * np.float32().itemsize))

Weights = dict[str, np.ndarray]


def build_windows(ids: np.ndarray, offsets: np.ndarray, begin: int, end: int) -> tuple:
    """Return sliding windows of `WINDOW` inputs plus the next token, and the count per text.

    Each text is left-padded with `begin`, terminated by `end` and right-padded with `PAD_TOKEN_ID`.
    """
    lengths = np.diff(offsets)
    window_counts = lengths // STRIDE + 1
    block_offsets = lengths_to_offsets(window_counts + 2)
    padded_ids = np.full(block_offsets[-1] * STRIDE, PAD_TOKEN_ID, np.int32)
    for block_start, start, stop in zip(
        (block_offsets * STRIDE).tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        text_start = block_start + STRIDE + 1
        padded_ids[block_start:text_start] = begin
        padded_ids[text_start : text_start + stop - start] = ids[start:stop]
        padded_ids[text_start + stop - start] = end
    window_indices = np.arange(window_counts.sum()) + np.repeat(
        2 * np.arange(len(window_counts)), window_counts
    )
    return (
        np.lib.stride_tricks.sliding_window_view(padded_ids, WINDOW + 1)[
            window_indices * STRIDE
        ],
        window_counts,
    )


def init_weights(vocabulary_size: int, class_priors: np.ndarray) -> Weights:
    """Initialize random weights, with the output biases set to the log class priors."""
    rng = np.random.default_rng(0)
    priors = class_priors.clip(min=1e-12).reshape(NUM_GROUPS, SLOTS_PER_GROUP)
    weights = {
        "embedding": rng.normal(0, 0.1, (vocabulary_size, EMBEDDING_DIM)),
        "query": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, EMBEDDING_DIM)),
        "key": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, EMBEDDING_DIM)),
        "value": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, EMBEDDING_DIM)),
        "distance_bias": np.zeros(WINDOW),
        "hidden": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, HIDDEN_DIM)),
        "group": rng.normal(0, 0.01, (HIDDEN_DIM, NUM_GROUPS)),
        "group_bias": np.log(priors.sum(axis=1)),
        "gate": rng.normal(0, 0.01, (NUM_GROUPS, HIDDEN_DIM)),
        "slot": rng.normal(0, 0.5, (HIDDEN_DIM, SLOTS_PER_GROUP)),
        "slot_bias": np.log(priors),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class WeightedSoftmax:
    """Row-wise softmax of `logits`, weighted by `priors`. `chosen` holds the target indices."""

    def __init__(self, logits: np.ndarray, priors: np.ndarray, chosen: np.ndarray):
        self._odds = _clipped_exp(logits)
        self._odds *= priors
        self._totals = _row_sums(self._odds)
        self._cells = np.arange(0, logits.size, logits.shape[1]) + chosen

    def chances(self) -> np.ndarray:
        return self._odds.take(self._cells) / self._totals

    def slopes(self, mask: np.ndarray) -> np.ndarray:
        """Return the masked log-probability gradients w.r.t. the logits. Consumes `_odds`."""
        grads = self._odds
        del self._odds
        grads *= (mask / -self._totals)[:, None]
        np.add.at(grads.ravel(), self._cells, mask)
        return grads


class Pass:
    """A forward pass over a batch of windows. `classes` maps each token id to its class."""

    def __init__(self, weights: Weights, classes: np.ndarray, windows: np.ndarray):
        self._weights = weights
        target_ids = windows[:, STRIDE + 1 :].ravel()
        self._scored = target_ids != PAD_TOKEN_ID
        self._tokens = np.maximum(windows[:, :WINDOW].astype(np.intp), 0)
        self._context = weights["embedding"].take(self._tokens, axis=0)
        self._current = self._context[:, STRIDE:].reshape(-1, EMBEDDING_DIM)
        # Keys and values are linear, so both projections can be applied on the shorter query side.
        self._queries = _reshape_to_windows(
            self._current @ (weights["query"] @ weights["key"].T)
        )
        self._attention = _clipped_exp(self._queries @ self._context.mT)
        self._attention *= (
            np.exp(weights["distance_bias"]).take(BIAS_INDEX) * CAUSAL_MASK
        )
        self._totals = _row_sums(self._attention.reshape(-1, WINDOW))[:, None]
        self._attended = (self._attention @ self._context).reshape(-1, EMBEDDING_DIM)
        self._attended /= self._totals
        self._mixed = self._attended @ weights["value"]
        self._mixed += self._current
        self._hidden = self._mixed @ weights["hidden"]
        np.tanh(self._hidden, out=self._hidden)

        target_classes = classes.take(target_ids)
        self._groups = target_classes // SLOTS_PER_GROUP
        group_priors = np.exp(weights["group_bias"])
        self._group = WeightedSoftmax(
            self._hidden @ weights["group"], group_priors, self._groups
        )
        self._gates = weights["gate"].take(self._groups, axis=0)
        self._gated = self._hidden * self._gates
        slot_priors = np.exp(weights["slot_bias"]).take(self._groups, axis=0)
        slots = target_classes - SLOTS_PER_GROUP * self._groups
        self._slot = WeightedSoftmax(self._gated @ weights["slot"], slot_priors, slots)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target token's class, or 0 for padding."""
        log_probs = np.log(self._group.chances()) + np.log(self._slot.chances())
        return (log_probs * self._scored).reshape(-1, STRIDE)

    def gradients(self) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Yield (weight name, row indices, gradient) for the total log-likelihood.

        Backpropagation overwrites the activations, so the pass can't be reused afterwards.
        """
        dense_grads = {}
        d_context = self._back_through_attention(
            self._back_through_prediction(dense_grads), dense_grads
        )
        yield from ((name, slice(None), grad) for name, grad in dense_grads.items())
        tokens, inverse = _unique_with_inverse(
            self._tokens.ravel(), len(self._weights["embedding"])
        )
        yield "embedding", tokens, _sum_by_key(
            inverse, d_context.reshape(-1, EMBEDDING_DIM), len(tokens)
        )

    def _back_through_prediction(self, grads: Weights) -> np.ndarray:
        """Return the attention output's gradient, storing later layers' gradients in `grads`."""
        weights = self._weights
        mask = self._scored.astype(np.float32)
        d_slot = self._slot.slopes(mask)
        grads["slot"] = self._gated.T @ d_slot
        d_gated = np.matmul(d_slot, weights["slot"].T, out=self._gated)
        d_hidden = np.multiply(d_gated, self._gates, out=self._gates)
        d_gated *= self._hidden
        group_one_hot = ONE_HOT.take(self._groups, axis=0).T
        grads["gate"], grads["slot_bias"] = (
            group_one_hot @ d_gated,
            group_one_hot @ d_slot,
        )

        d_group = self._group.slopes(mask)
        grads["group"], grads["group_bias"] = self._hidden.T @ d_group, d_group.sum(
            axis=0
        )
        d_hidden += np.matmul(d_group, weights["group"].T, out=d_gated)

        hidden_squared = np.square(self._hidden, out=self._hidden)
        d_hidden *= np.subtract(1, hidden_squared, out=hidden_squared)
        grads["hidden"] = self._mixed.T @ d_hidden
        del self._hidden, self._gates, self._gated
        return np.matmul(d_hidden, weights["hidden"].T, out=self._mixed)

    def _back_through_attention(
        self, d_output: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Return the input embeddings' gradient, storing this layer's gradients in `grads`."""
        weights = self._weights
        grads["value"] = self._attended.T @ d_output
        d_attended = d_output @ weights["value"].T
        self._attention /= _reshape_to_windows(self._totals)
        d_scores = _reshape_to_windows(d_attended) @ self._context.mT
        d_scores -= _reshape_to_windows(np.vecdot(d_attended, self._attended)[:, None])
        d_scores *= self._attention
        grads["distance_bias"] = np.bincount(
            BIAS_INDEX.ravel(), d_scores.sum(axis=0).ravel()
        )

        d_queries = np.matmul(
            d_scores, self._context, out=_reshape_to_windows(self._attended)
        )
        d_queries = d_queries.reshape(-1, EMBEDDING_DIM)
        d_projection = self._current.T @ d_queries
        grads["query"], grads["key"] = (
            d_projection @ weights["key"],
            d_projection.T @ weights["query"],
        )
        d_output += d_queries @ weights["key"] @ weights["query"].T
        d_context = np.matmul(d_scores.mT, self._queries, out=self._context)
        d_context += self._attention.mT @ _reshape_to_windows(d_attended)
        d_context[:, STRIDE:] += _reshape_to_windows(d_output)
        return d_context


class Trainer:
    """Adagrad trainer that updates only the embedding rows used by each batch.

    `state` is a flat vector of all weights followed by their accumulated squared gradients, so
    that multiple trainers can be averaged. `template` provides the weight shapes, and the initial
    values if `state` is omitted.
    """

    def __init__(
        self, template: Weights, classes: np.ndarray, state: np.ndarray | None = None
    ):
        if state is None:
            initial_weights = np.concatenate(list(template.values()), axis=None)
            state = np.concatenate([initial_weights, np.ones_like(initial_weights)])
        self.state = state.astype(np.float32)
        self.classes = classes
        split_indices = lengths_to_offsets(
            [values.size for values in template.values()]
        )[1:-1]
        self.weights, self._squares = (
            {
                name: part.reshape(template[name].shape)
                for name, part in zip(template, parts)
            }
            for parts in (
                np.split(half, split_indices) for half in self.state.reshape(2, -1)
            )
        )
        self._random = np.random.default_rng(0)

    def learn(self, windows: np.ndarray) -> None:
        """Train for one epoch over the shuffled windows."""
        for batch in iter_batches(self._random.permutation(windows)):
            for name, row_indices, grad in list(
                Pass(self.weights, self.classes, batch).gradients()
            ):
                if name == "embedding":
                    _sparse_adagrad_step(
                        self.weights[name], self._squares[name], row_indices, grad
                    )
                else:
                    _adagrad_step(self.weights[name], self._squares[name], grad)


def iter_batches(
    windows: np.ndarray, size: int = BATCH_WINDOWS
) -> Iterator[np.ndarray]:
    return (windows[start : start + size] for start in range(0, len(windows), size))


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, grad: np.ndarray
) -> None:
    accumulator += grad * grad
    weights += LEARNING_RATE * grad / np.sqrt(accumulator)


def _sparse_adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, ids: np.ndarray, grad: np.ndarray
) -> None:
    """Apply an Adagrad step to the embedding rows in `ids`, reading and writing each once."""
    gathered = weights.take(ids, axis=0), accumulator.take(ids, axis=0)
    _adagrad_step(*gathered, grad)
    for table, rows in zip((weights, accumulator), gathered):
        table.view(EMBEDDING_ROW_DTYPE).put(ids, rows.view(EMBEDDING_ROW_DTYPE))


def _unique_with_inverse(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids and inverse indices without sorting. Ids must be less than `size`."""
    indices = np.arange(len(ids))
    index_by_id = np.empty(size, np.intp)
    index_by_id[ids] = indices
    unique_ids = ids.compress(index_by_id.take(ids) == indices)
    index_by_id[unique_ids] = indices[: len(unique_ids)]
    return unique_ids, index_by_id.take(ids)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows for each key in `range(size)`, in double precision."""
    flat_indices = np.arange(size * rows.shape[1]).reshape(size, -1).take(keys, axis=0)
    return np.bincount(
        flat_indices.ravel(), rows.ravel(), size * rows.shape[1]
    ).reshape(size, -1)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ ONES[: matrix.shape[1]]


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping first to keep float32 sums and divisions stable."""
    return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


def _reshape_to_windows(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, STRIDE, matrix.shape[1])
