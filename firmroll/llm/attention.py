"""A small causal self-attention language model and its trainer, implemented in NumPy.

A single head attends from each position to the preceding positions in its window. Queries and
keys share one matrix and the value projection is folded into the output layer, which for one head
is equivalent and needs fewer multiplications. A full-vocabulary softmax would cost 100 times as
much as the rest, so the output layer predicts a few latent classes, each with its own token
distribution: P(token | context) = sum of P(class | context) * P(token | class).

Attention weights are trained with Adam, embeddings with SGD, and the latent classes with
stepwise expectation maximization (Liang and Klein, 2009).
"""

from math import gcd, log, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmroll.llm.adam import Adam, split_flat_array
from firmroll.llm.words import segment_sums

# A window of WINDOW tokens starts every STRIDE tokens. Only its last STRIDE positions are scored,
# so each token is scored exactly once, with a context longer than the overlap.
WINDOW, STRIDE = 16, 12
_OVERLAP = WINDOW - STRIDE

_WIDTH, _CLASSES = 16, 64

# Training and scoring batch sizes in windows, chosen so the arrays fit in the CPU cache.
# The scoring batch size does not affect the result.
_BATCH_WINDOWS, _SCORING_WINDOWS = 256, 128

# Maximum rows per block when multiplying tall matrices; BLAS handles these without copying.
_BLOCK_ROWS = 32 * STRIDE

# Initial batch size, and the number of tokens seen for each window added to the batch.
_FIRST_BATCH_WINDOWS = 64
_TOKENS_PER_WINDOW = 16_384

# Learning rate warmup keeps the model from collapsing onto one class early in training.
_WARMUP_STEPS = 60

# Logits are base 2 and clipped to this magnitude so they can be exponentiated directly.
_LOGIT_LIMIT = 30

# Additive smoothing pseudocount, so that no token has zero probability.
_PRIOR_COUNT = 0.02

# Class counts decay more slowly as training progresses, reflecting roughly the last seventh of
# the data. The model a task starts from is weighted as at most _INHERITED_TOKENS tokens.
_FORGETTING, _INHERITED_TOKENS = 7, 500_000

# Counts are rescaled when their total exceeds this, to stay within float32 limits.
_MAX_COUNT = 1e10

# Initial learning rate multiplier for embeddings; it decays with each token's occurrence count.
_EMBEDDING_RATE = 50

# Per-step weight decay for the Adam-trained weights, as a fraction of the learning rate.
_WEIGHT_DECAY = 0.1

_SHAPES = {
    "match": (_WIDTH, _WIDTH),
    "distance": (WINDOW,),
    "output": (2 * _WIDTH, _CLASSES),
}

# Query position minus key position; negative for future keys, which are masked out.
_DISTANCES = np.arange(_OVERLAP, WINDOW)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _DISTANCES >= 0


class Windows(NamedTuple):
    """Rows of WINDOW input tokens plus the next token, with a mask of non-padding targets."""

    tokens: np.ndarray
    scored: np.ndarray


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    last: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    features: np.ndarray
    odds: np.ndarray


def build_windows(tokens: np.ndarray, bounds: np.ndarray, pad_id: int) -> Windows:
    """Build sliding windows separately for each sequence ``tokens[bounds[i]:bounds[i + 1]]``."""
    lengths = np.diff(bounds)
    counts = -(-lengths // STRIDE)
    padded_lengths = _OVERLAP + 1 + counts * STRIDE
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.full(padded_lengths.sum() + WINDOW + 1, pad_id, tokens.dtype)
    for start, sequence in zip(starts + _OVERLAP + 1, np.split(tokens, bounds[1:-1])):
        padded[start : start + len(sequence)] = sequence
    offsets = (
        np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ) * STRIDE
    windows = sliding_window_view(padded, WINDOW + 1)[
        np.repeat(starts, counts) + offsets
    ]
    return Windows(
        windows, np.arange(STRIDE) < (np.repeat(lengths, counts) - offsets)[:, None]
    )


class AttentionModel:
    """Language model over ``size`` token ids. The last id serves as both BOS and EOS.

    All learned parameters are stored in the flat ``state`` array. Replicas trained from the same
    model can be merged by taking a weighted average of their states.
    """

    def __init__(self, size: int, state: np.ndarray | None = None, seen: int = 0):
        self.size, self.seen = size, seen
        self.state = (
            self._initial_state() if state is None else state.astype(np.float32)
        )

    def log10_probabilities(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        emissions: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the base-10 log probability of each sequence by summing its ``token_scores``."""
        return segment_sums(self.token_scores(tokens, bounds, emissions), bounds)

    def token_scores(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        emissions: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each token's base-10 log probability given the preceding tokens in its sequence.

        Pass precomputed ``emissions`` to avoid recomputing them on every call.
        """
        windows = build_windows(tokens, bounds, self.size - 1)
        weights = self.weights()
        if emissions is None:
            emissions = self.emissions()
        probs = np.empty(windows.scored.shape, np.float32)
        for start in range(0, len(probs), _SCORING_WINDOWS):
            batch = slice(start, start + _SCORING_WINDOWS)
            probs[batch] = _target_probabilities(
                weights, emissions, windows.tokens[batch]
            )
        return np.log10(probs[windows.scored])

    def weights(self) -> dict[str, np.ndarray]:
        """Return named views of ``state``; ``joint`` is the estimated token-class distribution."""
        return split_flat_array(self._shapes(), self.state)

    def emissions(self) -> np.ndarray:
        """Return the emission probabilities P(token | class), with one row per token."""
        counts = self.smoothed_counts()
        counts /= counts.sum(axis=0, dtype=float)
        return counts

    def smoothed_counts(self) -> np.ndarray:
        # Rounding errors from averaging updates can make near-zero probabilities negative.
        counts = np.maximum(self.weights()["joint"], 0)
        prior = _PRIOR_COUNT * (counts.sum(axis=0) + 1e-6)
        counts *= max(self.seen, 1)
        counts += prior
        return counts

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return _SHAPES | {
            "embeddings": (self.size, _WIDTH),
            "joint": (self.size, _CLASSES),
        }

    def _initial_state(self) -> np.ndarray:
        rng = np.random.default_rng(0)
        shapes = self._shapes()
        state = rng.standard_normal(sum(map(prod, shapes.values())), np.float32)
        weights = split_flat_array(shapes, state)
        init_stds = {"match": 0.02, "distance": 0, "output": 0.3, "embeddings": 0.3}
        for name, std in init_stds.items():
            weights[name] *= std
        weights["joint"][:] = 1 / weights["joint"].size
        return state


class Trainer:
    """Trains a copy of a model; ``result`` returns it after training on ``tokens`` tokens."""

    def __init__(self, model: AttentionModel):
        self.model = AttentionModel(model.size, model.state, model.seen)
        self.weights = self.model.weights()
        self.tokens = 0
        self.gradient = np.zeros(sum(map(prod, _SHAPES.values())), np.float32)
        self.slopes = split_flat_array(_SHAPES, self.gradient)
        self.optimizer = Adam(self.model.state[: len(self.gradient)])
        self.inherited = min(
            max(model.seen, _TOKENS_PER_WINDOW // 4), _INHERITED_TOKENS
        )
        self.visits = 1 + _row_sums(self.weights["joint"]) * self.inherited
        self.embeddings = _RowAccumulator(self.weights["embeddings"])
        self.counts = _RowAccumulator(model.smoothed_counts())
        self.totals = self.counts.table.sum(axis=0, dtype=float)
        self.random = np.random.default_rng(model.seen)

    def learn(
        self, tokens: np.ndarray, bounds: np.ndarray, rate: float, embed: bool
    ) -> None:
        """Train for one epoch over shuffled windows, also updating embeddings if ``embed``."""
        windows = build_windows(tokens, bounds, self.model.size - 1)
        remaining = self.random.permutation(len(windows.tokens))
        while len(remaining):
            ramp_size = (
                _FIRST_BATCH_WINDOWS
                + (self.model.seen + self.tokens) // _TOKENS_PER_WINDOW
            )
            size = min(ramp_size, _BATCH_WINDOWS)
            batch, remaining = remaining[:size], remaining[size:]
            warmup_factor = min(1, (1 + self.optimizer.steps) / _WARMUP_STEPS)
            self._step(
                *(part.take(batch, axis=0) for part in windows),
                rate * warmup_factor,
                embed,
            )

    def result(self) -> AttentionModel:
        np.divide(
            self.counts.table,
            self.counts.table.sum(dtype=float),
            out=self.weights["joint"],
        )
        return AttentionModel(
            self.model.size, self.model.state, self.model.seen + self.tokens
        )

    def _step(
        self, windows: np.ndarray, target_mask: np.ndarray, rate: float, embed: bool
    ) -> None:
        activations = forward(self.weights, windows)
        targets = windows[:, -STRIDE:].ravel()
        target_mask = target_mask.ravel()
        posterior = self.counts.table.take(targets, axis=0)
        blocks = _split_row_blocks(posterior)
        blocks *= (
            (1 / self.totals[None]).astype(np.float32).repeat(blocks.shape[1], axis=0)
        )
        posterior *= activations.odds
        _scale_rows(posterior, target_mask / _row_sums(posterior))
        grad_logits = _scale_rows(
            activations.odds, target_mask / _row_sums(activations.odds)
        )
        grad_logits -= posterior

        # Give new counts increasing weight to avoid decaying the entire table on every step.
        self.tokens += int(np.count_nonzero(target_mask))
        posterior *= np.float32(
            _FORGETTING * self.totals.sum() / (self.inherited + self.tokens)
        )
        self.totals += np.ones(len(posterior), np.float32) @ posterior
        self.counts.add(targets, posterior)

        grad_inputs = backward(
            self.weights, activations, grad_logits, self.slopes, embed
        )
        self.optimizer.step(self.gradient, rate)
        self.optimizer.weights *= 1 - rate * _WEIGHT_DECAY
        if embed:
            input_ids = windows[:, :WINDOW].ravel()
            prev_counts = self.visits.take(input_ids)
            np.add.at(self.visits, input_ids, np.float32(1))
            damping = np.sqrt(prev_counts) + self.visits.take(input_ids) - prev_counts
            updates = _scale_rows(
                grad_inputs.clip(-1, 1, out=grad_inputs),
                -_EMBEDDING_RATE * rate / damping,
            )
            self.embeddings.add(input_ids, updates)

        if self.totals.sum() > _MAX_COUNT:
            table = self.counts.table
            np.maximum(
                table * (_INHERITED_TOKENS / self.totals.sum()),
                1 / _MAX_COUNT,
                out=table,
            )
            self.totals = table.sum(axis=0, dtype=float)


class _RowAccumulator:
    """Row-wise scatter-add allowing duplicate indices. A complex view adds two columns at once."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.pairs = table.view(np.complex64).ravel()
        self.cells = np.arange(len(self.pairs)).reshape(len(table), -1)

    def add(self, row_indices: np.ndarray, values: np.ndarray) -> None:
        cell_indices = self.cells.take(row_indices, axis=0)
        np.add.at(self.pairs, cell_indices.ravel(), values.view(np.complex64).ravel())


def forward(weights: dict[str, np.ndarray], windows: np.ndarray) -> _ForwardPass:
    """Run causal attention on a batch of windows; ``odds`` are unnormalized class probabilities."""
    inputs = weights["embeddings"].take(windows[:, :WINDOW], axis=0)
    keys = np.ascontiguousarray(inputs.transpose(0, 2, 1))
    window_features = np.empty((len(windows), STRIDE, 2 * _WIDTH), inputs.dtype)
    window_features[..., :_WIDTH] = inputs[:, _OVERLAP:]
    features = window_features.reshape(-1, 2 * _WIDTH)
    last_embeddings = features[:, :_WIDTH]
    context = features[:, _WIDTH:]
    queries = (last_embeddings @ weights["match"]).reshape(-1, STRIDE, _WIDTH)
    attention = _exp2_in_place(queries @ keys)
    attention *= np.exp2(weights["distance"])[_DISTANCES] * _CAUSAL_MASK
    _scale_rows(attention, 1 / _row_sums(attention))
    np.matmul(attention, inputs, out=window_features[..., _WIDTH:])
    exp_logits = _exp2_in_place(_blocked_matmul(features, weights["output"]))
    return _ForwardPass(
        inputs, keys, last_embeddings, queries, attention, context, features, exp_logits
    )


def backward(
    weights: dict[str, np.ndarray],
    activations: _ForwardPass,
    grad_logits: np.ndarray,
    grads: dict[str, np.ndarray],
    embed: bool = True,
) -> np.ndarray | None:
    """Backpropagate ``grad_logits`` into ``grads``; return the input gradients if ``embed``."""
    grads["output"][:] = activations.features.T @ grad_logits
    token_weights = weights["output"][:_WIDTH]
    context_weights = weights["output"][_WIDTH:]
    grad_context = grad_logits @ context_weights.T
    expected_grad = np.einsum("ij,ij->i", grad_context, activations.context).reshape(
        -1, STRIDE, 1
    )
    grad_context = grad_context.reshape(-1, STRIDE, _WIDTH)
    grad_scores = grad_context @ activations.keys
    grad_scores -= expected_grad
    grad_scores *= activations.attention
    grad_scores *= log(2)
    grads["distance"][:] = np.bincount(
        _DISTANCES[_CAUSAL_MASK], grad_scores.sum(axis=0)[_CAUSAL_MASK]
    )
    grad_queries = (grad_scores @ activations.inputs).reshape(-1, _WIDTH)
    grads["match"][:] = activations.last.T @ grad_queries
    if not embed:
        return None

    grad_last = grad_logits @ token_weights.T
    grad_last += grad_queries @ weights["match"].T
    grad_inputs = activations.attention.transpose(0, 2, 1) @ grad_context
    grad_inputs += grad_scores.transpose(0, 2, 1) @ activations.queries
    grad_inputs[:, _OVERLAP:] += grad_last.reshape(-1, STRIDE, _WIDTH)
    return grad_inputs.reshape(-1, _WIDTH)


def _target_probabilities(
    weights: dict[str, np.ndarray], emissions: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    exp_logits = forward(weights, windows).odds
    normalizers = _row_sums(exp_logits)
    joint = emissions.take(windows[:, -STRIDE:].ravel(), axis=0)
    joint *= exp_logits
    return (_row_sums(joint) / normalizers).reshape(-1, STRIDE)


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using matmul; NumPy's sum is several times slower on short rows."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )


def _scale_rows(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor, in place."""
    values *= factors[..., None]
    return values


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(left) @ np.ascontiguousarray(right)).reshape(
        len(left), -1
    )


def _split_row_blocks(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, gcd(len(matrix), _BLOCK_ROWS), matrix.shape[1])
