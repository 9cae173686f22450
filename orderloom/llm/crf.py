"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

A token is a column of feature ids. A labelling's score is the sum of its tokens' feature weights and of the
transitions between adjacent labels. Sequences are packed in time-major order, longest first, so one array
operation advances all active sequences without padding.

A long sequence would take one such step per token, so it is decoded in parallel chunks. Each chunk starts from a
guessed incoming message and is recomputed until that matches the previous chunk's output. Best paths converge quickly,
so two passes are usually enough (Maleki, Musuvathi and Mytkowicz, 2014). The labels always match a sequential pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderloom.llm.tasks import expand_ranges, lengths_to_offsets

EPOCHS = 6
L2_PENALTY = 1e-4

_SEQUENCES_PER_UPDATE = 128
_LEARNING_RATE = 0.3
_PIECE_TOKENS = 128

# Maps token scores, one column per token, to the messages added to their neighbours' scores.
_Message = Callable[[np.ndarray], np.ndarray]


def _time_major_layout(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return token indices in time-major order, and the (previous, current) slices for each step after the first."""
    lengths = np.diff(offsets)
    active_counts = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    bounds = lengths_to_offsets(active_counts)
    steps = np.repeat(np.arange(len(active_counts)), active_counts)
    order = (
        offsets[np.argsort(-lengths, kind="stable")][
            np.arange(bounds[-1]) - bounds[steps]
        ]
        + steps
    )
    range_pairs = pairwise(pairwise(bounds.tolist()))
    return order, [
        (slice(prev, prev + stop - start), slice(start, stop))
        for (prev, _), (start, stop) in range_pairs
    ]


def _propagate_messages(
    scores: np.ndarray, has_prev: np.ndarray, message_func: _Message
) -> np.ndarray:
    """Return each token's row of scores plus, where ``has_prev``, the message from the previous token's total."""
    indices = np.arange(len(scores))
    positions = indices - np.maximum.accumulate(indices * ~has_prev)
    bounds = np.append(np.flatnonzero(positions % _PIECE_TOKENS == 0), len(scores))
    stale_chunks = np.arange(len(bounds) - 1)
    dependent_chunks = np.flatnonzero(positions[bounds[:-1]])
    totals = np.empty(scores.shape, scores.dtype)
    received = np.zeros_like(scores[: len(stale_chunks)])
    while len(stale_chunks):
        tokens, offsets = expand_ranges(bounds[stale_chunks], bounds[stale_chunks + 1])
        order, steps = _time_major_layout(offsets)
        tokens = tokens[order]
        packed = np.ascontiguousarray(scores.take(tokens, axis=0).T)
        packed[:, : len(stale_chunks)] += received[
            np.searchsorted(bounds, tokens[: len(stale_chunks)])
        ].T
        for prev, curr in steps:
            packed[:, curr] += message_func(packed[:, prev])
        totals[tokens] = packed.T
        dependent_chunks = dependent_chunks[dependent_chunks > stale_chunks[0]]
        sent = message_func(totals[bounds[dependent_chunks] - 1].T).T
        stale_chunks = dependent_chunks[
            (sent != received[dependent_chunks]).any(axis=1)
        ]
        received[dependent_chunks] = sent
    return totals


def _propagate_across_batches(
    batches: Iterable[np.ndarray],
    has_prev: np.ndarray,
    message_func: _Message,
    start_scores: np.ndarray | int = 0,
) -> Iterator[np.ndarray]:
    """Run ``_propagate_messages`` over consecutive batches, modifying them in place.

    ``start_scores`` is added to the first token of each sequence.
    """
    start, carry = 0, 0
    for scores in batches:
        batch_has_prev = has_prev[start : start + len(scores)]
        start = start + len(scores)
        scores[~batch_has_prev] += start_scores
        scores[0] += carry if batch_has_prev[0] else 0
        totals = _propagate_messages(scores, batch_has_prev, message_func)
        carry = message_func(totals[-1:].T)[:, 0]
        yield totals


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF model.

    ``weights`` has a row per feature and a column per label. ``transitions[i, j]`` scores label ``j`` following ``i``.
    ``openings`` scores a sequence's first label. Negative infinity forbids that first label or transition.
    """

    weights: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def _best_moves_from(self, scores: np.ndarray) -> np.ndarray:
        # Subtract the max: only differences matter, and scores that grew along a sequence would lose precision.
        return (
            (scores - scores.max(axis=0))[:, None] + self.transitions[:, :, None]
        ).max(axis=0)

    def _moves_to_best(self, scores: np.ndarray) -> np.ndarray:
        return self.transitions.take(scores.argmax(axis=0), axis=1)

    def decode(self, batches: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the best labelling of each sequence delimited by ``offsets``, using the Viterbi algorithm.

        Token features arrive in ``batches``, which need not align with sequences. Only their scores are kept in memory.
        """
        has_prev = np.ones(offsets[-1] + 1, bool)
        has_prev[offsets] = False
        forward = list(
            _propagate_across_batches(
                map(self._emissions, batches),
                has_prev,
                self._best_moves_from,
                self.openings,
            )
        )
        backward = _propagate_across_batches(
            (scores[::-1] for scores in reversed(forward)),
            has_prev[::-1],
            self._moves_to_best,
        )
        labels = (totals.argmax(axis=1).astype(np.uint8) for totals in backward)
        return np.concatenate([np.empty(0, np.uint8), *labels])[::-1]

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients for the weights and transitions, using forward-backward."""
        order, steps = _time_major_layout(offsets)
        features, labels = features[:, order], labels[order]
        emissions = self._emissions(features)
        exp_transitions = np.exp(self.transitions)
        emissions[: len(offsets) - 1] += self.openings
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = potentials / potentials.sum(axis=1, keepdims=True)
        backward = np.ones_like(potentials)
        for prev, curr in steps:
            incoming = forward[prev] @ exp_transitions
            potentials[curr] /= (incoming * potentials[curr]).sum(axis=1, keepdims=True)
            forward[curr] = incoming * potentials[curr]
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps):
            weighted_backward = potentials[curr] * backward[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            transition_grad += forward[prev].T @ weighted_backward * exp_transitions
            np.subtract.at(transition_grad, (labels[prev], labels[curr]), 1)
        errors = forward * backward
        errors[np.arange(len(labels)), labels] -= 1
        feature_ids = features.ravel().astype(np.intp)
        weight_grads = [
            np.bincount(feature_ids, np.tile(error, len(features)), len(self.weights))
            for error in errors.T
        ]
        return np.stack(weight_grads, axis=1), transition_grad


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    allowed_transitions: np.ndarray,
) -> ChainCrf:
    """Fit an L2-regularized CRF with AdaGrad, in a deterministic order. With no sequences, all weights are 0.

    ``allowed_transitions`` is a boolean mask. A sequence may start with any label that is allowed to follow label 0.
    """
    used_features, dense_ids = np.unique(features, return_inverse=True)
    n_labels = len(allowed_transitions)
    transitions = np.where(allowed_transitions, 0, -np.inf)
    model = ChainCrf(
        np.zeros((len(used_features), n_labels)),
        transitions,
        transitions[0].astype(np.float32),
    )
    parameters = (model.weights, model.transitions)
    rng = np.random.default_rng(0)
    # A nonzero initial accumulator keeps a single occurrence from giving a rare feature a large weight.
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(EPOCHS):
        shuffled = rng.permutation(len(offsets) - 1)
        for start in range(0, len(shuffled), _SEQUENCES_PER_UPDATE):
            minibatch = shuffled[start : start + _SEQUENCES_PER_UPDATE]
            tokens, bounds = expand_ranges(offsets[minibatch], offsets[minibatch + 1])
            grads = model.gradient(dense_ids[:, tokens], bounds, labels[tokens])
            for param, grad, accumulator in zip(parameters, grads, accumulators):
                grad += L2_PENALTY * len(minibatch) * np.nan_to_num(param, neginf=0)
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
    weights = np.zeros((n_features, n_labels), np.float32)
    weights[used_features] = model.weights
    return ChainCrf(weights, model.transitions.astype(np.float32), model.openings)
