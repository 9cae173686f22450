"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic transducer: either extend the
current token, or complete it if it can follow the previous one. It is determinised lazily, one transition
at a time, using the subset construction with delayed output (Mohri, 1997).

A deterministic state is the set of remaining candidate tokenizations (see ``Reading``). Their common prefix
is emitted, so a state holds only the lookahead, whose length is bounded by the vocabulary, not the input.
"""

from __future__ import annotations

import marshal
import math
from array import array
from collections.abc import Callable, Mapping, Sequence
from itertools import chain, pairwise
from os.path import commonprefix
from typing import Any

import numpy as np

from orderloom.llm.tasks import lengths_to_offsets

# A candidate tokenization: the completed tokens not yet emitted, and the bytes of the current partial token.
Reading = tuple[tuple[int, ...], bytes]

# Each cached transition uses about 300 bytes, including its share of state storage.
MAX_TRANSITIONS = 400_000

# The input alphabet is the byte values plus an end-of-piece marker that flushes the lookahead.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257
_START_STATE = 0
_BYTES = [bytes([value]) for value in range(256)]
# Pieces of up to _SHORT_PIECE_BYTES are encoded in vectorised batches of about _GROUP_BYTES.
_SHORT_PIECE_BYTES = 128
_GROUP_BYTES = 2**15


class _LazyTable(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable[[int], Any]):
        self._compute = compute

    def __missing__(self, key: int) -> Any:
        value = self[key] = self._compute(key)
        return value


class Transducer:
    """Encodes bytes using BPE ``ranks``, where a token's rank is its id and lower ranks merge first.

    Cached states and transitions are cleared at ``max_transitions``, which bounds memory without affecting output.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._histories = _LazyTable(self._history)
        self._may_follow = _LazyTable(self._stay_apart)
        # State ids are multiples of the alphabet size, so state + symbol is a unique key for a transition id.
        self._transitions = _LazyTable(self._build)
        self._forget()

    def encode(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Encode the pieces in a single pass over their bytes and return the concatenated token ids."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        unreachable = {
            piece
            for piece in self._ranks.keys() & set(pieces)
            if not self._is_reached(self._ranks[piece])
        }
        is_unbatched = (lengths > _SHORT_PIECE_BYTES) | np.fromiter(
            map(unreachable.__contains__, pieces), bool, len(pieces)
        )
        boundaries = (
            np.flatnonzero(
                (np.diff(np.cumsum(lengths) // _GROUP_BYTES) > 0)
                | is_unbatched[:-1]
                | is_unbatched[1:]
            )
            + 1
        )
        outputs = [
            (
                self._run(pieces[start])
                if is_unbatched[start]
                else self._run_in_step(pieces[start:stop], lengths[start:stop])
            )
            for start, stop in pairwise([0, *boundaries, len(pieces)])
            if start < stop
        ]
        return np.frombuffer(b"".join(outputs), np.int32)

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        pending_by_state = (
            marshal.loads(serialised)[-1][0] for serialised in self._readings
        )
        return max(
            sum(len(self._tokens[token]) for token in pending)
            for pending in pending_by_state
        )

    def _run(self, piece: bytes) -> bytes:
        # A piece in the vocabulary encodes to its own id, even if it is unreachable through merges.
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        output, state = bytearray(), _START_STATE
        for symbol in chain(piece, [_END_SYMBOL]):
            state = self._make_room(state)
            transition = self._transitions[state + symbol]
            output += self._outputs[transition]
            state = self._targets[transition]
        return bytes(output)

    def _run_in_step(self, pieces: Sequence[bytes], lengths: np.ndarray) -> bytes:
        """Vectorised ``_run`` that advances all pieces by one symbol per iteration."""
        offsets = lengths_to_offsets(lengths + 1)
        symbols = np.frombuffer(b" ".join(pieces) + b" ", np.uint8).astype(np.int64)
        symbols[offsets[1:] - 1] = _END_SYMBOL
        transition_ids = np.empty(len(symbols), np.int64)
        positions = offsets[:-1]
        states = self._make_room(_START_STATE)
        while len(positions):
            current_symbols = symbols[positions]
            transition_ids[positions] = self._look_up(states + current_symbols)
            positions = positions[current_symbols != _END_SYMBOL] + 1
            states = np.frombuffer(self._targets, np.int64)[
                transition_ids[positions - 1]
            ]
        return b"".join(
            filter(None, map(self._outputs.__getitem__, transition_ids.tolist()))
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transition ids in bulk, using a direct-mapped cache in front of the transition table."""
        slots = keys % len(self._recent)
        cached_keys, transition_ids = self._recent.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        transition_ids[misses] = list(
            map(self._transitions.__getitem__, keys[misses].tolist())
        )
        self._recent[slots[misses]] = np.column_stack(
            [keys[misses], transition_ids[misses]]
        )
        return transition_ids

    def _make_room(self, state: int) -> int:
        """Clear the transition cache if it is full, and return the possibly renumbered id of ``state``."""
        if len(self._transitions) < self._max_transitions:
            return state
        candidates = marshal.loads(self._readings[state // _ALPHABET_SIZE])
        self._forget()
        return self._state_of(candidates)

    def _forget(self) -> None:
        self._may_follow.clear()
        self._transitions.clear()
        self._recent = np.full((2 * self._max_transitions + 1, 2), -1, np.int32)
        self._targets = array("q")
        self._outputs: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._readings: list[bytes] = []
        self._state_of([((), b"")])

    def _state_of(self, candidates: list[Reading]) -> int:
        # Serialised candidates use a tenth of the memory. Marshal version 2 encodes equal values as identical bytes.
        serialised = marshal.dumps(candidates, 2)
        state = self._states.setdefault(
            serialised, len(self._readings) * _ALPHABET_SIZE
        )
        if len(self._states) > len(self._readings):
            self._readings.append(serialised)
        return state

    def _build(self, key: int) -> int:
        """Build the transition for a state + symbol key. A state's last candidate ends on a token boundary."""
        candidates = marshal.loads(self._readings[key // _ALPHABET_SIZE])
        symbol = key % _ALPHABET_SIZE
        successors = (
            candidates[-1:]
            if symbol == _END_SYMBOL
            else self._read(candidates, _BYTES[symbol])
        )
        prefix = successors[0][0] and commonprefix(
            [pending for pending, _ in successors]
        )
        if prefix:
            successors = [
                (pending[len(prefix) :], partial_token)
                for pending, partial_token in successors
            ]
        self._targets.append(self._state_of(successors))
        self._outputs.append(array("i", prefix).tobytes())
        return len(self._outputs) - 1

    def _read(self, candidates: list[Reading], byte: bytes) -> list[Reading]:
        """Advance each candidate one step in the nondeterministic transducer. Exactly one can complete its token."""
        successors, completed = [], None
        for pending, partial_token in candidates:
            partial_token += byte
            if partial_token in self._unfinished:
                successors.append((pending, partial_token))
            if (
                completed is None
                and (token := self._ranks.get(partial_token)) is not None
            ):
                if (
                    self._may_follow[pending[-1] << 32 | token]
                    if pending
                    else self._is_reached(token)
                ):
                    completed = (*pending, token)
        return [*successors, (completed, b"")]

    def _history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return a token's merge history as (first part, last part, next merge rank) for each step."""
        parts = [_BYTES[byte] for byte in self._tokens[token]]
        steps = []
        while not steps or steps[-1][2] < math.inf:
            merges = (
                (self._ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            rank, i = min(merges, default=(math.inf, 0))
            steps.append((parts[0], parts[-1], rank))
            parts[i : i + 2] = [b"".join(parts[i : i + 2])]
        return steps

    def _is_reached(self, token: int) -> bool:
        """Return whether a token is reachable by applying BPE merges to its bytes."""
        return self._histories[token][-1][0] == self._tokens[token]

    def _stay_apart(self, pair: int) -> bool:
        """Return whether the concatenated bytes of the two tokens packed in ``pair`` encode to those same tokens.

        Replays both merge histories in rank order to check whether a merge across the boundary ever takes priority.
        """
        left, right = divmod(pair, 2**32)
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, left_suffix, left_rank), (right_prefix, _, right_rank) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return self._is_reached(right)
            if left_rank <= right_rank:
                _, left_suffix, left_rank = next(left_steps)
            else:
                right_prefix, _, right_rank = next(right_steps)
