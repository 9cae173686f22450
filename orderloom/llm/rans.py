"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

Symbol ``i`` belongs to lane ``i % lanes``. Each lane has a 64-bit state, all lanes share one stream of 32-bit
words, and one vectorized operation advances them all. Every ``interval`` steps a checkpoint saves the states
and the stream offset, so the blocks between checkpoints can be decoded in parallel or individually.

The encoded format is little-endian: 32-bit symbol count, lanes and interval; each checkpoint's 32-bit
offset; each checkpoint's 64-bit states; the word stream.
"""

from __future__ import annotations

import struct

import numpy as np

PRECISION = 20
LANES = 1024
CHECKPOINT_INTERVAL = 256

_HEADER_FORMAT = "<III"
_SLOT_BITS = np.uint64(PRECISION)
_WORD_BITS = np.uint64(32)
_SLOT_MASK = np.uint64(2**PRECISION - 1)
_STATE_LOWER_BOUND = np.uint64(2**32)


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2**PRECISION``. Nonzero counts stay nonzero."""
    is_present = counts > 0
    if not 0 < is_present.sum() <= 2**PRECISION:
        raise ValueError(f"A frequency table holds from 1 to {2**PRECISION} symbols")
    frequencies = is_present + (
        counts / counts.sum() * (2**PRECISION - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """An rANS encoder and decoder for a fixed frequency table produced by ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = np.repeat(symbols, frequencies)

    def encode(
        self,
        symbols: np.ndarray,
        lanes: int = LANES,
        interval: int = CHECKPOINT_INTERVAL,
    ) -> bytes:
        """Encode a non-empty array of symbols. Short inputs use fewer lanes, because each lane costs eight bytes."""
        lanes = max(1, min(lanes, len(symbols) // interval))
        symbols_by_step = np.pad(
            symbols, (0, -len(symbols) % lanes), mode="edge"
        ).reshape(-1, lanes)
        states = np.full(lanes, _STATE_LOWER_BOUND)
        words, words_written, checkpoints = [], 0, []
        # rANS is last-in, first-out, so encode in reverse order.
        for step in reversed(range(len(symbols_by_step))):
            step_symbols = symbols_by_step[step].astype(np.intp)
            frequencies = self._frequencies[step_symbols]
            if not frequencies.all():
                raise ValueError(
                    f"Symbol {step_symbols[frequencies.argmin()]} is not in the frequency table"
                )
            renorm_lanes = np.flatnonzero(
                states >> np.uint64(64 - PRECISION) >= frequencies
            )
            words.append(states[renorm_lanes].astype("<u4"))
            words_written += len(renorm_lanes)
            states[renorm_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states = (quotients << _SLOT_BITS) + remainders + self._starts[step_symbols]
            if step % interval == 0:
                checkpoints.insert(0, (words_written, states.astype("<u8")))
        offsets = np.array(
            [words_written - words_after for words_after, _ in checkpoints], "<u4"
        )
        saved_states = [states for _, states in checkpoints]
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, len(symbols), lanes, interval),
                offsets,
                *saved_states,
                *reversed(words),
            ]
        )

    def decode(
        self, data: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the symbols in ``[start, stop)``, decoding only the blocks that contain them."""
        num_symbols, lanes, interval = struct.unpack_from(_HEADER_FORMAT, data)
        stop = num_symbols if stop is None else stop
        block_size = lanes * interval
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        offsets = np.frombuffer(body, "<u4", -(-num_symbols // block_size))
        saved_states = np.frombuffer(
            body[offsets.nbytes :], "<u8", len(offsets) * lanes
        ).reshape(-1, lanes)
        words = np.append(
            np.frombuffer(body[offsets.nbytes + saved_states.nbytes :], "<u4"),
            np.uint32(0),
        )
        blocks = slice(start // block_size, -(-stop // block_size))
        symbols = self._decode_stretches(
            saved_states[blocks],
            offsets[blocks],
            words,
            min(interval, -(-num_symbols // lanes)),
        )
        return symbols[start % block_size :][: stop - start]

    def _decode_stretches(
        self,
        saved_states: np.ndarray,
        offsets: np.ndarray,
        words: np.ndarray,
        num_steps: int,
    ) -> np.ndarray:
        num_blocks, lanes = saved_states.shape
        states = saved_states.astype(np.uint64).ravel()
        offsets = offsets.astype(np.intp)
        symbols = np.empty((num_blocks, num_steps, lanes), self._symbol_of_slot.dtype)
        lane_offsets = np.arange(num_blocks + 1) * lanes
        for step in range(num_steps):
            slots = states & _SLOT_MASK
            step_symbols = self._symbol_of_slot.take(slots.view(np.int64))
            symbols[:, step] = step_symbols.reshape(num_blocks, lanes)
            states = (
                self._frequencies.take(step_symbols) * (states >> _SLOT_BITS)
                + slots
                - self._starts.take(step_symbols)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            block_bounds = np.searchsorted(renorm_lanes, lane_offsets)
            words_read = block_bounds[1:] - block_bounds[:-1]
            word_indices = np.repeat(
                offsets - block_bounds[:-1], words_read
            ) + np.arange(len(renorm_lanes))
            # A partial last block runs for as many steps as the others. Anything read past its end is discarded.
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
                word_indices, mode="clip"
            )
            offsets += words_read
        return symbols.ravel()
