"""Incremental UTF-8 decoding for input that arrives in arbitrary chunks, such as one token at a time."""

from __future__ import annotations

# A state lists the valid range of each byte still needed to complete the current character.
State = tuple[range, ...]

_INITIAL_STATE: State = ()
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Well-formed byte sequences from the Unicode Standard, grouped by lead byte.
_VALID_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state for lead_bytes, state in _VALID_SEQUENCES for byte in lead_bytes
}


def _incomplete_suffix_length(data: bytes) -> int:
    """Return the byte length of the incomplete character at the end of ``data``, or 0 if there is none.

    The decoder state depends only on the last three bytes, so only those are scanned.
    """
    state, length = _INITIAL_STATE, 0
    for byte in data[-3:]:
        if state and byte in state[0]:
            state, length = state[1:], length + 1
        else:
            state = _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_STATE)
            length = 1
    return length if state else 0


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives. Malformed bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by this chunk, buffering any incomplete trailing sequence."""
        data = self._held + chunk
        complete_length = len(data) - _incomplete_suffix_length(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. A truncated character is replaced with U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
