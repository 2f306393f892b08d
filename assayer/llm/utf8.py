"""An incremental UTF-8 decoder for byte streams whose chunks may end mid-character."""

from __future__ import annotations

# The valid range of each continuation byte still expected. Empty at a character boundary.
_State = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Well-formed byte sequences from the Unicode standard, keyed by lead byte range.
_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_STATE_BY_LEAD_BYTE = {
    byte: state for lead_bytes, state in _SEQUENCES.items() for byte in lead_bytes
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Decoder that emits each character as soon as it is complete. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._due: _State = ()
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        buffer = self._held + chunk
        # The state machine resynchronizes within three bytes from any state, so only the last three matter.
        if len(chunk) > _MAX_PENDING_BYTES:
            self._due = ()
        for byte in chunk[-_MAX_PENDING_BYTES:]:
            self._step(byte)
        return buffer[: len(buffer) - len(self._held)].decode(errors="replace")

    def close(self) -> str:
        pending, self._due, self._held = self._held, (), b""
        return pending.decode(errors="replace")

    def _step(self, byte: int) -> None:
        if self._due and byte in self._due[0]:
            self._due, prefix = self._due[1:], self._held
        else:
            self._due, prefix = _STATE_BY_LEAD_BYTE.get(byte, ()), b""
        self._held = prefix + bytes([byte]) if self._due else b""
