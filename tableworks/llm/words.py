"""Words of UTF-8 texts, split on bytes."""

from __future__ import annotations

#: Lower-cases A-Z, keeps digits, a-z and every byte from 0x80, and turns all else into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits (and of anything outside ASCII), with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()
