"""Byte-level text helpers shared by the operators that run inside Arrow batches.

Texts reach Python as UTF-8 bytes.  Both word rules below split on ASCII
characters only, so they can work on bytes without decoding: every byte of a
multi-byte character is 0x80 or above and always belongs to a word.
"""

from __future__ import annotations

import pyarrow as pa

ASCII_SPACE = b" \t\n\x0b\x0c\r"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def utf8_values(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string array as UTF-8 bytes; NULL stays None."""
    return texts.cast(pa.large_binary()).to_pylist()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(_LOWER).split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_ALNUM).split()
