"""How byte-level tokenizers split texts and write bytes."""

from __future__ import annotations

import regex

#: Splits a text into words with the space before them, numbers, runs of marks and white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNSETTLED = regex.compile(
    r"[^\x00-՗ऀ-ॣ‐-⁯₠-₿　-ヿ一-鿯가-힣]"
)


def _letters() -> dict[int, str]:
    """The letter that a vocabulary writes for each byte: printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


LETTERS = _letters()
_BYTES = {letter: byte for byte, letter in LETTERS.items()}


def settled(text: str) -> bool:
    """Whether libraries of different age surely class all characters of the text alike."""
    return text.isascii() or not _UNSETTLED.search(text)


def entry(text: str) -> str:
    """A text as a byte-level vocabulary writes it."""
    return text.encode().decode("latin-1").translate(LETTERS)


def entry_bytes(written: str) -> bytes:
    """The bytes that a vocabulary entry stands for."""
    return bytes(map(_BYTES.__getitem__, written))
