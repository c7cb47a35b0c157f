"""Token ids of whole texts, with a public tokenizer file and a cache of words.

The tokenizer drops white space and never forms a token across it, so a text's
ids are the ids of its space-separated parts in order.  Parts repeat, which
makes looking them up far cheaper than encoding every text afresh.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CACHED_PARTS = 1_000_000
#: A lower-case word, then ASCII marks other than the apostrophe, which can join a word's token.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """A tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Parts(dict):
    """Bytes of the little-endian unsigned 32-bit ids of each part seen so far."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode()
        plain = _PLAIN.fullmatch(text)
        if plain and plain[2]:
            found = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:
            word = text if text.isascii() else _BYTE_LEVEL.pre_tokenize_str(text)[0][0]
            found = _packed([token.id for token in self._model.tokenize(word)])
        else:
            found = _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= CACHED_PARTS:
            self.clear()
        self[part] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does, without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._parts = _Parts(self._tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null has none."""
        if not text:
            return b""
        if "<|" in text:  # special tokens written out in a text are case-sensitive
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return _packed(ids)
        parts = text.encode().lower().replace(b"\n", b" ").split(b" ")
        return b"".join(map(self._parts.__getitem__, parts))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so tasks share its cache."""
    return TextEncoder(path)
