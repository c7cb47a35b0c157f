"""Places where a text can be cut without changing its tokens.

A tokenizer that puts the space before a word into the word's token never
forms a token across the end of a word.  So each part of a text that begins
with a space after a visible character can be encoded on its own.  White space
of other kinds, runs of spaces and a last lone space stay with the part before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: The space itself is left out of the parts that ``WORD_CUT.split`` returns.
WORD_CUT = re.compile(r"(?<=\S) (?=[\s\S])")
SLICE_CHARACTERS = 1 << 17


def slices(text: str, size: int = SLICE_CHARACTERS) -> Iterator[str]:
    """The text in parts of at least ``size`` characters, cut between words; the last may be shorter."""
    first = 0
    while len(text) - first > size:
        cut = WORD_CUT.search(text, first + size)
        if cut is None:
            break
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]
