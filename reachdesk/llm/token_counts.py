"""Token counts of whole texts, without producing their ids.

A byte-level tokenizer splits a text into pre-tokens (a word with the space
before it, a number, a run of marks) and encodes each on its own, so a text's
count is the sum of its pre-tokens' lengths.  These are looked up in two tiers,
in the task that reads the text:

1. a table of frequent pre-tokens, broadcast once.  The vocabulary itself says
   which ones are frequent: it holds those whole that were frequent in the text
   it was learnt from.  So the table is no larger than the vocabulary;
2. a cache in every Python worker, which encodes what the table lacks.

No pre-token is ever shuffled.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reachdesk.llm.byte_level import PRE_TOKEN, entry, settled
from reachdesk.llm.word_cuts import slices

CACHED_PRE_TOKENS, CACHED_LENGTH = 300_000, 64


class _Lengths(dict):
    """Lengths of pre-tokens: the frequent ones from the start, others when first met."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self._frequent, self._model = frequent, tokenizer.model

    def __missing__(self, pre_token: str) -> int:
        length = len(self._model.tokenize(entry(pre_token)))
        if len(pre_token) <= CACHED_LENGTH:
            if len(self) >= len(self._frequent) + CACHED_PRE_TOKENS:
                self.clear()
                self.update(self._frequent)
            self[pre_token] = length
        return length


class TokenCounter:
    """Counts the tokens of texts exactly as the tokenizer's own encoding would give them."""

    def __init__(self, path: str, frequent: dict[str, int]):
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        splitter = self._tokenizer.pre_tokenizer
        plain = not any(t.single_word or t.lstrip or t.rstrip for t in added)
        if not isinstance(splitter, ByteLevel) or splitter.add_prefix_space or self._tokenizer.normalizer or not plain:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        #: Special tokens written out in a text count as one token each.
        self._special = regex.compile("|".join(regex.escape(t.content) for t in added) or r"(?!)")
        self._lengths = _Lengths(frequent, self._tokenizer)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self._special.split(text)
        return len(parts) - 1 + sum(self._count(piece) for part in parts if part for piece in slices(part))

    def _count(self, text: str) -> int:
        if settled(text):
            return sum(map(self._lengths.__getitem__, PRE_TOKEN.findall(text)))
        tokenize = self._tokenizer.model.tokenize
        return sum(len(tokenize(word)) for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))


def frequent_lengths(path: str) -> dict[str, int]:
    """Lengths of the pre-tokens that the vocabulary of the tokenizer file holds whole."""
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for written in tokenizer.get_vocab(with_added_tokens=False):
        text = tokenizer.decoder.decode([written])
        if "\N{REPLACEMENT CHARACTER}" not in text and PRE_TOKEN.fullmatch(text):
            found[text] = len(tokenizer.model.tokenize(written))
    return found


@lru_cache(maxsize=2)
def _counter(path: str, frequent: Broadcast) -> TokenCounter:
    """One counter per Python worker, so tasks share its cache."""
    return TokenCounter(path, frequent.value)


def token_count(docs: DataFrame, text: Column, path: str) -> Column:
    """Number of tokens of ``text``, a column of ``docs``, by the tokenizer file at ``path``.

    No begin or end tokens are added, nothing is truncated.  Null and the empty
    text have none.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(path, frequent)
        return pa.array([counter.count(value.as_py()) for value in texts], pa.int64())

    return count(text)
