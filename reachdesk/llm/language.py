"""Language identification by cross-parsing.

A text is cut into phrases, each the longest match of what follows in a
language's sample text.  The better the sample resembles the text, the longer
the matches and the fewer the phrases per character: the language that needs
fewest wins.  A suffix automaton of the sample recognises all its substrings,
so one step per character finds the longest matches.

The samples are small and travel with the function; every task builds the
automata anew and frees them at its end.  Texts are parsed whole, many stretches at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachdesk.llm.texts import FOLD, text_blocks

UNKNOWN = "und"
#: Sample text per language: so many pieces of so many characters from each of so many texts.
SAMPLE_DOCUMENTS, SAMPLE_PIECES, PIECE_CHARACTERS = 64, 8, 64
#: Stretch of a text that is parsed on its own; phrases end where it ends.
STRETCH = 256
_RESULT = "struct<lang string, score double, phrases double>"


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of every language that ``lang`` names, from ``lang`` and ``text`` of ``docs``.

    The documents with the smallest hashes of their ids are taken, up to
    ``SAMPLE_DOCUMENTS`` distinct texts per language.  The pieces of a longer
    text are spread evenly from its beginning to its end, so a header that many
    texts share makes up little of a sample.  Rows with a null column are left out.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    rows = rows.select("lang", "doc_id", "text", F.xxhash64("text").alias("digest"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "digest")
    chosen = (
        rows.groupBy("lang", "digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("lang", "doc_id", "digest", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
        .drop("place")
    )
    spread = F.expr(
        f"transform(sequence(0, {SAMPLE_PIECES - 1}), i -> substring(text, "
        f"1 + cast(i * (length(text) - {PIECE_CHARACTERS}) div {SAMPLE_PIECES - 1} as int), {PIECE_CHARACTERS}))"
    )
    brief = F.length("text") <= SAMPLE_PIECES * PIECE_CHARACTERS
    texts = (
        rows.join(F.broadcast(chosen), ["lang", "doc_id", "digest"])
        .select("lang", "doc_id", F.when(brief, F.col("text")).otherwise(F.array_join(spread, " ")).alias("text"))
        .distinct()
    )
    samples: dict[str, bytes] = {}
    for row in sorted(texts.collect(), key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        samples[row["lang"]] = samples.get(row["lang"], b"") + row["text"].encode() + b" "
    return samples


def _automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``: row 1 is the start, 0 means none."""
    moves, links, lengths = [{}, {}], [0, 0], [0, 0]
    last = 1
    for code in codes.tolist():
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(1)
        state = last
        while state and code not in moves[state]:
            moves[state][code] = new
            state = links[state]
        if state:
            target = moves[state][code]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                while state and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = links[state]
                links[target] = links[new] = copy
        last = new
    table = np.zeros((len(moves), symbols), np.int32)
    for state, targets in enumerate(moves):
        if targets:
            table[state, list(targets)] = list(targets.values())
    return table


class CrossParser:
    """Counts the phrases that each language's sample needs for a text."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [name for name, _ in samples]
        folded = [FOLD[np.frombuffer(text, np.uint8)] for _, text in samples]
        used = np.unique(np.concatenate([*folded, np.zeros(1, np.uint8)]))
        #: Symbol of every byte; bytes in no sample share the last one, which has no transitions.
        self._symbol = np.full(256, len(used), np.int64)
        self._symbol[used] = np.arange(len(used))
        self._symbol = self._symbol[FOLD]
        width = len(used) + 1
        tables, starts, first = [], [], 0
        for codes in folded:
            # A run of separators counts as one.
            codes = codes[(codes != 0) | (np.append(0, codes[:-1]) != 0)]
            table = _automaton(np.searchsorted(used, codes), width)
            tables.append(np.where(table > 0, (table + first) * width, 0))
            starts.append((first + 1) * width)
            first += len(table)
        self._moves = np.concatenate(tables).astype(np.int32).ravel()
        self._starts = np.array(starts, np.int64)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and the number of symbols of each text."""
        kept = FOLD[data] != 0
        kept[1:] |= kept[:-1]  # the first separator of a run stays
        places = np.concatenate(([0], np.cumsum(kept)))[offsets]
        symbols = self._symbol[data[kept]]
        sizes = np.diff(places)
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), stretches)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begins = places[owner] + within * STRETCH
        lengths = np.minimum(STRETCH, places[owner + 1] - begins)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths, owner = begins[order], lengths[order], owner[order]
        states = np.tile(self._starts, (len(begins), 1))
        counts = np.zeros(states.shape, np.int32)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -step))
            symbol = symbols[begins[:active] + step, None]
            moved = self._moves[states[:active] + symbol]
            ended = moved == 0
            counts[:active] += ended
            again = self._moves[self._starts + symbol]
            moved = np.where(ended, again, moved)
            states[:active] = np.where(moved == 0, self._starts, moved)
        total = np.zeros((len(sizes), len(self.languages)))
        for language in range(len(self.languages)):
            total[:, language] = np.bincount(owner, counts[:, language], minlength=len(sizes))
        return total + 1, sizes


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, samples: dict[str, bytes]) -> Column:
    """Language of a whole text: a struct of ``lang``, ``score`` and ``phrases`` per character.

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or
    if there are no samples.  The score compares the two best languages: 0.5
    if they need equally many phrases, 1 if there is only one.  The first
    language by name wins a tie.
    """
    known = tuple(sorted(samples.items()))

    @F.arrow_udf(_RESULT)
    def parse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = CrossParser(known)  # its tables are large, so they go when the task ends
        for texts in columns:
            names, scores, rates = [], [np.empty(0)], [np.empty(0)]
            for data, offsets in text_blocks(texts):
                phrases, sizes = parser.phrases(data, offsets)
                best = phrases.argmin(axis=1)
                ranked = np.sort(phrases, axis=1)
                others = ranked[:, 1] if ranked.shape[1] > 1 else np.full(len(ranked), np.inf)
                names += [parser.languages[i] for i in best]
                scores.append(1 / (1 + ranked[:, 0] / others))
                rates.append(ranked[:, 0] / np.maximum(sizes, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), np.concatenate(scores), np.concatenate(rates)],
                names=["lang", "score", "phrases"],
            )

    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(1.0).alias("phrases")
    )
    if not known:
        return unknown
    return F.when(has_letters(text), parse(text)).otherwise(unknown)
