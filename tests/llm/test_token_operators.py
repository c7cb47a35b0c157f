"""Token counts, token alignment and fill-in-the-middle texts against plain versions on whole texts."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachdesk.llm import fill_in_middle, queries, token_alignment, token_counts
from reachdesk.llm.byte_level import PRE_TOKEN, settled
from reachdesk.llm.encoding import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from reachdesk.llm.word_cuts import slices

BYTE, PIECE = tokenizer_path(name=BYTE_TOKENIZER), tokenizer_path(name=PIECE_TOKENIZER)
# Made up to hold white space of all kinds, special tokens, rare letters and long runs.
ODD = [
    "", " ", "  ", "a", "oak ", "  two  spaces  ", "it's we'll ''s", "x\n\n y\r\n\tz   　w", "<|endoftext|>",
    "a <|endoftext|> <|endoftext|>b<|endo", "<s> <0x41> </s>", "՘࢏ ₏1 café naïve", "\U0001f469‍\U0001f52c 12,345.67",
    "\x00\x1c \x1f a", "▁a b", "a ▁", "ﬁ é́", "zz" * 400, "word " * 300, "漢字 かな 한글",
]
TEXTS = st.text(st.sampled_from("ab'st 1,.\n\té 中<|>▁\U0001f600"), max_size=60)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(BYTE)


@pytest.fixture(scope="module")
def encoders():
    return token_alignment.Encoders(BYTE, PIECE)


@pytest.fixture(scope="module")
def plain_aligned():
    first, second = Tokenizer.from_file(BYTE), SentencePieceProcessor(model_file=PIECE)
    first.encode_special_tokens = True

    def align(text):
        """Tokens, links and groups of a text encoded whole; None if a tokenizer changes it."""
        if not text:
            return None
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        sizes = [1 if second.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces)]
        if "▁" in text or sum(sizes) != len((" " + text).encode()):
            return None
        letters = [len(token) for token in a.tokens]  # one letter per byte
        ends_a = [sum(letters[: i + 1]) for i in range(len(letters))]
        ends_b = [sum(sizes[: i + 1]) for i in range(len(sizes))]
        links = [(a.ids[i], b[j]) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y]
        borders = [0] + sorted(set(ends_a) & set(ends_b))
        groups = []
        for low, high in zip(borders[:-1], borders[1:]):
            sides = ([str(i) for i, end in zip(ids, ends) if low < end <= high] for ids, ends in ((a.ids, ends_a), (b, ends_b)))
            groups.append("|".join(map(",".join, sides)))
        return len(a.ids), len(b), links, ";".join(groups)

    return align


def test_slices_keep_the_text_and_cut_between_words():
    text = "one two  three\n four " * 20
    parts = list(slices(text, 7))
    assert "".join(parts) == text and len(parts) > 20
    assert all(re.match(r" \S?", part) for part in parts[1:])
    assert list(slices("x" * 50, 7)) == ["x" * 50]


def test_counts_equal_the_tokenizers_encoding(byte_tokenizer):
    counter = token_counts.TokenCounter(BYTE, token_counts.frequent_lengths(BYTE))
    for text in [*ODD, "".join(ODD)]:
        assert counter.count(text) == len(byte_tokenizer.encode(text, add_special_tokens=False).ids), text
    assert counter.count(None) == 0


@pytest.fixture(scope="module")
def bare_counter():
    return token_counts.TokenCounter(BYTE, {})


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_counts_of_random_texts(text, byte_tokenizer, bare_counter):
    assert bare_counter.count(text) == len(byte_tokenizer.encode(text, add_special_tokens=False).ids)


def test_settled_characters_are_split_as_the_tokenizer_splits_them(byte_tokenizer):
    for code in range(0x10000):
        character = chr(code)
        if 0xD800 <= code < 0xE000 or not settled(character):
            continue
        text = f"a{character}1{character}!{character} {character}a"
        expected = [span for _, span in byte_tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert [found.span() for found in PRE_TOKEN.finditer(text)] == expected, hex(code)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(tokenizer_path(), {})


@settings(max_examples=300, deadline=None)
@given(text=TEXTS.filter(bool), data=st.data())
def test_fragments_join_in_any_order(text, data, encoders):
    whole = b" " + text.encode()
    places = sorted(data.draw(st.lists(st.integers(0, len(whole)), max_size=4)))
    parts = [encoders.fragment(whole[a:b]) for a, b in zip([0, *places], [*places, len(whole)])]
    while len(parts) > 1:
        at = data.draw(st.integers(0, len(parts) - 2))
        parts[at : at + 2] = [encoders.join(parts[at], parts[at + 1])]
    joined, expected = encoders.finish(parts[0]), encoders.encode(text)
    assert joined == expected or not (joined.exact or expected.exact)


@pytest.mark.parametrize("range_bytes", [50, 1 << 16])
def test_alignment_equals_that_of_whole_texts(spark, plain_aligned, range_bytes):
    long = "café au lait, it's 12 o'clock " * 40
    texts = [None, *ODD, long, long, "plain words", "plain words"]
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    aligned = token_alignment.align_documents(docs, BYTE, PIECE, range_bytes)
    found = {row["doc_id"]: row for row in aligned.collect()}
    assert len(found) == len(rows)
    expected = {doc_id: plain_aligned(text) or (0, 0, [], "") for doc_id, text, _ in rows}
    counts = {}
    for _, _, links, _ in expected.values():
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for doc_id, (first, second, links, groups) in expected.items():
        row = found[doc_id]
        assert (row["n_first"], row["n_second"], row["groups"], row["n_links"]) == (first, second, groups, len(links))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in links)


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, BYTE, PIECE).count() == 0


def plain_arrangement(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted(draw % (len(lines) + 1) for draw in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    sizes = len(prefix), len(middle)
    if h[3] % 100 < 50:
        return len(lines), "spm", *sizes, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", *sizes, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_arranged_texts_equal_a_plain_version_and_restore(spark, percent):
    texts = [None, *ODD, "\n", "\n\n\nx", "a\nb\né中\n<P\n>", "has <M> in it\n", "<\n<P\n"] + [f"l{i}\n" * (i % 7) + "end" for i in range(60)]
    rows = [(i if i != 5 else None, text, "x") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    arranged = fill_in_middle.fill_in_middle(docs, percent=percent)
    found = [tuple(row) for row in fill_in_middle.restored(arranged).join(arranged.select("doc_id", "output").distinct(), "doc_id").select(
        "doc_id", "lines", "form", "prefix_chars", "middle_chars", "output", "text", "output_sha256", "text_sha256").collect()]
    expected = []
    for doc_id, text, _ in rows:
        if doc_id is not None:
            plain, text = plain_arrangement(doc_id, text, percent), text or ""
            expected.append((doc_id, *plain, text, *(hashlib.sha256(t.encode()).hexdigest() for t in (plain[-1], text))))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {row[2] for row in found} == {"plain", "psm", "spm"}
    assert arranged.where("doc_id is null").count() == 2


def test_overlapping_sentinels_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for sentinels in (("<P>", "<M>", ""), ("aba", "x", "y"), ("ab", "bc", "x"), ("abc", "b", "x")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, sentinels=sentinels)
    assert fill_in_middle.restored(fill_in_middle.fill_in_middle(docs)).count() == 0


@pytest.mark.parametrize("query", [queries.middle_filling_documents, queries.document_token_counts, queries.aligned_tokenizers])
def test_queries_give_a_row_for_every_document(spark, data_root, query):
    folder = f"{data_root}/odd"
    found = query(spark, folder)
    ids = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    assert found.select("doc_id").exceptAll(ids).isEmpty() and ids.exceptAll(found.select("doc_id")).isEmpty()
    assert found.where(F.col("doc_id").isNull()).isEmpty()
