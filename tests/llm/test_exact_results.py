"""Operators whose results can be stated exactly, against plain versions on small made-up rows."""

import collections
import hashlib
import io
import re
import struct
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachdesk.llm import (
    components,
    decontamination,
    neighbours,
    packing,
    rans,
    sharding,
    similarity_join,
    token_files,
    web_archives,
    zip_reader,
)
from reachdesk.llm.encoding import text_encoder, tokenizer_path

WORDS = "ash birch cedar elm fir hazel holly larch maple oak pine rowan spruce willow yew été ñandú".split()
#: Made-up texts with odd white space, marks, letters and spelled-out special tokens.
ODD_TEXTS = [
    None, "", " ", "...", "It's a Don'T we'll've", "a...b !!!c", "x<|endoftext|>Y <|ENDOFTEXT|>",
    "É È é á ß İstanbul ΑΣ ſt ﬁ", "tab\tand\r\nline\x1c\x85z", "1st 22nd ２", "éclair á", "word'",
]


def made_up_text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


def documents(spark, texts, partitions=3):
    """Documents with extra columns whose names an operator might use itself."""
    rows = [(i, text, "x", "y", 0) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, words string, hash string, start long"
    return spark.createDataFrame(rows, schema).repartition(partitions, "doc_id")


def encoded(text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def packed_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_cached_encoding_equals_the_tokenizer(text):
    assert text_encoder(tokenizer_path()).encode(text) == packed_ids(encoded(text, 0)[:-1])


@pytest.mark.parametrize("n", [0, 1, 63, 64, 130, 4097, 300_000])
def test_coded_ids_decode_to_themselves(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_408).astype(np.uint16)
    coder = rans.Coder(rans.frequency_table(np.bincount(ids, minlength=rans.IDS)))
    assert (coder.decode(coder.encode(ids), n) == ids).all()


def test_token_files_return_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 3_000)
    texts = [*ODD_TEXTS, *(made_up_text(i, 40 * i) for i in range(20)), "twin", "twin"]
    files = token_files.write_token_files(documents(spark, texts), tokenizer_path(), 1)
    found = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in token_files.read_token_files(files).collect()}
    start = 0
    for doc, text in enumerate(texts):
        ids = encoded(text, 1)
        assert found[doc] == (start, packed_ids(ids))
        start += len(ids)
    assert len(found) == len(texts)
    empty = token_files.write_token_files(documents(spark, []), tokenizer_path(), 1)
    assert token_files.read_token_files(empty).count() == 0


def test_a_damaged_token_file_is_noticed():
    data = bytearray(token_files.file_bytes([(1, np.arange(500, dtype=np.uint16))]))
    data[20] ^= 1
    source = pa.BufferReader(bytes(data))
    table, points = token_files.read_directory(source)
    point = {name: int(points[0][name]) for name in points.dtype.names}
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_block(source, rans.Coder(table), point)


def test_packing_fills_every_sequence_and_cuts_nothing_out(spark):
    texts = [*ODD_TEXTS, made_up_text(1, 9_000), *(made_up_text(i, 60 * i) for i in range(25))]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_path(), 2).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for doc, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(by_doc[doc])) == packed_ids(encoded(text, 2))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_packing_balances_cost():
    sizes = np.random.default_rng(3).integers(20, 2_500, 3_000)
    _, _, length, sequence, _ = np.array(packing.pack(sizes)).T
    cost = np.bincount(sequence, length + length**2 / 1024)[: int(sizes.sum()) // 4096]
    in_order = np.add.reduceat(sizes + sizes**2 / 1024, np.arange(0, 3_000, 3))
    assert cost.std() / cost.mean() < 0.5 * in_order.std() / in_order.mean()


def test_packaged_records_round_trip(spark):
    long, short = "<p>" + "ä" * 60, "<p>short"
    html = [None, "", short, short, long, long + "!", long, long, "x\r\n\r\ny" * 30]
    rows = [(i, None if i == 4 else f"http://a.example/{i}\n", h, "z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = {r["page_id"]: r for r in web_archives.read_packages(web_archives.write_packages(pages)).collect()}
    assert len(found) == len(html)
    for page, text in enumerate(html):
        payload, row = (text or "").encode(), found[page]
        first = html.index(text) if len(payload) >= 100 else page
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["record_type"] == ("response" if first == page else "revisit")
        assert row["refers_to"] == (None if first == page else first)
        assert row["payload"] == (payload if first == page else None)
    assert web_archives.read_packages(web_archives.write_packages(pages.limit(0))).count() == 0


def test_zip_members_are_found_without_extraction():
    out = io.BytesIO(b"")
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.txt", b"first")
        with archive.open("b.txt", "w", force_zip64=True) as member:
            member.write(b"second")
        archive.comment = b"PK\x05\x06 made up to mislead"
    source = pa.BufferReader(out.getvalue())
    found = zip_reader.members(source)
    assert [source.read_at(m.size, zip_reader.data_place(source, m)) for m in found] == [b"first", b"second"]


def test_zip64_directory_is_understood():
    """A ZIP64 archive made up by hand: all sizes and places in the wide fields."""
    data, name, full = b"payload", b"m", 0xFFFFFFFF
    local = b"PK\x03\x04" + struct.pack("<HHHHHIIIHH", 45, 0, 0, 0, 0, zlib.crc32(data), full, full, 1, 20)
    local += name + struct.pack("<HHQQ", 1, 16, len(data), len(data)) + data
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    entry = b"PK\x01\x02" + struct.pack(
        "<HHHHHHIIIHHHHHII", 45, 45, 0, 0, 0, 0, zlib.crc32(data), full, full, 1, len(extra), 0, 0, 0, 0, full
    )
    entry += name + extra
    end64 = b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, len(local) + len(entry), 1)
    end = b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    source = pa.BufferReader(local + entry + end64 + locator + end)
    (member,) = zip_reader.members(source)
    assert source.read_at(member.size, zip_reader.data_place(source, member)) == data


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("broadcast", [250_000, 0])
def test_leaks_equal_a_search_for_every_window(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    items = {1: made_up_text(7, 30), 2: made_up_text(8, 10), 3: "Oak, pine", 4: made_up_text(7, 30), 5: None, 6: ".."}
    cut = lambda item, a, b: " ".join(items[item].split()[a:b])
    texts = [
        None, "", "oak", "OAK pine! oak-PINE", cut(1, 0, 9), f"x {cut(1, 3, 17).upper()} y", cut(2, 0, 10),
        f"{cut(1, 0, 12)} {cut(1, 5, 30)}", *(made_up_text(i, 300) for i in range(5)), cut(2, 0, 10),
    ]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(texts):
        words, hit, leaked = plain_words(text), set(), set()
        for item, item_text in items.items():
            own = plain_words(item_text)
            span = min(10, len(own))
            windows = {tuple(own[i : i + span]) for i in range(len(own) - span + 1)} if own else set()
            for at in range(len(words) - span + 1):
                if tuple(words[at : at + span]) in windows:
                    hit |= set(range(at, at + span))
                    leaked.add(str(item))
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(leaked))
        assert row["contaminated"] == bool(hit)
    assert not decontamination.contamination(documents(spark, texts), benchmark.limit(0)).where("contaminated").count()


def groups_by_all_pairs(texts):
    """The first text of every text's group, by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(plain_words, texts)]
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                groups = [groups[b] if g == groups[a] else g for g in groups]
    return {doc: groups.index(g) for doc, g in enumerate(groups)}


def test_near_copies_share_a_group(spark):
    base, other = made_up_text(1, 200), made_up_text(2, 200)
    near = lambda i: " ".join(w if at != 9 * i else "changed" for at, w in enumerate(base.split()))
    texts = [base, base + "!!", *(near(i) for i in range(1, 15)), other, other + ".", "oak", "OAK!", None, "", "?"]
    rows = similarity_join.similarity_groups(documents(spark, texts)).collect()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    assert found == groups_by_all_pairs(texts)
    assert {r["doc_id"]: r["copies"] for r in rows}[0] == 2
    assert similarity_join.similarity_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block_texts", [256, 5])
def test_links_count_all_similar_texts(spark, monkeypatch, block_texts):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block_texts)
    base, passage = made_up_text(1, 200).split(), made_up_text(3, 90)
    edits = [set(range(9 * i, 9 * i + 60 * (i % 3), 60)) for i in range(20)]
    texts = [" ".join("changed" if at in edit else w for at, w in enumerate(base)) for edit in edits]
    texts += [f"{passage} {made_up_text(100 + i, 8 + i)}" for i in range(15)] + [texts[1] + "!", "oak"]
    grams = [
        frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        for words in (plain_words(text) for text in texts)
    ]
    expected = {
        doc: sum(len(own & other) >= 0.8 * len(own | other) for other in set(grams) - {own})
        for doc, own in enumerate(grams)
    }
    rows = similarity_join.similarity_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["links"] for r in rows} == expected
    assert len(set(expected.values())) > 3


def test_texts_around_a_common_passage_keep_all_links(spark):
    passage = made_up_text(3, 90)
    texts = [f"{passage} {made_up_text(100 + i, 8 + i % 23)}" for i in range(70)]
    texts += [f"{text} more {i}" for i, text in enumerate(texts[20:70:7])]
    rows = similarity_join.similarity_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == groups_by_all_pairs(texts)


def test_common_grams_are_left_out_of_the_last_comparison(spark):
    passage = made_up_text(3, 90)
    texts = [f"{passage} {made_up_text(100 + i, 30)}" for i in range(40)]
    texts.append(texts[7] + " and more")
    nodes = documents(spark, texts).selectExpr("doc_id node", "text", "doc_id component")
    sets = similarity_join._gram_sets(nodes)
    members = nodes.join(sets.selectExpr("node", "length(grams) div 8 size"), "node")
    pairs = similarity_join._remaining_pairs(members, sets, 0.8)
    assert [tuple(r) for r in pairs.collect()] == [(7, 40)]


def test_banding_reaches_its_recall():
    bands, rows = similarity_join.banding(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(1, i) for i in range(2, 9)] + [(50, 50), (9, 8), (8, 9)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == (
        {i: 20 for i in range(20, 41)} | {i: 1 for i in range(1, 10)}
    )


def test_neighbours_reach_the_recall_of_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(5).standard_normal((2_000, 24)).astype(np.float32)
    vectors[100:115] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5_000, None), (5_001, [0.0] * 24), (5_002, [float("nan")] * 24), (5_003, [None] * 24), (5_004, []), (5_100, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "key long, v array<float>")
    usable = neighbours.usable_vectors(frame, "key", "v")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(usable.where("id % 50 = 0"), usable).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["distance"], r["id"]))
    exact, hits = vectors.astype(float), 0
    for query in range(0, 2_000, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [(d, i) for d, i in sorted(zip(distance, range(2_000))) if i != query][:10]
        assert len(found[query]) == 10 and found[query] == sorted(found[query])
        assert all(np.isclose(d, distance[i]) for d, i in found[query])
        hits += len({i for _, i in best} & {i for _, i in found[query]})
    assert hits >= 0.9 * 400
    assert [i for _, i in found[200]] == list(range(100, 110))
    assert set(found) == set(range(0, 2_000, 50))


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 0.0])], "id long, vector array<double>")
    rows = neighbours.nearest_neighbours(frame.where("id = 0"), frame).collect()
    assert [(r["rank"], r["id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_shards_take_equal_shares_and_few_slots_move():
    names = [f"s{i}" for i in range(12)]
    before, after = sharding.fill_table(names, 2_003), sharding.fill_table(names[:-1], 2_003)
    assert max(map(before.count, range(12))) - min(map(before.count, range(12))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 11)
    assert moved < 0.2 * 2_003
    with pytest.raises(ValueError):
        sharding.fill_table([])


def test_written_shards_hold_every_row_once(spark):
    docs = documents(spark, [*ODD_TEXTS, *["copy"] * 300]).withColumn("shard", F.lit("old"))
    names = ["a", "b", "c"]
    folder = sharding.write_shards(spark, docs, "doc_id", names)
    rows = spark.read.parquet(folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(312))
    placed = {r["doc_id"]: r["shard"] for r in sharding.place(docs, "doc_id", names).collect()}
    assert placed == {r["doc_id"]: r["shard"] for r in rows} and set(placed.values()) == set(names)
