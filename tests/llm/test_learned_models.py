"""The learned models and the shard table against plain, slow versions; all texts and scores are made up."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reachdesk.llm import language, quality, sharding, token_files, toxicity, web_archives
from reachdesk.llm.encoding import tokenizer_path


def segments_by_definition(scores, first, last):
    """The best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a, b) for a in range(first, last) for b in range(a + 1, last + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    total, a, b = best
    return [*segments_by_definition(scores, first, a), (a, b, total), *segments_by_definition(scores, b, last)]


def test_segments_equal_their_definition():
    rng = np.random.default_rng(5)
    for _ in range(150):
        scores = rng.normal(-0.1, 1, rng.integers(0, 25))
        expected = segments_by_definition(scores.tolist(), 0, len(scores))
        found = toxicity.maximal_segments(scores)
        assert [row[:2] for row in found] == [row[:2] for row in expected]
        assert np.allclose([row[2] for row in found], [row[2] for row in expected])


def test_toxic_texts_are_recognised(spark):
    words = np.array("oak elm ash fir yew".split())
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        text = list(rng.choice(words, 40))
        if i % 4 == 0:
            text[10:18] = rng.choice(["grmblx", "vrrkz"], 8)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None,), ("",), ("!",), ("oak " * 9000,)], "text string")
    scored = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    assert all((row["score"] >= 0.7) == bool(row["toxic"]) for row in scored.collect())
    assert all(0 <= row[0] < 0.5 for row in odd.select(toxicity.toxicity_score(F.col("text"), model)).collect())
    passage = docs.where("doc_id = 300").select(toxicity.toxic_passages(F.col("text"), model).alias("found")).first()["found"]
    assert [(row["start"], row["end"]) for row in passage] == [(10, 18)]


def test_the_hinge_loss_reaches_its_minimum(monkeypatch):
    monkeypatch.setattr(quality, "EPOCHS", 400)
    rng = np.random.default_rng(2)
    features = [np.unique(rng.integers(0, 12, 5)) for _ in range(60)]
    labels = np.array([int(1 in own or rng.random() < 0.2) for own in features])
    model = quality.QualityModel(features, labels)
    train = [i for i in range(60) if i % 5 != 4]
    rows = np.zeros((len(train), 13))
    for row, i in zip(rows, train):
        row[features[i]], row[12] = model._scaled(features[i]), 1
    signs = 2 * labels[train] - 1

    def loss(weights):
        return weights @ weights / 2 + quality.PENALTY * np.maximum(0, 1 - signs * (rows @ weights)).sum()

    slow = best = np.zeros(13)
    for step in range(1, 40_000):
        wrong = signs * (rows @ slow) < 1
        slow = slow - (slow - quality.PENALTY * (signs * wrong) @ rows) / step
        best = min(best, slow, key=loss)
    found = np.append(model.weights[:12], model.weights[-1]).astype(float)
    assert loss(found) <= loss(best) * 1.005


def test_good_texts_are_recognised(spark):
    rng = np.random.default_rng(3)
    good, bad = np.array("oak elm ash fir".split()), np.array("0x1 ## zz9 %%".split())
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad, 30)), i % 2) for i in range(200)] + [(500, None, 1), (501, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.drop("quality"), docs.where("doc_id < 150 or doc_id >= 500").select("doc_id", "quality"))
    scored = docs.select("doc_id", "quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all((row["score"] >= 0.7) == bool(row["quality"]) for row in scored if row["doc_id"] < 500)
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_slots_are_claimed_in_turns():
    names, slots = ["a", "b", "c"], 11
    wishes = {}
    for name in names:
        offset, skip = zlib.crc32(f"offset {name}".encode()) % slots, zlib.crc32(f"skip {name}".encode()) % (slots - 1) + 1
        wishes[name] = [(offset + turn * skip) % slots for turn in range(slots)]
        assert sorted(wishes[name]) == list(range(slots))
    owners = {}
    while len(owners) < slots:
        for position, name in enumerate(names):
            if len(owners) < slots:
                owners[next(slot for slot in wishes[name] if slot not in owners)] = position
    assert sharding.fill_table(names, slots) == [owners[slot] for slot in range(slots)]


def phrases_by_search(text, sample):
    count, phrase = 1, ""
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            count, phrase = count + 1, letter if letter in sample else ""
    return count


def test_phrases_equal_a_search_in_the_sample():
    rng = np.random.default_rng(4)

    def text(letters, n):
        return " ".join("".join(rng.choice(list(letters), rng.integers(1, 6))) for _ in range(n))

    samples = [("one", text("abcd", 80)), ("two", text("cdef", 80))]
    parser = language.CrossParser(tuple((name, sample.encode()) for name, sample in samples))
    texts = [text("abcdefg", n) for n in range(1, 50)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found, _ = parser.phrases(data, np.cumsum([0, *map(len, texts)]))
    assert found.tolist() == [[phrases_by_search(t, sample) for _, sample in samples] for t in texts if len(t) <= language.STRETCH]


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([("oak elm oak",), ("xyz zyx xzy",), (None,), ("",), ("12 !",)], "text string")
    found = docs.select(language.identify(F.col("text"), {"one": b"elm oak ash oak ", "two": b"zyx xyz xzy yxz "}).alias("f")).collect()
    assert [row["f"]["lang"] for row in found] == ["one", "two", "und", "und", "und"]


@pytest.mark.parametrize("kind", ["tokens", "pages"])
def test_files_are_read_back_by_several_tasks(spark, monkeypatch, kind):
    text = "".join(map(str, range(2000)))
    if kind == "tokens":
        monkeypatch.setattr(token_files, "FILE_IDS", 1000)
        docs = spark.createDataFrame([(i, text) for i in range(12)], "doc_id long, text string")
        found = token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), 1))
    else:
        monkeypatch.setattr(web_archives, "PACKAGE_BYTES", 5000)
        pages = spark.createDataFrame([(i, "u", f"{i}{text}") for i in range(12)], "page_id long, url string, html string")
        found = web_archives.read_packages(web_archives.write_packages(pages))
    tasks = found.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) > 1 and sum(row["count"] for row in tasks) == 12
    assert isinstance(found.toArrow(), pa.Table)
