"""Sample texts of languages, on small made-up documents."""

from reachdesk.llm import language


def test_samples_take_distinct_texts_from_beginning_to_end(spark):
    header = "licence " * 80
    rows = [(i, "en", header + f"body{i} " * 500) for i in range(3)]
    rows += [(10 + i, "fr", "le chêne") for i in range(4)] + [(20, "fr", None), (None, "fr", "le pin"), (21, None, "x")]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert samples["fr"] == "le chêne ".encode()
    assert samples["en"].count(b"licence") < samples["en"].count(b"body") / 2
    assert all(f"body{i}".encode() in samples["en"] for i in range(3))
