"""The whole pipeline on made-up documents."""

from random import Random

import corpus_pipeline
from trawler.session import read_table, store


def test_every_stage_takes_effect(spark, tmp_path):
    random = Random(6)
    words = lambda n: " ".join(f"w{random.randrange(3000)}" for _ in range(n))
    texts = [words(random.randrange(20, 120)) for _ in range(120)]
    texts += [f"{text} idiot scum filth" for text in texts[:40]]  # the words that mark toxic documents
    copy = words(100)
    texts += [copy, copy, f"{copy} end", f"{words(40)} write to someone@mail.example now", None, ""]
    rows = [(i, text, "en", f"s{i % 2}", None if text is None else len(text), 1.0, 2) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, _row int"
    store(spark.createDataFrame(rows, schema), f"{tmp_path}/documents.parquet")
    store(spark.createDataFrame([(i, int(120 <= i < 160)) for i in range(160)], "doc_id long, toxic int"), f"{tmp_path}/labels.parquet")

    docs, ids = read_table(spark, str(tmp_path), "documents"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        docs = store(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{number}")
        ids[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "packing"
        if name == "personal data":
            assert "someone@" not in docs.filter("doc_id = 163").first().text
    assert len(ids["toxicity"] & {*range(120, 160)}) < 8 and len(ids["toxicity"] & {*range(120)}) > 110
    assert len(ids["near copies"] & {160, 161, 162}) == 1
    assert ids["near copies"] - {160, 161, 162} == ids["toxicity"] - {160, 161, 162}
    assert ids["personal data"] == ids["near copies"]
    assert ids["packing"] == ids["source mix"] <= ids["personal data"]
