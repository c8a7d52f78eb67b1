"""The whole corpus pipeline on a small made-up corpus with known survivors, and its keepers by row."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm.exact_dedup import drop_copies
from starling.llm.simhash_dedup import drop_near_copies


def test_stages_keep_what_they_should(spark, table, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(3, 8))) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=300)) for i in range(40)}
    texts[100] = "too short"
    texts[101] = "again and again " * 60  # repeated words
    texts[102] = texts[3].upper()  # a copy; the larger doc_id stays
    texts[103] = texts[4] + " added"  # a near copy; the smaller doc_id stays
    texts[5] += " write to ana.made.up@example.com or read more at example.com"  # a made-up address
    texts[104] = None
    table(texts.items()).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = stages[name] = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or docs.columns == before.columns
    ids = {name: {r.doc_id for r in out.select("doc_id").collect()} for name, out in stages.items()}
    assert not ids["quality"] & {100, 101, 104} and len(ids["quality"]) > 35
    assert ids["exact_dedup"] == ids["quality"] - ({3} if 102 in ids["quality"] else set())
    assert ids["near_dedup"] == ids["exact_dedup"] - {103}
    assert ids["personal_data"] == ids["packing"] == ids["near_dedup"]
    redacted = stages["personal_data"].where("doc_id = 5").first().text
    assert redacted == texts[5].replace("ana.made.up@example.com", "<email>")
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert whole.count() == stages["packing"].count()
    assert whole.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_one_row_of_each_text_stays(table):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (None, "C"), (2, "x"), (3, "X"), (3, "y"), (4, None), (5, "")]
    kept = sorted((r.doc_id or 0, (r.text or "").lower()) for r in drop_copies(table(rows)).collect())
    assert kept == [(0, "c"), (1, "a b"), (3, "x"), (3, "y"), (5, "")]
    assert drop_copies(table(rows[:0])).count() == 0


def test_near_copies_go_by_row(table):
    rng = random.Random(1)
    first, other = (" ".join(str(rng.random()) for _ in range(400)) for _ in range(2))
    rows = [(1, first), (2, first + " more"), (2, other), (None, first)]
    kept = [(r.doc_id, r.text) for r in drop_near_copies(table(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, other), (None, first)], key=str)
    assert drop_near_copies(table(rows[:0])).count() == 0
