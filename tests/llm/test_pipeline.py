"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts of random words; every sixth is marked toxic and holds an insult twice."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(20, 60))
        if i % 6 == 0:
            text[3] = text[-2] = "scoundrel"
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(i % 6 == 0)))
    rows[1] = (1, rows[1][1] + " mail me@example.org", "en", None, 0)
    rows += [(601, rows[1][1], "en", "s1", 0), (602, None, None, None, None), (603, "", "en", "s1", 0), rows[5]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, corpus)
    ids = [r[0] for r in clean.select("doc_id").collect()]
    assert not [i for i in ids if i % 6 == 0 and i < 600] and len(ids) > 490
    single = stages["near_duplicates"](spark, clean, corpus)
    ids = sorted(r[0] for r in single.select("doc_id").collect())
    assert len(set(ids)) == len(ids) and {1, 5, 602} <= set(ids) and not {601, 603} & set(ids)
    masked = stages["personal_data"](spark, single, corpus)
    row = masked.where("doc_id = 1").first()
    assert row["text"].endswith(" mail <email>") and row["n_chars"] == len(row["text"])
    mixed = stages["mixing"](spark, masked, corpus)
    assert clean.columns == single.columns == masked.columns == mixed.columns == columns
    assert stages["packing"](spark, mixed, corpus).count() == mixed.count()


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0


def test_run(spark, corpus):
    """Toxic documents are gone, and every sequence is filled without gaps."""
    rows = corpus_pipeline.run(spark, corpus).orderBy("sequence_id", "offset").collect()
    assert len(rows) > 300 and not [r for r in rows if r["doc_id"] % 6 == 0 and r["doc_id"] < 600]
    filled = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0) and r["length"] > 0
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 4096
