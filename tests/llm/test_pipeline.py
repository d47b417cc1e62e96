"""The corpus pipeline and each of its stages on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from stonefly.llm import quality
from stonefly.session import work_dir

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vel", "dor", "shi"]


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark):
    """Trusted texts, toxic ones, noise, copies, a benchmark question, and rows with missing parts."""
    shared = prose(5000, 60)
    question = "What is the height of the tower that stands beside the old river bridge?"
    rows = [(k, prose(k, 60), "en") for k in range(400)]
    rows += [(400 + k, prose(400 + k, 40) + " you grubnit wuzzock", "en") for k in range(120)]  # invented insults
    rows += [(600 + k, "".join(random.Random(k).choices("#$%&*+=@^~0189", k=300)), "en") for k in range(5)]
    rows += [(700, rows[0][1], "en"), (701, rows[0][1], "en"), (702, prose(702, 30) + " " + shared, "en"), (703, prose(703, 30) + " " + shared, "en")]
    rows += [(704, prose(704, 30) + "\n" + question + "\n" + prose(705, 30), "en"), (800, None, "en"), (801, "", None), (None, prose(800, 50), None), (1, rows[1][1], "en")]
    path = work_dir(spark, "pipeline-input")
    table = spark.createDataFrame([(k, t, lang, "web", len(t or "")) for k, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(390)] + [(k, 1, 1) for k in range(400, 480)] + [(600, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_hand_on_what_they_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        result = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        kept[name] = {r.doc_id: r for r in result.collect()}
    good = kept["quality classifier"].keys()
    assert set(range(400)) <= good and {700, 800, 801, None} <= good
    assert not good & set(range(600, 605)) and len(good & set(range(480, 520))) < 10
    assert len(kept["near-duplicate removal"].keys() & {0, 700, 701}) == 1
    passages = kept["repeated-passage removal"]
    assert len(passages[703].text) < len(passages[702].text) / 2 and passages[703].n_chars == len(passages[703].text)
    assert 704 not in kept["benchmark decontamination"] and 703 in kept["benchmark decontamination"]


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} >= {2, 3, 4, None} and 704 not in {r.doc_id for r in packed}


def test_languages_without_trusted_texts_are_kept(spark, folder):
    docs = spark.createDataFrame([(9000 + k, "žluťoučký kůň " * 9, "cs") for k in range(3)], "doc_id long, text string, lang string")
    every = spark.read.parquet(f"{folder}/documents.parquet").select(docs.columns).union(docs)
    assert quality.judge(every, spark.read.parquet(f"{folder}/labels.parquet")).where("doc_id >= 9000 AND keep").count() == 3
