"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stonefly.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))


def plain_search(docs, queries, k=10):
    """Every document's score for every query, by the formula."""
    words = [(key, terms(text)) for key, text in docs]
    held = [w for _, w in words if w]
    number, length = len(held), sum(sum(w.values()) for w in held)
    frequency = Counter(t for w in held for t in w)
    out = []
    for item, text in sorted(set(queries), key=str):
        found = []
        for key, w in words:
            score = 0
            for t, times in terms(text).items():
                if w[t]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1)))
                    m = 100 - 75 + 75 * sum(w.values()) * number // length
                    score += times * weight * (10**9 * w[t] // (1000 * w[t] + 8 * m))
            if score > 0:
                found.append((-score, key is None, key))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(found[:k], 1)]
    return out


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5] * 3)
    data, ends = search.pack(values)
    assert search.unpack(data).tolist() == values.tolist()
    assert ends[-1] == len(data) and search.unpack(data[ends[2] : ends[5]]).tolist() == [128, 16383, 16384]


@pytest.fixture(scope="module")
def rows():
    """Texts of few common and many rare words, with copies, ties, missing texts and keys, and one long text."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Stone", "river", "Été", "x") for b in range(200)]
    chances = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", "-", "\n", "  "]).join(rng.choices(vocabulary, chances, k=n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(3000)]
    docs += [(k + 3000, docs[7][1]) for k in range(300)]
    docs += [(9000, None), (9001, ""), (9002, "..."), (None, docs[7][1]), (5, docs[5][1]), (9003, text(40_000))]
    rng.shuffle(docs)
    queries = [(k, text(rng.randint(1, 12))) for k in range(40)] + [(40, None), (41, ""), (42, "unknown"), (None, "river1 river1 x3"), (1000, docs[7][1])]
    return docs, queries


@pytest.mark.parametrize("shard_bytes", [1 << 14, 1 << 25])
def test_search_ranks_like_scoring_every_document(spark, rows, shard_bytes, monkeypatch):
    docs, queries = rows
    table = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, term int").repartition(3)
    index = search.build_index(table, shard_bytes=shard_bytes)
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    found = [tuple(r) for r in search.search(index, asked).collect()]
    assert sorted(found, key=str) == sorted(plain_search(docs, queries), key=str)


def test_bounds_keep_blocks_packed(spark, rows):
    docs, _ = rows
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).toArrow().to_pylist()
    about = next(r for r in index if r["keys"] is not None)
    common = {r["term"]: {**r, "weight": 1} for r in index if r["documents"] > 1000 and r["data"]}
    rare = next({**r, "weight": 5000} for r in index if r["data"] and 20 < r["documents"] < 60)
    base = search.Documents(np.array(about["lengths"]), about["documents"], about["words"])
    query = [(search.Postings(r, base), 1) for r in [*common.values(), rare]]
    search.best(query, len(about["keys"]), 5)
    assert sum(len(p.blocks) for p, _ in query[:-1]) < sum(len(p.last) for p, _ in query[:-1])


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search.search(search.build_index(docs), queries).count() == 0
    docs = spark.createDataFrame([(1, "b")], "doc_id int, text string")
    assert search.search(search.build_index(docs), queries.limit(0)).count() == 0
    assert search.search(search.build_index(docs), queries).count() == 1
