"""Token correspondence against a plain comparison of whole texts, and the algebra of fragments."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stonefly.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.BYTE_TOKENIZER}")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_TOKENIZER}")


def plain(tokenizers, texts):
    """Both encodings of the whole texts, every pair of tokens that share a byte, and their counts."""
    first, second = tokenizers
    per_text = []
    for text in texts:
        if not text or "▁" in text:  # the mark stands for a space in the second tokenizer
            per_text.append(None)
            continue
        encoded, pieces = first.encode(" " + text, add_special_tokens=False), second.encode(text, out_type=str)
        sizes_a = [len(token) for token in encoded.tokens]  # a letter for each byte
        sizes = [1 if len(p) == 6 and p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]
        ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum(sizes).tolist()
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        a, b = encoded.ids, second.encode(text)
        byte_a = np.repeat(np.arange(len(a)), sizes_a)
        byte_b = np.repeat(np.arange(len(b)), sizes)
        links = sorted(set(zip(byte_a.tolist(), byte_b.tolist())))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        per_text.append((len(a), len(b), groups, [(a[x], b[y]) for x, y in links]))
    counts = Counter(pair for t in per_text if t for pair in t[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if t is None else (
        t[0], t[1], len(t[2]), len(t[3]), sum(counts[p] == highest[p[1]] for p in t[3]), sum(counts[p] for p in t[3]),
        hashlib.sha256(";".join(t[2]).encode()).hexdigest()) for t in per_text]


def words(seed: int, number: int) -> str:
    """Made-up text with unusual white space, marks and letters."""
    rng = random.Random(seed)
    some = ["the", "over-", "antialigned", "Straße", "it's", "日本語の文", "42,000", "naïve...", "x", "\n", "  ", "\t", "　", "🙂🙂", "<s>", "<|endoftext|>", "é"]
    return " ".join(rng.choices(some, [9, 5, 5, 5, 5, 2, 3, 3, 5, 1, 1, 1, 1, 1, 1, 1, 1], k=number))


def test_alignment_equals_comparing_whole_texts(spark, tokenizers):
    texts = [words(k, k) for k in range(60)] + [None, "", " ", "  a", "a ", "a▁b", "\n\n x", words(99, 3000), words(99, 3000), words(98, 2000) + "▁", "ab" * 1500]
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, n_a int")
    expected = sorted(zip([None if k == 3 else k // 2 for k in range(len(texts))], plain(tokenizers, texts)), key=str)
    for stretch in (700, 1 << 15):
        found = [(r[0], tuple(r[1:])) for r in alignment.align(docs, stretch_bytes=stretch).collect()]
        assert sorted(found, key=str) == expected
    assert alignment.align(docs.limit(0)).count() == 0


def test_fragments_join_in_any_order():
    rng = random.Random(5)
    sizes = alignment.Sizes([1, 2, 3, 5, 8], [1, 2, 4, 7])
    for _ in range(200):
        total = rng.randint(1, 60)
        starts, ids = [], []
        for size in sizes:
            place, at, chosen = 0, [], []
            while place < total:
                k = rng.choice([k for k, s in enumerate(size) if place + s <= total])
                at.append(place)
                chosen.append(k)
                place += size[k]
            starts.append(at + [total])
            ids.append(chosen)
        cuts = [0, *sorted(rng.choices(range(total + 1), k=5)), total]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            chosen = []
            for at, tokens in zip(starts, ids):
                i, j = np.searchsorted(at, [low, high])
                chosen += [at[i], tokens[i:j]]
            fragment, closed = sizes.describe(alignment.Tokens(*chosen))
            parts.append((fragment, [closed] if closed else []))
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            fragment, closed = sizes.join(parts[k][0], parts[k + 1][0])
            parts[k : k + 2] = [(fragment, parts[k][1] + ([closed] if closed else []) + parts[k + 1][1])]
        runs = [sizes.align(t.a, t.b).written for t in sorted(parts[0][1], key=lambda t: t.start_a) if t.a]
        assert ";".join(runs) == sizes.align(*ids).written
