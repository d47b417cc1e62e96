"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pytest

from stonefly.llm import chunks, packing, quality, repeats, simhash, suffix_tree, templates, urls, warc, wrappers
from stonefly.session import work_dir

WORDS = "river stone cloud light field garden window letter summer winter paper silver orange music story".split()


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    chosen = random.Random(seed).choices([a + b for a in WORDS for b in ("", "s", "ing")], k=words)
    return " ".join(chosen).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Plain, empty, missing, copied, near-copied and very long texts, a missing key and a repeated row."""
    long = prose(99, 30_000)
    near = prose(1, 400)
    return [(1, near), (2, prose(2, 60)), (3, None), (4, ""), (5, near), (6, near + " end"), (7, long), (8, "é" * 120),
            (9, "a " * 300), (10, prose(3, 80) + " " + prose(2, 60)), (10, prose(3, 80) + " " + prose(2, 60)), (None, near)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with further columns, one of them named like a result."""
    return spark.createDataFrame([(k, t, "en", 0) for k, t in rows], "doc_id long, text string, lang string, component_id int")


def test_url_rules_prefer_the_longest(spark):
    rules = urls.rule_table(spark, [*urls.PAGE_RULES, ("a.example.net", "/", "allow"), ("a.example.net", "/", "block")])
    pages = {
        "http://x.net/": "block", "https://Blog.Example.NET/en/1?q": "allow", "https://a.example.net/de": "block",
        "http://xnet/": "allow", "http://example.com/de/": "block", "http://example.com/en/": "allow", "http://b.org/fr/x": "allow",
        "http://example.network/en/": "allow", "no url": "allow", "http://x.net": "allow", None: "allow", "http://.../": "allow",
    }
    table = spark.createDataFrame([(u, "own") for u in pages for _ in range(3)], "url string, host string")
    found = urls.judge_urls(table, rules).collect()
    assert len(found) == 3 * len(pages)
    assert {r.url: r.verdict for r in found} == pages
    assert urls.judge_urls(table.limit(0), rules).count() == 0


def test_chunk_fingerprints_find_shared_text(docs, rows):
    found = {(r.doc_id, r.n_chars): r for r in chunks.compare_with_edits(docs).collect()}
    assert found[1, len(rows[0][1])].fingerprint == found[5, len(rows[0][1])].fingerprint
    assert 0.4 < found[7, len(rows[6][1])].near_edited < 0.6
    assert found[5, len(rows[0][1])].near_next == 0 or found[6, len(rows[5][1])].near_next > 0.9
    shifted = chunks.Fingerprints([b"new start " + prose(1, 400).encode()]).written()[0]
    assert chunks.containment(found[1, len(rows[0][1])].fingerprint, shifted) > 0.9
    assert chunks.compare_with_edits(docs.limit(0)).count() == 0
    assert chunks.fingerprint(docs).where("fingerprint = ''").count() == 2


def test_packing_keeps_every_token(docs, rows):
    placed = packing.pack(packing.tokenize(docs, size=256), size=256).orderBy("sequence_id", "offset").collect()
    end: dict[int, int] = {}
    for r in placed:
        assert r.offset == end.get(r.sequence_id, 0) and len(r.tokens) == 4 * r.length
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256
    assert len(end) == math.ceil(sum(end.values()) / 256)
    assert len({(r.doc_id, r.piece) for r in placed}) == len(placed) - sum(r.doc_id == 10 for r in placed) // 2
    assert packing.pack(packing.tokenize(docs.limit(0))).count() == 0


def test_packing_search_against_all_ways():
    def fewest(left: tuple[int, ...], size: int) -> int:
        """Sequences needed, by trying every piece in every place."""
        best = len(left)

        def place(k: int, rooms: list[int]) -> None:
            nonlocal best
            if len(rooms) >= best:
                return
            if k == len(left):
                best = len(rooms)
                return
            for i, room in enumerate(rooms):
                if room >= left[k]:
                    place(k + 1, [*rooms[:i], room - left[k], *rooms[i + 1 :]])
            place(k + 1, [*rooms, size - left[k]])

        place(0, [])
        return best

    for seed in range(60):
        lengths = random.Random(seed).choices(range(3, 21), k=9)
        plan = packing.bin_completion(np.bincount(lengths, minlength=31), 30)
        placed = [x for times, filling in plan for _ in range(times) for x, n in filling.items() for _ in range(n)]
        assert sorted(placed) == sorted(lengths) and all(sum(x * n for x, n in f.items()) <= 30 for _, f in plan)
        assert sum(times for times, _ in plan) == fewest(tuple(sorted(lengths, reverse=True)), 30)


def test_suffix_tree_predicts_held_out_text(spark):
    order = ["stone", "river", "cloud", "light", "field"] * 30  # each word tells the next
    docs = spark.createDataFrame([(k, " ".join(order[k % 5 : k % 5 + 100])) for k in range(40)] + [(40, None), (None, "new words")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, docs.doc_id % 4 != 1).collect()}
    assert found[1].held_out and found[1].score > 0.2 * found[1].base_score
    assert (found[40].n_tokens, found[None].n_tokens, found[None].n_known) == (1, 3, 1)
    assert all(r.score < 0 for r in found.values())
    assert suffix_tree.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0


def plain_tree_scores(texts, training):
    """Scores of texts by dictionaries of n-grams, for texts that fit in memory."""
    texts = [[*(w.lower() for w in (x or "").split()), ""] for x in texts]
    counts = [Counter(), Counter(), Counter()]
    for words in (x for x, learn in zip(texts, training) if learn):
        for size, found in enumerate(counts, 1):
            found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    tokens, distinct = sum(counts[0].values()), len(counts[0])
    followers = defaultdict(dict)
    for gram, n in chain.from_iterable(x.items() for x in counts[1:]):
        followers[gram[:-1]][gram[-1]] = n

    def chance(context, word):
        if not context:
            n = counts[0][(word,)]
            return (n - 0.75) / tokens if n else 0.75 * distinct / tokens
        shorter, seen = chance(context[1:], word), counts[len(context) - 1][context]
        if not kept(context):
            return shorter
        return max(followers[context].get(word, 0) - 0.75, 0) / seen + 0.75 * len(followers[context]) / seen * shorter

    @cache
    def kept(context):
        seen, behind = counts[len(context) - 1][context], followers[context]
        if seen < 2:
            return False
        gain = sum(n * math.log((n - 1.75) / ((seen - 1) * chance(context[1:], w))) for w, n in behind.items() if n > 1)
        return gain + sum(n == 1 for n in behind.values()) * math.log(0.75 * len(behind) / seen) > 3

    return [sum(math.log10(chance(tuple(x[max(0, i - 2) : i]), w)) for i, w in enumerate(x)) for x in texts]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_suffix_tree_against_plain_counts(spark, block_bytes):
    pick = random.Random(5)
    words = ["Oak", "elm", "fir", "ash", "yew", "bay", "box", *(f"rare{k}" for k in range(60))]
    texts = [" ".join(pick.choices(words, [20, 15, 10, 8, 5, 3, 2] + [0.3] * 60, k=pick.randrange(40))) for _ in range(120)]
    texts += [texts[3] + " oak elm fir", texts[3], "", None, "never seen before"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = suffix_tree.score_texts(docs, docs.doc_id % 5 != 4, block_bytes=block_bytes).orderBy("doc_id").collect()
    split = [[*(x or "").lower().split(), ""] for x in texts]
    seen = Counter(chain.from_iterable(x for k, x in enumerate(split) if k % 5 != 4))
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(len(x), sum(w in seen for w in x), seen.total()) for x in split]
    plain = [sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in x) for x in split]
    assert [r.base_score for r in found] == pytest.approx(plain, rel=1e-9)
    assert [r.score for r in found] == pytest.approx(plain_tree_scores(texts, [k % 5 != 4 for k in range(len(texts))]), rel=1e-6)


def test_pairs_are_numbered_alike_in_large_blocks():
    pick = np.random.default_rng(1)
    context, word = pick.integers(0, 9, 500), pick.integers(0, 9, 500)
    first, place = suffix_tree._pairs(context, word)
    assert (context[first][place] == context).all() and (word[first][place] == word).all() and len(first) == len(set(zip(context, word)))
    for found, same in zip(suffix_tree._pairs(context << 40, word << 20), (first, place)):  # too large for one number
        assert (found == same).all()


def test_suffix_tree_keeps_its_contexts_as_the_corpus_grows(spark):
    def gained(others):
        texts = ["amber birch cedar dune ember"] * 3 + [" ".join(f"w{k}x{i}" for i in range(50)) for k in range(others)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        row = suffix_tree.score_texts(docs, docs.doc_id != 0).where("doc_id = 0").first()
        return row.score - row.base_score

    assert gained(400) > gained(4) > 1


def test_near_duplicates_are_all_reachable(docs, rows):
    prints = {t: simhash.simhash((t or "").encode()) for _, t in rows}
    near = lambda a, b: (prints[a] ^ prints[b] & (1 << 64) - 1 if prints[a] >= 0 and prints[b] >= 0 else prints[a] ^ prints[b]).bit_count() <= 4
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group[5] == 1 and group[None] == 1 and group[4] == 3 and group[7] == 7
    assert (group[6] == 1) == near(rows[0][1], rows[5][1])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IN (4, 5) OR doc_id IS NULL").count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_quality_filter_rejects_noise(spark):
    texts = [(k, prose(k, 80), "en") for k in range(120)]
    noise = [(200 + k, "".join(random.Random(k).choices("#$%XQZ!~|", k=600)), "en") for k in range(5)]
    docs = spark.createDataFrame([*texts, *noise, (300, None, None), (None, "Short.", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert not kept & {k for k, _, _ in noise} and {300, None} <= kept and len(kept) >= 120
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_main_text_of_pages(spark):
    page = '<html><body><div class="top">Same words</div><div id="c"><p>{}</p><p>x &amp; <b>y</b>z</p></div><div class="ad">Buy</div></body>'
    marked = '<nav>Menu</nav><article><h1>Title</h1><p>One<br>two <p>three</article><div class=comments>No</div><footer>f</footer>'
    table = [(k, "http://a.com/", page.format(prose(k, 50))) for k in range(5)] + [(9, "http://b.com/", marked), (10, None, None)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"{prose(k, 50)} x & yz" for k in range(5)}, 9: "Title One two three", 10: ""}


def test_main_text_of_pages_with_own_ids_and_layouts(spark):
    own = '<body class="postid-{0}"><div>Same words</div><article id="post-{0}"><h1>Title {0}</h1><p>{1}</p></article></body>'
    plain = '<body><div>Same words</div><div id="text-{0}"><p>{1}</p><p>{2}</p></div></body>'
    other = '<body><div>Same words</div><section><p>{}</p></section></body>'
    table = [(k, "http://a.com/", own.format(k, prose(k, 50))) for k in range(3)]
    table += [(k, "http://a.com/", plain.format(k, prose(k, 50), prose(k + 50, 50))) for k in range(3, 9)]
    table += [(9, "http://a.com/", other.format(prose(9, 50)))]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"Title {k} {prose(k, 50)}" for k in range(3)}, 9: prose(9, 50),
                     **{k: f"{prose(k, 50)} {prose(k + 50, 50)}" for k in range(3, 9)}}


def test_main_text_keeps_headings_and_lists_beside_paragraphs(spark):
    page = ('<body><div>Same words</div><div class="text"><h1>Title {0}</h1><p>{1}</p><ul><li>First {0}</li><li>Second {0}</li></ul>'
            '<table><tr><td>Cell {0}</td></tr></table><blockquote>Quoted {0}</blockquote></div><div>Page {0}</div></body>')
    apart = '<body><div>Teaser {0}</div><div><div><h1>Title {0}</h1></div><div><p>{1}</p></div></div></body>'
    table = [(k, "http://a.com/", page.format(k, prose(k, 90))) for k in range(4)]
    table += [(k, "http://b.com/", apart.format(k, prose(k, 90))) for k in range(4, 8)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k} {prose(k, 90)} First {k} Second {k} Cell {k} Quoted {k}" for k in range(4)} | {
        k: f"Title {k} {prose(k, 90)}" for k in range(4, 8)}


def test_main_text_leaves_out_what_all_articles_of_a_host_repeat(spark):
    page = ('<body><div>Same words</div><article id="post-{0}"><h1>Title {0}</h1><p>{1}</p><h2>Sources</h2><ul><li>Book {0}</li></ul>'
            '<div class="end"><p>Read us every day</p></div></article></body>')
    copy = '<body><article><h1>One title</h1><p>{}</p><blockquote>Quoted</blockquote></article></body>'
    table = [(k, "http://a.com/", page.format(k, prose(k, 50))) for k in range(6)]
    table += [(k, "http://b.com/", copy.format(prose(1, 50))) for k in range(6, 14)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k} {prose(k, 50)} Sources Book {k}" for k in range(6)} | {
        k: f"One title {prose(1, 50)} Quoted" for k in range(6, 14)}


def test_main_text_in_named_layouts_and_headers(spark):
    side = '<body><div class="right-sidebar"><article><h1>Title</h1><p>Text</p><div class="share">Share</div></article></div></body>'
    head = '<body><article><header><h1>The <b>title</b></h1><p>By someone</p></header><p>Text</p></article></body>'
    talk = '<body><p>Text</p><div class="comments"><article>Nice</article></div></body>'
    table = [(1, "http://a.com/", side), (2, "http://b.com/", head), (3, "http://c.com/", talk)]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title Text", 2: "The title Text", 3: "Text"}


def test_archives_round_trip(spark):
    same = prose(5, 300)
    table = [(1, "http://a/", same), (2, "http://b/ü\r\n", same), (3, None, "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", same)]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    found = {r.key: r for r in warc.read_archives(warc.write_archives(pages, work_dir(spark, "warc"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), "4": ("response", None), "5": ("response", None),
        None: ("response", None)}
    assert bytes(found["2"].payload).decode() == same and found["1"].payload_bytes == len(same)
    assert found["1"].payload_digest == hashlib.sha1(same.encode()).hexdigest()


def test_repeated_passages_against_every_window(docs, rows):
    first: dict[bytes, float] = {}
    key = lambda k: math.inf if k is None else k
    texts = [(k, (t or "").encode()) for k, t in rows]
    for k, t in texts:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(first.get(t[i : i + 50], math.inf), key(k))
    expected = []
    for k, t in texts:
        marks = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < key(k):
                marks[i : i + 50] = b"\1" * 50
        expected.append((str(k), bytes(b for b, gone in zip(t, marks) if not gone).decode("utf-8", "ignore")))
    found = repeats.drop_repeats(docs)
    assert found.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in found.collect()) == sorted(expected)
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_questions_with_other_values_are_found(spark):
    ask = "We know that {} bought {} apples from {} for 7 km and then {} ate 9 apples with her friend quickly."
    benchmark = spark.createDataFrame([(7, ask.format("Maria", 30, "Klaus", "Maria")), (8, None), (9, "Too short.")], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "Some prose. " + ask.format("Anna", 12, "Peter", "Anna") + " More prose."), (2, "We know that nothing was bought from anyone."),
        (3, None), (None, ask.format("Maria", 30, "Klaus", "Maria"))], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in templates.contaminated(docs, benchmark).collect()] == [(1, 7)]
    assert {r.doc_id for r in templates.drop_contaminated(docs, benchmark).collect()} == {2, 3, None}


def test_questions_are_found_behind_similar_phrases(spark):
    ask = "On a farm there were {} brown hens in the yard and nobody knew where they slept at night."
    benchmark = spark.createDataFrame([(7, ask.format(30))], "item_id int, text string")
    text = "We saw that there were 12 brown hens in the barn. There were 14 brown hens in the yard too. " + ask.format(30)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [(r.doc_id, r.share, r.agreeing) for r in templates.contaminated(docs, benchmark).collect()] == [(1, 1.0, 1.0)]


def test_questions_are_found_with_longer_names_and_behind_headings(spark):
    ask = "How many apples did {0} buy when the shop had only nine left and {0} was hungry?"
    benchmark = spark.createDataFrame([(7, ask.format("Maria")), (8, "Which river flows through the old town?")], "item_id int, text string")
    docs = spark.createDataFrame([(1, ask.format("Anna Lena")), (2, "Exercise two\nWhich river flows through the old town?")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.share) for r in templates.contaminated(docs, benchmark).collect()} == {(1, 7, 1.0), (2, 8, 1.0)}


def test_short_questions_and_those_of_numbers_are_found_as_they_stand(spark):
    asked = ["Who discovered penicillin?", "Sort 12 30 7 9 40 3.", "Is that so?", "Why?", "Name the largest moon."]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "Quiz. Who discovered penicillin? Nobody knows."), (2, "Now sort 12 30 7 9 40 3."), (3, "Now sort 12 31 7 9 41 3."),
        (4, "Who discovered gold?"), (5, "Why? That is so."), (6, "name the largest moon"), (7, "moon")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.contaminated(docs, benchmark).collect()} == {(1, 0), (2, 1), (6, 4)}
