"""Main text of web pages: what differs between the pages of a host, within the element that a page marks as its main one.

Pages of a host come from few templates. Their trees are aligned with the
richest of them by simple tree matching, and over all of them the text at each
aligned place either stays the same, which makes it template, or varies, which
makes it content. Pages that mark a main element are compared with each other
by the trees of these elements.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import slices, texts
from stonefly.llm.markup import MAIN, read_page
from stonefly.llm.urls import url_host
from stonefly.session import cut_lineage, read_table

MARKED = re.compile("<(article|main)", re.I)
#: A number in a label, but not the level of a heading.
NUMBER = re.compile(r"(?<!^h)\d+")
#: Share of a host's varying text that the content region must hold where no element is marked as the main one.
REGION_SHARE = 0.8
#: Elements that are blocks of a text. The content region is never inside one, and those beside it belong to it.
TEXT_BLOCKS = frozenset("address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
                        "summary table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Text inside main elements is template only if it occurs at least so often and always alike.
LEAST_REPEATS = 5
#: Pages that are compared with each other.
SITE = ["host", "marked"]


@lru_cache(maxsize=4096)
def _tree(places: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of the places of a page."""
    rows = json.loads(places)
    children: list[list[int]] = [[] for _ in rows]
    for n, (parent, _) in enumerate(rows):
        if parent >= 0:
            children[parent].append(n)
    return [label for _, label in rows], children


def match_trees(places: str, other: str) -> list[int]:
    """For each place of one tree the place of the ``other`` that it matches, or -1.

    Simple tree matching: two places match if their labels agree; their children
    are matched in order so that the number of matching places is the largest.
    Classes and ids that only one of the trees has, like the id of a single post,
    don't count, except to choose between equally good matches.
    """
    (labels, children), (their_labels, their_children) = _tree(places), _tree(other)
    named = [[(tag, set(names)) for tag, *names in (x.split(" ") for x in side)] for side in (labels, their_labels)]
    shared = set.intersection(*(set().union(*(names for _, names in side)) for side in named))
    alike, their_alike = ([(tag, names & shared) for tag, names in side] for side in named)

    @lru_cache(maxsize=None)
    def match(a: int, b: int) -> tuple[int, tuple]:
        """The worth of the matches below and with ``a`` and ``b``, and which children match."""
        if alike[a] != their_alike[b]:
            return 0, ()
        best = [[(0, ())] * (len(their_children[b]) + 1) for _ in range(len(children[a]) + 1)]
        for i, x in enumerate(children[a]):
            for j, y in enumerate(their_children[b]):
                found, (so_far, pairs) = match(x, y)[0], best[i][j]
                with_both = (so_far + found, (pairs, (x, y))) if found else (0, ())
                best[i + 1][j + 1] = max(with_both, best[i][j + 1], best[i + 1][j], key=lambda z: z[0])
        return best[-1][-1][0] + len(labels) + 1 + (labels[a] == their_labels[b]), best[-1][-1][1]

    matched, todo = [-1] * len(labels), [(0, 0)] if match(0, 0)[0] else []
    while todo:
        a, b = todo.pop()
        matched[a] = b
        pairs = match(a, b)[1]
        while pairs:
            pairs, pair = pairs
            todo.append(pair)
    return matched


def main_places(places: list[tuple[int, str]]) -> set[int]:
    """The places of a page in elements marked as the main ones."""
    found: set[int] = set()
    for n, (parent, label) in enumerate(places):
        if parent in found or label.split(" ")[0] in MAIN:
            found.add(n)
    return found


def main_tree(places: list[tuple[int, str]], main: set[int]) -> tuple[list[tuple[int, str]], dict[int, int]]:
    """The tree of a page's main elements alone, below a root called "main", and the new number of each place.

    Numbers in names, like the id of a single post, count as equal.
    """
    numbers = {n: k for k, n in enumerate(sorted(main), 1)}
    return [(-1, "main"), *((numbers.get(places[n][0], 0), NUMBER.sub("0", places[n][1])) for n in numbers)], numbers


def content_places(places: str, texts_at: list[tuple[int, int, bool]]) -> tuple[int, list[int], list[int]]:
    """The content region of a host's tree, the places in it that hold content, and those anywhere that may.

    ``texts_at`` has the place, the characters and whether the text varies. The
    region is the deepest container that holds most of the varying text, without
    leaving titles, lists or other blocks of text beside it; text that never
    varies is template. Where nothing varies, all text counts as content. A tree
    of main elements is the region as a whole, and headings in it are never template.
    """
    labels, children = _tree(places)
    parents = {child: n for n, below in enumerate(children) for child in below}

    def below(top: int) -> set[int]:
        found, todo = set(), [top]
        while todo:
            found.add(n := todo.pop())
            todo += children[n]
        return found

    anywhere = list(range(len(labels)))
    if not any(varies for _, _, varies in texts_at):
        return 0, anywhere, anywhere
    held = [0] * len(labels)
    for place, chars, varies in texts_at:
        while varies and place is not None:
            held[place] += chars
            place = parents.get(place)
    top, marked = 0, labels[0] == "main"
    while not marked and (deeper := [n for n in children[top] if held[n] >= REGION_SHARE * held[0]]):
        blocks = [n for n in children[top] if labels[n].split(" ")[0] in TEXT_BLOCKS]
        titles = [n for n in below(top) - below(deeper[0]) if labels[n].split(" ")[0] == "h1"]
        if any(held[n] for n in blocks + titles):
            break
        top = deeper[0]
    template = {place for place, _, varies in texts_at
                if not varies and not (marked and labels[place].split(" ")[0] in HEADINGS)}
    return top, sorted(below(top) - template), sorted(set(anywhere) - template)


def main_text(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page, its blocks in page order joined by spaces.

    All pages are compared within their host. Those with text in article or main
    elements are compared with each other, and have all that text but what their
    template repeats there, like a request to subscribe: text that always stands
    at its place, on pages that begin differently. The pages are read twice, which is cheaper than
    keeping a copy of their texts: once to learn about the hosts and once for the
    result. What is known of a host is its tree and a few numbers for each place,
    summed up before they are shuffled, so hosts may have any number of pages. A
    place that the host's tree lacks counts like the place around it, and a page
    without the host's content region has all its text that isn't template. Text
    seen only once is no template. Pages without a host form one group. A NULL page has an empty
    text. All rows and columns but ``html`` stay; a column called ``name`` is
    replaced.
    """
    kept = [c for c in pages.columns if c not in (html, name)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 2 << 20):
            trees, at, blocks, marks = [], [], [], []
            for page in texts(batch, "html"):
                places, found = read_page(page)
                main = main_places(places)
                marked = [x for x in found if x[0] in main]
                if not marked and MARKED.search(page):  # perhaps in an element whose class only names the layout
                    again, blocks_again = read_page(page, layouts=True)
                    again_main = main_places(again)
                    marked = [x for x in blocks_again if x[0] in again_main]
                    if marked:
                        places, main = again, again_main
                if marked:
                    places, numbers = main_tree(places, main)
                    found = [(numbers[n], block) for n, block in marked]
                marks.append(bool(marked))
                trees.append(json.dumps(places, ensure_ascii=False))
                at.append([n for n, _ in found])
                blocks.append([x for _, x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("host"), pa.array(marks, pa.bool_()), pa.array(trees, pa.string()),
                 pa.array(at, pa.list_(pa.int32())), pa.array(blocks, pa.list_(pa.string()))],
                ["row", *SITE, "tree", "at", "blocks"])

    rows = pages.select(F.struct(*kept).alias("row"), url_host(F.col(url)).alias("host"), F.col(html).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    parsed = rows.mapInArrow(read, f"row {kind}, host string, marked boolean, tree string, at array<int>, blocks array<string>")

    seen = parsed.select(*SITE, "tree", "at", F.xxhash64(F.get("blocks", F.lit(0))).alias("start"), F.posexplode_outer("blocks").alias("n", "block")).select(
        *SITE, "tree", "start", F.get("at", "n").alias("at"), F.xxhash64("block").alias("mark"), F.length("block").alias("chars"))
    seen = cut_lineage(seen.groupBy(*SITE, "tree", "at").agg(
        F.min("mark").alias("low"), F.max("mark").alias("high"), F.min("start").alias("first"), F.max("start").alias("last"),
        F.sum("chars").alias("chars"), F.count("mark").alias("n")), "places")

    richest = F.max(F.struct(F.length("tree").alias("size"), F.col("tree").alias("tree")))["tree"]
    trees = seen.select(*SITE, "tree").distinct()
    trees = trees.join(trees.groupBy(*SITE).agg(richest.alias("whole")), SITE)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for tree, whole in zip(batch.column("tree").to_pylist(), batch.column("whole").to_pylist()):
                matched = match_trees(tree, whole)
                for n, (parent, _) in enumerate(json.loads(tree)):
                    if matched[n] < 0:
                        matched[n] = max(0, matched[parent]) if parent >= 0 else 0
                places.append(matched)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.int32()))], [*batch.schema.names, "places"])

    trees = cut_lineage(trees.select(*SITE, "tree", "whole").mapInArrow(aligned, "host string, marked boolean, tree string, whole string, places array<int>"), "trees")
    # the same words on copies of one page are no sign of a template
    repeated = F.when(F.col("marked"), (F.min("first") != F.max("last")) & (F.sum("n") >= LEAST_REPEATS)).otherwise(F.sum("n") > 1)
    seen = seen.filter("at IS NOT NULL").join(trees, [*SITE, "tree"]).groupBy(*SITE, "whole", F.get("places", "at").alias("place")).agg(
        ((F.min("low") != F.max("high")) | ~repeated).alias("varies"), F.sum("chars").alias("chars"))
    hosts = seen.groupBy(*SITE, "whole").agg(F.collect_list(F.struct("place", "chars", "varies")).alias("texts"))

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [content_places(whole, [(x["place"], x["chars"], x["varies"]) for x in texts])
                     for whole, texts in zip(batch.column("whole").to_pylist(), batch.column("texts").to_pylist())]
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in SITE), pa.array([f[0] for f in found], pa.int32()), *lists], [*SITE, "region", "inside", "anywhere"])

    own = hosts.select(*SITE, "whole", "texts").mapInArrow(content, "host string, marked boolean, region int, inside array<int>, anywhere array<int>")
    wrappers = trees.join(own, SITE).withColumn("content", F.when(F.array_contains("places", F.col("region")), F.col("inside")).otherwise(F.col("anywhere")))
    wrappers = wrappers.select(*SITE, "tree", F.transform("places", lambda n: F.array_contains("content", n)).alias("kept"))
    # only trees that leave something out are looked up; they are few where pages mark their main text, so texts seldom need a shuffle
    wrappers = cut_lineage(wrappers.filter(F.exists("kept", lambda k: ~k)), "wrappers")
    kept_blocks = F.filter(F.arrays_zip("at", "blocks"), lambda b: F.col("kept").isNull() | F.get("kept", b["at"]))
    text = F.array_join(F.transform(kept_blocks, lambda b: b["blocks"]), " ")
    return parsed.join(wrappers, [*SITE, "tree"], "left").select("row.*", F.coalesce(text, F.lit("")).alias(name))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page and its number of characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
