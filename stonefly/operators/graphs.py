"""Graphs given as tables of links: components, circles, run levels, and totals over hierarchies.

Every loop writes its round under the checkpoint folder, so plans stay short and
a lost executor starts from the last round, and learns from that write whether to
go on. No step gathers a node's neighbours or all pairs of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stonefly.session import cut_lineage, cut_lineage_observed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node that can be reached from it.

    Every round hangs the larger neighbours of a node, then its smaller ones,
    on the smallest neighbour, so trees flatten to stars in few rounds however
    long the chains are. Minima are combined before each shuffle and joins carry
    one row per node on one side, so a node with very many links can be split.

    Links to NULL and from a node to itself are ignored. Returns ``node`` and
    ``component``; an empty table of links gives no rows.
    """
    rows = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = cut_lineage(rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = cut_lineage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        small = hung.union(least.select("a", "root")).distinct()
        marks = {"n": F.count(F.lit(1)), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
        edges, after = cut_lineage_observed(small, "links", marks)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _written(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``df`` written and read back, and its number of rows."""
    found, seen = cut_lineage_observed(df, name, {"rows": F.count(F.lit(1))})
    return found, seen["rows"]


def circles(edges: DataFrame) -> DataFrame:
    """The nodes that lie on circles of ``edges`` (src, dst): ``node`` and ``circle``, the smallest node of its circle.

    Nodes that reach each other share a circle. What nothing leads to, or leads
    nowhere, lies on none and is trimmed first. In the rest, every node learns the
    smallest node that reaches it; where that node can be reached back, both are on
    one circle. Found circles leave the graph and the next ones are looked for.
    """
    rest, left = _written(edges.where("src <> dst").select("src", "dst").distinct(), "circle-edges")
    found = []
    while True:
        before = None
        while left and left != before:
            before = left
            led_to = rest.select(F.col("dst").alias("src")).distinct()
            leading = rest.select(F.col("src").alias("dst")).distinct()
            rest, left = _written(rest.join(led_to, "src", "left_semi").join(leading, "dst", "left_semi").select("src", "dst"), "circle-edges")
        if not left:
            break
        nodes = rest.select(F.col("src").alias("node")).distinct()
        least, changed = nodes.withColumn("least", F.col("node")), 1
        while changed:
            heard = rest.join(least, rest["src"] == least["node"]).groupBy("dst").agg(F.min("least").alias("heard"))
            step = least.join(heard, F.col("node") == F.col("dst"), "left").select(
                "node", F.least("least", "heard").alias("least"), (F.col("heard") < F.col("least")).alias("changed"))
            step, seen = cut_lineage_observed(step, "circle-least", {"changed": F.count_if("changed")})
            least, changed = step.drop("changed"), seen["changed"]
        # backwards from each smallest node, along edges whose ends both heard of it
        same = rest.join(least.withColumnsRenamed({"node": "src", "least": "circle"}), "src").join(
            least.withColumnsRenamed({"node": "dst", "least": "other"}), "dst").where("circle = other").select("src", "dst", "circle")
        same = cut_lineage(same, "circle-edges")
        members, new = [least.where("node = least").select("node", F.col("least").alias("circle"))], 1
        while new:
            back = members[-1].join(same.withColumnRenamed("dst", "node"), ["node", "circle"]).select(F.col("src").alias("node"), "circle").distinct()
            step, new = _written(back.join(reduce(DataFrame.union, members), ["node", "circle"], "left_anti"), "circle-members")
            members.append(step)
        circle = reduce(DataFrame.union, members)
        found.append(circle)
        gone = circle.select("node")
        rest, left = _written(rest.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(
            gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"), "circle-edges")
    if not found:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("circle")).limit(0)
    # a smallest node without a way back to itself is on no circle; trimming leaves such nodes between two circles
    every = reduce(DataFrame.union, found)
    several = every.groupBy("circle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("circle")
    return every.join(several, "circle", "left_semi").select("node", "circle")


def levels(nodes: DataFrame, needs: DataFrame) -> DataFrame:
    """``node`` and ``level``: 1 for nodes that need none, else one more than the highest level among those they need.

    ``needs`` has (node, needed) and must be free of circles. One round per level;
    a link is dropped as soon as its needed node has a level.
    """
    rest, left = _written(needs.select("node", "needed").distinct(), "level-links")
    waiting = rest.select("node").distinct()
    ready = cut_lineage(nodes.select("node").distinct().join(waiting, "node", "left_anti"), "level")
    found, level = [ready.withColumn("level", F.lit(1))], 1
    while left:
        before, level = left, level + 1
        less, left = _written(rest.join(ready.withColumnRenamed("node", "needed"), "needed", "left_anti").select("node", "needed"), "level-links")
        if left == before:
            raise ValueError("the links run in a circle or need unknown nodes")
        ready = cut_lineage(rest.select("node").distinct().join(less.select("node").distinct(), "node", "left_anti"), "level")
        found.append(ready.withColumn("level", F.lit(level)))
        rest = less
    return reduce(DataFrame.unionByName, found)


def _climb(rows: DataFrame, sums: Sequence[str]) -> tuple[DataFrame, bool]:
    """Add up ``sums`` over everything below each node, looking twice as far up in each round.

    ``rows`` has node, up (NULL at the top) and the sums. After k rounds a node's sums
    cover what is fewer than 2^k steps below it, and ``up`` is 2^k steps above. Also
    returns ``height``, the steps from the farthest node below, and ``depth``, the steps
    to the top. Where chains run in circles the sums mean nothing: then True is
    returned, and ``reached`` marks the nodes on circles.
    """
    state = rows.withColumns({"height": F.lit(0).cast("long"), "depth": F.col("up").isNotNull().cast("long")})
    state, seen = cut_lineage_observed(state, "climb", {"rising": F.count("up")})
    step, before = 1, None
    while seen["rising"]:
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            *[F.sum(c).alias(f"more_{c}") for c in sums], (F.max("height") + step).alias("farther"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("further"))
        joined = state.drop("reached").join(below, "node", "left").join(above, "up", "left")
        state, seen = cut_lineage_observed(joined.select(
            "node", F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums],
            F.greatest("height", "farther").alias("height"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.col("farther").isNotNull().alias("reached")), "climb", {"rising": F.count("up"), "reached": F.count_if("reached")})
        # a node that is no longer reached has a finite tree below it; on circles all stay
        if seen["rising"] and seen["reached"] == before:
            return state, True
        before, step = seen["reached"], 2 * step
    return state, False


def totals_below(nodes: DataFrame, sums: Sequence[str]) -> DataFrame:
    """For every node, the number of ``people`` below it at any level, the sums over them, and the ``levels`` down to the farthest.

    ``nodes`` has one row per ``node`` with its ``up``, the node above (NULL, unknown or
    itself at the top), and the columns ``sums``, integers where NULL counts as 0. The
    number of rounds grows with the logarithm of the longest chain. In a circle
    everybody is below everybody else, each once, and never below themselves.
    """
    known = nodes.select(F.col("node").alias("up")).distinct().withColumn("known", F.lit(True))
    rows = nodes.join(known, "up", "left").select(
        "node", F.when(F.col("known") & (F.col("up") != F.col("node")), F.col("up")).alias("up"), F.lit(1).cast("long").alias("people"),
        *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in sums])
    rows = cut_lineage(rows, "hierarchy")
    columns = ["people", *sums]
    found, circular = _climb(rows, columns)
    if circular:
        # circles' nodes become the tops of their trees; then each circle is laid out from its smallest node
        ring = found.where("reached").select("node")
        around = cut_lineage(rows.join(ring, "node", "left_semi").select("node", "up"), "circles")
        cut = rows.join(ring.withColumn("ring", F.lit(True)), "node", "left")
        found, _ = _climb(cut.withColumn("up", F.when(F.col("ring").isNull(), F.col("up"))).drop("ring"), columns)
        leader = connected_components(around, "node", "up").withColumnRenamed("component", "circle")
        chain = around.join(leader, "node").select("node", F.when(F.col("node") != F.col("circle"), F.col("up")).alias("up"))
        place, _ = _climb(chain, [])
        # steps lead from a place towards place 0 and from there to the highest
        own = found.join(place.select("node", F.col("depth").alias("place")), "node").join(leader, "node")
        all_, down = Window.partitionBy("circle"), Window.partitionBy("circle").orderBy("place")
        reach = F.col("height") + F.col("place")
        farther = F.max(reach).over(down.rowsBetween(0, Window.unboundedFollowing)) - F.col("place")
        wrapped = F.max(reach).over(down.rowsBetween(Window.unboundedPreceding, -1)) + F.count(F.lit(1)).over(all_) - F.col("place")
        own = own.select("node", *[F.sum(c).over(all_).alias(c) for c in columns], F.greatest(farther, wrapped).alias("height"))
        found = found.join(ring, "node", "left_anti").select(own.columns).unionByName(own)
    mine = rows.select("node", *[F.col(c).alias(f"own_{c}") for c in columns])
    return found.join(mine, "node").select("node", *[(F.col(c) - F.col(f"own_{c}")).alias(c) for c in columns], F.col("height").alias("levels"))
