"""Ranked search for words over an index in shards.

``build_index`` turns documents into shards of bounded size. A shard lists, for
every term, the documents that hold it in blocks of packed numbers; beside each
block stand the greatest frequency and the shortest document in it, which bound
what the block can add to a score. ``search`` finds each query's best documents
per shard without unpacking blocks that can't matter, and merges the shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.llm.batches import encoded, slices
from stonefly.session import cut_lineage, read_table

#: Text in one shard, and documents in one block of a term's list.
SHARD_BYTES, BLOCK = 32 << 20, 128
#: Documents looked at together; the limit that a score must pass rises from one such range to the next.
RANGE = 2048
#: Queries that a task answers together.
QUERIES = 1000

#: Digits, letters and all bytes of non-ASCII characters make up terms, A-Z in lower case; the rest separates them.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The row of a shard that describes its documents stands where the empty term would.
_DOCUMENTS = b""

INDEX = ("shard long, term binary, documents long, words long, last array<int>, most array<int>, shortest array<int>, "
         "ends array<int>, data binary, keys array<long>, lengths array<int>")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last byte of a number below 128, and where each number ends."""
    size = 1 + sum((values >> (7 * k) > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(5):
        longer = size > k
        data[(ends - size)[longer] + k] = (values[longer] >> (7 * k)) & 127 | np.where(size[longer] > k + 1, 128, 0)
    return data, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers written by ``pack``."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def _shard(number: int, terms: list[bytes], words: list[np.ndarray], keys: pa.Array) -> pa.RecordBatch:
    """The lists of all terms of some documents, with the documents in the order of their keys, NULL last."""
    order = pa.compute.sort_indices(keys).to_numpy()
    lengths = np.array([len(words[k]) for k in order], np.int64)
    found, often = np.unique((np.concatenate([words[k] for k in order]).astype(np.int64) << 32) + np.repeat(np.arange(len(order)), lengths),
                             return_counts=True)
    term, doc = found >> 32, found & 0xFFFFFFFF
    first = np.searchsorted(term, np.arange(len(terms) + 1))  # where each term's list starts
    number_of_blocks = -(-np.diff(first) // BLOCK)
    upto = np.concatenate([[0], np.cumsum(number_of_blocks)])
    starts = np.repeat(first[:-1], number_of_blocks) + BLOCK * (np.arange(upto[-1]) - np.repeat(upto[:-1], number_of_blocks))
    stops = np.minimum(starts + BLOCK, np.repeat(first[1:], number_of_blocks))
    gap = np.diff(doc, prepend=-1)
    gap[first[:-1]] = doc[first[:-1]] + 1
    data, ends = pack(np.stack([gap, often], 1).ravel())
    ends = np.concatenate([[0], ends[1::2]])
    part = lambda values: pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(values, pa.int32()))
    size = len(terms)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.full(size, number)), pa.array(terms, pa.binary()), pa.array(np.diff(first)), pa.nulls(size, pa.int64()),
         part(doc[stops - 1]), part(np.maximum.reduceat(often, starts)), part(np.minimum.reduceat(lengths[doc], starts)),
         part(ends[stops] - np.repeat(ends[first[:-1]], number_of_blocks)),
         pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends[first].astype(np.int32)), pa.py_buffer(data)]),
         pa.nulls(size, pa.list_(pa.int64())), pa.nulls(size, pa.list_(pa.int32()))],
        names=["shard", "term", "documents", "words", "last", "most", "shortest", "ends", "data", "keys", "lengths"]) if size else None
    about = {"shard": number, "term": _DOCUMENTS, "documents": int((lengths > 0).sum()), "words": int(lengths.sum()),
             "keys": keys.take(pa.array(order)).to_pylist(), "lengths": lengths.tolist()}
    schema = rows.schema if rows else pa.schema(
        [("shard", pa.int64()), ("term", pa.binary()), ("documents", pa.int64()), ("words", pa.int64()),
         *[(name, pa.list_(pa.int32())) for name in ("last", "most", "shortest", "ends")], ("data", pa.binary()),
         ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])
    own = pa.RecordBatch.from_pylist([about], schema)
    return pa.concat_batches([own, rows]) if rows else own


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index of all whole texts, to be written once and searched often.

    ``key`` is a column of integers. Terms are runs of digits, letters and non-ASCII
    characters, with only A-Z in lower case. A text without terms, NULL included,
    is never found and doesn't count. NULL and repeated keys are kept, each row as
    a document of its own. A shard holds about ``shard_bytes`` of text or one longer text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        terms: dict[bytes, int] = defaultdict()
        terms.default_factory = terms.__len__
        words: list[np.ndarray] = []
        keys: list[pa.Array] = []
        size = 0
        for batch in chain(slices(batches, "text", shard_bytes // 8), [None]):
            if batch is not None:
                for value in encoded(batch, "text"):
                    words.append(np.fromiter(map(terms.__getitem__, value.translate(_TERM_BYTES).split()), np.int32))
                    size += len(value)
                keys.append(batch.column("key"))
            if keys and (batch is None or size >= shard_bytes):
                yield _shard(number, list(terms), words, pa.concat_arrays(keys))
                number += 1
                terms.clear()
                words, keys, size = [], [], 0

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(shards, INDEX)


class Documents:
    """Part of a score's formula that depends on documents: 64-bit integers, rounded down."""

    def __init__(self, lengths: np.ndarray, number: int, words: int):
        self.number, self.words = number, words
        self.measure = self._measure(lengths.astype(np.int64))

    def _measure(self, lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * self.number // self.words

    def share(self, often: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * often // (1000 * often + 8 * self.measure[docs])

    def most(self, often: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No document with at most this frequency and at least this length has a greater share."""
        often = often.astype(np.int64)
        return 1_000_000_000 * often // (1000 * often + 8 * self._measure(lengths.astype(np.int64)))


class Postings:
    """One term's list in a shard, unpacked block by block when asked for."""

    def __init__(self, row: dict, docs: Documents):
        self.last, self.ends = np.array(row["last"]), [0, *row["ends"]]
        self.data, self.docs, self.weight = np.frombuffer(row["data"], np.uint8), docs, row["weight"]
        self.bounds = self.weight * docs.most(np.array(row["most"]), np.array(row["shortest"]))
        self.bound = int(self.bounds.max())
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if k not in self.blocks:
            values = unpack(self.data[self.ends[k] : self.ends[k + 1]])
            docs = np.cumsum(values[::2]) + (self.last[k - 1] if k else -1)
            self.blocks[k] = docs, self.weight * self.docs.share(values[1::2], docs)
        return self.blocks[k]

    def add(self, scores: np.ndarray, start: int, times: int) -> None:
        """Add the term's part to the scores of the documents from ``start`` on."""
        for k in range(*np.searchsorted(self.last, [start, start + len(scores)])):
            self._add(k, scores, start, times)
        k = int(np.searchsorted(self.last, start + len(scores)))
        if k < len(self.last):
            self._add(k, scores, start, times)

    def _add(self, k: int, scores: np.ndarray, start: int, times: int) -> None:
        docs, parts = self.block(k)
        low, high = np.searchsorted(docs, [start, start + len(scores)])
        scores[docs[low:high] - start] += times * parts[low:high]

    def limits(self, docs: np.ndarray) -> np.ndarray:
        """What the term can add to each document at most, from the bounds of blocks alone."""
        at = np.searchsorted(self.last, docs)
        return np.where(at < len(self.last), self.bounds[np.minimum(at, len(self.last) - 1)], 0)

    def parts(self, docs: np.ndarray) -> np.ndarray:
        """What the term adds to each document; only blocks that can hold one are unpacked."""
        found = np.zeros(len(docs), np.int64)
        at = np.searchsorted(self.last, docs)
        for k in np.unique(at[at < len(self.last)]):
            held, parts = self.block(int(k))
            asked = np.flatnonzero(at == k)
            place = np.minimum(np.searchsorted(held, docs[asked]), len(held) - 1)
            found[asked] = np.where(held[place] == docs[asked], parts[place], 0)
        return found


def best(query: list[tuple[Postings, int]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, and the scores; equal ones in order.

    Terms stand by what they can add at most. While the k-th best score is at least
    the sum of the first few, a document must have one of the others, the
    essential terms, to get in. Only documents with essential terms are looked at,
    and of these only the ones that the blocks of the other terms could lift high enough.
    """
    query = sorted(((p, n) for p, n in query if p.bound), key=lambda x: x[0].bound * x[1])
    sums = np.cumsum([p.bound * n for p, n in query])
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, documents, RANGE):
        limit = int(scores[-1]) if len(scores) == k else 0  # a later document must have more
        others = int(np.searchsorted(sums, limit, "right"))
        if others == len(query):
            break
        found = np.zeros(min(RANGE, documents - start), np.int64)
        for postings, times in query[others:]:
            postings.add(found, start, times)
        here = np.flatnonzero(found)
        found, here = found[here], here + start
        limits = [p.limits(here) * n for p, n in query[:others]]
        left = sum(limits) if limits else np.zeros(len(here), np.int64)
        for place in reversed(range(others)):
            postings, times = query[place]
            keep = found + left > limit
            here, found, left, limits = here[keep], found[keep], left[keep], [x[keep] for x in limits]
            found = found + times * postings.parts(here)
            left = left - limits[place]
        keep = found > limit
        docs, scores = np.concatenate([docs, here[keep]]), np.concatenate([scores, found[keep]])
        order = np.argsort(-scores, kind="stable")[:k]
        docs, scores = docs[order], scores[order]
    return docs, scores


def search(index: DataFrame, queries: DataFrame, k: int = 10, item: str = "item_id", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``k`` best documents for every query: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Each occurrence of a term in the query adds its weight, which falls with the
    number of documents that hold it, times a share that grows with its frequency in
    the document and falls with the document's length. Only scores above 0 count, and
    equal scores rank by ascending key, NULL last. Repeated query rows count once;
    texts of the same item make one query. A query without known terms has no rows.
    """
    kind = queries.schema[item].dataType.simpleString()
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = queries.select(F.col(item).alias("item"), lower.alias("text")).distinct().select(
        "item", F.explode(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("term"))
    asked = cut_lineage(words.groupBy("item", F.col("term").cast("binary").alias("term")).agg(F.count(F.lit(1)).alias("times")), "query-terms")
    totals = index.where(F.col("term") == _DOCUMENTS).agg(F.sum("documents"), F.sum("words")).first()
    number, length = totals[0] or 0, totals[1] or 0
    groups = max(1, math.ceil(asked.agg(F.count_distinct(F.struct("item"))).first()[0] / QUERIES))
    known = index.where(F.col("term") != _DOCUMENTS).join(asked.select("term").distinct(), "term", "left_semi")
    weights = known.groupBy("term").agg(
        F.floor(1000 * F.log((2.0 * number + 2) / (2 * F.sum("documents") + 1))).cast("long").alias("weight")).where("weight > 0")
    uses = asked.join(weights, "term").groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"), "term").agg(
        F.first("weight").alias("weight"), F.collect_list(F.struct("item", "times")).alias("uses"))
    shards = uses.select("group").distinct().select(
        "group", F.lit(_DOCUMENTS).alias("term"), F.lit(0).cast("long").alias("weight"), F.array().cast(uses.schema["uses"].dataType).alias("uses"))
    work = index.join(uses.unionByName(shards), "term").drop("documents", "words")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tasks(batches):
            about = next(rows)  # the empty term comes first
            docs = Documents(np.array(about["lengths"]), number, length)
            terms: dict[object, list[tuple[Postings, int]]] = defaultdict(list)
            for row in rows:
                postings = Postings(row, docs)
                for use in row["uses"]:
                    terms[use["item"]].append((postings, use["times"]))
            for name, query in terms.items():
                found, scores = best(query, len(about["keys"]), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), item_type), pa.array([about["keys"][d] for d in found], pa.int64()), pa.array(scores)],
                    ["item", "key", "score"])

    item_type = _arrow_type(queries, item)
    found = work.repartition("shard", "group").sortWithinPartitions("shard", "group", "term").mapInArrow(
        ranked, f"item {kind}, key long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each shard and group of queries, which follow each other."""
    rows = chain.from_iterable(batch.slice(k, 256).to_pylist() for batch in batches for k in range(0, batch.num_rows, 256))
    held = next(rows, None)
    while held is not None:
        task = held["shard"], held["group"]

        def own() -> Iterator[dict]:
            nonlocal held
            while held is not None and (held["shard"], held["group"]) == task:
                yield held
                held = next(rows, None)

        yield own()


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    index = cut_lineage(build_index(read_table(spark, root, "documents")), "index")
    return search(index, read_table(spark, root, "benchmark"))
