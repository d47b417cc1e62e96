"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks. Two that differ in at most ``distance`` bits
agree on all blocks but that many, so they meet in a bucket keyed by the blocks
they share; there the exact number of differing bits decides. Only distinct
fingerprints are compared, so any number of exact copies costs one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import encoded, slices
from stonefly.llm.components import connected_components
from stonefly.session import cut_lineage, read_table

#: Blocks of a fingerprint beyond the allowed distance, which a close pair must share.
SHARED_BLOCKS = 4
#: Fingerprints that meet in one bucket before it is split into tiles.
BUCKET_ROWS = 16_384
#: One fingerprint in so many is looked at to find large buckets; splitting never changes results.
SIZE_SAMPLE = 64


def simhash(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased and words are split at ASCII white space. Each run of
    ``shingle`` words, repeats included, is hashed with XXH64 (seed 42); a bit is
    set when more than half of the hashes have it. A text with fewer words is one
    shingle, a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype=">u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (a long) of every document; a NULL text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = [simhash(x, shingle) for x in encoded(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values, pa.int64())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _masks(distance: int) -> list[int]:
    """Bit masks, as signed integers, of each choice of blocks that a close pair can share."""
    edges = np.linspace(0, 64, distance + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect just those of the distinct ``values`` that all close pairs among them connect.

    Each value reached drops out of later comparisons, so a dense group of near
    copies takes few of them and yields one link per value, not all pairs.
    """
    a, b, left = [], [], values
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            group = reached.pop()
            for k, at in enumerate(group):
                near = np.bitwise_count(left ^ at) <= distance
                if near.any():
                    found = left[near]
                    a.append(np.full(len(found), at))
                    b.append(found)
                    reached.append(found)
                    left = left[~near]
                    if not len(left):
                        break
    none = values[:0]
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, distance: int = 4, column: str = "fingerprint") -> DataFrame:
    """Links between distinct fingerprints that connect all within ``distance`` differing bits.

    Two fingerprints end up connected exactly when a chain of close pairs joins
    them. A bucket expected to hold many fingerprints is dealt out as tiles, each
    comparing two parts of it, so that every pair still meets in one task.
    """
    values = prints.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    masks = F.array(*[F.lit(x).cast("long") for x in _masks(distance)])

    def buckets(df: DataFrame) -> DataFrame:
        keys = df.select("value", F.posexplode(masks).alias("choice", "mask"))
        return keys.select("value", F.xxhash64("choice", F.col("value").bitwiseAND(F.col("mask"))).alias("bucket"))

    sampled = buckets(values.where(F.pmod(F.xxhash64("value"), F.lit(SIZE_SAMPLE)) == 0))
    large = sampled.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) * SIZE_SAMPLE / F.lit(BUCKET_ROWS)).alias("parts"))
    part = F.pmod(F.hash("value"), F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)))
    met = buckets(values).join(large.where("parts > 1"), "bucket", "left")
    met = met.select(F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(tiles)).alias("bucket"), "value")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in (*batches, None):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            done = len(starts) if batch is None else len(starts) - 1  # the last bucket may go on
            shared = np.flatnonzero(ends[:done] - starts[:done] > 1)
            links = [spanning_links(members[starts[k] : ends[k]], distance) for k in shared]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links)], ["a", "b"])
            if done and done < len(starts):
                keys, members = keys[starts[done] :], members[starts[done] :]

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that a chain of fingerprints, each
    within ``distance`` bits of the next, leads to, the document's own included.
    Repeated rows stay and share their component. A NULL key never names a
    component, unless no document of it has a key. Documents without words are
    near copies of each other like any other. Other columns are left out.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = cut_lineage(first.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")), "roots")
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """The documents with the smallest key of their group of near copies, all columns kept.

    Rows that share a key stay or go together. Documents with a NULL key stay
    only where no near copy has a key.
    """
    groups = near_duplicates(docs, key, text, shingle, distance)
    gone = groups.where(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("__gone")).distinct()
    return docs.join(gone, docs[key].eqNullSafe(gone["__gone"]), "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by 4-word shingles and at most 4 differing bits, with the fingerprint in hexadecimal."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
