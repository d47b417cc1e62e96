"""Fingerprints of documents from content-defined chunks.

A rolling hash of the last bytes decides where a chunk ends, so an insertion or
a cut moves only the chunk borders near it. A fingerprint is the set of a text's
chunk digests with their lengths; how much of one text another holds is the
length of the chunks that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import SLICE_BYTES
from stonefly.session import read_table

#: Bytes of a chunk: at least, where borders become likelier, and at most.
LEAST, NORMAL, MOST = 16, 48, 192
#: Hash bits that must be zero at a border, before and after the normal length.
STRICT, LOOSE = np.uint32(0b1111111 << 25), np.uint32(0b1111 << 28)

#: A random number for each byte value, the same in every run.
GEAR = np.random.Generator(np.random.PCG64(20_240_229)).integers(0, 1 << 32, 256, dtype=np.uint32)


def _borders(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each chunk of the texts that lie in ``data`` one after another.

    All texts advance together, a chunk at a time.
    """
    gear = GEAR[data]
    for step in (1, 2, 4, 8):  # the hash at a byte covers the 16 bytes up to it
        gear[step:] += gear[:-step] << np.uint32(step)
    strict, loose = (np.append(np.flatnonzero(gear & mask == 0), len(data) + MOST) for mask in (STRICT, LOOSE))
    text, at, end = np.flatnonzero(ends > starts), starts[ends > starts], ends[ends > starts]
    found = []
    while len(text):
        cut = strict[np.searchsorted(strict, at + LEAST - 1)] + 1
        late = cut > at + NORMAL
        cut[late] = loose[np.searchsorted(loose, at[late] + NORMAL - 1)] + 1
        cut = np.minimum(np.minimum(cut, at + MOST), end)
        found.append((text, at, cut))
        more = cut < end
        text, at, end = text[more], cut[more], end[more]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts[:0],) * 3


def chunk_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the value of each distinct chunk, sorted.

    A value holds 48 bits of the chunk's digest and 16 of its length in bytes.
    """
    data = b"".join(texts)
    ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
    text, start, end = _borders(np.frombuffer(data, np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    pieces = (data[a:b] for a, b in zip(start.tolist(), end.tolist()))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(start))
    values = digests << np.uint64(16) | (end - start).astype(np.uint64)
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (values[1:] != values[:-1])])[: len(text)]
    return text[new], values[new]


class Fingerprints:
    """The chunk sets of some texts: their written forms and how much they hold of each other."""

    def __init__(self, texts: list[bytes]):
        self.text, self.values = chunk_sets(texts)
        self.limits = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.lengths = np.bincount(self.text, self.values & np.uint64(0xFFFF), minlength=len(texts))

    def written(self) -> list[str]:
        """Each set as hexadecimal digits, 16 for a chunk."""
        digits, limits = self.values.astype(">u8").tobytes().hex(), (16 * self.limits).tolist()
        return [digits[a:b] for a, b in zip(limits, limits[1:])]

    def held_by(self, other: Fingerprints, pairs: np.ndarray) -> np.ndarray:
        """For each text the share of its length whose chunks text ``pairs[i]`` of ``other`` has too.

        A text without chunks is held fully by another one without, else not at all.
        """
        sizes = (other.limits[1:] - other.limits[:-1])[pairs]
        owner = np.repeat(np.arange(len(pairs)), sizes)
        index = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(other.limits[pairs], sizes)
        kind = np.dtype([("text", np.int64), ("value", np.uint64)])
        own, theirs = np.empty(len(self.text), kind), np.empty(len(owner), kind)
        own["text"], own["value"], theirs["text"], theirs["value"] = self.text, self.values, owner, other.values[index]
        both = np.concatenate([own, theirs])
        both = both[np.lexsort((both["value"], both["text"]))]
        shared = both[1:][both[1:] == both[:-1]]
        held = np.bincount(shared["text"], shared["value"] & np.uint64(0xFFFF), minlength=len(pairs))
        return np.where(self.lengths > 0, held / np.maximum(self.lengths, 1), other.lengths[pairs] == 0)


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add every text's fingerprint; a NULL or empty text has an empty one. All rows and columns stay."""

    @F.pandas_udf("string")
    def written(values):
        return values.__class__(Fingerprints([(x or "").encode() for x in values]).written())

    return docs.withColumn(name, written(F.col(text)))


def containment(a: str, b: str) -> float:
    """The share of the text behind fingerprint ``a`` that the text behind ``b`` holds too."""
    own, theirs = ({x[at : at + 16] for at in range(0, len(x), 16)} for x in (a, b))
    total = sum(int(x[12:], 16) for x in own)
    return sum(int(x[12:], 16) for x in own & theirs) / total if total else float(not theirs)


def with_followers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal out the texts so that each task holds runs of documents in descending order of ``key``.

    Returns ``part``, ``extra``, ``key`` and ``text``, sorted. The row flagged
    ``extra`` at the end of a part is the document that follows it, which starts
    the next part; after the last part comes the first document again. The parts'
    limits are keys at even shares of the table. NULL keys come last; equal keys
    are put in order by their texts. The key must be an integer.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    at = docs.agg(F.percentile_approx(key, shares, 10_000), F.max(key)).first()
    heads = np.array(sorted({x for x in at[0] or () if x != at[1]}), dtype=np.int64)  # each starts a part
    first, least = at[1], np.iinfo(np.int64).min

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).cast(pa.int64())
            filled = keys.fill_null(least).to_numpy()
            part = len(heads) - np.searchsorted(heads, filled, "left")
            start = np.flatnonzero(np.isin(filled, heads))
            wrap = np.flatnonzero(filled == (least if first is None else first))
            rows = np.concatenate([np.arange(len(part)), start, wrap])
            to = np.concatenate([part, part[start] - 1, np.full(len(wrap), len(heads))])
            again = pa.array(np.arange(len(rows)) >= len(part))
            taken = batch.take(pa.array(rows)) if len(rows) > len(part) else batch
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), again, *taken.columns],
                                             ["part", "extra", "key", "text"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sent = rows.mapInArrow(dealt, f"part int, extra boolean, key {kind}, text string")
    return sent.repartition("part").sortWithinPartitions("part", "extra", F.desc_nulls_last("key"), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy whose second half comes from the next document.

    The edited text ends with the first ``n_chars // 2`` characters of the next
    document by descending ``key``, or with all of it if it is shorter, in place of as
    many of its own. ``near_edited`` and ``near_next`` tell what share of the text
    the edited text and the next document hold. A NULL text counts as empty.
    """
    columns = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")

    def compared(keys: list, values: list[str]) -> pa.RecordBatch:
        """``values`` has one text more than ``keys``: the last one's follower."""
        edited = [(x[: len(x) - len(x) // 2] + y[: len(x) // 2]).encode() for x, y in zip(values, values[1:])]
        own, changed = Fingerprints([x.encode() for x in values]), Fingerprints(edited)
        rows = np.arange(len(keys))
        near = own.held_by(own, np.append(rows + 1, 0))[:-1]
        last = np.append(rows, 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, key_type), pa.array([len(x) for x in values[:-1]], pa.int64()),
             pa.array([hashlib.sha256(x).hexdigest() for x in edited]), pa.array(own.written()[:-1]),
             pa.array(changed.written()), pa.array(own.held_by(changed, last)[:-1]), pa.array(near)],
            ["key", *(c.split()[0] for c in columns.split(", "))])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, size = [], [], 0
        for batch in batches:
            for extra, k, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if extra and not keys:
                    continue  # another row with the key of the follower
                values.append(value or "")
                size += len(values[-1])
                if extra or size > SLICE_BYTES // 2 and keys:
                    yield compared(keys, values)
                    keys, values, size = ([], [], 0) if extra else ([], values[-1:], len(values[-1]))
                if not extra:
                    keys.append(k)

    key_type = pa.int32() if docs.schema[key].dataType.simpleString() == "int" else pa.int64()
    kind = docs.schema[key].dataType.simpleString()
    return with_followers(docs, key, text).mapInArrow(paired, f"key {kind}, {columns}").withColumnRenamed("key", key)


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how well it finds an edited copy and the next document."""
    return compare_with_edits(read_table(spark, root, "documents"))
