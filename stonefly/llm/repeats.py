"""Removing passages that an earlier document has too.

A passage counts from ``LENGTH`` bytes on. Comparing a digest of every window of
that length between all documents would move many times the corpus, so windows
are first told apart by something coarser. The least digest of the short strings
in a window is the same wherever the window occurs, and it changes only every
few bytes. Four questions follow, each asked only where the ones before leave
it open: which of these least digests occur in several documents; which whole
runs of windows with one least digest occur in an earlier document; which least
digests of longer strings occur in several documents; and which single windows
occur in an earlier one.

The texts lie in blocks in the shared folder, and beside them what is known of their
windows after each question. A block asks about each digest once, so a passage in
very many documents makes few rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import encoded, groups, load_arrays, slices, store_arrays
from stonefly.session import cut_lineage, read_table, work_dir

#: Bytes of a passage, and of the shorter strings whose least digest tells windows apart.
LENGTH, SHORT, LONGER = 50, 16, 32
#: The digests of windows that each question is about, and whether a yes means that an earlier document has the window.
QUESTIONS = [("least", False), ("runs", True), ("least_longer", False), ("whole", True)]
#: Bytes of text in a block, and bytes whose digests are computed at once, few enough for a processor's cache.
BLOCK_BYTES, TILE_BYTES = 2 << 20, 1 << 14

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte value, the same in every run.
BYTES = np.random.Generator(np.random.PCG64(50)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 1 << 64))


def _digests(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit digest of the string of ``length`` bytes that starts at each byte."""
    step, size, done, found = BYTES[data], 1, 0, None
    number = len(data) - length + 1
    while size <= length:
        if length & size:  # the string is put together from parts whose lengths are powers of two
            part = step[done : done + number]
            found = part if found is None else found * _power(size) + part
            done += size
        if 2 * size <= length:
            step = step[:-size] * _power(size) + step[size:]
        size *= 2
    return _mix(found)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column; the first row does."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = columns[0][1:] != columns[0][:-1]
        for column in columns[1:]:
            new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


class Windows:
    """The windows of a block's texts that lie in one text, and their digests."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, keys: np.ndarray):
        ends = np.cumsum(sizes)
        starts, windows = ends - sizes, np.maximum(sizes - LENGTH + 1, 0)
        skipped = np.repeat(starts - (np.cumsum(windows) - windows), windows)
        self.data = data
        self.at = np.arange(windows.sum()) + skipped
        self.text = np.repeat(np.arange(len(sizes)), windows)
        self.key = keys[self.text]

    def _least(self, length: int) -> np.ndarray:
        """The least digest of the strings of ``length`` bytes in each window."""
        found = np.empty(max(0, len(self.data) - LENGTH + 1), np.uint64)
        for start in range(0, len(found), TILE_BYTES):
            least = _digests(self.data[start : start + TILE_BYTES + LENGTH - 1], length)
            span, size = LENGTH - length + 1, 1
            while 2 * size <= span:
                least, size = np.minimum(least[:-size], least[size:]), 2 * size
            number = min(TILE_BYTES, len(found) - start)
            np.minimum(least[:number], least[span - size : span - size + number], out=found[start : start + number])
        return found[self.at]

    @cached_property
    def least(self) -> np.ndarray:
        return self._least(SHORT)

    @cached_property
    def least_longer(self) -> np.ndarray:
        return self._least(LONGER)

    @cached_property
    def whole(self) -> np.ndarray:
        return self._least(LENGTH)

    @cached_property
    def runs(self) -> np.ndarray:
        """For each window the digest of the run of neighbours that share its least digest."""
        if not len(self.at):
            return np.empty(0, np.uint64)
        first = _changes(self.least, self.text)
        lengths = np.diff(np.append(first, len(self.at)))
        parts = -(-lengths // LENGTH)  # so that its first and last window cover a run
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + part * LENGTH
        lengths = np.diff(np.append(first, len(self.at)))
        last = first + lengths - 1
        return np.repeat(_mix(self.whole[first] * FACTOR + self.whole[last] + (last - first).astype(np.uint64)), lengths)


def _known(answers: dict[str, np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The answer for each digest, the largest integer if there is none."""
    keys, first = answers["digests"], answers["first"]
    if not len(keys):
        return np.full(len(digests), np.iinfo(np.int64).max)
    new = _changes(digests)  # neighbours often share a digest
    asked = digests[new]
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    found = np.where(keys[at] == asked, first[at], np.iinfo(np.int64).max)
    return np.repeat(found, np.diff(np.append(new, len(digests))))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``row``, ``n_bytes``, the removable ``spans`` (start and end byte) and the ``kept`` bytes of every document.

    With ``whole_characters``, a character that is cut in two isn't kept.

    A byte is removable if it lies in a string of 50 bytes that also starts in a
    document with a smaller key. Strings are judged on the given texts and never
    cross documents; text is UTF-8 in ``text``, and a NULL text is empty. ``row``
    holds all other columns. The key must be an integer. A NULL key is larger
    than all others. Documents with equal keys remove nothing from each other.

    Strings are compared by 64-bit digests: two different ones among n agree
    with a chance of n² in 2^65.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "text-blocks")
    last = np.iinfo(np.int64).max - 1
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"),
                       F.coalesce(F.col(key).cast("long"), F.lit(int(last))).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(slices(batches, "text", BLOCK_BYTES), [None]):
            if held and (batch is None or size + batch.nbytes > BLOCK_BYTES):
                block, values = uuid.uuid4().int >> 65, [x for part in held for x in encoded(part, "text")]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, held[0].select(["row"]).schema) as stream:
                    for part in held:
                        stream.write_batch(part.select(["row"]))
                store_arrays(f"{folder}/{block}-texts", data=np.frombuffer(b"".join(values), np.uint8),
                             sizes=np.array([len(x) for x in values]), rows=np.frombuffer(sink.getvalue(), np.uint8),
                             keys=np.concatenate([part.column("key").to_numpy() for part in held]))
                yield pa.RecordBatch.from_pydict({"block": [block]})
                held, size = [], 0
            if batch is not None:
                held.append(batch)
                size += batch.nbytes

    blocks = cut_lineage(rows.mapInArrow(blocks_of, "block long"), "text-blocks")
    number = blocks.count()
    blocks = blocks.repartition(number, "block") if number > 1 else blocks

    def load(block: int, question: int) -> tuple[dict[str, np.ndarray], Windows, np.ndarray, np.ndarray]:
        """A block, its windows, and which are open and which removable once the questions before this one are answered."""
        texts = load_arrays(f"{folder}/{block}-texts")
        windows = Windows(texts["data"], texts["sizes"], texts["keys"])
        number = len(windows.at)
        open_, removable = np.arange(number), np.zeros(number, bool)
        if question > 1:
            state = load_arrays(f"{folder}/{block}-state-{question - 1}")
            open_ = np.flatnonzero(np.unpackbits(state["open"], count=number))
            removable = np.unpackbits(state["removable"], count=number).astype(bool)
        if question:
            name, removes = QUESTIONS[question - 1]
            first = _known(load_arrays(f"{folder}/{block}-{question - 1}"), getattr(windows, name)[open_])
            if removes:
                earlier = first < windows.key[open_]
                removable[open_[earlier]] = True
                open_ = open_[~earlier]
            else:
                open_ = open_[first < np.iinfo(np.int64).max]
        return texts, windows, open_, removable

    for question, (name, removes) in enumerate(QUESTIONS):

        def asked(batches: Iterator[pa.RecordBatch], question: int = question, name: str = name) -> Iterator[pa.RecordBatch]:
            for block in chain.from_iterable(x.column(0).to_pylist() for x in batches):
                _, windows, open_, removable = load(block, question)
                if question:
                    still = np.zeros(len(removable), bool)
                    still[open_] = True
                    store_arrays(f"{folder}/{block}-state-{question}", open=np.packbits(still), removable=np.packbits(removable))
                digests, keys = getattr(windows, name)[open_], windows.key[open_]
                new = _changes(digests, keys)
                digests, keys = digests[new], keys[new]
                order = np.lexsort((keys, digests))
                digests, keys = digests[order], keys[order]
                start = _changes(digests)
                end = np.append(start[1:], len(digests))[: len(start)] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[start].view(np.int64)), pa.array(np.full(len(start), block)), pa.array(keys[start]),
                     pa.array(keys[end])], ["digest", "block", "low", "high"])

        def shared(batches: Iterator[pa.RecordBatch], removes: bool = removes) -> Iterator[pa.RecordBatch]:
            """Answer all who ask about a digest that several documents have, with the first of them if it matters."""
            held = None
            for batch in chain(batches, [None]):
                table = pa.Table.from_batches([x for x in (held, batch) if x is not None]).combine_chunks()
                if not table.num_rows:
                    continue
                digest, block, low, high = (x.to_numpy() for x in table.columns)
                start = _changes(digest)
                done = len(digest) if batch is None else start[-1]  # the last digest may go on
                held = table.slice(done).combine_chunks().to_batches()[0] if done < len(digest) else None
                start = start[start < done]
                if not len(start):
                    continue
                sizes = np.diff(np.append(start, done))
                first = np.repeat(np.minimum.reduceat(low[:done], start), sizes)
                several = first < np.repeat(np.maximum.reduceat(high[:done], start), sizes)
                first = first if removes else np.zeros_like(first)
                yield pa.RecordBatch.from_arrays([pa.array(x[:done][several]) for x in (block, digest, first)],
                                                 ["block", "digest", "first"])

        def stored(batches: Iterator[pa.RecordBatch], question: int = question) -> Iterator[pa.RecordBatch]:
            for block, found in groups(batches):
                digests, first = found["digest"].to_numpy().view(np.uint64), found["first"].to_numpy()
                if found["first"].null_count:  # only the row that names the block
                    digests, first = digests[:0], np.empty(0, np.int64)
                order = np.argsort(digests)
                store_arrays(f"{folder}/{block}-{question}", digests=digests[order], first=first[order].astype(np.int64))
                yield pa.RecordBatch.from_pydict({"block": [block]})

        answers = blocks.mapInArrow(asked, "digest long, block long, low long, high long").repartition("digest")
        answers = answers.sortWithinPartitions("digest").mapInArrow(shared, "block long, digest long, first long")
        every = blocks.select("block", F.lit(0).cast("long").alias("digest"), F.lit(int(last) + 1).cast("long").alias("first"))
        cut_lineage(answers.union(every).repartition("block").sortWithinPartitions("block").mapInArrow(stored, "block long"), "answers")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(x.column(0).to_pylist() for x in batches):
            texts, windows, _, removable = load(block, len(QUESTIONS))
            data, sizes = texts["data"].tobytes(), texts["sizes"]
            at, text = windows.at[removable], windows.text[removable]
            new = np.concatenate([[True], (at[1:] > at[:-1] + LENGTH) | (text[1:] != text[:-1])])[: len(at)]
            start, owner = at[new], text[new]
            end = at[np.append(np.flatnonzero(new)[1:], len(at))[: len(start)] - 1] + LENGTH
            before = np.cumsum(sizes) - sizes
            number = np.bincount(owner, minlength=len(sizes))
            offsets = np.concatenate([[0], np.cumsum(number)]).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(x - before[owner], pa.int64()) for x in (start, end)], ["start", "end"])
            with pa.ipc.open_stream(texts["rows"].tobytes()) as stream:
                rows = pa.concat_arrays(stream.read_all()["row"].chunks)
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pairs), pa.array(kept(data, before, sizes, offsets, start, end), pa.binary())],
                ["row", "n_bytes", "spans", "kept"])

    def kept(data: bytes, before: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """What is left of each text when its spans are cut out."""
        for text, (low, size) in enumerate(zip(before.tolist(), sizes.tolist())):
            own = slice(offsets[text], offsets[text + 1])
            limits = [low, *np.stack([start[own], end[own]], 1).ravel().tolist(), low + size]
            rest = b"".join([data[a:b] for a, b in zip(limits[::2], limits[1::2])])
            yield rest.decode("utf-8", "ignore").encode() if whole_characters else rest

    return blocks.mapInArrow(spans, f"row {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that earlier ones have, all rows and columns kept.

    A character that is cut in two goes as a whole.
    """

    found = find_repeats(docs, key, text, whole_characters=True)
    return found.select(*[F.col("kept").cast("string").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier ones hold, and a checksum of the rest."""
    found = find_repeats(read_table(spark, root, "documents").select("doc_id", "text"))

    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
