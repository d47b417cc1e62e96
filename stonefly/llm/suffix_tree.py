"""Log-probabilities of documents under a probabilistic suffix tree over words.

A context of one or more words stays in the tree if it occurs twice or more and if
what follows it differs enough from what follows its shorter form. The longest
context that ends a text so far predicts the next word.

The tree grows with the training texts and is never in one place. Texts are
written as blocks of numbered words, and a block only ever holds the part of the
tree that its own texts touch. Step by step, the blocks hand in what they know of
their words, then of the pairs, and so on; Spark adds it up by key and sends each
block the sums of its own keys. Sums are kept in files, so a step that is repeated
after a lost executor finds the same ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Generator, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import encoded, groups, load_arrays, slices, store_arrays
from stonefly.session import cut_lineage, read_table, work_dir

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Contexts are up to this many words long.
DEPTH = 2
#: Contexts that occur less often aren't tested.
LEAST = 2
#: Natural log-likelihood that a context must gain over the shorter one to stay.
GAIN = 3.0
#: Taken from the count of each n-gram in favour of words not seen behind its context.
DISCOUNT = 0.75
#: How a block shares a key: another block speaks for it, this one does, or no other block has it.
OTHER, OWN, ALONE = 0, 1, 2


def _packed(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed by planes of bytes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.reshape(-1)).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view(kind)


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of their contexts and last words."""
    key = context * np.uint64(0x9E3779B97F4A7C15) + word
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        key = (key ^ (key >> np.uint64(shift))) * np.uint64(factor)
    return key ^ (key >> np.uint64(31))


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in the order of their upper bits. The lower ones make room to sort the places along."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)


def _pairs(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct pair, and the number of the pair at each place."""
    size = len(word)
    if not size:
        return np.zeros(0, int), np.zeros(0, int)
    places, words = size.bit_length(), int(word.max()).bit_length()
    if int(context.max()).bit_length() + words + places < 64:
        order = np.sort((context.astype(np.int64) << (words + places)) | (word.astype(np.int64) << places) | np.arange(size))
        order &= (1 << places) - 1
    else:
        order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new = np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])])
    place = np.empty(size, int)
    place[order] = np.cumsum(new) - 1
    return order[new], place


Sums = Generator[tuple[np.ndarray, np.ndarray], np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _estimate(texts: dict[str, np.ndarray], tokens: int, distinct: int, depth: int) -> Sums:
    """Count, base and model log10 probability of each word in a block.

    Yields keys with rows of values and is sent their sums over all blocks, with a last row
    that tells how the block shares each key.
    """
    words, digests = texts["words"], texts["digests"]
    training = np.repeat(texts["training"], texts["sizes"])
    inner = np.ones(len(words), bool)
    inner[np.cumsum(texts["sizes"]) - texts["sizes"]] = False

    total, share = yield digests, np.bincount(words[training], minlength=len(digests))[None]
    count, lone_word = total[words], (share == ALONE) | (total == 0)
    base = np.log10((count + 1) / (tokens + distinct + 1))
    chance = np.where(count > 0, (count - DISCOUNT) / max(tokens, 1), DISCOUNT * distinct / tokens if tokens else 1.0)
    keys, state, lone = digests, words, share == ALONE
    for _ in range(depth):
        at = np.flatnonzero(inner & (np.roll(total[state], 1) >= LEAST))
        first, place = _pairs(state[at - 1], words[at])
        first = at[first]
        context, shorter = state[first - 1], chance[first]
        grams = _joined(keys[context], digests[words[first]])
        number = np.bincount(place[training[at]], minlength=len(grams)).astype(float)
        share = np.full(len(grams), ALONE)
        asked = np.flatnonzero(~(lone[context] | lone_word[words[first]]))
        number[asked], share[asked] = yield grams[asked], number[None, asked]

        # What follows each context, told once by the block that speaks for the n-gram. The gain leaves each
        # occurrence out of the counts that predict it, so a follower seen once counts as not seen.
        told = np.flatnonzero((share != OTHER) & (number > 0))
        often = told[number[told] > 1]
        gain = number[often] * np.log((number[often] - 1 - DISCOUNT) / ((total[context[often]] - 1) * shorter[often]))
        followers = np.stack([np.bincount(context[told], minlength=len(keys)),
                              np.bincount(context[told], number[told] == 1, len(keys)),
                              np.bincount(context[often], gain, len(keys)).astype(np.float32)])
        asked = np.flatnonzero(np.bincount(context, minlength=len(keys)).astype(bool) & ~lone)
        followers[:, asked] = (yield keys[asked], followers[:, asked])[:-1]
        rest = DISCOUNT * followers[0] / np.maximum(total, 1)
        kept = followers[2] + followers[1] * np.log(np.maximum(rest, 1e-300)) > GAIN

        longer = np.maximum(number - DISCOUNT, 0) / total[context] + rest[context] * shorter
        chance[at] = np.where(kept[context], longer, shorter)[place]
        state = np.full(len(words), len(grams))  # no n-gram in the tree ends here
        state[at] = place
        keys, total, lone = np.append(grams, np.uint64(0)), np.append(number, 0), np.append(share == ALONE, True)
    return count, base, np.log10(chance)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the values of each key over all blocks, and return to each block the sums of its keys."""
    for bucket, rows in groups(batches):
        held = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows["keys"].to_pylist()]
        values = np.concatenate([_unpacked(x, float).reshape(-1, len(k)) if len(k) else np.zeros((n, 0))
                                 for x, k, n in zip(rows["values"].to_pylist(), held, rows["width"].to_pylist())], axis=1)
        keys, first, place, blocks = np.unique(np.concatenate(held), return_index=True, return_inverse=True, return_counts=True)
        share = np.zeros(len(place))
        share[first] = np.where(blocks == 1, ALONE, OWN)
        sums = np.stack([*(np.bincount(place, x, len(keys))[place] for x in values), share])
        ends = np.cumsum([len(x) for x in held])
        yield pa.RecordBatch.from_pydict({
            "block": rows["block"].combine_chunks(), "bucket": np.full(len(held), bucket),
            "width": np.full(len(held), len(sums)), "sums": [_packed(sums[:, end - len(x) : end]) for x, end in zip(held, ends)]})


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, since its results are in files of their own."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", depth: int = DEPTH,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a tree learned from the rows where ``training`` holds.

    Words are split at ASCII white space with A-Z in lower case, and each text ends
    with an end token. Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score``, both as log10 of the text's probability. A word that
    no training text has counts as one common unknown word. A NULL text counts
    as empty, a NULL condition as false. Repeated rows and NULL keys are scored row
    by row. Without any training text, every word is unknown.
    """
    folder = work_dir(docs.sparkSession, "word-blocks")
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def write_block(known: dict[bytes, int], parts: list[np.ndarray], rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Store the texts as numbers of words."""
        block = uuid.uuid4().int >> 65
        keys = pa.Table.from_batches([x.select(["key"]) for x in rows]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, keys.schema) as stream:
            stream.write_table(keys)
        store_arrays(f"{folder}/{block}-texts", words=np.concatenate(parts), sizes=np.array([len(x) for x in parts]),
                     training=np.concatenate([x.column("training").to_numpy(zero_copy_only=False) for x in rows]).astype(bool),
                     digests=np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known)),
                     keys=np.frombuffer(sink.getvalue(), np.uint8))
        return pa.RecordBatch.from_pydict({"block": [block]})

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, held, size = {b"": 0}, [], [], 0
        for batch in chain(slices(batches, "text", block_bytes // 4), [None]):
            if batch is not None:
                for value in encoded(batch, "text"):
                    words = value.lower().split()
                    words.append(b"")  # the end token
                    parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
                    size += len(value)
                held.append(batch)
            if parts and (batch is None or size >= block_bytes):
                yield write_block(known, parts, held)
                known, parts, held, size = {b"": 0}, [], [], 0

    blocks = cut_lineage(rows.mapInArrow(numbered, "block long"), "blocks")
    buckets = max(1, blocks.count())
    blocks = blocks.repartition(2 * buckets, "block")
    tokens = distinct = 0

    def resumed(block: int, steps: int) -> tuple[dict[str, np.ndarray], Sums, tuple[np.ndarray, np.ndarray]]:
        """The estimate of a block after the given number of sums, and what it asks for next."""
        texts = load_arrays(f"{folder}/{block}-texts")
        estimate = _estimate(texts, tokens, distinct, depth)
        asked = next(estimate)
        for step in range(steps):
            sums = _unpacked(load_arrays(f"{folder}/{block}-{step}")["sums"], float).reshape(len(asked[1]) + 1, -1)
            back = np.empty_like(sums)
            back[:, _order(asked[0])] = sums
            if step == 2 * depth:
                return texts, estimate, back
            asked = estimate.send(back)
        return texts, estimate, asked

    def add_up(step: int) -> Row:
        """Take one step in all blocks. Return the total of the first row of sums, and for how many keys it isn't 0."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in chain.from_iterable(x.column(0).to_pylist() for x in batches):
                keys, values = resumed(block, step)[2]
                order = _order(keys)
                keys, values = keys[order], values[:, order].astype(float)
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(keys) else np.zeros(1, int)
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[starts] if len(keys) else [0], "block": np.full(len(parts), block),
                    "width": np.full(len(parts), len(values)),
                    "keys": [_packed(np.diff(keys[x], prepend=np.uint64(0))) for x in parts],
                    "values": [_packed(values[:, x]) for x in parts]})

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in groups(batches):
                sums = np.concatenate([_unpacked(x, float).reshape(n, -1) for x, n in
                                       zip(rows["sums"].to_pylist(), rows["width"].to_pylist())], axis=1)
                store_arrays(f"{folder}/{block}-{step}", sums=np.frombuffer(_packed(sums), np.uint8))
                own = sums[0, sums[-1] != OTHER]
                yield pa.RecordBatch.from_pydict({"total": [int(own.sum())], "keys": [int(np.count_nonzero(own))]})

        asked = blocks.mapInArrow(ask, "bucket long, block long, width long, keys binary, values binary")
        sums = asked.repartition(buckets, "bucket").sortWithinPartitions("bucket", "block").mapInArrow(
            _add_up, "block long, bucket long, width long, sums binary")
        told = sums.repartition(buckets, "block").sortWithinPartitions("block", "bucket").mapInArrow(answer, "total long, keys long")
        return told.agg(F.sum("total"), F.sum("keys")).first()

    with _shuffles_dropped(docs.sparkSession):
        tokens, distinct = (x or 0 for x in add_up(0))
        for step in range(1, 2 * depth + 1):
            add_up(step)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(x.column(0).to_pylist() for x in batches):
            texts, estimate, last = resumed(block, 2 * depth + 1)
            try:
                estimate.send(last)
            except StopIteration as end:
                count, base, chance = end.value
            first = np.cumsum(texts["sizes"]) - texts["sizes"]
            known, base, score = (np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), base, chance))
            with pa.ipc.open_stream(texts["keys"].tobytes()) as stream:
                keys = stream.read_all().combine_chunks()["key"].chunk(0)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(~texts["training"]), pa.array(texts["sizes"]), pa.array(known),
                 pa.array(np.full(len(first), tokens)), pa.array(base), pa.array(score)],
                ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInArrow(scored, schema).withColumnRenamed("key", key)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a tree learned from six in seven of them."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
