"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes, so their tokens fall into the smallest
groups that start and end together. A stretch of bytes is described by a
fragment: the tokens before the first common end, the groups that are closed,
and the tokens after the last common end. Two neighbouring fragments join to
one, and it doesn't matter which neighbours join first. That lets Spark cut very
long texts anywhere, describe the stretches in parallel and join them in a tree.

Texts are first split where neither tokenizer ever joins characters. Most such
units are words that come again and again, so each is tokenized and aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import groups, load_arrays, slices, store_arrays, texts
from stonefly.session import cut_lineage, cut_lineage_observed, read_table, work_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of a long text that one task row describes; shorter texts stay whole.
STRETCH_BYTES = 1 << 17
#: Text whose links are counted together, neighbouring fragments joined in one step, and units a worker remembers.
BLOCK_BYTES, FAN, REMEMBERED = 8 << 20, 16, 300_000

_TOKENS = "struct<start_a: long, a: array<int>, start_b: long, b: array<int>>"
_STRETCH = f"text_id string, place long, prefix {_TOKENS}, suffix {_TOKENS}, closed array<{_TOKENS}>"
_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_UNIT = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r" (?=\s|$)|\s ")
#: A space with no space before it and no white space behind it, in UTF-8.
_CUT = re.compile(rb"(?<=[^ ]) (?=[!-~\xc3-\xe0\xe4-\xf4])")


class Tokens(NamedTuple):
    """Neighbouring tokens of both tokenizers: where the first ones start, and the ids."""

    start_a: int
    a: list[int]
    start_b: int
    b: list[int]


class Fragment(NamedTuple):
    """The open tokens at both ends of a stretch; ``suffix`` is None if the stretch has no common end at all."""

    prefix: Tokens
    suffix: Tokens | None


class Sizes(NamedTuple):
    """The bytes of every token id of both tokenizers."""

    a: list[int]
    b: list[int]

    def places(self, tokens: Tokens) -> tuple[list[int], list[int]]:
        """Where the tokens start, and where the last one ends."""
        return (list(accumulate(map(self.a.__getitem__, tokens.a), initial=tokens.start_a)),
                list(accumulate(map(self.b.__getitem__, tokens.b), initial=tokens.start_b)))

    def split(self, tokens: Tokens) -> tuple[Tokens, Tokens | None, Tokens | None]:
        """The tokens before the first common end, between it and the last one, and behind that; None, None without any."""
        a, b = self.places(tokens)
        common = set(a) & set(b)
        if not common:
            return tokens, None, None
        low, high = min(common), max(common)
        i, j, k, m = bisect_left(a, low), bisect_left(a, high), bisect_left(b, low), bisect_left(b, high)
        return (Tokens(tokens.start_a, tokens.a[:i], tokens.start_b, tokens.b[:k]), Tokens(low, tokens.a[i:j], low, tokens.b[k:m]),
                Tokens(high, tokens.a[j:], high, tokens.b[m:]))

    def describe(self, tokens: Tokens) -> tuple[Fragment, Tokens | None]:
        """A stretch's fragment and its closed part."""
        prefix, closed, suffix = self.split(tokens)
        return Fragment(prefix, suffix), closed

    def join(self, left: Fragment, right: Fragment) -> tuple[Fragment, Tokens | None]:
        """Two neighbouring fragments as one, and what their joint closes."""
        open_ = left.suffix or left.prefix
        middle = Tokens(open_.start_a, open_.a + right.prefix.a, open_.start_b, open_.b + right.prefix.b)
        before, closed, after = self.split(middle)
        return Fragment(left.prefix if left.suffix else before, right.suffix or after), closed

    def align(self, a: list[int], b: list[int]) -> Unit:
        """Groups and links of tokens that start and end together."""
        size_a, size_b = self.a, self.b
        written, links = [], array("q")
        i = j = first_a = first_b = 0
        rest_a = rest_b = 0  # what is left of the current tokens
        while i < len(a):
            rest_a, rest_b = rest_a or size_a[a[i]], rest_b or size_b[b[j]]
            links.append(a[i] << 32 | b[j])
            if rest_a < rest_b:
                i, rest_a, rest_b = i + 1, 0, rest_b - rest_a
            elif rest_a > rest_b:
                j, rest_a, rest_b = j + 1, rest_a - rest_b, 0
            else:
                i, j, rest_a, rest_b = i + 1, j + 1, 0, 0
                if i - first_a == j - first_b == 1:
                    written.append(f"{a[first_a]}|{b[first_b]}")
                else:
                    written.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                first_a, first_b = i, j
        return Unit(len(a), len(b), len(written), links.tobytes(), ";".join(written))


class Unit(NamedTuple):
    """Aligned tokens: how many, their groups, the pairs of linked ids as 64-bit integers with A's above, and the groups as text."""

    a: int
    b: int
    groups: int
    links: bytes
    written: str | None


#: Stands for a text that a tokenizer doesn't give back.
_UNSOUND = Unit(0, 0, 0, b"", None)


class Units(dict):
    """Both tokenizers, and the units tokenized and aligned so far."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__()
        self.first = Tokenizer.from_str(byte_tokenizer)
        self.first.encode_special_tokens = True  # their names in texts are plain text
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        letters = sorted(self.first.get_vocab(), key=self.first.get_vocab().get)  # each stands for one byte
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.sizes = Sizes([len(x) for x in letters], [len(x) for x in self.bytes_b])

    def encode(self, units: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """The ids of each unit behind a space in both tokenizers, and whether the second gives its bytes back, as the first always does."""
        first = self.first.encode_batch([" " + unit for unit in units], add_special_tokens=False)
        for unit, found, b in zip(units, first, self.second.encode(units, num_threads=1)):
            yield found.ids, b, b"".join([self.bytes_b[k] for k in b]) == b" " + unit.encode()

    def learn(self, units: set[str]) -> None:
        """Align the units that aren't known yet."""
        new = [unit for unit in units if unit not in self]
        for unit, (a, b, sound) in zip(new, self.encode(new)):
            self[unit] = self.sizes.align(a, b) if sound else _UNSOUND


@lru_cache(maxsize=1)
def _units(byte_tokenizer: str, piece_tokenizer: bytes) -> Units:
    """One memory per Python worker."""
    return Units(byte_tokenizer, piece_tokenizer)


def units_of(text: str) -> list[str]:
    """Parts of a text, each behind a space, whose tokens don't depend on their neighbours.

    No token of either tokenizer holds a space behind another character, and a
    single space always goes with what follows it.
    """
    return _UNIT.split(text) if _ODD_SPACE.search(text) or text.startswith(" ") else text.split(" ")


def stretches(whole: bytes, size: int = STRETCH_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of a text as (low, high, start, end); start to end surrounds the range with whole units.

    Only where a text has no space for longer than ``size`` does a range grow with it.
    """
    low = 0
    while low < len(whole):
        high, back, start = low + size, 1024, low
        cut = _CUT.search(whole, min(high, len(whole)))
        end = cut.start() if cut else len(whole)
        if end > high + size:
            high = end
        while start and not (whole[start] == 32 and _CUT.match(whole, start)):
            found = [m.start() for m in _CUT.finditer(whole, max(0, low - back), low)]
            start, back = found[-1] if found else max(0, low - back), 4 * back
        yield low, min(high, len(whole)), start, end
        low = high


class Block:
    """Rows whose links are counted together, held as numbers of the units that they consist of."""

    def __init__(self, folder: str):
        self.folder, self.number = folder, uuid.uuid4().int >> 65
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.units: list[Unit] = []
        self.rows: list[np.ndarray] = []
        self.keys: list[pa.RecordBatch] = []
        self.weights: list[int] = []

    def add(self, units: list[Unit], numbers: np.ndarray, weight: int) -> None:
        self.units += units
        self.rows.append(numbers)
        self.weights.append(weight)

    def stored(self) -> pa.RecordBatch:
        """Write the rows to the shared folder and ask for the counts of their pairs; pair -1 only names the block."""
        sizes, links = np.array([len(x) for x in self.rows]), np.frombuffer(b"".join([u.links for u in self.units]), np.int64)
        numbers = np.concatenate([*self.rows, np.zeros(0, np.int32)])
        often = np.bincount(numbers, np.repeat(self.weights, sizes), len(self.units)).astype(np.int64)
        lengths = np.array([len(u.links) // 8 for u in self.units], np.int64)
        pairs, place = np.unique(links, return_inverse=True)
        counts = np.bincount(place, np.repeat(often, lengths), len(pairs)).astype(np.int64)
        keys, sink = pa.Table.from_batches(self.keys).combine_chunks(), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, keys.schema) as stream:
            stream.write_table(keys)
        store_arrays(f"{self.folder}/{self.number}", sizes=sizes, numbers=numbers.astype(np.int32), place=place.astype(np.int32), lengths=lengths,
                     pairs=pairs, known=np.array([u[:3] for u in self.units], np.int64).reshape(-1, 3),
                     keys=np.frombuffer(sink.getvalue(), np.uint8))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(pairs) + 1, self.number)), pa.array(np.append(pairs, -1)), pa.array(np.append(counts, 0))], ["block", "pair", "n"])


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of neighbouring values, so many for each size."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def measure_block(folder: str, block: int, answers: pa.Table) -> pa.RecordBatch:
    """All rows of a block with their measures, given the corpus-wide count of each pair and whether it is the highest of its B id."""
    held = load_arrays(f"{folder}/{block}")
    pairs, counts, best = (answers[name].to_numpy() for name in ("pair", "count", "best"))
    at = np.searchsorted(pairs, held["pairs"])[held["place"]]
    per_unit = [*held["known"].T, held["lengths"], _sums(best[at].astype(np.int64), held["lengths"]), _sums(counts[at], held["lengths"])]
    with pa.ipc.open_stream(held["keys"].tobytes()) as stream:
        keys = stream.read_all().combine_chunks().to_batches()[0]
    return pa.RecordBatch.from_arrays([*keys.columns, *[pa.array(_sums(x[held["numbers"]], held["sizes"])) for x in per_unit]],
                                      [*keys.schema.names, *_MEASURES])


def align(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None,
          key: str = "doc_id", text: str = "text", stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """How the tokens of each text in tokenizer A, byte-level BPE, correspond to those in B, BPE over pieces.

    Both encode the text behind a space, without special tokens. Returns ``key``; ``n_a`` and
    ``n_b``, the tokens; ``n_groups``, the smallest groups that start and end together;
    ``n_links``, the pairs of an A and a B token that share bytes; ``count_sum``, over
    the links, how many links of the whole corpus join the same two ids; ``n_best``, the
    links whose ids are joined most often among all links of the B id, ties included; and
    ``groups_sha256``, the digest of all groups in order, written like ``1,2|3;4|5,6``.

    NULL and empty texts, and texts that a tokenizer doesn't give back unchanged, have no
    tokens: all numbers are 0 and the digest is empty. NULL and repeated keys are
    kept, each row with its own result; other columns are left out. The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR`` and are read by the driver.
    """
    folder = work_dir(docs.sparkSession, "alignment-blocks")
    with open(byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), encoding="utf-8") as file:
        first = file.read()
    with open(piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as file:
        second = file.read()
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > stretch_bytes, F.lit(False))

    def short_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, block, size = _units(first, second), Block(folder), 0
        for batch in chain(slices(batches, "text", 1 << 20), [None]):
            if batch is not None:
                parts = [units_of(value) if value else [] for value in texts(batch, "text")]
                if len(units) > REMEMBERED:
                    units.clear()
                units.learn(set(chain.from_iterable(parts)))
                numbers = [list(map(block.known.__getitem__, part)) for part in parts]
                block.units += map(units.__getitem__, islice(block.known, len(block.units), None))
                digests = []
                for row in numbers:
                    written = [block.units[k].written for k in row]
                    sound = row and None not in written
                    block.add([], np.array(row if sound else [], np.int32), 1)
                    digests.append(hashlib.sha256(";".join(written).encode()).hexdigest() if sound else "")
                block.keys.append(pa.RecordBatch.from_arrays([batch.column("key"), pa.array(digests, pa.string())], ["key", "groups"]))
                size += batch.nbytes
            if block.keys and (batch is None or size >= BLOCK_BYTES):
                yield block.stored()
                block, size = Block(folder), 0

    asked = rows.where(~is_long).mapInArrow(short_blocks, "block long, pair long, n long")
    asked = cut_lineage(asked, "pairs")
    runs, about = _long_runs(rows.where(is_long), kind, first, second, stretch_bytes)

    def run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, block, size = _units(first, second).sizes, Block(folder), 0
        for batch in chain((b.slice(k, 16) for b in batches for k in range(0, b.num_rows, 16)), [None]):
            if batch is not None:
                written = []
                for run, copies in zip(batch.column("run").to_pylist(), batch.column("copies").to_pylist()):
                    unit = sizes.align(run["a"], run["b"])
                    written.append(unit.written)
                    block.add([unit._replace(written="")], np.array([len(block.units)], np.int32), copies)
                block.keys.append(pa.RecordBatch.from_arrays(
                    [batch.column("text_id"), batch.column("start"), pa.array(written, pa.string())], ["text_id", "start", "groups"]))
                size += batch.nbytes
            if block.keys and (batch is None or size >= BLOCK_BYTES):
                yield block.stored()
                block, size = Block(folder), 0

    def measured(asked: DataFrame, columns: str) -> DataFrame:
        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, answers in groups(batches):
                yield measure_block(folder, block, answers)

        answers = asked.join(known, "pair").select("block", "pair", "count", "best")
        return answers.repartition("block").sortWithinPartitions("block", "pair").mapInArrow(
            answered, columns + "".join(f", {name} long" for name in _MEASURES))

    pairs = asked
    if runs is not None:
        long_asked = cut_lineage(runs.mapInArrow(run_blocks, "block long, pair long, n long"), "long-pairs")
        pairs = asked.unionByName(long_asked)
    counts = cut_lineage(pairs.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    second_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(second_id.alias("b")).agg(F.max("count").alias("highest"))
    known = counts.join(highest, second_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    result = measured(asked, f"key {kind}, groups string")
    if runs is not None:
        result = result.unionByName(_whole_texts(measured(long_asked, "text_id string, start long, groups string"), about))
    return result.select(F.col("key").alias(key), *_MEASURES, F.col("groups").alias("groups_sha256"))


def _long_runs(rows: DataFrame, kind: str, first: str, second: bytes, size: int) -> tuple[DataFrame | None, DataFrame | None]:
    """The closed runs of long texts (text_id, start, copies, run), and the texts (text_id, key, copies, sound); None without any."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1):  # one text at a time
            value = batch.column("text")[0].as_py()
            name = hashlib.sha256(f"{batch.column('key')[0].as_py()!r} {value}".encode()).hexdigest()
            whole = b" " + value.encode()
            for place, (low, high, start, end) in enumerate(stretches(whole, size)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([name]), pa.array([place]), pa.array([low]), pa.array([high]), pa.array([start]),
                     pa.array([whole[start:end]], pa.binary())], ["key", "text_id", "place", "low", "high", "start", "part"])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _units(first, second)
        for row in chain.from_iterable(b.slice(k, 16).to_pylist() for b in batches for k in range(0, b.num_rows, 16)):
            encoded = list(units.encode(units_of(row["part"][1:].decode())))
            chosen = []
            for side, size in enumerate(units.sizes):
                ids = [x for unit in encoded for x in unit[side]]
                starts = list(accumulate(map(size.__getitem__, ids), initial=row["start"]))
                low, high = bisect_left(starts, row["low"]), bisect_left(starts, row["high"])
                chosen += [starts[min(low, len(ids))], ids[low:high]]
            sound = all(unit[2] for unit in encoded)
            fragment, closed = units.sizes.describe(Tokens(*chosen)) if sound else (Fragment(Tokens(0, [], 0, []), None), None)
            yield _rows([(row["text_id"], row["place"], fragment, [closed] if closed else [])], sound)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, held = _units(first, second).sizes, None
        for row in chain.from_iterable(b.slice(k, 64).to_pylist() for b in batches for k in range(0, b.num_rows, 64)):
            new = Fragment(Tokens(**row["prefix"]), Tokens(**row["suffix"]) if row["suffix"] else None)
            task = row["text_id"], row["place"] // FAN
            if held and held[:2] == task:
                fragment, closed = sizes.join(held[2], new)
                held = (*task, fragment, held[3] + ([closed] if closed and closed.a else []))
            else:
                if held:
                    yield _rows([held])
                held = (*task, new, [])
        if held:
            yield _rows([held])

    parts = rows.mapInArrow(cut, f"key {kind}, text_id string, place long, low long, high long, start long, part binary")
    once = parts.groupBy("text_id", "place").agg(*[F.first(c).alias(c) for c in ("key", "low", "high", "start", "part")], F.count(F.lit(1)).alias("copies"))
    once, seen = cut_lineage_observed(once, "stretches", {"rows": F.count(F.lit(1))})
    if not seen["rows"]:
        return None, None
    level = cut_lineage(once.repartition("text_id", "place").mapInArrow(described, _STRETCH + ", sound boolean"), "fragments")
    about = once.where("place = 0").select("text_id", "key", "copies").join(
        level.groupBy("text_id").agg(F.bool_and("sound").alias("sound")), "text_id")
    about, level = cut_lineage(about, "long-texts"), level.where("sound").drop("sound")
    closed = []
    while True:
        closed.append(level.select("text_id", F.explode("closed").alias("run")))
        group = F.floor(F.col("place") / FAN)
        level, seen = cut_lineage_observed(
            level.repartition("text_id", group).sortWithinPartitions("text_id", "place").mapInArrow(joined, _STRETCH), "fragments",
            {"rest": F.count_if(F.col("place") > 0)})
        if not seen["rest"]:
            break
    runs = level.select("text_id", F.explode("closed").alias("run"))
    for more in closed:
        runs = runs.unionByName(more)
    runs = runs.join(about.where("sound").select("text_id", "copies"), "text_id")
    return runs.select("text_id", F.col("run.start_a").alias("start"), "copies", "run"), about


def _rows(stretches: list[tuple[str, int, Fragment, list[Tokens]]], sound: bool | None = None) -> pa.RecordBatch:
    tokens = pa.struct([("start_a", pa.int64()), ("a", pa.list_(pa.int32())), ("start_b", pa.int64()), ("b", pa.list_(pa.int32()))])
    row = lambda t: t and t._asdict()
    columns = [pa.array([s[0] for s in stretches]), pa.array([s[1] for s in stretches], pa.int64()),
               pa.array([row(s[2].prefix) for s in stretches], tokens), pa.array([row(s[2].suffix) for s in stretches], tokens),
               pa.array([[row(t) for t in s[3]] for s in stretches], pa.list_(tokens))]
    names = ["text_id", "place", "prefix", "suffix", "closed"]
    if sound is not None:
        columns, names = [*columns, pa.array([sound] * len(stretches))], [*names, "sound"]
    return pa.RecordBatch.from_arrays(columns, names)


def _whole_texts(runs: DataFrame, about: DataFrame) -> DataFrame:
    """One row per long text from the measures of its runs; the digest reads them in order, one at a time."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest, sums = None, None, None
        for row in chain.from_iterable(b.slice(k, 16).to_pylist() for b in batches for k in range(0, b.num_rows, 16)):
            if row["text_id"] != name:
                if name:
                    yield pa.RecordBatch.from_pylist([{"text_id": name, "groups": digest.hexdigest(), **sums}])
                name, digest, sums = row["text_id"], hashlib.sha256(), dict.fromkeys(_MEASURES, 0)
            elif row["groups"]:
                digest.update(b";")
            digest.update(row["groups"].encode())
            sums = {k: v + row[k] for k, v in sums.items()}
        if name:
            yield pa.RecordBatch.from_pylist([{"text_id": name, "groups": digest.hexdigest(), **sums}])

    schema = "text_id string, groups string" + "".join(f", {name} long" for name in _MEASURES)
    texts = runs.repartition("text_id").sortWithinPartitions("text_id", "start").mapInArrow(added, schema)
    every = about.join(texts, "text_id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return every.select("key", F.coalesce("groups", F.lit("")).alias("groups"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _MEASURES])


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of all documents correspond in the two tokenizers."""
    return align(read_table(spark, root, "documents"))
