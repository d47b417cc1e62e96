"""Packing documents into token sequences of a fixed size, with as few sequences as possible.

``tokenize`` turns texts into pieces of at most ``size`` token ids and ``pack``
places pieces in sequences by bin completion. Only the number of pieces of each
length matters for the plan, so the driver sees one count per length (at most
``size`` numbers, whatever the corpus holds) and returns a list of fillings with
the number of times each is used; the pieces find their places in parallel.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stonefly.llm.batches import slices, texts
from stonefly.session import cut_lineage, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Fillings tried by the branch-and-bound search before the best plan so far is taken.
SEARCH_EFFORT = 20_000
#: Ways to fill one sequence that the search tries at most.
WIDEST = 64
#: Words whose ids a Python worker remembers; when full it starts afresh.
REMEMBERED_WORDS = 150_000
#: Marks that the tokenizer splits from the letters before them.
MARKS = ".,;:!?|*$&%#()[]"

PIECES = "piece int, start long, length long, tokens binary"


class _WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit integers.

    The tokenizer never joins characters across a space or a line feed, so a
    text's ids are those of its words in order, and each word is encoded once.
    Plain words, which are most of the new ones, go straight to the model.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = word.rstrip(MARKS)
        if plain.isascii() and plain.isalpha():
            ids = np.array([token.id for token in self.model.tokenize(plain.lower())], dtype="<u4").tobytes()
            if len(plain) < len(word):
                ids += self[word[len(plain) :]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(spec: str) -> _WordIds:
    """One memory per Python worker, kept from task to task."""
    return _WordIds(spec)


def tokenize(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 0,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of at most ``size``.

    ``tokenizer`` is a file of the tokenizers library that lower-cases, drops
    white space and splits letters from marks; it defaults to
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. The driver reads it, so
    executors need no copy. Returns ``key``, ``piece``
    (from 0), ``start`` (ids before the piece), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids). A NULL text counts as empty and gives
    one piece holding only ``end_id``. NULL and repeated keys are kept, each row
    giving its own pieces; other columns are left out.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        spec = file.read()
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _word_ids(spec)
        for batch in slices(batches, "text"):
            rows, piece, start, length, tokens = [], [], [], [], []
            for row, value in enumerate(texts(batch, "text")):
                encoded = ids.encode(value) + end
                for k, at in enumerate(range(0, len(encoded), 4 * size)):
                    part = encoded[at : at + 4 * size]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    tokens.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                names=["key", "piece", "start", "length", "tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(pieces, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def fewest_sequences(counts: np.ndarray, size: int) -> int:
    """A lower bound on the sequences needed for ``counts[l]`` pieces of each length ``l``.

    For every threshold k, pieces longer than size-k stand alone, those longer
    than half a sequence never share one, and the pieces from k to half can only
    use the room these leave.
    """
    lengths = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half, best = size // 2, 0
    for k in range(half + 1):
        alone = number[size] - number[size - k]
        paired = number[size - k] - number[half]
        room = paired * size - (total[size - k] - total[half])
        small = total[half] - (total[k - 1] if k else 0)
        best = max(best, int(alone + paired + max(0, math.ceil((small - room) / size))))
    return best


def best_fit(counts: np.ndarray, size: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over counts: fillings with the number of sequences using each."""
    open_: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                fit = size // length
                for times, copies in ((left // fit, fit), (1, left % fit)):
                    if times and copies:
                        open_.setdefault(size - copies * length, []).append((times, {length: copies}))
                break
            times, filling = open_[room].pop()
            if not open_[room]:
                del open_[room]
            fit = min(room // length, left)
            used = min(times, left // fit)
            if times > used:
                open_.setdefault(room, []).append((times - used, filling))
            open_.setdefault(room - fit * length, []).append((used, filling | {length: fit}))
            left -= used * fit
    return [x for group in open_.values() for x in group]


def _completions(counts: np.ndarray, room: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste and fewest pieces first.

    A filling is dominated when one of its pieces could give way to a longer
    piece that still fits, or when another piece fits beside it. So each piece
    but the last is branched on from the longest down and the last is always the
    longest that fits; a branch ends once its waste can't beat those kept.
    """
    present = np.flatnonzero(counts[: room + 1])
    if not len(present):
        return [()]
    found: list[tuple[int, tuple[int, ...]]] = []

    def fill(left: int, below: int, taken: tuple[int, ...]) -> None:
        at = int(np.searchsorted(present, min(left, below), "right")) - 1
        tried = 0
        while at >= 0 and tried < width:
            length = int(present[at])
            if counts[length] > taken.count(length):
                rest = left - length
                exact = rest <= room and rest and counts[rest] > taken.count(rest) + (rest == length)
                if not rest or exact:
                    found.append((0, (*taken, length, rest) if rest else (*taken, length)))
                    return
                if rest < present[0]:
                    found.append((rest, (*taken, length)))
                elif len(found) < 2 * width:
                    fill(rest, length, (*taken, length))
                tried += 1
            at -= 1
        if taken and not tried:
            found.append((left, taken))

    fill(room, room, ())
    found.sort(key=lambda x: (x[0], len(x[1])))
    return list(dict.fromkeys(filling for _, filling in found))[:width]


def bin_completion(counts: np.ndarray, size: int, effort: int = SEARCH_EFFORT, widest: int = WIDEST) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences around the longest piece left, backtracking while fewer sequences seem possible.

    ``counts[l]`` is the number of pieces of length ``l`` (1 to ``size``). The
    best-fit plan is the first incumbent. A branch is cut when the waste it has
    made already rules out a better plan; the search ends at the lower bound, or
    after ``effort`` fillings with the best plan found. At first four ways to fill a
    sequence are tried; when none is left, twice as many, up to ``widest``.
    """
    width = min(4, widest)
    counts = counts.astype(np.int64).copy()
    total, least = int((counts * np.arange(size + 1)).sum()), fewest_sequences(counts, size)
    best = best_fit(counts, size)
    fewest = sum(times for times, _ in best)
    used, waste, plan, branches = 0, 0, [], []

    def options() -> Iterator[tuple[int, dict[int, int]]]:
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        ways = _completions(counts, size - longest, width)
        counts[longest] += 1
        for way in ways:
            filling: dict[int, int] = {}
            for length in (longest, *way):
                filling[length] = filling.get(length, 0) + 1
            yield min(int(counts[x]) // n for x, n in filling.items()), filling

    while fewest > least and effort:
        effort -= 1
        if not counts.any():
            best, fewest = list(plan), used
        elif len(branches) == len(plan):
            branches.append(options())
        while branches:  # the next way to go on that can still win
            step = next(branches[-1], None) if len(branches) > len(plan) else None
            if step is None:
                if len(branches) > len(plan):
                    branches.pop()
                if not plan and width < widest:
                    width = min(2 * width, widest)
                    break
                if not plan:
                    return best
                times, filling = plan.pop()
                for x, n in filling.items():
                    counts[x] += times * n
                used -= times
                waste -= times * (size - sum(x * n for x, n in filling.items()))
                continue
            times, filling = step
            spilt = times * (size - sum(x * n for x, n in filling.items()))
            if math.ceil((total + waste + spilt) / size) >= fewest:
                continue
            for x, n in filling.items():
                counts[x] -= times * n
            plan.append(step)
            used, waste = used + times, waste + spilt
            break
    return best


def pack(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, without gaps.

    ``length`` must lie between 1 and ``size``; a NULL or other length raises an
    error. All columns are kept; pieces of equal length are interchangeable, so
    repeated rows simply take several places. An empty table stays empty.

    The pieces are written once, because they are read twice: to count lengths
    and to number the pieces of each length. Numbering is split over hashed
    parts of a length, so a length that many pieces share is spread over tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = pieces.columns
    stored = cut_lineage(pieces.withColumn("__part", F.pmod(F.xxhash64(*cols), F.lit(parts)).cast("int")), "pieces")
    sizes = stored.groupBy(F.col(length).alias("__length"), "__part").agg(F.count(F.lit(1)).alias("__n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in sizes.groupBy("__length").agg(F.sum("__n").alias("n")).limit(size + 2).collect():
        if row[0] is None or not 1 <= row[0] <= size:
            raise ValueError(f"piece of length {row[0]}; lengths must be 1 to {size}")
        counts[row[0]] = row["n"]
    starts, times, firsts, bases = _runs(bin_completion(counts, size))

    before = Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__length", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    order = Window.partitionBy(length, "__part").orderBy(F.xxhash64(*cols))
    ranked = stored.withColumn("__rank", F.row_number().over(order) - 1).join(
        offsets.withColumnRenamed("__length", "__l"), (F.col(length) == F.col("__l")) & (stored["__part"] == offsets["__part"])
    ).select(*[stored[c] for c in cols], (F.col("__rank") + F.col("__before")).cast("long").alias("__rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(len(cols)).to_numpy()
            long = batch.column(cols.index(length)).to_numpy().astype(np.int64)
            run = np.searchsorted(starts, (long << 44) + rank, "right") - 1
            nth = (long << 44) + rank - starts[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(cols)], pa.array(firsts[run] + nth // times[run]),
                 pa.array(bases[run] + nth % times[run] * long)],
                names=[*cols, "sequence_id", "offset"])

    schema = ranked.select(*cols, F.col("__rank").alias("sequence_id"), F.col("__rank").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def _runs(plan: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """For each filling and length: its first piece (length and rank in one number), copies, first sequence and offset."""
    rank: dict[int, int] = {}
    runs, sequence = [], 0
    for times, filling in plan:
        at = 0
        for length, copies in filling.items():
            first = rank.get(length, 0)
            runs.append(((length << 44) + first, copies, sequence, at))
            rank[length] = first + times * copies
            at += length * copies
        sequence += times
    return tuple(np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies among sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = tokenize(read_table(spark, root, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
