"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units give way to placeholders. A
document holds a question when it has most of the question's windows of template
words and the values in the slots correspond: the same value of the question
always stands for the same value in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import slices, texts
from stonefly.session import cut_lineage, read_table

#: Template words in a window, and how many of them must not be placeholders.
WINDOW, PLAIN = 5, 2
#: The shortest question that can be told from everyday phrases, in words.
SHORTEST = 3
#: Share of a question's windows, and of the values in its slots, that must be found.
SHARE, AGREEING = 0.8, 0.8
#: Bits of the filter that most windows of documents fail, whatever the size of the benchmark.
FILTER_BITS = 1 << 24
#: Words whose codes a task remembers; when full it starts afresh.
REMEMBERED_WORDS = 150_000

MARKS = "\"'.,;:!?()[]{}<>|*«»“”„‘’…-–—"
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(%|[a-zµ°]{1,4})?")
UNITS = frozenset("% mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr ms hz v w kw kwh j kj cal kcal k c f "
                  "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
                  "gram grams kilogram kilograms ton tons pound pounds ounce ounces liter liters litre litres "
                  "second seconds minute minutes hour hours day days week weeks month months year years "
                  "degree degrees percent dollar dollars euro euros cent cents".split())
#: Flags in the low bits of a word's code.
ENDS, NAME, NUMERIC, UNIT, MARKED = 1, 2, 4, 8, 16
#: Sizes of windows whose words stand for themselves, and the form of a question that has only such windows.
EXACT, AS_IT_STANDS = tuple(range(SHORTEST, WINDOW + 1)), 4
SLOTS = {NAME: np.uint64(1 << 8), NUMERIC: np.uint64(2 << 8), UNIT: np.uint64(3 << 8)}


class _Codes(dict):
    """A number for each word: a digest of its plain lower-case form, and what it could stand for."""

    def __missing__(self, word: str) -> int:
        plain = word.strip(MARKS)
        low = plain.lower() or word
        flags = ENDS * (word[-1] in ".!?:") | NAME * plain.istitle() | UNIT * (low in UNITS)
        flags |= NUMERIC * bool(NUMBER.fullmatch(low)) | MARKED * (word[-1] in MARKS)
        self[word] = code = xxhash.xxh3_64_intdigest(low) & ~0xFFF | flags
        return code


def _digests(codes: np.ndarray, size: int, start: int = 0) -> np.ndarray:
    """A digest of each ``size`` codes that follow one another."""
    n = max(0, len(codes) - size + 1)
    digest = np.full(n, start, np.uint64)
    for k in range(size):
        digest = (digest ^ codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        digest ^= digest >> np.uint64(29)
    return digest


def template_windows(docs: list[str], codes: _Codes, begins: bool = True,
                     exact: tuple[int, ...] = ()) -> tuple[list[str], list[tuple[np.ndarray, ...]]]:
    """All words one after another, and the windows with each word on its own and with the words of a name as one.

    For both there are the text number, place and digest of every window and the
    first word at each place. A capitalised word is a name unless it starts a
    sentence, which the first word of a text does if it ``begins`` there; a unit
    counts as one only behind a number. Windows with fewer than two other words
    are left out. Windows of each of the ``exact`` sizes follow, with all their
    words as they stand.
    """
    split = [x.split() for x in docs]
    words = [word for x in split for word in x]
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    owner = np.repeat(np.arange(len(docs)), [len(x) for x in split])
    if len(codes) > REMEMBERED_WORDS:
        codes.clear()
    if not words:
        return words, []
    flags, slot = code & np.uint64(31), np.zeros(len(words), bool)
    new = np.concatenate([[True], owner[1:] != owner[:-1]])
    starts = np.where(new, begins, np.concatenate([[False], flags[:-1] & ENDS > 0]))
    behind = np.concatenate([[False], flags[:-1] & NUMERIC > 0])
    template = code & ~np.uint64(31)
    for kind, chosen in ((NAME, ~starts), (UNIT, behind), (NUMERIC, True)):
        chosen = (flags & kind > 0) & chosen
        template[chosen], slot = SLOTS[kind], slot | chosen
    name = template == SLOTS[NAME]
    further = np.concatenate([[False], name[1:] & name[:-1] & ~new[1:] & (flags[:-1] & MARKED == 0)])
    found = []
    for first in (np.arange(len(words)), np.flatnonzero(~further)):
        of, at, filled = owner[first], template[first], slot[first]
        digest = _digests(at, WINDOW)
        n = len(digest)
        plain = np.zeros(n, np.int8)
        for k in range(WINDOW):
            plain += ~filled[k : k + n]
        whole = np.flatnonzero((of[:n] == of[WINDOW - 1 :]) & (plain >= PLAIN))
        found.append((of[whole], whole, digest[whole], np.append(first, len(words))))
    for size in exact:
        digest = _digests(code & ~np.uint64(31), size, size)
        whole = np.flatnonzero(owner[: len(digest)] == owner[size - 1 :])
        found.append((owner[whole], whole, digest[whole], np.arange(len(words) + 1)))
    return words, found


def _windows(texts_: DataFrame, key: str, text: str, bits: np.ndarray | None = None, exact: tuple[int, ...] = EXACT) -> DataFrame:
    """``key``, ``form``, ``digest`` and ``words`` of windows, once for all different words.

    With a filter ``bits``, these are the windows that may be in it, all of one
    form. Without, a text has a form for each way to read it: with the words of a
    name apart or as one, and with its first word starting a sentence or not. One
    that is too short for a window, or has hardly any word that isn't a name,
    number or unit, has its words as they stand instead.
    """
    sizes = (WINDOW, WINDOW, *exact)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in slices(batches, "text", 4 << 20):
            docs, rows, known = list(texts(batch, "text")), {}, set()
            for begins in (True, False) if bits is None else (True,):
                words, readings = template_windows(docs, codes, begins, exact if begins else ())
                for joined, (owner, at, digest, first) in enumerate(readings):
                    size = sizes[joined]
                    if bits is not None:
                        place = digest % np.uint64(FILTER_BITS)
                        passed = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
                        if joined == 1:  # the others are the same as before
                            passed &= first[at + WINDOW] - first[at] > WINDOW
                    elif joined > 1:
                        passed = np.array([min(WINDOW, len(x.split())) == size for x in docs])[owner]
                    else:
                        passed = slice(None)
                    owner, at, digest = owner[passed], at[passed], digest[passed]
                    form = 0 if bits is not None else AS_IT_STANDS if joined > 1 else 2 * (not begins) + joined
                    plain = lambda k: " ".join(x.strip(MARKS).lower() for x in words[first[k] : first[k + 1]])
                    lists = (tuple(map(plain, range(k, k + size))) for k in at.tolist())
                    for n, mark, values in zip(owner.tolist(), digest.view(np.int64).tolist(), lists):
                        rows.setdefault((n, form), {})[mark, values] = None
            if bits is None:  # most texts read the same in several ways
                templates = {n for n, form in rows if form != AS_IT_STANDS}
                rows = {k: x for k, x in rows.items() if k[1] != AS_IT_STANDS or k[0] not in templates}
                rows = {k: x for k, x in rows.items() if (y := (k[0], frozenset(x))) not in known and not known.add(y)}
            flat = [(n, form, *x) for (n, form), windows in rows.items() for x in windows]
            owners, forms, digests, values = zip(*flat) if flat else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owners, pa.int64())), pa.array(forms, pa.int32()), pa.array(digests, pa.int64()),
                 pa.array(values, pa.list_(pa.string()))], ["key", "form", "digest", "words"])

    kind = texts_.schema[key].dataType.simpleString()
    rows = texts_.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(found, f"key {kind}, form int, digest long, words array<string>")


def _filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every window digest."""
    place = F.col("digest").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = windows.select(F.shiftright(place, 3).cast("int").alias("byte"), F.expr(
        "shiftleft(1, cast(digest & 7 AS int))").alias("bit")).groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in rows.toArrow().to_batches():  # at most FILTER_BITS / 8 rows
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return bits


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", question: str = "text") -> DataFrame:
    """Documents that hold benchmark questions: ``key``, ``item``, ``share`` and ``agreeing``.

    ``share`` is the part of the question's windows that the document has, and
    ``agreeing`` the part of the replaced names, numbers and units that always give
    way to the same value, 1 if nothing is replaced; both must reach 0.8. Where a document has a window
    several times with different values, those that agree best count. A passing quotation of a few
    words is no leak. Questions of three or four words, and those made up almost wholly of names,
    numbers and units, are found only with the same values; those of one or two words are not. NULL
    texts hold nothing; rows without a key, of either table, are left out, and
    repeated ones count once.
    """
    asked = _windows(benchmark.where(F.col(item).isNotNull()), item, question)
    asked = cut_lineage(asked.groupBy("key", "form", "digest").agg(F.min("words").alias("words")), "questions")
    sizes = asked.groupBy(F.col("key").alias("item"), "form").agg(F.count(F.lit(1)).alias("windows"))
    sizes_as_they_stand = asked.where(F.col("form") == AS_IT_STANDS).select(F.size("words").alias("n")).distinct()
    exact = tuple(sorted(r.n for r in sizes_as_they_stand.collect()))  # at most three
    seen = _windows(docs.where(F.col(key).isNotNull()), key, text, _filter(asked), exact).select("key", "digest", F.col("words").alias("found"))
    pairs = seen.join(asked.withColumnRenamed("key", "item"), "digest").dropDuplicates(["key", "item", "form", "digest", "found"])
    pairs = cut_lineage(pairs, "shared-windows")
    held = pairs.groupBy("key", "item", "form").agg(F.count_distinct("digest").alias("n")).join(sizes, ["item", "form"])
    held = held.select("key", "item", "form", (F.col("n") / F.col("windows")).alias("share")).where(F.col("share") >= SHARE)

    values = pairs.join(held, ["key", "item", "form"]).select(
        "key", "item", "form", "share", "digest", F.posexplode(F.arrays_zip("words", "found")).alias("slot", "v"))
    values = values.groupBy("key", "item", "form", "share", "digest", "slot", "v.words").agg(F.collect_set("v.found").alias("choices"))
    values = values.select("key", "item", "form", "share", "words", F.posexplode("choices").alias("nth", "found"))
    values = values.groupBy("key", "item", "form", "share", "words", "found").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("nth") == 0).alias("slots"))
    values = values.groupBy("key", "item", "form", "share", "words").agg(
        F.max("n").alias("most"), F.sum("slots").alias("all"), F.bool_or(~F.col("words").eqNullSafe(F.col("found"))).alias("other"))
    replaced = [F.sum(F.when(F.col("other"), F.col(c))) for c in ("most", "all")]
    agreeing = values.groupBy("key", "item", "form", "share").agg(F.coalesce(replaced[0] / replaced[1], F.lit(1.0)).alias("agreeing"))
    best = agreeing.where(F.col("agreeing") >= AGREEING).groupBy("key", "item").agg(F.max(F.struct("share", "agreeing")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.share", "best.agreeing")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark question, with all columns. Rows without a key stay."""
    return docs.join(contaminated(docs, benchmark, key, text).select(key).distinct(), key, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
