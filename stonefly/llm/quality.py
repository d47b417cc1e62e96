"""A quality filter: documents that read unlike trusted text.

An interpolated Kneser-Ney model with three discounts is trained on the bytes of
trusted documents. A document's perplexity under it is compared with that of
trusted documents in its own language which the model has not seen.

A second model learns from documents labelled as good but toxic. A few insults hardly change the
perplexity of a whole text, so texts are also judged by the stretch of a few bytes
that the second model expects so much more than the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import encoded, slices
from stonefly.session import cut_lineage, read_table

#: Bytes of an n-gram.
ORDER = 5
#: Trusted documents to train on; this bounds the model, which travels to every task.
TRAINING_DOCUMENTS = 8_000
#: A language's threshold is this quantile of its trusted documents, and so far beyond it as that lies from their median.
QUANTILE, MARGIN = 0.99, 0.5
#: Trusted documents that a language needs for a threshold of its own.
LEAST_TRUSTED = 30
#: Bytes of the stretch by which toxic language shows, about a word.
STRETCH = 8
#: Bytes of text turned into n-grams at once; longer texts are read in parts.
PART_BYTES = 1 << 20
#: Bytes of typical text added to each document, so that few bytes alone never condemn one.
TYPICAL_BYTES = 200


class Grams(NamedTuple):
    """N-grams of one length in order with their discounted share, and their contexts with the share left to shorter ones."""

    keys: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def kneser_ney(keys: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[Grams]:
    """The model from the counts of its longest n-grams, each packed into an integer, first byte highest.

    Shorter n-grams count the different bytes before them instead of their
    occurrences. Discounts for counts of one, two and more follow from how many
    n-grams have each count.
    """
    model = []
    for n in range(order, 0, -1):
        number = np.bincount(np.minimum(counts, 4), minlength=5).astype(float)
        ratio = number[1] / max(number[1] + 2 * number[2], 1)
        discounts = np.array([0.0, *(k - (k + 1) * ratio * number[k + 1] / max(number[k], 1) for k in (1, 2, 3))])
        discounts = np.clip(discounts, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.85])
        taken = discounts[np.minimum(counts, 3)]
        contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
        total = np.bincount(owner, counts)
        model.append(Grams(keys, (counts - taken) / total[owner], contexts, np.bincount(owner, taken) / total))
        if n > 1:
            keys, counts = np.unique(keys & np.uint64((1 << 8 * (n - 1)) - 1), return_counts=True)
    return model[::-1]


def bits(model: list[Grams], keys: np.ndarray) -> np.ndarray:
    """The surprise, in bits, of the last byte of each n-gram after the bytes before it."""
    chance = np.full(len(keys), 1 / 256)
    for n, level in enumerate(model, 1):
        gram = keys & np.uint64((1 << 8 * n) - 1)
        at = np.minimum(np.searchsorted(level.contexts, gram >> np.uint64(8)), len(level.contexts) - 1)
        known = level.contexts[at] == gram >> np.uint64(8)
        chance = np.where(known, level.left[at], 1.0) * chance
        at = np.minimum(np.searchsorted(level.keys, gram), len(level.keys) - 1)
        chance += np.where(level.keys[at] == gram, level.share[at], 0.0)
    return -np.log2(chance)


def _grams(batch: pa.RecordBatch, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-gram that ends at each byte, and how many of them each text has, part by part.

    Only a text longer than a part, which has a batch of its own, gives several
    parts. Texts start behind line feeds, later parts behind the bytes before them.
    """
    values = encoded(batch, "text")
    for start in range(0, max(1, *map(len, values)), PART_BYTES):
        before = [b"\n" * (order - 1) if not start else value[start - order + 1 : start] for value in values]
        found = [head + value[start : start + PART_BYTES] for head, value in zip(before, values)]
        data = np.frombuffer(b"".join(found), np.uint8).astype(np.uint64)
        keys = np.zeros(len(data), np.uint64)
        for k in range(order):
            keys[k:] |= data[: len(data) - k] << np.uint64(8 * k)
        sizes = np.array([len(value) - order + 1 for value in found])
        text = np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)
        yield keys[np.arange(len(text)) + text], sizes


def train(docs: DataFrame, text: str = "text", order: int = ORDER) -> list[Grams] | None:
    """Train on all texts of ``docs``, which should be a bounded sample; None if they have no bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            for found, _ in _grams(batch, order):
                keys, number = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(number)], ["gram", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "gram long, n long")
    found = counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    keys, number = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    if not len(keys):
        return None
    rank = np.argsort(keys)
    return kneser_ney(keys[rank], number[rank], order)


def surprise(docs: DataFrame, model: list[Grams], keep: list[str], text: str = "text", toxic: list[Grams] | None = None) -> DataFrame:
    """The columns ``keep`` with each text's ``bytes``, the ``bits`` that the model needs for it, and its ``alarm``.

    The alarm is how many bits fewer the ``toxic`` model needs for the stretch of
    the text that speaks most for it, 0 without such a model.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            length, needed, alarm = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for keys, sizes in _grams(batch, len(model)):
                known, place = np.unique(keys, return_inverse=True)  # the same n-grams come again and again
                own = bits(model, known)
                total = np.concatenate([[0.0], np.cumsum(own[place])])
                ends = np.cumsum(sizes)
                length += sizes
                needed += total[ends] - total[ends - sizes]
                if toxic and len(keys):
                    gain = np.concatenate([np.zeros(STRETCH), np.cumsum((own - bits(toxic, known))[place])])
                    stretch = gain[STRETCH:] - gain[:-STRETCH]
                    filled = np.flatnonzero(sizes)
                    alarm[filled] = np.maximum(alarm[filled], np.maximum.reduceat(stretch, (ends - sizes)[filled]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(length), pa.array(needed), pa.array(alarm)], ["row", "bytes", "bits", "alarm"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(measured, f"row {kind}, bytes long, bits double, alarm double").select("row.*", "bytes", "bits", "alarm")


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``key``, ``perplexity`` (per byte) and ``alarm`` (toxic language) with their limits, and whether to ``keep`` each document.

    ``labels`` has ``key``, ``quality`` and ``toxic``; good documents that are not
    toxic are trusted. Half of them may train the model, up to ``training_documents``
    drawn by a hash of their key; the other half sets the limits. As many documents
    labelled as good but toxic, of their half, train the second model. Languages with fewer than
    ``LEAST_TRUSTED`` documents for a limit, and NULL, have none and are kept. Each perplexity counts
    some typical text with the document's own, so short, empty and NULL texts
    pass. Without trusted documents all are kept. Rows with a NULL key are judged
    like others; repeated rows stay.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col(key).alias("id")).where("id IS NOT NULL").distinct()
    half = F.xxhash64("id") % 2 == 0
    bad = labels.where("quality = 1 AND toxic = 1").select(F.col(key).alias("id")).where("id IS NOT NULL").distinct()

    def learned(labelled: DataFrame) -> list[Grams] | None:
        sample = labelled.where(half).orderBy(F.xxhash64("id", F.lit(1)), "id").limit(training_documents)
        return train(docs.join(sample, docs[key] == sample["id"], "left_semi"), text)

    model, toxic = learned(good), learned(bad)
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.select(key, *[nothing.alias(c) for c in ("perplexity", "limit", "alarm", "alarm_limit")], F.lit(True).alias("keep"))
    rows = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    measured = cut_lineage(surprise(rows, model, ["id", "lang"], toxic=toxic), "surprise")
    trusted = measured.join(good.where(~half), "id", "left_semi")
    typical = trusted.agg(F.sum("bits") / F.sum("bytes")).first()[0] or 8.0
    rate = (F.col("bits") + typical * TYPICAL_BYTES) / (F.col("bytes") + TYPICAL_BYTES)
    cuts = lambda value: F.percentile_approx(value, F.array(F.lit(0.5), F.lit(QUANTILE)), 10_000)
    beyond = lambda q: F.col(q)[1] + MARGIN * (F.col(q)[1] - F.col(q)[0])
    limits = trusted.groupBy(F.col("lang").alias("own")).agg(cuts(rate).alias("q"), cuts(F.col("alarm")).alias("a"), F.count(F.lit(1)).alias("n"))
    # written first, so that Spark knows its size before it plans the join and needn't deal all documents by language
    limits = cut_lineage(limits.where(F.col("n") >= LEAST_TRUSTED).select("own", beyond("q").alias("limit"), beyond("a").alias("alarm_limit")), "limits")
    keep = F.coalesce((rate <= F.col("limit")) & (F.col("alarm") <= F.col("alarm_limit")), F.lit(True))
    return measured.join(limits, F.col("lang") == F.col("own"), "left").select(
        F.col("id").alias(key), F.pow(F.lit(2.0), rate).alias("perplexity"), F.pow(F.lit(2.0), "limit").alias("limit"),
        "alarm", "alarm_limit", keep.alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass, with all columns. A key whose rows are judged differently goes."""
    gone = judge(docs, labels, key, text, lang).where("NOT keep").select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that reads like trusted text, with its perplexity and the limit of its language."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels")).where("keep").drop("keep")
