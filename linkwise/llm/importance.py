"""Drawing the documents that look most like a target text.

Each text is a bag of hashed features: its words and pairs of neighbouring
words, dealt out to ``BUCKETS`` buckets.  A bucket's gain says how much more
common its features are in the target than in the documents, and a text weighs
the mean gain of its features.  Drawing by weight plus Gumbel noise is drawing
without replacement in proportion to the exponential of the weight.

Weights are whole numbers, summed bit by bit.  The counts of a text are laid
out as planes, one for each binary digit, with a bit for each bucket; the gains
are planes too, positive and negative ones apart.  Where a plane of counts and
a plane of gains both have a bit, the product of the two digits is one, so the
number of common bits, times the two powers of two, adds up to the exact sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm import words
from linkwise.operators.positions import with_positions
from linkwise.session import cut_lineage

BUCKETS = 10_000
#: Buckets with those that fill up the last 64-bit word of a plane.
PLANE_BITS = -(-BUCKETS // 64) * 64
#: Gains and noise are rounded down to this fraction.
SCALE = 1000
#: Texts whose counts are laid out together.
TEXTS_AT_ONCE = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(words.NOT_ALPHANUMERIC)] = False


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the number of words of each text."""
    data, offsets = words.text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = words.word_bounds(data, offsets, _IN_WORD[data])
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    single = words.crc32(data, starts, ends)
    lead = np.flatnonzero(text[1:] == text[:-1])
    space = words.crc32(np.full(1, 0x20, np.uint8), np.zeros(len(lead), np.int64), np.ones(len(lead), np.int64), single[lead])
    double = words.crc32(data, starts[lead + 1], ends[lead + 1], space)
    return np.concatenate([single, double]) % BUCKETS, np.concatenate([text, text[lead]]), sizes


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket`` and ``n``, the features of all texts in it; ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in words.text_slices(batch.column(0)):
                total += np.bincount(_features(batch.column(0).slice(a, b - a))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], names=["bucket", "n"])

    return texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Gain of each bucket: how much likelier a feature of it is in ``target`` than in ``docs`` (one column of texts each)."""
    s = bucket_counts(docs).select("bucket", F.col("n").cast("double").alias("s"))
    t = bucket_counts(target).select("bucket", F.col("n").cast("double").alias("t"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(s, "bucket", "left").join(t, "bucket", "left").na.fill(0.0).toPandas().sort_values("bucket")  # BUCKETS rows
    s, t = counts["s"].to_numpy(), counts["t"].to_numpy()
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def planes(numbers: np.ndarray) -> np.ndarray:
    """Binary digits of whole numbers, lowest first: the last axis becomes 64 numbers to a word."""
    most = int(numbers.max(initial=0))
    small = numbers.astype(np.min_scalar_type(most))
    bits = [np.packbits(small & small.dtype.type(1 << i) != 0, axis=-1).view(np.uint64) for i in range(most.bit_length())]
    return np.stack(bits) if bits else np.zeros((0, *numbers.shape[:-1], numbers.shape[-1] // 64), np.uint64)


def signed_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Planes of the positive gains and of the negative ones, each with the number that a bit of it stands for."""
    padded = np.zeros(PLANE_BITS, np.int64)
    padded[: len(gains)] = gains
    return [(sign << i, plane) for sign in (1, -1) for i, plane in enumerate(planes(np.maximum(sign * padded, 0)))]


def gain_sums(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each row of ``counts`` (``PLANE_BITS`` wide), the sum of counts times gains."""
    total = np.zeros(len(counts), np.int64)
    for i, digits in enumerate(planes(counts)):
        for value, plane in gains:
            total += (value << i) * np.bitwise_count(digits & plane).sum(axis=1, dtype=np.int64)
    return total


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features) of every row."""
    signed = docs.sparkSession.sparkContext.broadcast(signed_planes(gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.text_slices(batch.column(1)):
                for at in range(a, b, TEXTS_AT_ONCE):
                    some = batch.slice(at, min(TEXTS_AT_ONCE, b - at))
                    bucket, text, n_words = _features(some.column(1))
                    counts = np.bincount(text * PLANE_BITS + bucket, minlength=len(some) * PLANE_BITS).reshape(-1, PLANE_BITS)
                    n = np.maximum(2 * n_words - 1, 0)
                    weight = gain_sums(counts, signed.value) // np.maximum(n, 1)
                    yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, (n_words, n, weight))], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")
    return found.withColumnRenamed("id", id_column)


def noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on a row's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-float(SCALE) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, preferring those like the texts of ``target``.

    Returns every row: ``id_column``, ``n_features``, ``weight``, ``score``
    (weight plus noise) and ``rank``, 1 for the highest score; equal scores go
    to the lower id.  ``rank`` is null for documents that were not drawn.  Null
    and empty texts have no features and weigh 0.  Repeated rows count each
    time.  A null id draws its noise as an empty one and comes first among
    equal scores.  ``target`` needs the same ``text_column``; without texts in
    it, rare features weigh most.
    """
    gains = bucket_gains(docs.select(text_column), target.select(text_column))
    weighed = weigh(docs, gains, id_column, text_column)
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise(F.col(id_column), seed)), "weights")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = with_positions(scored.where(enough), [F.desc("score"), F.col(id_column)], "position", start=1)
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    rows = ranked.withColumn("rank", rank).drop("position").unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    return rows.select(id_column, "n_features", "weight", "score", "rank")
