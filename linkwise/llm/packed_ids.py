"""Token ids packed into 64-bit words (Simple-8b), written and read as tables.

Each word holds a four-bit selector and as many ids as fit into the other 60
bits at the width that the selector names: sixty ids of one bit down to one of
sixty.  Larger ids are escaped: their word holds the index of an entry in a
list of plain 64-bit values.

Ids are packed in blocks of ``BLOCK_IDS``.  A segment (the ids of consecutive
documents, a few megabytes) keeps where each block begins, so that one block
can be read alone and many are decoded at once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm import bpe, words

BLOCK_IDS = 1_024
ESCAPE = 0
#: Bits of each id by selector; selector 0 is the escape.
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
COUNTS = 60 // BITS

_HEADER = struct.Struct("<4sIQQQQ")
_MAGIC = b"IDS1"


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most ids if a word begins there."""
    n = len(ids)
    room = np.minimum(BLOCK_IDS - np.arange(n) % BLOCK_IDS, n - np.arange(n))
    best = np.where(ids >> np.uint64(60) > 0, ESCAPE, len(BITS) - 1)
    for s in range(len(BITS) - 2, 0, -1):
        wide = ids >> np.uint64(BITS[s]) > 0
        # Distance to the next id that is too wide.
        ahead = np.where(wide, np.arange(n), n)
        ahead = np.minimum.accumulate(ahead[::-1])[::-1] - np.arange(n)
        fits = np.minimum(ahead, room) >= COUNTS[s]
        if not fits.any():
            break  # fewer bits fit nowhere either
        best[fits] = s
    return best


def _word_starts(selector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first id of each word, and the words before each block: all blocks advance together."""
    n = len(selector)
    step = COUNTS[selector]
    begins = np.arange(0, n, BLOCK_IDS)
    ends = np.minimum(begins + BLOCK_IDS, n)
    at, active, found = begins.copy(), np.arange(len(begins)), []
    while len(active):
        found.append(at[active])
        at[active] += step[at[active]]
        active = active[at[active] < ends[active]]
    starts = np.sort(np.concatenate(found)) if found else begins
    return starts, np.searchsorted(starts, begins)


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: the ids of consecutive documents, which have ``sizes`` ids each."""
    ids = ids.astype(np.uint64)
    selector = _selectors(ids)
    starts, blocks = _word_starts(selector)
    chosen = selector[starts]
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(BITS)):
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(rows) else 0):
            packed[rows] |= ids[starts[rows] + k] << np.uint64(k * BITS[s])
    escaped = np.flatnonzero(chosen == ESCAPE)
    packed[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    head = _HEADER.pack(_MAGIC, BLOCK_IDS, len(doc_ids), len(ids), len(packed), len(escaped))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), sizes.astype("<u4").tobytes(), blocks.astype("<u4").tobytes(), packed.astype("<u8").tobytes(), ids[starts[escaped]].astype("<u8").tobytes()])


class Segment:
    """A packed segment, opened for reading."""

    def __init__(self, data: bytes) -> None:
        magic, self.block_ids, docs, self.n_ids, n_words, escapes = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a segment of packed ids")
        at, parts = _HEADER.size, []
        for kind, n in (("<i8", docs), ("<u4", docs), ("<u4", -(-self.n_ids // self.block_ids)), ("<u8", n_words), ("<u8", escapes)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        self.doc_ids, self.sizes, self.blocks, self.words, self.escaped = parts

    def ids(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Ids of some blocks, or all."""
        blocks = np.append(self.blocks, len(self.words)).astype(np.int64)
        end_block = len(self.blocks) if end_block is None else end_block
        packed = self.words[blocks[first_block] : blocks[end_block]]
        selector = (packed >> np.uint64(60)).astype(np.int64)
        to = np.cumsum(COUNTS[selector])
        out = np.empty(to[-1] if len(to) else 0, np.uint64)
        for s in range(len(BITS)):
            rows = np.flatnonzero(selector == s)
            for k in range(COUNTS[s] if len(rows) else 0):
                mask = np.uint64((1 << int(BITS[s])) - 1)
                value = packed[rows] >> np.uint64(k * BITS[s]) & mask
                out[to[rows] - COUNTS[s] + k] = self.escaped[value] if s == ESCAPE else value
        return out


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write all ids packed, in ascending order of ``id_column``.

    The table at ``path`` has a row per segment: ``part`` and ``seq`` (their
    order), ``before`` (ids earlier in the part), ``n_ids`` and ``segment``.
    A null or empty text has the end id alone; rows of equal id stay, in an
    order of their own.  Ids must not be null.  Spark's writer commits the
    files, so a lost task leaves nothing behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, before = TaskContext.get().partitionId(), 0, 0
        encoder = bpe.encoder(tokenizer_json)
        for batch in batches:
            texts, names = batch.column(1), batch.column(0).to_numpy()
            for a, b in words.text_slices(texts, bpe.SLICE_BYTES):
                ids, offsets = encoder.encode(texts.slice(a, b - a))
                ids = np.insert(ids, offsets[1:], end_id)
                segment = pack(names[a:b], np.diff(offsets) + 1, ids)
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()), "before": [before], "n_ids": [len(ids)], "segment": pa.array([segment], pa.binary())})
                seq, before = seq + 1, before + len(ids)

    ordered = docs.select(F.col(id_column).cast("long"), text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, "part int, seq int, before long, n_ids long, segment binary").write.option("compression", "zstd").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a packed table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    An empty table has no rows.
    """
    out = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("segment"), strict=True):
                segment = Segment(data.as_buffer())
                ids = segment.ids().astype("<u4")
                borders = np.concatenate([[0], np.cumsum(segment.sizes, dtype=np.int64)])
                column = pa.BinaryArray.from_buffers(pa.binary(), len(segment.sizes), [None, pa.py_buffer((borders * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(segment.doc_ids), pa.array(start + borders[:-1]), column], schema=pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]))

    segments = spark.read.parquet(path)
    # One row per part, and as many parts as tasks that wrote: small enough for one window and for a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return segments.join(F.broadcast(parts), "part").select((F.col("earlier") + F.col("before")).alias("start"), "segment").mapInArrow(run, out)
