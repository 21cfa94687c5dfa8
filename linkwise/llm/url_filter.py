"""Judging URLs by a list of host and path rules.

Every host suffix and path prefix of a URL that a rule could name is looked up
in a blocked Bloom filter of the listed rules: one 512-bit block per key, read
by each task from memory.  Only the possible hits go on to an exact join with
the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm import words

#: Keys per block of eight 64-bit lanes; about one lookup in a thousand then passes wrongly.
BLOCK_KEYS = 32
#: Most blocks of a filter (64 MB).  A longer list passes more false hits to the join, and nothing is missed.
MOST_BLOCKS = 1 << 20
_LANES = 8


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each key, and its bit in each lane."""
    lanes = np.arange(_LANES, dtype=np.uint64) * np.uint64(6)
    spread = words.mix(hashes + np.uint64(1))
    return (hashes % np.uint64(blocks)).astype(np.int64), np.uint64(1) << ((spread[:, None] >> lanes) & np.uint64(63))


def _hashes(keys: pa.Array) -> np.ndarray:
    """A hash per key; keys hold no line break, so each is one word."""
    w = words.split(keys, b"\n")
    out = np.zeros(len(keys), np.uint64)
    np.add.at(out, w.text_of, words.mix(w.hashes + w.position().astype(np.uint64)))
    return out


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """Blocks of a filter over the ``key`` of each rule, gathered as the bits that are set."""
    blocks = int(min(MOST_BLOCKS, max(1, -(-rules.count() // BLOCK_KEYS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _places(_hashes(batch.column("key")), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(bits[:, i].view(np.int64)) for i in range(_LANES))], names=["block", *(f"lane{i}" for i in range(_LANES))])

    lanes = [f"lane{i}" for i in range(_LANES)]
    set_bits = rules.select("key").mapInArrow(run, ", ".join(["block long", *(f"{x} long" for x in lanes)])).groupBy("block").agg(*(F.bit_or(x).alias(x) for x in lanes))
    found = np.zeros((blocks, _LANES), np.uint64)
    for row in set_bits.toLocalIterator():
        found[row[0]] = np.array(row[1:], np.int64).view(np.uint64)
    return found


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each URL, else ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with its path.  Of rules with
    equal host and path, ``block`` counts before ``allow``.  Returns one row per page, repeated ones too:
    ``id_column``, ``host``, ``path``, ``rule`` (host and path of the rule, or
    null) and ``verdict``.  A null URL, or one without ``://``, has an empty
    host and path, which no rule with a host fits.
    """
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    listed = listed.groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("path_chars")).agg(F.max("verdict").alias("listed_verdict"))
    known = bloom_filter(listed)
    # Rules have few different path lengths: no URL has more prefixes than characters.
    lengths = sorted(r[0] for r in listed.select("path_chars").distinct().collect())
    candidate = pa.struct([("key", pa.string()), ("path_chars", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner, cut = [], [], []
            for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                labels = host.split(".") if host else []
                for start in range(len(labels)):
                    suffix = ".".join(labels[start:])
                    for n in lengths:
                        if n <= len(path):
                            keys.append(suffix + path[:n])
                            owner.append(i)
                            cut.append(n)
            block, bits = _places(_hashes(pa.array(keys, pa.string())), len(known))
            hit = np.flatnonzero(((known[block] & bits) == bits).all(axis=1)) if keys else np.zeros(0, np.int64)
            offsets = np.searchsorted(np.array(owner, np.int64)[hit], np.arange(len(batch) + 1))
            found = pa.StructArray.from_arrays([pa.array([keys[i] for i in hit], pa.string()), pa.array([cut[i] for i in hit], pa.int32())], fields=list(candidate))
            yield batch.append_column("candidates", pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found))

    parts = pages.select(F.col(id_column).alias("page"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    hits = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("path_chars", T.IntegerType())]))
    tested = parts.mapInArrow(run, T.StructType([*parts.schema.fields, T.StructField("candidates", hits)]))
    tested = tested.withColumn("row", F.monotonically_increasing_id())
    possible = tested.select("page", "host", "path", "row", F.explode_outer("candidates").alias("c")).select("page", "host", "path", "row", "c.key", "c.path_chars")
    exact = possible.join(listed, ["key", "path_chars"], "left")
    rule = F.when(F.col("listed_verdict").isNotNull(), F.struct(F.length("key").alias("n"), F.col("key").alias("rule"), F.col("listed_verdict").alias("verdict")))
    best = exact.groupBy("row").agg(F.first("page").alias(id_column), F.first("host").alias("host"), F.first("path").alias("path"), F.max(rule).alias("best"))
    return best.select(id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
