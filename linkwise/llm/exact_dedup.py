"""Exact deduplication against a history of texts seen before.

The distinct digests of the history are held in a minimal perfect hash: n
digests in n slots, found without a search.  A slot holds the whole digest and
the id of the document that stays, so a lookup compares all bytes and never
takes a new text for an old one.  Texts that the history lacks are grouped
among themselves.

The hash is built in shards of about ``SHARD_DIGESTS`` digests, each in its own
task, and new digests go to the shard that could hold them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm import words
from linkwise.session import cut_lineage

SHARD_DIGESTS = 100_000
DIGEST_BYTES = 32
#: Positions per digest at each level of the hash.
SPARSITY = 2


def normalised(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (words.mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Levels of bits: a digest's slot is the rank of its bit on the first level where it is alone."""

    levels: list[np.ndarray]
    digests: np.ndarray
    keepers: np.ndarray

    @staticmethod
    def build(digests: np.ndarray, keepers: np.ndarray) -> PerfectHash:
        """``digests`` are distinct rows of 32 bytes, ``keepers`` the ids to return for them."""
        levels, left, order = [], np.arange(len(digests)), []
        keys = _keys(digests)
        while len(left):
            size = SPARSITY * len(left)
            at = _place(keys[left], len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            settled = alone[at]
            order.append(left[settled][np.argsort(at[settled])])
            left = left[~settled]
        slots = np.concatenate(order) if order else left
        return PerfectHash(levels, digests[slots], keepers[slots])

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each digest is held, and the id that stays for it."""
        slots, left, before, keys = np.zeros(len(digests), np.int64), np.arange(len(digests)), 0, _keys(digests)
        candidate = np.zeros(len(digests), bool)
        for n, level in enumerate(self.levels):
            at = _place(keys[left], n, len(level))
            here = level[at]
            slots[left[here]] = before + (np.cumsum(level) - 1)[at[here]]
            candidate[left[here]] = True
            before, left = before + int(level.sum()), left[~here]
        held = candidate.copy()
        held[candidate] = (self.digests[slots[candidate]] == digests[candidate]).all(axis=1)
        return held, self.keepers[slots] if len(self.keepers) else slots


def _keys(digests: np.ndarray) -> np.ndarray:
    """Eight bytes of each digest that the shards are not chosen by."""
    return np.ascontiguousarray(digests[:, 8:16]).view(np.uint64).reshape(-1)


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def lower_half(docs: DataFrame, id_column: str = "doc_id") -> Column:
    """Marks the ids up to the middle of their range, as a history for a table that comes without one."""
    low, high = docs.agg(F.min(id_column), F.max(id_column)).first()
    return F.col(id_column) <= ((low + high) // 2 if low is not None else 0)


def _classes(rows: DataFrame) -> DataFrame:
    """One row per digest: the least id and the number of rows, summed in each task first."""
    return rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))


def keepers(docs: DataFrame, historical: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: ``id_column``, ``keep_id``, ``group_size`` and ``digest`` (SHA-256 of the normalised text).

    ``historical`` marks the rows seen before.  Of equal texts the one with
    the least id among the historical rows stays, or among the new rows if
    none is historical.  ``group_size`` counts all rows of equal text.  Rows
    of equal id and text each get a row; null texts count as empty.
    """
    digest = F.unhex(F.sha2(normalised(F.col(text_column)).cast("binary"), 256))
    rows = cut_lineage(docs.select(F.col(id_column).alias("id"), digest.alias("digest"), F.coalesce(historical, F.lit(False)).alias("old")), "digests")
    old = _classes(rows.where("old"))
    shards = F.lit(rows.where("old").count() // SHARD_DIGESTS + 1)
    shard = F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), shards).alias("shard")

    def look_up(history: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = PerfectHash.build(_matrix(history["digest"]), history["keep_id"].to_numpy())
        found, keep = held.find(_matrix(new["digest"]))
        new = new[["digest", "keep_id", "n"]].assign(repeats=found)
        new.loc[found, "keep_id"] = keep[found]
        return new

    kind = rows.schema["id"].dataType.simpleString()
    history = old.select(shard, "digest", "keep_id", "n")
    new = _classes(rows.where("not old")).select(shard, "digest", "keep_id", "n")
    judged = cut_lineage(history.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(look_up, f"digest binary, keep_id {kind}, n long, repeats boolean"), "looked-up")
    # What repeats a historical text adds to its group; the rest are groups of their own.
    more = judged.where("repeats").select("digest", F.col("n").alias("more"))
    grown = old.join(more, "digest", "left").select("digest", "keep_id", (F.col("n") + F.coalesce("more", F.lit(0))).alias("group_size"))
    groups = cut_lineage(grown.unionByName(judged.where("not repeats").select("digest", "keep_id", F.col("n").alias("group_size"))), "groups")
    # Both sides are read from tables, so a text that a third of the rows share is split among tasks.
    return rows.join(groups, "digest").select(F.col("id").alias(id_column), "keep_id", "group_size", "digest")
