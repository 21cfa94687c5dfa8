"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id it is connected to) of every id in ``links`` (``a``, ``b``).

    Large and small stars take turns: each id hands its larger neighbours, then
    its smaller ones, to the least id it knows.  Long chains shrink by a
    constant factor each time, and every round works on distinct links, so
    the links of a well-connected id are summed before they meet.  Ends when
    a round changes nothing, however many that takes.
    """
    links = cut_lineage(_ordered(links), "links")
    size = _size(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Large star: of each id's neighbours, the larger ones go to the least of them all.
        large = _to_least(both.select(F.col("high").alias("id"), F.col("low").alias("other")), larger=True)
        # Small star: an id and its smaller neighbours go to the least of those.
        small = _to_least(large.select(F.col("high").alias("id"), F.col("low").alias("other")), larger=False)
        links = cut_lineage(small, "links")
        new_size = _size(links)
        if new_size == size:
            break
        size = new_size
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    return pairs.distinct()


def _to_least(neighbours: DataFrame, larger: bool) -> DataFrame:
    least = cut_lineage(neighbours.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least")), "least")
    joined = neighbours.join(least, "id")
    kept = joined.where("other > id") if larger else joined.where("other < id")
    moved = kept.select(F.col("other").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("id").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(own).where("high > low").distinct()


def _size(links: DataFrame) -> tuple:
    """Number of links and two sums over them; equal when a round has changed nothing."""
    mixed = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.col("low").cast("decimal(38,0)")), mixed).first())
