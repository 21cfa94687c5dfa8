"""Loads: which lines a batch label contributes, and the order labels are processed in.

A label's records come from its first-landed files, the files of the label
whose ``landed_at`` equals the label's smallest ``landed_at``; later files
of the label are re-deliveries and are ignored.  Labels are processed in
order of first arrival, then label text, and numbered ``load_seq`` 1, 2, ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.positions import with_positions


def label_arrivals(feed: DataFrame) -> DataFrame:
    """One row per label: ``batch, first_landed_at``.  Partial aggregation keeps the shuffle to one row per label and task."""
    return feed.groupBy("batch").agg(F.min("landed_at").alias("first_landed_at"))


def first_landed(feed: DataFrame) -> DataFrame:
    """Lines of each label's first-landed files, with ``first_landed_at`` added."""
    arrivals = label_arrivals(feed).withColumnRenamed("batch", "_fl_batch")
    return feed.join(
        arrivals,
        (feed["batch"] == arrivals["_fl_batch"]) & (feed["landed_at"] == arrivals["first_landed_at"]),
    ).drop("_fl_batch")


def load_files(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """The files that the labels of ``loads`` are read from: ``batch, source_file``, each once."""
    files = feed.select("batch", "source_file", F.col("landed_at").alias("first_landed_at"))
    return files.join(loads, ["batch", "first_landed_at"], "left_semi").select("batch", "source_file").distinct()


def load_order(arrivals: DataFrame, first_seq: int = 1) -> DataFrame:
    """Number labels by (first_landed_at, batch): ``batch, first_landed_at, load_seq``."""
    return with_positions(
        arrivals.select("batch", "first_landed_at"),
        [F.col("first_landed_at"), F.col("batch")],
        "load_seq",
        start=first_seq,
    )


def sequence_loads(feed: DataFrame, exclude: DataFrame | None = None, first_seq: int = 1) -> DataFrame:
    """Label order of ``feed``, leaving out labels present in ``exclude`` (a ``batch`` column)."""
    arrivals = label_arrivals(feed)
    if exclude is not None:
        arrivals = arrivals.join(exclude.select("batch").distinct(), "batch", "left_anti")
    return load_order(arrivals, first_seq)
