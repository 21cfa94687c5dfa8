"""Records of a sequence of loads: conformed, cleansed, ordered and numbered.

Master IDs continue from the store's highest ID.  Within the sequence,
records are numbered by ``load_seq``, then ``id``, then the other record
columns in record order (ascending, nulls first, text by code point), so
the numbering does not depend on partitioning or on the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.conform import conform
from linkwise.operators.cleanse import cleanse
from linkwise.operators.loads import first_landed
from linkwise.operators.positions import with_positions
from linkwise.schemas import RECORD_FIELDS


def load_lines(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Conformed lines of the first-landed files of the labels in ``loads``, with ``load_seq``."""
    lines = conform(first_landed(feed))
    return lines.join(loads.select("batch", "load_seq"), "batch")


def prepare_records(feed: DataFrame, plan: DataFrame, loads: DataFrame, first_id: int = 0) -> DataFrame:
    """Cleansed, numbered records of ``loads``: 22 record fields, ``batch``, ``load_seq`` and ``row_id``.

    ``row_id`` is the master ID the record will get.  It is not called
    ``ID`` because column names resolve case-insensitively and the record
    already has an ``id``.
    """
    lines = load_lines(feed, loads).select(*RECORD_FIELDS, "batch", "load_seq")
    cleansed = cleanse(lines, plan)
    order = [F.col("load_seq")] + [F.col(c) for c in RECORD_FIELDS]
    return with_positions(cleansed, order, "row_id", start=first_id)
