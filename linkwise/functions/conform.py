"""Typing of landed text ids and the split into accepted lines and rejects.

A landed id is valid when, after trimming spaces, it is an optional sign
followed by ASCII digits whose value fits a signed 32-bit integer.  A bad
id never fails a load: such lines go to a rejects DataFrame with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.schemas import FEED_COLUMNS, INTEGER_FIELDS

# Whole-value form of an integer id: optional sign, then ASCII digits only.
INTEGER_FORM = r"\A[+-]?[0-9]+\z"


def int32_or_null(text: Column) -> Column:
    """The 32-bit value of ``text`` when it is a valid integer, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_FORM), trimmed.try_cast("int"))


def id_reject_reason(text: Column) -> Column:
    """Why a landed id is rejected: 'missing', 'out_of_range', 'malformed', or null when valid."""
    trimmed = F.trim(text)
    well_formed = trimmed.rlike(INTEGER_FORM)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(~well_formed, F.lit("malformed"))
        .when(trimmed.try_cast("int").isNull(), F.lit("out_of_range"))
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``id`` and ``Userid`` typed; other columns unchanged."""
    return lines.select(
        *[int32_or_null(F.col(c)).alias(c) if c in INTEGER_FIELDS else F.col(c) for c in lines.columns]
    )


def conform(lines: DataFrame) -> DataFrame:
    """Accepted lines: a valid id, typed ids, every other column as landed."""
    return typed_lines(lines.where(id_reject_reason(F.col("id")).isNull()))


def rejects(lines: DataFrame) -> DataFrame:
    """Lines whose id is missing or invalid: ``source_file, batch, raw_id, reason``."""
    reason = id_reject_reason(F.col("id"))
    return lines.where(reason.isNotNull()).select(
        "source_file", "batch", F.col("id").alias("raw_id"), reason.alias("reason")
    )


def conform_feed(feed: DataFrame) -> DataFrame:
    """The conformed feed: the 25 feed columns with typed ids, bad-id lines left out."""
    return conform(feed.select(*FEED_COLUMNS))
