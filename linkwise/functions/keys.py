"""Composite match keys, first-seen snapshots and audit stamps of master rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkwise.schemas import COMPOSITE_KEYS, ORIGINAL_COLUMNS

# Format of a batch label; it names a UTC time and sorts chronologically.
LABEL_FORMAT = "yyyy_MM_dd_HH_mm_ss"


def composite_key(parts: list[str]) -> Column:
    """Parts joined with '_', null when any part is null."""
    pieces: list[Column] = []
    for i, name in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(F.col(name))
    return F.concat(*pieces)


def composite_key_columns() -> list[Column]:
    return [composite_key(parts).alias(name) for name, parts in COMPOSITE_KEYS]


def original_columns() -> list[Column]:
    """First-seen snapshot of a root row: copies of its own cleansed values."""
    return [F.col(source).alias(name) for name, source in ORIGINAL_COLUMNS]


def label_time(label: Column) -> Column:
    """The instant a batch label names (labels are UTC, whatever the session time zone), or null when it does not parse."""
    return F.try_to_timestamp(F.concat(label, F.lit("+0000")), F.lit(LABEL_FORMAT + "Z"))


def audit_stamp(label: Column) -> Column:
    """Load stamp of a batch: its label time as MM-dd-yyyy HH:mm:ss (UTC), null when the label does not parse.

    The stamp is the label's own fields rearranged, so it does not depend on
    the session time zone.
    """
    rearranged = F.regexp_replace(
        label, r"^([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})$", "$2-$3-$1 $4:$5:$6"
    )
    return F.when(label_time(label).isNotNull(), rearranged)


def stamp_time(stamp: Column) -> Column:
    """The instant of a load stamp, or null when it does not parse."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("MM-dd-yyyy HH:mm:ssZ"))


def time_label(time: Column) -> Column:
    """The batch label of a time: ``yyyy_MM_dd_HH_mm_ss`` in UTC, whatever the session time zone; fractions are dropped."""
    seconds = F.unix_seconds(time)
    second = F.pmod(seconds, F.lit(86400))
    day = F.date_from_unix_date(((seconds - second) / 86400).cast("int"))
    clock = [F.floor(second / 3600), F.floor(second % 3600 / 60), second % 60]
    return F.concat_ws("_", F.replace(day.cast("string"), F.lit("-"), F.lit("_")), *[F.lpad(c.cast("string"), 2, "0") for c in clock])
