"""Record cleansing: one pass over conformed records, no row dropped.

``email`` keeps only accepted shapes, ``Landline`` loses hyphens and keeps
only ten-character values, and ``MobilePhone`` becomes calling code plus
national number.  Every other column passes through unchanged.  Cleansing
is applied exactly once; a cleansed record is never cleansed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.contact import email_clean, landline_clean
from linkwise.functions.phones import normalize_mobiles


def cleanse(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Cleanse ``email``, ``Landline`` and ``MobilePhone``; other columns and row order are kept."""
    cols = records.columns
    contact = records.select(
        *[
            email_clean(F.col(c)).alias(c) if c == "email"
            else landline_clean(F.col(c)).alias(c) if c == "Landline"
            else F.col(c)
            for c in cols
        ]
    )
    return normalize_mobiles(contact, plan).select(*cols)
