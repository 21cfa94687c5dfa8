"""Intake of customer files: landing fresh fetches under their own label, and loading files without quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwise.schemas import LANDED_FIELDS
from linkwise.session import work_dir
from linkwise.sources.landing import land_fetches, read_arrivals
from linkwise.sources.tables import read_feed
from linkwise.sources.unquoted import land_unquoted, load_unquoted


def land_fetched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every fetched file with the label of its fetch time, land it for the stream, and read the files back."""
    folder = work_dir(spark, "fetches")
    land_fetches(read_feed(spark, data_dir), folder)
    return read_arrivals(spark, folder).select(*LANDED_FIELDS, "source_file")


def ingest_unquoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed without quoting, then load it: good lines as records, shifted lines and bad ids as rejects."""
    folder = work_dir(spark, "unquoted")
    land_unquoted(read_feed(spark, data_dir), folder)
    return load_unquoted(spark, folder, work_dir(spark, "loaded"))
