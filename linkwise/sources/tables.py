"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per name: ``customer_feed`` (landed
lines), ``batch_tracker`` (labels resolved before a stop) and ``phone_plan``
(numbering plan per region).  Readers select only the columns a job needs so
that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.schemas import FEED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line, with the 23 text fields and the two file facts."""
    return read_table(spark, data_dir, "customer_feed").select(*FEED_COLUMNS)


def read_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of the batch ledger kept before a stop."""
    return read_table(spark, data_dir, "batch_tracker").select("batch").where(F.col("batch").isNotNull()).distinct()


def read_phone_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_plan").select(
        "region", "calling_code", "idd_prefix", "trunk_prefix", "min_len", "max_len", "valid_regex"
    )
