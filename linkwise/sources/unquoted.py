"""Customer files without quoting: a header, then each record's fields joined by commas as they are.

A comma or line break inside a value shifts the fields of its line, so every
physical line is judged by itself.  A bad line goes to a rejects table and
never affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.conform import id_reject_reason, int32_or_null
from linkwise.schemas import INTEGER_FIELDS, LANDED_FIELDS

HEADER = ",".join(LANDED_FIELDS)


def land_unquoted(feed: DataFrame, folder: str) -> None:
    """Write each source file of ``feed`` as one text file under ``source_file=<name>/``; null becomes empty text."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in LANDED_FIELDS])
    lines = feed.select("source_file", F.lit(1).alias("place"), text.alias("value"))
    headers = feed.select("source_file").distinct().select("source_file", F.lit(0).alias("place"), F.lit(HEADER).alias("value"))
    (headers.unionByName(lines).repartition("source_file").sortWithinPartitions("source_file", "place")
     .select("source_file", "value").write.partitionBy("source_file").text(folder))


def parse_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    """One row per physical line but the headers: ``source_file, line, reason`` and the 23 fields.

    ``reason`` is ``fields`` for a line without exactly 23 fields, ``id`` for
    one whose id is not a 32-bit integer, and null for a good line.  Fields are
    null on rejected lines; empty text is null.
    """
    lines = spark.read.schema("value string, source_file string").text(folder).where(F.col("value") != HEADER)
    parts = lines.select("source_file", F.col("value").alias("line"), F.split("value", ",", -1).alias("parts"))
    whole = F.size("parts") == len(LANDED_FIELDS)
    reason = F.when(~whole, "fields").when(id_reject_reason(F.get("parts", F.lit(0))).isNotNull(), "id")
    judged = parts.withColumn("reason", reason)
    fields = []
    for place, name in enumerate(LANDED_FIELDS):
        value = F.get("parts", F.lit(place))
        value = int32_or_null(value) if name in INTEGER_FIELDS else F.nullif(value, F.lit(""))
        fields.append(F.when(F.col("reason").isNull(), value).alias(name))
    return judged.select("source_file", "line", "reason", *fields)


def load_unquoted(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Append the good lines to ``<tables>/records`` and the others to ``<tables>/rejects``; return the lines of both."""
    lines = parse_unquoted(spark, folder)
    lines.where(F.col("reason").isNull()).write.mode("append").parquet(f"{tables}/records")
    lines.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{tables}/rejects")
    return spark.read.schema(lines.schema).parquet(f"{tables}/records", f"{tables}/rejects")
