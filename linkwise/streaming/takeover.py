"""Taking over customers from a stream of files, each label only once all the files of its manifest are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkwise.functions.conform import rejects
from linkwise.operators.loads import load_order
from linkwise.plans.resolution import resolve_loads_into
from linkwise.schemas import LANDED_FIELDS
from linkwise.session import cut_lineage
from linkwise.sources.landing import read_arrivals_stream
from linkwise.sources.store import TableStore
from linkwise.streaming.jobs import _earlier, _trigger

LINES = ", ".join(f"{c} string" for c in LANDED_FIELDS) + ", source_file string, landed_at timestamp, raw_line string"
DELIVERIES = "source_file string, landed_at timestamp, landed_lines long, in_epoch long"


def complete_files(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """The files of labels that are all in: ``batch, source_file, landed_at, complete_at``.

    ``manifest`` has the ``lines`` that each ``source_file`` of a ``batch`` must
    have at least.  Of a file that is delivered several times, the first
    delivery with so many lines counts.  Files that no manifest names are ignored.
    """
    named = manifest.select("batch", "source_file", "lines").distinct()
    landed = deliveries.groupBy("source_file", "landed_at").agg(F.sum("landed_lines").alias("landed_lines"))
    whole = named.join(landed, "source_file").where("landed_lines >= lines").groupBy("batch", "source_file").agg(F.min("landed_at").alias("landed_at"))
    files = named.join(whole, ["batch", "source_file"], "left")
    labels = files.groupBy("batch").agg(F.max("landed_at").alias("complete_at"), F.count_if(F.col("landed_at").isNull()).alias("missing"))
    return files.join(labels.where("missing = 0"), "batch").select("batch", "source_file", "landed_at", "complete_at")


def take_over_batch(store: TableStore, plan: DataFrame, manifest: DataFrame, folder: str, lines: DataFrame, epoch: int) -> None:
    """Keep the lines of one trigger, and resolve every label that they complete.

    A trigger that runs again overwrites what it kept, and the ledger, which is
    written last, leaves out the labels that it had resolved.
    """
    spark = lines.sparkSession
    named = lines.join(manifest.select("source_file").distinct(), "source_file", "left_semi")
    named.select(*LANDED_FIELDS, "source_file", "landed_at", "raw_line").write.mode("overwrite").parquet(f"{folder}/lines/epoch={epoch}")
    kept = spark.read.schema(LINES).parquet(f"{folder}/lines/epoch={epoch}")
    rejects(kept.where("raw_line IS NULL")).write.mode("overwrite").parquet(f"{folder}/rejects/epoch={epoch}")
    counts = kept.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("landed_lines"))
    counts.withColumn("in_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{folder}/deliveries/epoch={epoch}")

    deliveries = _earlier(spark, f"{folder}/deliveries", DELIVERIES, epoch + 1)
    open_labels = manifest.join(store.ledger(), "batch", "left_anti")
    files = cut_lineage(complete_files(deliveries, open_labels), "complete-files")
    if files.isEmpty():
        return
    last_seq, high = store.high_water()
    loads = cut_lineage(load_order(files.select("batch", F.col("complete_at").alias("first_landed_at")).distinct(), last_seq + 1), "loads")
    # The epochs of the files come along, so that only their folders are read.
    places = files.join(deliveries.select("source_file", "landed_at", F.col("in_epoch").alias("epoch")), ["source_file", "landed_at"])
    every = spark.read.schema(f"{LINES}, epoch long").parquet(f"{folder}/lines").where("raw_line IS NULL").drop("batch", "raw_line")
    # All files of a label count as landed when its last one did.
    records = every.join(places, ["epoch", "source_file", "landed_at"]).drop("epoch", "landed_at").withColumnRenamed("complete_at", "landed_at")
    resolve_loads_into(store, records, plan, loads, four_of_five=True, high_water=(last_seq, high))


def start_takeover(spark: SparkSession, landing: str, manifest: DataFrame, store: TableStore, plan: DataFrame, folder: str, checkpoint: str,
                   continuous_interval: str | None = None) -> StreamingQuery:
    """Add the customers of an acquired brand to the master of ``store`` as the files of their labels become complete.

    ``folder`` keeps the lines that wait for missing files (``lines``) and those with a bad id (``rejects``).
    """

    def take_over(batch: DataFrame, epoch: int) -> None:
        take_over_batch(store, plan, manifest, folder, batch, epoch)

    writer = read_arrivals_stream(spark, landing).writeStream.foreachBatch(take_over).option("checkpointLocation", checkpoint)
    return _trigger(writer, continuous_interval).start()
