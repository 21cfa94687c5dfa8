"""Feed jobs: conformance, rejects, label inventory, backlog, re-deliveries, lateness, profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.conform import conform_feed, rejects
from linkwise.functions.keys import label_time
from linkwise.operators.loads import first_landed, label_arrivals, sequence_loads
from linkwise.operators.positions import running_total
from linkwise.schemas import FEED_COLUMNS, LANDED_FIELDS
from linkwise.session import work_dir
from linkwise.sources.tables import read_feed, read_tracker

# A label counts as late when its first file landed more than this many seconds after the label's time.
LATE_AFTER_SECONDS = 3600

# Size of the distinct-count sketches: 2 ** 16 registers, an error of about 0.4 %.
SKETCH_LOG_SIZE = 16


def ingest_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed lines with typed ids; lines with a bad id go to a rejects table."""
    feed = read_feed(spark, data_dir)
    rejects(feed).write.parquet(work_dir(spark, "rejects"))
    return conform_feed(feed)


def quarantine_bad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose id is missing, malformed or out of 32-bit range, with the reason."""
    return rejects(read_feed(spark, data_dir))


def filter_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose label is not in the ledger of processed labels."""
    return read_feed(spark, data_dir).join(read_tracker(spark, data_dir), "batch", "left_anti").select(*FEED_COLUMNS)


def seen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that have landed and are also in the ledger, each once."""
    return read_feed(spark, data_dir).select("batch").intersect(read_tracker(spark, data_dir))


def _label_inventory(feed: DataFrame) -> DataFrame:
    return feed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
    )


def distinct_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label once, with its lines, files, first arrival and lines of its first-landed files."""
    feed = read_feed(spark, data_dir)
    first_lines = first_landed(feed).groupBy("batch").agg(F.count(F.lit(1)).alias("first_lines"))
    return _label_inventory(feed).join(first_lines, "batch").select(
        "batch", "lines", "files", "first_landed_at", "first_lines"
    )


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog: labels not in the ledger, with their size and first arrival."""
    feed = read_feed(spark, data_dir).join(read_tracker(spark, data_dir), "batch", "left_anti")
    return _label_inventory(feed).select("batch", "lines", "files", "first_landed_at")


def arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label in processing order: accepted records of its first-landed files and the running total."""
    feed = read_feed(spark, data_dir)
    loads = sequence_loads(feed)
    records = conform_feed(first_landed(feed)).groupBy("batch").agg(F.count(F.lit(1)).alias("records"))
    per_label = loads.join(records, "batch", "left").select(
        "batch", "load_seq", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")
    )
    return running_total(per_label, [F.col("load_seq")], "records", "cumulative")


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that deliver a label again after its first landing, and whether their lines are the same.

    A file's arrival is the earliest ``landed_at`` of its lines (a re-delivered
    file can trickle in over several days) and its lines are all of them.
    """
    feed = read_feed(spark, data_dir)
    arrivals = label_arrivals(feed)
    files = (
        feed.groupBy("source_file", "batch").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))
        .join(arrivals, "batch")
        .where(F.col("landed_at") > F.col("first_landed_at"))
    )
    # Multiset comparison: +1 per line of the re-delivered file, -1 per line of the
    # label's first-landed files; the file has the same lines when every line content sums to 0.
    again = feed.join(files.select("source_file"), "source_file").select(
        F.col("source_file").alias("_file"), *LANDED_FIELDS, F.lit(1).alias("_sign")
    )
    originals = first_landed(feed).join(files.select("batch", F.col("source_file").alias("_file")), "batch").select(
        "_file", *LANDED_FIELDS, F.lit(-1).alias("_sign")
    )
    balance = again.unionByName(originals).groupBy("_file", *LANDED_FIELDS).agg(F.sum("_sign").alias("_net"))
    differing = balance.groupBy("_file").agg(F.sum(F.when(F.col("_net") != 0, 1).otherwise(0)).alias("_diff"))
    return files.join(differing, files["source_file"] == differing["_file"], "left").select(
        "source_file", "batch", "landed_at", "first_landed_at", "lines",
        (F.coalesce(F.col("_diff"), F.lit(0)) == 0).alias("same_lines"),
    )


def _day(ts: Column) -> Column:
    return F.to_date(ts)


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose first file landed over an hour after the label's time, and how many later labels overtook them.

    ``overtaken`` counts labels with a later label time but an earlier first
    arrival.  Such a label's interval (label time to first arrival) overlaps
    the late label's, so both intervals are cut into days and joined on the
    day: a band join on an equality, not a cross join; its cost follows the
    delays, not the number of labels.
    """
    arrivals = label_arrivals(read_feed(spark, data_dir)).withColumn("label_time", label_time(F.col("batch")))
    arrivals = arrivals.where(F.col("label_time").isNotNull())
    late = arrivals.where(
        F.col("first_landed_at").cast("double") - F.col("label_time").cast("double") > LATE_AFTER_SECONDS
    )
    # A label y overtakes a late label x when lt_x < lt_y and fl_y < fl_x.  Then
    # min(lt_y, fl_y) < fl_x and max(lt_y, fl_y) > lt_x, so y's interval meets x's.
    spans = arrivals.select(
        F.col("batch").alias("y_batch"), F.col("label_time").alias("y_lt"), F.col("first_landed_at").alias("y_fl"),
        F.explode(F.sequence(_day(F.least("label_time", "first_landed_at")), _day(F.greatest("label_time", "first_landed_at")))).alias("day"),
    )
    late_days = late.select(
        "batch", "label_time", "first_landed_at",
        F.explode(F.sequence(_day(F.col("label_time")), _day(F.col("first_landed_at")))).alias("day"),
    )
    overtakers = (
        late_days.join(spans, "day")
        .where((F.col("y_lt") > F.col("label_time")) & (F.col("y_fl") < F.col("first_landed_at")))
        .groupBy("batch").agg(F.count_distinct("y_batch").alias("overtaken"))
    )
    return late.join(overtakers, "batch", "left").select(
        "batch", "label_time", "first_landed_at",
        (F.col("first_landed_at").cast("long") - F.col("label_time").cast("long")).alias("delay_seconds"),
        F.coalesce(F.col("overtaken"), F.lit(0)).cast("long").alias("overtaken"),
    )


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line contents (all 25 columns, file facts included) landed more than once in the same file."""
    return (
        read_feed(spark, data_dir).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _as_text(name: str) -> Column:
    return F.col(name).cast("string") if name == "landed_at" else F.col(name)


def _unpivot_columns(feed: DataFrame) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in FEED_COLUMNS]))
    return feed.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed column: lines, nulls, distinct non-null values and longest value in characters."""
    feed = read_feed(spark, data_dir)
    profile = _unpivot_columns(feed).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("_filled"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("_max_length"),
    )
    return profile.select(
        "column_name", "lines",
        (F.col("lines") - F.col("_filled")).alias("nulls"),
        "distinct_values",
        F.when(F.col("column_name") != "landed_at", F.col("_max_length")).cast("int").alias("max_length"),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed column, a one-pass sketch estimate of its distinct non-null values."""
    cells = _unpivot_columns(read_feed(spark, data_dir))
    return cells.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_LOG_SIZE)).cast("double").alias("est_distinct")
    )
