"""The table store: master, staging, links, files and ledger under one folder.

* ``master``    - master rows, with the load that brought them (``load_seq``);
* ``staging``   - every cleansed record of every load;
* ``links``     - why each version row was linked (best rule and matched row);
* ``files``     - the source files that each load was read from;
* ``keys``      - the key index: the rows of each rule key, the least of which a later record with that key is linked to;
* ``ledger``    - one row per resolved label: ``batch, load_seq,
  first_landed_at, id_high`` (the highest master ID of that load) and the pass
  that wrote it;
* ``set_aside`` - landed lines that no load can take, with the reason.

Parquet has no multi-table transaction, so a pass is made replay-safe by order
of writes: each pass writes its rows into folders of its own, and only then
appends its ledger rows, all in one file, which appears whole or not at all.  Readers see only passes that the ledger lists, so
whatever a failed pass wrote stays invisible, also after its retry.  One writer
per store is assumed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.operators.resolve import key_entries
from linkwise.operators.rules import KEY_COLUMNS, RULE_KEY
from linkwise.schemas import LANDED_SCHEMA, LEDGER_SCHEMA, MASTER_SCHEMA, STAGING_SCHEMA

# Names the pass that wrote a row; the folder of each pass carries it.
PASS = T.StructField("pass", T.StringType(), True)

STORED_LEDGER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("id_high", T.LongType(), True), PASS])

# Staging rows are stored with the master ID of their record (named apart from ``id``,
# since column names resolve case-insensitively).
STORED_STAGING_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [T.StructField("master_id", T.LongType(), True)])

LINKS_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("rule_no", T.IntegerType(), True),
    T.StructField("matched_id", T.LongType(), True),
    T.StructField("EntityId", T.LongType(), True),
    T.StructField("load_seq", T.LongType(), True),
])

FILES_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType(), True),
    T.StructField("source_file", T.StringType(), True),
])

KEYS_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType(), True),
    *[T.StructField(k, T.StringType(), True) for k in KEY_COLUMNS],
    T.StructField("m_best", T.StructType([T.StructField("E", T.LongType(), True), T.StructField("M", T.LongType(), True)]), True),
])

SET_ASIDE_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("raw_line", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class TableStore:
    """Master, staging, links and ledger tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def ledger(self) -> DataFrame:
        """Resolved labels with their load sequence (stored columns)."""
        return self._read("ledger", STORED_LEDGER_SCHEMA)

    def _committed(self, name: str, schema: T.StructType) -> DataFrame:
        rows = self._read(name, T.StructType(schema.fields + [PASS]))
        return rows.join(self.ledger().select("pass").distinct(), "pass", "left_semi").select(*schema.fieldNames())

    def master(self) -> DataFrame:
        """Committed master rows: 45 columns plus ``load_seq``."""
        return self._committed("master", MASTER_SCHEMA)

    def staging(self) -> DataFrame:
        """Committed staging rows: 23 cleansed record columns plus ``load_seq``."""
        return self.staging_with_ids().select(*STAGING_SCHEMA.fieldNames())

    def staging_with_ids(self) -> DataFrame:
        """Committed staging rows with the master ID (``master_id``) each record received."""
        return self._committed("staging", STORED_STAGING_SCHEMA)

    def links(self) -> DataFrame:
        return self._committed("links", LINKS_SCHEMA)

    def files(self) -> DataFrame:
        """The source files of every resolved label: ``batch, source_file``."""
        return self._committed("files", FILES_SCHEMA)

    def keys(self) -> DataFrame:
        """The key index, ``rule_no, k1..k4, m_best``: a key may have several rows, the least of which counts."""
        return self._committed("keys", KEYS_SCHEMA)

    def best_keys(self) -> DataFrame:
        """The key index with one row for each key."""
        return self.keys().groupBy(*RULE_KEY).agg(F.min("m_best").alias("m_best"))

    def set_aside(self) -> DataFrame:
        """Landed lines that no load took, with ``raw_line`` where a line could not be parsed, and the ``reason``."""
        return self._read("set_aside", SET_ASIDE_SCHEMA)

    def keep_aside(self, lines: DataFrame) -> None:
        """Append lines (columns of ``set_aside``); files set aside before for the same reason are not repeated."""
        if lines.isEmpty():
            return
        known = self.set_aside().select("source_file", "reason").distinct()
        new = lines.join(known, ["source_file", "reason"], "left_anti")
        new.select(*SET_ASIDE_SCHEMA.fieldNames()).write.mode("append").parquet(self.path("set_aside"))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the committed tables to Spark SQL as temporary views ``<prefix>master``, ``staging``, ``links``, ``ledger``."""
        views = {"master": self.master(), "staging": self.staging(), "links": self.links(), "ledger": self.ledger()}
        for name, df in views.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in views]

    def high_water(self) -> tuple[int, int]:
        """``(last load_seq, highest master ID)``; ``(0, -1)`` for an empty store."""
        row = self.ledger().agg(F.max("load_seq").alias("s"), F.max("id_high").alias("h")).first()
        return (int(row["s"]) if row["s"] is not None else 0, int(row["h"]) if row["h"] is not None else -1)

    def create(self) -> None:
        """Create the (empty) table folders when the store does not exist yet; readers apply the schemas."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in ("master", "staging", "links", "files", "keys"):
            hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = hpath.getFileSystem(conf)
            if not fs.exists(hpath):
                fs.mkdirs(hpath)

    def write_loads(self, loads: DataFrame, master_rows: DataFrame, staging_rows: DataFrame, links: DataFrame,
                    files: DataFrame, before_ledger=None, staging_ranged: bool = False) -> None:
        """Write the rows of one pass, then append its ledger rows last.

        ``loads`` has ``batch, load_seq, first_landed_at``, and ``files`` the
        ``batch, source_file`` they were read from.  ``before_ledger``
        is called between the table writes and the ledger append (a hook for
        fault-injection tests).  ``staging_ranged`` says the
        staging rows are already in load order, so they are written
        without another sort.
        """
        self.create()
        this_pass = f"p{uuid.uuid4().hex}"
        # Each file is in load order, so a reader of some loads skips the other row groups.  Sorting where the rows are saves a shuffle of whole rows.
        if not staging_ranged:
            staging_rows = staging_rows.sortWithinPartitions("load_seq", "master_id")
        tables = (
            ("master", MASTER_SCHEMA, master_rows.sortWithinPartitions("load_seq", "ID")),
            ("staging", STORED_STAGING_SCHEMA, staging_rows),
            ("links", LINKS_SCHEMA, links),
            ("files", FILES_SCHEMA, files),
        )

        def write(name: str, schema: T.StructType, rows: DataFrame) -> None:
            typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
            typed.write.option("compression", "zstd").parquet(f"{self.path(name)}/pass={this_pass}")

        # The tables do not need each other, so the cluster works on all of them.
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda table: write(*table), tables))
        written = self.spark.read.schema(MASTER_SCHEMA).parquet(f"{self.path('master')}/pass={this_pass}")
        write("keys", KEYS_SCHEMA, key_entries(written))
        if before_ledger is not None:
            before_ledger()
        # Each load records its own highest ID (null when it wrote no rows); the
        # store's high-water mark is the maximum over the ledger, so no running
        # maximum across loads is needed.
        highs = written.groupBy("load_seq").agg(F.max("ID").alias("id_high"))
        if "id_high" in loads.columns:  # IDs of rows that are gone are not given out again
            highs = loads.select("load_seq", "id_high")
        ledger_rows = (
            loads.select("batch", "load_seq", "first_landed_at", F.lit(this_pass).alias("pass"))
            .join(highs, "load_seq", "left")
            .select(*STORED_LEDGER_SCHEMA.fieldNames())
        )
        ledger_rows.repartition(1).write.mode("append").parquet(self.path("ledger"))
