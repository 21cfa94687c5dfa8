"""Session helpers: shared working folders and lineage cuts.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
keep tables (master, staging, ledger) write them under a working folder.
Both live in the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a scratch folder of its
own, because a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running linkwise jobs on a cluster")
        current = tempfile.mkdtemp(prefix="linkwise-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/linkwise-{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


#: Tables that the open ``intermediate_tables`` blocks of each thread have written.
_written = threading.local()


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``cut_lineage`` wrote in this block.  Nothing that is computed from it may be read afterwards."""
    outer, _written.paths = getattr(_written, "paths", None), []
    try:
        yield
    finally:
        for path in _written.paths:
            delete_made(spark, path)
        _written.paths = outer


#: Folders that this process named itself.
_made: set[str] = set()


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named in this run; any other is left alone."""
    if path in _made:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        _made.discard(path)


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and return a scan of it.

    One pass writes the table (a reliable checkpoint would compute the plan
    twice: once to count, once to save), and the returned plan starts at the
    written files, so a lost executor never recomputes the lineage above it.
    """
    path = work_dir(df.sparkSession, name)
    if getattr(_written, "paths", None) is not None:
        _written.paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hold_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Hand whole texts to Python in batches of ``rows``, unless the session sets a number itself.

    Spark's own number is meant for rows of a few values; as many long texts
    take memory several times over, in the executor and in each Python worker.
    """
    if ARROW_ROWS_CONF not in spark.conf.getAll:
        spark.conf.set(ARROW_ROWS_CONF, str(rows))
