"""Resolution jobs: bootstrap, one load, all loads, resume after a stop, rule 9."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.loads import load_files, sequence_loads
from linkwise.operators.records import prepare_records
from linkwise.operators.resolve import reference_rows, resolve
from linkwise.operators.rules import key_parts_array
from linkwise.schemas import RECORD_FIELDS
from linkwise.session import checkpoint_dir, intermediate_tables, work_dir
from linkwise.sources.store import TableStore
from linkwise.sources.tables import read_feed, read_phone_plan, read_tracker


def resolve_loads_into(store: TableStore, feed: DataFrame, plan: DataFrame, loads: DataFrame,
                       four_of_five: bool = False, before_ledger=None, high_water: tuple[int, int] | None = None) -> None:
    """Resolve the labels of ``loads`` (``batch, first_landed_at, load_seq``) into ``store``.

    ``load_seq`` values must follow the store's last load.  All labels are
    resolved in one pass with the sequential semantics: each sees the master
    as it stood before it.
    """
    last_seq, high = high_water if high_water is not None else store.high_water()
    master, index = (store.master(), store.keys()) if last_seq > 0 else (None, None)
    with intermediate_tables(store.spark):
        records = prepare_records(feed, plan, loads, first_id=high + 1)
        rows, links = resolve(records, master, index, four_of_five)
        staging = records.select(*RECORD_FIELDS, "batch", "load_seq", F.col("row_id").alias("master_id"))
        link_rows = links.join(records.select("row_id", "load_seq"), "row_id").select(
            F.col("row_id").alias("ID"), "rule_no", "matched_id", "EntityId", "load_seq"
        )
        # Records are range-partitioned by (load_seq, id, ...) already, so staging keeps that layout.
        store.write_loads(loads, rows, staging, link_rows, load_files(feed, loads), before_ledger=before_ledger, staging_ranged=True)


def resolve_pending(store: TableStore, feed: DataFrame, plan: DataFrame, four_of_five: bool = False,
                    only_first: int | None = None) -> DataFrame:
    """Resolve every label of ``feed`` missing from the store's ledger, in processing order.

    ``only_first`` limits the run to that many of the pending labels (the
    rest stay pending).  Returns the labels resolved.
    """
    mark = store.high_water()
    last_seq = mark[0]
    loads = sequence_loads(feed, exclude=store.ledger(), first_seq=last_seq + 1)
    if only_first is not None:
        loads = loads.where(F.col("load_seq") <= last_seq + only_first)
    resolve_loads_into(store, feed, plan, loads, four_of_five, high_water=mark)
    return loads


def new_store(spark: SparkSession, name: str = "store") -> TableStore:
    store = TableStore(spark, work_dir(spark, name))
    store.create()
    return store


def rebuild_store(spark: SparkSession, data_dir: str, four_of_five: bool = False) -> TableStore:
    """Resolve every label of ``data_dir`` into a new store from an empty master."""
    store = new_store(spark)
    resolve_pending(store, read_feed(spark, data_dir), read_phone_plan(spark, data_dir), four_of_five=four_of_five)
    return store


def standing_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store that is kept for ``data_dir`` in the shared folder, brought up to date.

    Only labels that its ledger lacks are resolved, so reports read one master
    instead of rebuilding it, in later applications too.
    """
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/linkwise-master-{name}")
    store.create()
    feed = read_feed(spark, data_dir)
    if not feed.join(store.ledger(), "batch", "left_anti").isEmpty():
        resolve_pending(store, feed, read_phone_plan(spark, data_dir))
    return store


def resolve_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master from an empty store by resolving every label in processing order."""
    return rebuild_store(spark, data_dir).master()


def resolve_with_four_of_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``resolve_all_batches``, with the four-of-five rule as rule 9 after the exact rules."""
    return rebuild_store(spark, data_dir, four_of_five=True).master()


def bootstrap_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A store holding only the first label in processing order (the backfill), all roots."""
    store = new_store(spark)
    resolve_pending(store, read_feed(spark, data_dir), read_phone_plan(spark, data_dir), only_first=1)
    return store


def bootstrap_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base master: every record of the backfill label as a root row."""
    return bootstrap_store(spark, data_dir).master()


def _second_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = bootstrap_store(spark, data_dir)
    resolve_pending(store, read_feed(spark, data_dir), read_phone_plan(spark, data_dir), only_first=1)
    return store.master().where(F.col("load_seq") == 2)


def resolve_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New master rows of the second label in processing order, resolved against the base master."""
    return _second_load(spark, data_dir)


def insert_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root rows of ``resolve_batch``: records matching no master row."""
    return _second_load(spark, data_dir).where(F.col("RelatedID") == -1)


def insert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version rows of ``resolve_batch``: records linked to a known entity."""
    return _second_load(spark, data_dir).where(F.col("RelatedID") != -1)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish resolution after a stop.

    The state at the stop is rebuilt from the ledger kept then
    (``batch_tracker``): its labels, resolved in processing order.  The job
    then reads the ledger and resolves every other label in processing
    order; ledger labels are never resolved again.
    """
    feed = read_feed(spark, data_dir)
    plan = read_phone_plan(spark, data_dir)
    tracker = read_tracker(spark, data_dir)
    store = new_store(spark)
    resolve_loads_into(store, feed, plan, sequence_loads(feed.join(tracker, "batch", "left_semi")))
    resolve_pending(store, feed, plan)
    return store.master()


def resolve_reference_pending(store: TableStore, feed: DataFrame, plan: DataFrame) -> None:
    """Resolve pending labels one at a time in the original row shapes (see ``reference_rows``).

    Each label's versions are matched by later labels, so labels are
    resolved in sequence; root rows keep their own composite keys, versions
    inherit the matched row's.
    """
    last_seq, _ = store.high_water()
    loads = sequence_loads(feed, exclude=store.ledger(), first_seq=last_seq + 1)
    for row in loads.orderBy("load_seq").collect():
        load = loads.where(F.col("load_seq") == row["load_seq"])
        seq, high = store.high_water()
        master = store.master() if seq > 0 else None
        records = prepare_records(feed, plan, load, first_id=0)
        rows = reference_rows(records, master, first_id=high + 1)
        staging = records.select(*RECORD_FIELDS, "batch", "load_seq", F.lit(None).cast("long").alias("master_id"))
        links = store.links().limit(0)
        store.write_loads(load, rows, staging, links, load_files(feed, load))


def resolve_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label resolved in the original row shapes: a version per pair and rule, a root per record.

    Rows grow geometrically with customer reappearances; run it on small feeds.
    """
    store = new_store(spark)
    resolve_reference_pending(store, read_feed(spark, data_dir), read_phone_plan(spark, data_dir))
    return store.master()


def stored_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key index after the backfill and then all later labels were resolved, each pass linked through the index of those before.

    One row per rule key of the master: the lowest entity that holds it, and that entity's lowest row with it.
    """
    store = bootstrap_store(spark, data_dir)
    resolve_pending(store, read_feed(spark, data_dir), read_phone_plan(spark, data_dir))
    return store.best_keys().select("rule_no", key_parts_array().alias("key_parts"), F.col("m_best.E").alias("entity_id"), F.col("m_best.M").alias("matched_id"))
