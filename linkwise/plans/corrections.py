"""Corrections of a standing master: clerks' verdicts on its links, and labels that are taken back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.components import connected
from linkwise.operators.resolve import master_key_index, resolve
from linkwise.plans.resolution import new_store, standing_store
from linkwise.schemas import MASTER_COLUMNS, RECORD_FIELDS
from linkwise.session import cut_lineage
from linkwise.sources.store import TableStore
from linkwise.sources.tables import read_table

PAIR = ["low", "high"]


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).cast("long").alias("low"), F.greatest(a, b).cast("long").alias("high")]


def standing_rulings(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """The latest verdict on each pair of known accounts: ``low, high, verdict``.

    ``accounts`` has one row per ``id``.  Verdicts other than ``same`` and
    ``different`` count for nothing, nor do those on one account alone.  Of
    several, the last reviewed stands (without a time: the oldest), then the
    one with the highest number.
    """
    valid = reviews.where(F.col("verdict").isin("same", "different") & (F.col("account_a") != F.col("account_b")))
    latest = F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("latest")
    rulings = valid.groupBy(*_pair("account_a", "account_b")).agg(latest).select(*PAIR, "latest.verdict")
    for end in PAIR:
        rulings = rulings.join(accounts.select(F.col("id").cast("long").alias(end)), end, "left_semi")
    return rulings.select(*PAIR, "verdict")


def regroup_accounts(accounts: DataFrame, links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Accounts grouped into customers by ``links`` (``a, b``) as corrected by ``reviews``: ``id, customer_id, accounts, disputed``.

    A customer is named by its lowest account.  An account is disputed if a
    verdict parts it from another one that other links still join it to.
    """
    accounts = cut_lineage(accounts.select("id").distinct(), "accounts")
    rulings = cut_lineage(standing_rulings(reviews, accounts), "rulings")
    same, different = (rulings.where(F.col("verdict") == v).select(*PAIR) for v in ("same", "different"))
    kept = links.where("a != b").select(*_pair("a", "b")).distinct().join(different, PAIR, "left_anti").unionByName(same)
    groups = connected(kept.select(F.col("low").alias("a"), F.col("high").alias("b")))
    placed = accounts.join(groups, "id", "left").select("id", F.coalesce("component", "id").cast("int").alias("customer_id"))
    placed = cut_lineage(placed, "customers")

    def end(name: str) -> DataFrame:
        return placed.select(F.col("id").cast("long").alias(name), F.col("customer_id").alias(f"customer_{name}"))

    still_joined = different.join(end("low"), "low").join(end("high"), "high").where("customer_low = customer_high")
    disputed = still_joined.select(F.explode(F.array(*PAIR)).alias("id")).distinct().withColumn("disputed", F.lit(True))
    # Written first, so that a join with a customer of very many accounts can be split.
    sizes = cut_lineage(placed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts")), "customer-sizes")
    return placed.join(sizes, "customer_id").join(disputed, "id", "left").select(
        F.col("id").cast("int").alias("id"), "customer_id", "accounts", F.coalesce("disputed", F.lit(False)).alias("disputed")
    )


def apply_link_reviews(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customers after the clerks' verdicts: wrongly joined accounts are separated, missed ones joined."""
    store = store or standing_store(spark, data_dir)
    account_of = store.staging_with_ids().select("master_id", "id")
    versions = store.links().select(F.col("ID").alias("version_id"), "matched_id")
    links = (
        versions.join(account_of.select(F.col("master_id").alias("version_id"), F.col("id").alias("a")), "version_id")
        .join(account_of.select(F.col("master_id").alias("matched_id"), F.col("id").alias("b")), "matched_id").select("a", "b")
    )
    return regroup_accounts(account_of, links, read_table(spark, data_dir, "link_reviews"))


def withdraw_load(store: TableStore, load_seq: int, corrected: TableStore) -> None:
    """Write the tables of ``store`` without one load into the new store ``corrected``.

    Loads before it stay as they are.  Later records are linked anew against
    them and each other, and keep their IDs.  The ledger no longer lists the
    label, so a corrected delivery of it can be loaded.  IDs of withdrawn
    rows are not given out again.
    """
    _, highest_id = store.high_water()
    ledger = cut_lineage(store.ledger().drop("pass").where(F.col("load_seq") != load_seq), "ledger")
    last = ledger.agg(F.max("load_seq")).first()[0]
    loads = ledger.withColumn("id_high", F.when(F.col("load_seq") == last, F.lit(highest_id)).otherwise(F.col("id_high")))

    staging = store.staging_with_ids().where(F.col("load_seq") != load_seq)
    before = store.master().where(F.col("load_seq") < load_seq)
    later = staging.where(F.col("load_seq") > load_seq).select(*RECORD_FIELDS, "batch", "load_seq", F.col("master_id").alias("row_id"))
    rows, links = resolve(later, before, cut_lineage(master_key_index(before), "keys"))
    new_links = links.join(later.select("row_id", "load_seq"), "row_id").withColumnRenamed("row_id", "ID")
    old_links = store.links().where(F.col("load_seq") < load_seq)
    corrected.write_loads(
        loads, before.select(*MASTER_COLUMNS).unionByName(rows.select(*MASTER_COLUMNS)), staging,
        old_links.unionByName(new_links.select(*old_links.columns)), store.files().join(ledger, "batch", "left_semi"),
    )


def withdraw_batch(spark: SparkSession, data_dir: str, load_seq: int = 2, store: TableStore | None = None) -> DataFrame:
    """Take a faulty label out of the master, by default the first after the backfill, and list the rows whose entity changes.

    ``new_entity_id`` is null for the rows of the label itself.
    """
    store, corrected = store or standing_store(spark, data_dir), new_store(spark, "corrected-store")
    withdraw_load(store, load_seq, corrected)
    old = store.master().select("ID", F.col("EntityId").alias("old_entity_id"))
    new = corrected.master().select("ID", F.col("EntityId").alias("new_entity_id"))
    return old.join(new, "ID", "left").where(~F.col("old_entity_id").eqNullSafe(F.col("new_entity_id")))
