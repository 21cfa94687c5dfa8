"""Matching jobs: rule pairs of later labels against the base master, best links, ids.

The base master is the backfill label (the first label in processing
order), all roots, so a master row's entity is its own ID.  Incoming records
are the cleansed records of every later label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.loads import sequence_loads
from linkwise.operators.records import prepare_records
from linkwise.operators.resolve import four_of_five_pairs
from linkwise.operators.rules import EXACT_RULES, RULE_KEY, rule_keys
from linkwise.sources.tables import read_feed, read_phone_plan


def base_and_incoming(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(base master rows, incoming records)``; both carry ``row_id`` (master ID), ``batch`` and the record fields."""
    feed = read_feed(spark, data_dir)
    records = prepare_records(feed, read_phone_plan(spark, data_dir), sequence_loads(feed))
    base = records.where(F.col("load_seq") == 1).withColumn("EntityId", F.col("row_id"))
    return base, records.where(F.col("load_seq") > 1)


def rule_pairs(base: DataFrame, incoming: DataFrame, rules=EXACT_RULES) -> DataFrame:
    """Every (base row, incoming record, rule) whose rule columns are equal and not null: ``batch, id, matched_id, entity_id, rule_no``."""
    inc = rule_keys(incoming, ["row_id", "batch", "id"], rules)
    renamed = base.withColumnsRenamed({"row_id": "matched_id", "EntityId": "entity_id"})
    mas = rule_keys(renamed, ["matched_id", "entity_id"], rules)
    return inc.join(mas, RULE_KEY).select("row_id", "batch", "id", "matched_id", "entity_id", F.col("rule_no").cast("int").alias("rule_no"))


def _single_rule(rule_no: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        base, incoming = base_and_incoming(spark, data_dir)
        rule = [(n, cols) for n, cols in EXACT_RULES if n == rule_no]
        return rule_pairs(base, incoming, rule).select("batch", "id", "matched_id", "entity_id")
    job.__name__ = f"match_rule_{rule_no}"
    job.__doc__ = f"Pairs of incoming records and base master rows agreeing under rule {rule_no}: {', '.join(dict(EXACT_RULES)[rule_no])}."
    return job


match_name_ip = _single_rule(1)
match_name_username = _single_rule(2)
match_name_dob_city = _single_rule(3)
match_name_postcode = _single_rule(4)
match_dob_postcode = _single_rule(5)
match_address_postcode = _single_rule(6)
match_fullname_address = _single_rule(7)
match_name_mobile = _single_rule(8)


def match_any_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs under any of the eight exact rules, one row per rule a pair meets."""
    base, incoming = base_and_incoming(spark, data_dir)
    return rule_pairs(base, incoming).select("batch", "id", "matched_id", "entity_id", "rule_no")


def match_four_of_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs agreeing on at least four of first name, last name, DOB, email and postcode."""
    base, incoming = base_and_incoming(spark, data_dir)
    pairs = four_of_five_pairs(incoming, base, ["row_id", "batch", "id"], ["row_id", "EntityId"])
    return pairs.select("batch", "id", F.col("row_id_r").alias("matched_id"), F.col("EntityId_r").alias("entity_id"), "agree")


def best_link_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link per matched incoming record: lowest rule, then entity, then matched row; with the number of candidate entities."""
    base, incoming = base_and_incoming(spark, data_dir)
    pairs = rule_pairs(base, incoming)
    per_record = pairs.groupBy("row_id", "batch", "id").agg(
        F.min(F.struct("rule_no", "entity_id", "matched_id")).alias("b"),
        F.count_distinct("entity_id").alias("candidates"),
    )
    return per_record.select("batch", "id", "b.matched_id", "b.entity_id", "b.rule_no", "candidates")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master ID of every record: its position among all records, by load, then id, then the other cleansed columns.

    The numbering is gap-free, does not depend on partitioning, and is the one
    that resolution gives the records.
    """
    feed = read_feed(spark, data_dir)
    records = prepare_records(feed, read_phone_plan(spark, data_dir), sequence_loads(feed))
    return records.select("batch", "id", F.col("row_id").cast("long").alias("master_id"))
