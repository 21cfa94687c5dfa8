"""Reports over the resolved master: ledger, counts, entities, lineage checks and overlaps.

Each job reads the tables it needs of a given ``store``, or else of the one
that is kept for the data folder, which is brought up to date first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.operators.components import connected
from linkwise.operators.positions import with_positions
from linkwise.operators.resolve import DIGEST, digested, holders_without_each_rule, key_holders, link_records
from linkwise.operators.rules import EXACT_RULES, RULE_KEY, key_parts_array, rule_keys
from linkwise.plans.resolution import standing_store
from linkwise.schemas import LEDGER_SCHEMA, ORIGINAL_COLUMNS
from linkwise.session import cut_lineage
from linkwise.sources.store import TableStore
from linkwise.sources.tables import read_feed, read_tracker

# The master as of this time: loads whose label first landed at or before it.
MASTER_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Self-exclusions still in force on this day are reported.
EXCLUSION_AS_OF = dt.date(2024, 4, 30)

# An IP address is reported as shared once this many entities use it.
SHARED_IP_MIN_ENTITIES = 10

# Number of most frequent key values listed per rule.
HOT_KEYS_PER_RULE = 10

# Heavy-hitter threshold: share of a rule's keyed records a key value must hold.
HEAVY_HITTER_SHARE = 0.001

# Size of the distinct-count sketches: 2 ** 16 registers, an error of about 0.4 %.
SKETCH_LOG_SIZE = 16


def _master(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return (store or standing_store(spark, data_dir)).master()


def staging_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The staging table after resolving every label: each cleansed record with its load."""
    return (store or standing_store(spark, data_dir)).staging()


def batch_ledger(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The ledger after resolving every label: label, load sequence, first arrival."""
    return (store or standing_store(spark, data_dir)).ledger().select(*LEDGER_SCHEMA.fieldNames())


def max_id(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The master's highest ID (-1 when empty) and row count."""
    return _master(spark, data_dir, store).agg(
        F.coalesce(F.max("ID"), F.lit(-1)).cast("long").alias("max_id"),
        F.count(F.lit(1)).alias("rows"),
    )


def master_as_of_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime = MASTER_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Master rows of the loads whose label first landed at or before ``as_of``."""
    store = store or standing_store(spark, data_dir)
    loads = store.ledger().where(F.col("first_landed_at") <= F.lit(as_of)).select("load_seq")
    return store.master().join(loads, "load_seq", "left_semi").select(*store.master().columns)


def row_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Standing counts: master rows, entities, raw and pending lines, and base-master pairs per rule."""
    feed = read_feed(spark, data_dir)
    store = store or standing_store(spark, data_dir)
    master = store.master()
    # A key makes as many pairs as its base records times its later ones, so none are listed.
    in_base = F.col("load_seq") == 1
    held = digested(rule_keys(store.staging(), ["load_seq"]), "rule_no", in_base.alias("in_base")).groupBy("rule_no", *DIGEST)
    pairs = held.agg((F.count_if("in_base") * F.count_if(~F.col("in_base"))).alias("pairs"))
    per_rule = pairs.where("pairs > 0").groupBy("rule_no").agg(F.sum("pairs").alias("n"))
    rules = feed.sparkSession.createDataFrame([(n,) for n, _ in EXACT_RULES], "rule_no int")
    rule_rows = rules.join(per_rule, "rule_no", "left").select(
        F.concat(F.lit("rule_"), F.col("rule_no").cast("string")).alias("measure"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    totals = master.agg(F.count(F.lit(1)).alias("master_rows"), F.count_distinct("EntityId").alias("entities"))
    lines = feed.agg(F.count(F.lit(1)).alias("raw_lines"))
    pending = feed.join(read_tracker(spark, data_dir), "batch", "left_anti").agg(F.count(F.lit(1)).alias("pending_lines"))

    def measure(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("measure"), F.col(name).cast("long").alias("n"))

    return (
        measure(totals, "master_rows").unionByName(measure(lines, "raw_lines"))
        .unionByName(measure(pending, "pending_lines")).unionByName(measure(totals, "entities"))
        .unionByName(rule_rows)
    )


def rule_hit_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per label and rule: records linked to an existing entity through that rule."""
    store = store or standing_store(spark, data_dir)
    return (
        store.links().join(store.ledger().select("load_seq", "batch"), "load_seq")
        .groupBy("batch", "rule_no").agg(F.count(F.lit(1)).alias("records"))
    )


def match_rate_by_batch(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per label: master rows written, versions, roots and the share of versions."""
    store = store or standing_store(spark, data_dir)
    per_load = store.master().groupBy("load_seq").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("RelatedID") != -1).cast("long")).alias("versions"),
        F.sum((F.col("RelatedID") == -1).cast("long")).alias("roots"),
    )
    return store.ledger().select("batch", "load_seq").join(per_load, "load_seq", "left").select(
        "batch", "load_seq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "versions", "roots")],
        F.when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("versions") / F.col("records")).cast("double").alias("match_rate"),
    )


GOLDEN_FIELDS = [
    "Userid", "SkinID", "username", "first_name", "last_name", "email", "DOB", "Postcode",
    "MobilePhone", "Landline", "Address1", "City", "Country", "SelfExcludedUntil", "Status",
]


def golden_customer_view(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per entity: details of its latest row (highest ID) and history counts."""
    master = _master(spark, data_dir, store)
    latest = F.max_by(F.struct(F.col("ID").alias("latest_id"), *GOLDEN_FIELDS), F.col("ID"))
    per_entity = master.groupBy("EntityId").agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("rows"),
        F.min("load_seq").alias("first_load_seq"),
        F.max("load_seq").alias("last_load_seq"),
        F.count_distinct("Userid").alias("accounts"),
    )
    return per_entity.select(
        "EntityId", "l.latest_id", *[F.col(f"l.{c}").alias(c) for c in GOLDEN_FIELDS],
        "rows", "first_load_seq", "last_load_seq", "accounts",
    )


def entity_sizes(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """How many entities have each number of master rows."""
    sizes = _master(spark, data_dir, store).groupBy("EntityId").agg(F.count(F.lit(1)).alias("rows_per_entity"))
    return sizes.groupBy("rows_per_entity").agg(F.count(F.lit(1)).alias("entities"))


def entity_version_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each row's number within its entity (by ID) and the ID of the entity's previous row.

    Numbering uses global positions in (EntityId, ID) order rather than a
    window per entity, so an entity holding a large share of all rows is
    still spread over many tasks.
    """
    rows = _master(spark, data_dir, store).select("ID", "EntityId", "load_seq")
    placed = with_positions(rows, [F.col("EntityId"), F.col("ID")], "_pos")
    starts = placed.groupBy("EntityId").agg(F.min("_pos").alias("_start"))
    prev = placed.select((F.col("_pos") + 1).alias("_pos"), F.col("ID").alias("_prev_id"), F.col("EntityId").alias("_prev_e"))
    return (
        placed.join(starts, "EntityId").join(prev, "_pos", "left")
        .select(
            "ID", "EntityId",
            (F.col("_pos") - F.col("_start") + 1).cast("long").alias("version_no"),
            F.when(F.col("_prev_e") == F.col("EntityId"), F.col("_prev_id")).cast("long").alias("previous_id"),
            "load_seq",
        )
    )


def master_integrity_check(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Counts of rows breaking each structural law of the master."""
    master = _master(spark, data_dir, store)
    roots = master.where(F.col("RelatedID") == -1).select(F.col("ID").alias("_root_id"))
    dup_ids = master.groupBy("ID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(F.sum("_n").alias("v"))
    checked = master.join(roots.distinct(), master["EntityId"] == F.col("_root_id"), "left")
    is_root = F.col("RelatedID") == -1
    flags = checked.agg(
        F.sum((is_root & ((F.col("EntityId") != F.col("ID")) | F.col("CompareStatus").isNotNull())).cast("long")).alias("root_shape"),
        F.sum((~is_root & ((F.col("RelatedID") != F.col("EntityId")) | ~F.coalesce(F.col("CompareStatus") == "0", F.lit(False)))).cast("long")).alias("version_shape"),
        F.sum(F.col("_root_id").isNull().cast("long")).alias("orphan_version"),
        F.sum((~is_root & (F.col("ID") < F.col("_root_id"))).cast("long")).alias("version_before_root"),
        F.sum(F.col("ID").isNull().cast("long")).alias("null_id"),
    )
    names = ["root_shape", "version_shape", "orphan_version", "version_before_root", "null_id"]

    def cells(df: DataFrame, cols: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations")) for n in cols
        ]))
        return df.select(stacked.alias("c")).select("c.check_name", "c.violations")

    return cells(dup_ids.withColumnRenamed("v", "duplicate_id"), ["duplicate_id"]).unionByName(cells(flags, names))


def _entity_keys(master: DataFrame) -> DataFrame:
    """Distinct (rule key, entity) of the master, with the first load that key appeared in for the entity."""
    return (
        rule_keys(master, ["EntityId", "load_seq"])
        .groupBy(*RULE_KEY, "EntityId").agg(F.min("load_seq").alias("first_seq"))
    )


def _entities_before(keys: DataFrame, entity_keys: DataFrame) -> DataFrame:
    """For each (rule key, load) of ``keys``: how many entities showed that key in an earlier load.

    Entities are counted per (key, first load) and summed in load order; the
    record loads are deduplicated first, so a key shared by a third of all
    records is one short sequence of (load, count) rows, never a pair list.
    """
    firsts = entity_keys.groupBy(*RULE_KEY, F.col("first_seq").alias("seq")).agg(F.count(F.lit(1)).alias("cnt"))
    probes = keys.select(*RULE_KEY, F.col("load_seq").alias("seq")).distinct().withColumn("cnt", F.lit(None).cast("long"))
    # At equal load a probe sorts first, so entities first seen in the record's own load are not counted.
    ordered = firsts.withColumn("_probe", F.lit(1)).unionByName(probes.withColumn("_probe", F.lit(0)))
    running = Window.partitionBy(*RULE_KEY).orderBy("seq", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    counted = ordered.withColumn("n_before", F.coalesce(F.sum("cnt").over(running), F.lit(0)))
    return counted.where(F.col("_probe") == 0).select(*RULE_KEY, F.col("seq").alias("load_seq"), "n_before")


def ambiguous_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Records whose agreeing earlier rows belonged to two or more entities when they were resolved.

    The distinct entities over a record's eight candidate groups are counted
    without listing the largest group: its size comes from a running count
    per key, and only candidates of the record's other rules are listed and
    checked for membership in it.  A placeholder key shared by millions of
    records is thus never expanded into pairs.
    """
    store = store or standing_store(spark, data_dir)
    master = store.master()
    keys = cut_lineage(rule_keys(master, ["ID", "load_seq"]), "ambiguous")
    ek = cut_lineage(_entity_keys(master), "ambiguous")
    sizes = keys.join(_entities_before(keys, ek), RULE_KEY + ["load_seq"]).where(F.col("n_before") > 0)
    # The record's largest candidate group (ties by rule number).
    biggest = sizes.groupBy("ID", "load_seq").agg(
        F.max(F.struct("n_before", (-F.col("rule_no")).alias("neg_rule"), *[F.col(k) for k in RULE_KEY])).alias("b")
    ).select("ID", "load_seq", F.col("b.n_before").alias("n_big"), *[F.col(f"b.{k}").alias(f"big_{k}") for k in RULE_KEY])
    others = (
        sizes.join(biggest, ["ID", "load_seq"])
        .where(F.col("rule_no") != F.col("big_rule_no"))
        .join(ek.select(*RULE_KEY, F.col("EntityId").alias("_cand"), F.col("first_seq")), RULE_KEY)
        .where(F.col("first_seq") < F.col("load_seq"))
        .select("ID", "load_seq", "_cand", *[f"big_{k}" for k in RULE_KEY])
        .distinct()
    )
    in_big = ek.select(*[F.col(k).alias(f"big_{k}") for k in RULE_KEY], F.col("EntityId").alias("_cand"), F.col("first_seq").alias("_big_seq"))
    extra = (
        others.join(in_big, [f"big_{k}" for k in RULE_KEY] + ["_cand"], "left")
        .where(F.col("_big_seq").isNull() | (F.col("_big_seq") >= F.col("load_seq")))
        .groupBy("ID").agg(F.count(F.lit(1)).alias("n_extra"))
    )
    counts = biggest.join(extra, "ID", "left").select(
        "ID", (F.col("n_big") + F.coalesce(F.col("n_extra"), F.lit(0))).alias("entities")
    ).where(F.col("entities") >= 2)
    chosen = master.select(F.col("ID").alias("master_id"), F.col("EntityId").alias("chosen_entity"))
    landed = store.staging_with_ids().select("master_id", "batch", "id")
    return (
        counts.withColumnRenamed("ID", "master_id").join(chosen, "master_id").join(landed, "master_id")
        .select("batch", "id", F.col("entities").cast("long").alias("entities"), "chosen_entity")
    )


def entity_merge_candidates(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Pairs of distinct entities whose rows agree under an exact rule, with the lowest such rule."""
    ek = digested(rule_keys(_master(spark, data_dir, store), ["EntityId"]), "rule_no", "EntityId").distinct()
    other = ek.select(*DIGEST, F.col("EntityId").alias("entity_b"))
    return (
        ek.withColumnRenamed("EntityId", "entity_a").join(other, DIGEST)
        .where(F.col("entity_a") < F.col("entity_b"))
        .groupBy("entity_a", "entity_b").agg(F.min("rule_no").cast("int").alias("rule_no"))
    )


def transitive_entity_clusters(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Connected groups of entities linked through agreeing rows; cluster id is the smallest member.

    All entities that share a rule key are linked to the lowest of them, so a
    key of many entities adds one link per entity, not one per pair.
    """
    master = _master(spark, data_dir, store)
    held = cut_lineage(digested(rule_keys(master, ["EntityId"]), "EntityId").distinct(), "clusters")
    # Written first, so that a join with a key of very many entities can be split.
    lowest = held.groupBy(*DIGEST).agg(F.min("EntityId").alias("a"), F.count(F.lit(1)).alias("n"))
    lowest = cut_lineage(lowest.where("n > 1").drop("n"), "clusters")
    groups = connected(held.join(lowest, DIGEST).select("a", F.col("EntityId").alias("b")))
    entities = master.select("EntityId").distinct().join(groups.withColumnRenamed("id", "EntityId"), "EntityId", "left")
    labels = cut_lineage(entities.select("EntityId", F.coalesce("component", "EntityId").alias("cluster_id")), "clusters")
    sizes = cut_lineage(labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "clusters")
    return labels.join(sizes, "cluster_id").select("EntityId", "cluster_id", "cluster_size")


def within_batch_duplicates(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per label and rule: unordered pairs of records of the same label that agree, which resolution never compares."""
    staging = (store or standing_store(spark, data_dir)).staging()
    groups = digested(rule_keys(staging, ["batch"]), "batch", "rule_no").groupBy("batch", "rule_no", *DIGEST).agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.where(F.col("n") > 1)
        .groupBy("batch", "rule_no").agg(F.expr("sum((n * (n - 1)) div 2)").alias("pairs"))
        .select("batch", F.col("rule_no").cast("int").alias("rule_no"), "pairs")
    )


def self_excluded_entities(spark: SparkSession, data_dir: str, as_of: dt.date = EXCLUSION_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Entities with an account whose self-exclusion (a valid yyyy-MM-dd date) is still in force on ``as_of``."""
    master = _master(spark, data_dir, store)
    text = F.col("SelfExcludedUntil")
    until = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    excluded = until >= F.lit(as_of)
    per_entity = master.groupBy("EntityId").agg(
        F.max(F.when(excluded, until)).alias("excluded_until"),
        F.sum(F.coalesce(excluded, F.lit(False)).cast("long")).alias("excluded_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Userid").alias("accounts"),
    )
    return per_entity.where(F.col("excluded_rows") > 0)


def version_attribute_changes(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """For each version row, the tracked attributes that differ from the entity's first-seen values."""
    versions = _master(spark, data_dir, store).where(F.col("RelatedID") != -1)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(source).eqNullSafe(F.col(original)), F.lit(source)) for original, source in ORIGINAL_COLUMNS
    ]))
    return versions.select("ID", "EntityId", changed.alias("changed")).withColumn("n_changed", F.size("changed").cast("int"))


def shared_mobile_entities(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleansed mobiles on rows of two or more entities."""
    return (
        _master(spark, data_dir, store).where(F.col("MobilePhone").isNotNull())
        .groupBy("MobilePhone").agg(
            F.count_distinct("EntityId").alias("entities"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Userid").alias("accounts"),
        ).where(F.col("entities") >= 2)
    )


def shared_ip_entities(spark: SparkSession, data_dir: str, min_entities: int = SHARED_IP_MIN_ENTITIES, store: TableStore | None = None) -> DataFrame:
    """IP addresses used by at least ``min_entities`` entities, such as shared gateways."""
    return (
        _master(spark, data_dir, store).where(F.col("ip_address").isNotNull())
        .groupBy("ip_address").agg(
            F.count_distinct("EntityId").alias("entities"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("first_name").alias("first_names"),
        ).where(F.col("entities") >= min_entities)
    )


REVIEW_FIELDS = ["first_name", "last_name", "username", "ip_address", "DOB", "City", "Postcode", "MobilePhone", "Address1"]


def match_review_export(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each version row beside the master row it was linked to, for clerical review."""
    store = store or standing_store(spark, data_dir)
    master = store.master()
    mine = master.select(F.col("ID").alias("version_id"), *REVIEW_FIELDS)
    theirs = master.select(F.col("ID").alias("matched_id"), *[F.col(c).alias(f"{c}_matched") for c in REVIEW_FIELDS])
    links = store.links().select(F.col("ID").alias("version_id"), "matched_id", "EntityId", "rule_no")
    return links.join(mine, "version_id").join(theirs, "matched_id").select(
        "version_id", "matched_id", "EntityId", "rule_no", *REVIEW_FIELDS, *[f"{c}_matched" for c in REVIEW_FIELDS]
    )


def multi_account_entities(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Entities linking two or more platform accounts: accounts, brand sites and rows."""
    return (
        _master(spark, data_dir, store).groupBy("EntityId").agg(
            F.count_distinct("Userid").alias("accounts"),
            F.count_distinct("SkinID").alias("sites"),
            F.count(F.lit(1)).alias("rows"),
        ).where(F.col("accounts") >= 2)
    )


def _cleansed_records(spark: SparkSession, data_dir: str, store: TableStore | None = None, ids: bool = False) -> DataFrame:
    store = store or standing_store(spark, data_dir)
    return store.staging_with_ids() if ids else store.staging()


def hot_match_keys(spark: SparkSession, data_dir: str, top: int = HOT_KEYS_PER_RULE, store: TableStore | None = None) -> DataFrame:
    """The most frequent key values of each rule, which skew rule joins.

    The per-rule ranking filters ``row_number() <= top``, which Spark plans
    with a group limit before the shuffle, so each task sends at most
    ``top`` keys per rule.
    """
    counts = (
        rule_keys(_cleansed_records(spark, data_dir, store), [])
        .groupBy(*RULE_KEY).agg(F.count(F.lit(1)).alias("records"))
        .withColumn("key_parts", key_parts_array())
    )
    rank = F.row_number().over(Window.partitionBy("rule_no").orderBy(F.col("records").desc(), F.col("key_parts").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("rule_no").cast("int").alias("rule_no"), F.col("rank").cast("int").alias("rank"), "key_parts", "records"
    )


def approx_hot_match_keys(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE, store: TableStore | None = None) -> DataFrame:
    """Heavy-hitter key values of each rule: every key held by at least ``share`` of the rule's keyed records.

    Counts come from one aggregation with map-side combining, so they are
    exact; the rule totals are one row per rule.  Keys are counted by their
    digests, and only the frequent ones are read again as text.
    """
    keyed = rule_keys(_cleansed_records(spark, data_dir, store), [])
    counts = digested(keyed, "rule_no").groupBy("rule_no", *DIGEST).agg(F.count(F.lit(1)).alias("records"))
    totals = keyed.groupBy("rule_no").agg(F.count(F.lit(1)).alias("_n"))
    # One row per rule: bounded by the rule count.
    frequent = cut_lineage(counts.join(F.broadcast(totals), "rule_no").where(F.col("records") >= F.col("_n") * share).select(*DIGEST, "records"), "frequent")
    return digested(keyed, *RULE_KEY).join(frequent, DIGEST).select(*RULE_KEY, "records").distinct().select(
        F.col("rule_no").cast("int").alias("rule_no"), key_parts_array().alias("key_parts"),
        F.col("records").cast("double").alias("est_records"),
    )


def approx_distinct_people_by_batch(spark: SparkSession, data_dir: str, log_size: int = SKETCH_LOG_SIZE, store: TableStore | None = None) -> DataFrame:
    """Per label, sketch estimates of distinct people (name and birth date) and distinct cleansed emails."""
    records = _cleansed_records(spark, data_dir, store)
    fields = ("first_name", "last_name", "DOB")
    # Sketches take no struct, and a hash skips nulls, so people who lack a field are left out first.
    person = F.when(F.greatest(*[F.col(c).isNull() for c in fields]), F.lit(None)).otherwise(F.xxhash64(*fields))
    return records.groupBy("batch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(person, log_size)).cast("double").alias("est_people"),
        F.hll_sketch_estimate(F.hll_sketch_agg("email", log_size)).cast("double").alias("est_emails"),
    )


def rule_impact(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """What each matching rule contributes: entities and accounts with all rules (0), and without each one in turn.

    All rule sets are resolved together: a record is there once for each set,
    with an ID of its own.  Which records share a key is found once for all sets.
    """
    staging = _cleansed_records(spark, data_dir, store, ids=True)
    sets = len(EXACT_RULES) + 1
    numbered = staging.withColumn("dropped_rule", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
    records = numbered.withColumn("row_id", F.col("master_id") * sets + F.col("dropped_rule"))
    holders = cut_lineage(key_holders(staging.withColumn("row_id", F.col("master_id")), None), "key-holders")
    links = link_records(records, holders=holders_without_each_rule(holders, sets)).select("row_id", "EntityId")
    rows = cut_lineage(
        records.select("row_id", "dropped_rule", "Userid").join(links, "row_id", "left")
        .select("dropped_rule", "Userid", F.coalesce("EntityId", "row_id").alias("EntityId"), F.col("EntityId").isNull().alias("is_root")),
        "rule-impact",
    )
    totals = rows.groupBy("dropped_rule").agg(F.count_if("is_root").alias("entities"), F.count_if(~F.col("is_root")).alias("versions"))
    held = rows.where("Userid IS NOT NULL").select("dropped_rule", "Userid", "EntityId").distinct()

    def several(of: str, name: str) -> DataFrame:
        return held.groupBy("dropped_rule", of).count().where("count > 1").groupBy("dropped_rule").agg(F.count(F.lit(1)).alias(name))

    every = spark.range(sets).select(F.col("id").cast("int").alias("dropped_rule"))
    for part in (totals, several("Userid", "split_accounts"), several("EntityId", "joined_entities")):
        every = every.join(part, "dropped_rule", "left")
    return every.na.fill(0)
