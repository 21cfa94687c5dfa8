"""Entity resolution of a sequence of loads against the master.

Semantics (the sequential definition).  Loads are resolved one at a time in
``load_seq`` order.  A record of a load is compared with every master row
written before its load (never with records of its own load).  Its pairs are
the master rows that agree with it under a rule; the best pair is the one
with the lowest ``(rule_no, EntityId, matched ID)``.  A matched record
becomes a version row of the best pair's entity; an unmatched record starts
a new entity as a root row.  With one row per record, the master row of a
record carries the record's own cleansed attributes.

Evaluation (all loads in one pass).  Because a row's attributes are its own
record's, whether two records agree under a rule does not depend on how
earlier loads were resolved.  So for each record:

* its best rule is the lowest rule under which some earlier row shares its
  key - found with one aggregation per rule key, no pairs;
* its entity is ``min(EntityId(s))`` over the earlier rows ``s`` sharing its
  best-rule key, and the matched row is the lowest ID among those with that
  entity.  That is the same for all records of a load that link through one
  key, so they are one *node*, even if a third of all records share the key.

Master rows of earlier passes are found through the key index, which holds the
best row of each key; records whose other candidates are all there are done at
once.  The entity of any other node depends on nodes of earlier loads.  Rows
sharing a key in load order form a prefix, so this minimum is a running minimum
per key over loads.  Rows that were linked through the same key add nothing to
it, as their entity came from earlier rows with the key.  Most nodes then
see only rows whose entity is settled, and are settled at once; for the others
the minimum is iterated until no entity changes.  Keys are numbers by then,
and only entities take part in the rounds; entities only decrease,
and the number of rounds is at most the length of the longest chain of versions
linked through versions.  Each round is written to the shared folder.

Rule 9 (four of five fields agree) is not a key equality; when enabled, its
pairs are found by blocking joins for the records that rules 1-8 leave
unmatched, and enter the same iteration as explicit edges.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.functions.keys import audit_stamp, composite_key_columns, original_columns
from linkwise.operators.rules import (
    EXACT_RULES,
    FOUR_OF_FIVE_BLOCKS,
    FOUR_OF_FIVE_FIELDS,
    FOUR_OF_FIVE_MIN_AGREE,
    FOUR_OF_FIVE_RULE,
    RULE_KEY,
    rule_keys,
)
from linkwise.schemas import ATTRIBUTE_FIELDS, MASTER_COLUMNS, ORIGINAL_COLUMNS
from linkwise.session import cut_lineage

log = logging.getLogger(__name__)


# A rule key is numbered by its rule and the first row that holds it, which stands in this many bits.
ROW_BITS = 59

# A 64-bit and a 32-bit hash of a rule key of different kinds; together they tell keys apart.
DIGEST = ["digest_1", "digest_2"]

# Stands for the loads before all those that are resolved.
BEFORE_ALL = -2

_LINK_TYPE = T.StructType([T.StructField("E", T.LongType()), T.StructField("M", T.LongType())])


def _link(entity: Column, row_id: Column) -> Column:
    """A candidate link: ordered by entity, then matched row ID."""
    return F.struct(entity.cast("long").alias("E"), row_id.cast("long").alias("M"))


def leading_keys(master: DataFrame) -> DataFrame:
    """Rule keys of the master with ``ID`` and ``EntityId``, but for those that a version shares with the root of its entity.

    The root holds them with a lower ID, so the version is never the best row
    of such a key.  A version has the root's first-seen values beside its own.
    """
    first_seen = {source: name for name, source in ORIGINAL_COLUMNS}
    shared = []
    for rule_no, cols in EXACT_RULES:
        if set(cols) <= set(first_seen):
            same = F.col("RelatedID") != -1
            for c in cols:
                same = same & (F.col(c) == F.col(first_seen[c]))
            shared.append(F.when(same, F.lit(rule_no)))
    marked = master.withColumn("shared", F.array_compact(F.array(*shared)))
    return rule_keys(marked, ["ID", "EntityId", "shared"]).where(~F.array_contains("shared", F.col("rule_no"))).drop("shared")


def master_key_index(master: DataFrame) -> DataFrame:
    """Per rule key of the master, the lowest (EntityId, ID): ``rule_no, k1..k4, m_best``.

    Under best-link resolution only that row of a key can be chosen, so every
    later join against the master is many-to-one.
    """
    return key_entries(master).groupBy(*RULE_KEY).agg(F.min("m_best").alias("m_best"))


def key_entries(master: DataFrame) -> DataFrame:
    """What ``master_key_index`` takes the least of: a row for each key of each master row.  No row is shuffled for it."""
    return leading_keys(master).select(*RULE_KEY, _link(F.col("EntityId"), F.col("ID")).alias("m_best"))


def _key_number(rule_no: Column, row_id: Column) -> Column:
    """The number of a rule key whose first row is ``row_id``.  Numbers are ordered by rule, and no two keys share one."""
    return F.shiftleft(rule_no.cast("long"), ROW_BITS) + row_id.cast("long")


def digested(keys: DataFrame, *carry: str | Column) -> DataFrame:
    """``carry`` and the digest of each rule key, which takes less room than the key's texts."""
    return keys.select(*carry, F.xxhash64(*RULE_KEY).alias(DIGEST[0]), F.hash(*RULE_KEY).alias(DIGEST[1]))


def key_holders(records: DataFrame, index: DataFrame | None) -> DataFrame:
    """Records and those of their rule keys that the master or another of these loads holds too: ``row_id, load_seq, key, inside, m_best``.

    ``key`` is the key's number, so the texts of keys are never shuffled.
    ``m_best`` is the best master row with the key by ``index``, or null, and
    ``inside`` says that earlier ones of these loads hold the key.
    """
    keys = digested(rule_keys(records, ["row_id", "load_seq"]), "row_id", "load_seq", "rule_no")
    heads = keys.groupBy(*DIGEST).agg(
        F.min(_key_number(F.col("rule_no"), F.col("row_id"))).alias("key"), F.min("load_seq").alias("first_seq"), F.max("load_seq").alias("last_seq")
    )
    several = F.col("first_seq") < F.col("last_seq")
    # A written table of one row per key: the join can split a key of very many records, and sends
    # the keys of a small load to the index instead of dealing out the index.
    if index is None:
        heads = cut_lineage(heads.where(several).withColumn("m_best", F.lit(None).cast(_LINK_TYPE)), "heads")
    else:
        heads = cut_lineage(heads, "heads")
        known = digested(index, "m_best").join(heads.select(*DIGEST), DIGEST, "left_semi").groupBy(*DIGEST).agg(F.min("m_best").alias("m_best"))
        heads = cut_lineage(heads.join(known, DIGEST, "left").where(several | F.col("m_best").isNotNull()), "heads")
    inside = F.col("first_seq") < F.col("load_seq")
    return keys.join(heads.drop("last_seq"), DIGEST).select("row_id", "load_seq", "key", inside.alias("inside"), "m_best")


def holders_without_each_rule(holders: DataFrame, rule_sets: int) -> DataFrame:
    """``holders`` once for each of so many rule sets: set 0 has all rules, and set n lacks rule n.

    Row n of a set s is numbered ``n * rule_sets + s``, and so are the first
    rows that number the keys, so those of different sets never meet.
    """
    rule, first_row = F.shiftright("key", ROW_BITS), F.col("key").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    each = holders.withColumn("rule_set", F.explode(F.sequence(F.lit(0), F.lit(rule_sets - 1)))).where(rule != F.col("rule_set"))
    numbered = {"row_id": F.col("row_id") * rule_sets + F.col("rule_set"), "key": _key_number(rule, first_row * rule_sets + F.col("rule_set"))}
    return each.withColumns(numbered).drop("rule_set")


def best_exact_rule(records: DataFrame, index: DataFrame | None, holders: DataFrame | None = None) -> DataFrame:
    """Records with an earlier agreeing row: ``row_id, load_seq, rule_no, key, m_best, inside``, for the lowest rule with a candidate.

    ``holders`` is what ``key_holders`` gives for the records, if that is at hand.
    """
    holders = key_holders(records, index) if holders is None else holders
    best = (
        holders.where(F.col("inside") | F.col("m_best").isNotNull())
        .groupBy("row_id").agg(F.min(F.struct("key", "load_seq", "m_best", "inside")).alias("b"))
    )
    return best.select("row_id", "b.load_seq", F.shiftright("b.key", ROW_BITS).cast("int").alias("rule_no"), "b.key", "b.m_best", "b.inside")


def four_of_five_pairs(left: DataFrame, right: DataFrame, left_carry: list[str], right_carry: list[str], condition=None) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows agreeing on at least four of the five fields.

    ``right`` columns are suffixed ``_r``.  A pair agreeing on four of five
    fields agrees fully on (email, DOB) or on (first_name, last_name,
    Postcode), so two blocking equi-joins find every pair without a cross
    join.  Returns ``left_carry..., right_carry (suffixed)..., agree``.
    """
    lsel = left.select(*left_carry, *[c for c in FOUR_OF_FIVE_FIELDS if c not in left_carry])
    rsel = right.select(*[F.col(c).alias(f"{c}_r") for c in dict.fromkeys(right_carry + FOUR_OF_FIVE_FIELDS)])
    branches = []
    for block in FOUR_OF_FIVE_BLOCKS:
        cond = None
        for c in block:
            eq = lsel[c] == rsel[f"{c}_r"]
            cond = eq if cond is None else cond & eq
        joined = lsel.join(rsel, cond if condition is None else cond & condition)
        branches.append(joined)
    pairs = branches[0].unionByName(branches[1]).dropDuplicates(left_carry + [f"{c}_r" for c in right_carry])
    agree = sum(F.when(F.col(c) == F.col(f"{c}_r"), 1).otherwise(0) for c in FOUR_OF_FIVE_FIELDS)
    return (
        pairs.withColumn("agree", agree.cast("int"))
        .where(F.col("agree") >= FOUR_OF_FIVE_MIN_AGREE)
        .select(*left_carry, *[f"{c}_r" for c in right_carry], "agree")
    )


def _four_of_five_links(records: DataFrame, master: DataFrame | None, unmatched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rule 9 candidates of ``unmatched`` records.

    Returns ``(heads, edges)``: ``heads`` has ``row_id, m_best`` (best master
    row, possibly null) for each record with a rule 9 pair; ``edges`` has
    ``row_id, src`` for each pair with an earlier record of these loads.
    """
    left = records.join(unmatched.select("row_id"), "row_id", "left_semi")
    edges = four_of_five_pairs(
        left, records, ["row_id", "load_seq"], ["row_id", "load_seq"],
        condition=F.col("load_seq_r") < F.col("load_seq"),
    ).select("row_id", F.col("row_id_r").alias("src"))
    heads = edges.select("row_id").distinct().withColumn("m_best", F.lit(None).cast(_LINK_TYPE))
    if master is not None:
        mpairs = four_of_five_pairs(left, master, ["row_id"], ["ID", "EntityId"])
        mbest = mpairs.groupBy("row_id").agg(F.min(_link(F.col("EntityId_r"), F.col("ID_r"))).alias("m_best"))
        heads = heads.unionByName(mbest).groupBy("row_id").agg(F.min("m_best").alias("m_best"))
    return heads, edges


def link_records(records: DataFrame, master: DataFrame | None = None, index: DataFrame | None = None, four_of_five: bool = False,
                 holders: DataFrame | None = None) -> DataFrame:
    """Best link of every matched record: ``row_id, rule_no, matched_id, EntityId``.

    ``records`` are cleansed records with unique ``row_id`` and ``load_seq``
    (later loads have higher IDs); ``index`` is the key index of the rows of
    all earlier loads (``master_key_index``; a key may have several rows).
    Only rule 9 reads the ``master`` itself.  Unmatched records are absent from the result.
    ``holders`` is what ``key_holders`` gives for the records, if that is at hand.
    """
    holders = cut_lineage(key_holders(records, index) if holders is None else holders, "key-holders")
    exact = cut_lineage(best_exact_rule(records, index, holders), "best-rules")
    done = exact.where(~F.col("inside")).select("row_id", "rule_no", F.col("key").alias("via"), "m_best")
    own_key = ["key", "load_seq"]
    nodes = cut_lineage(exact.where("inside").groupBy(*own_key).agg(F.min("row_id").alias("node"), F.min("m_best").alias("m_best")), "nodes")
    # Where each matched record's link comes from: its node, or the master row that it is linked to for good.
    no_link = F.lit(None).cast(_LINK_TYPE).alias("m_best")
    placed = exact.where("inside").join(nodes.drop("m_best"), own_key).select("row_id", "rule_no", F.col("key").alias("via"), "node", no_link)
    placed = placed.unionByName(done, allowMissingColumns=True)
    if four_of_five:
        heads9, edges9 = _four_of_five_links(records, master, records.select("row_id").join(exact.select("row_id"), "row_id", "left_anti"))
        heads9, edges9 = cut_lineage(heads9, "four-of-five"), cut_lineage(edges9, "four-of-five")
        own9 = heads9.select("row_id", F.lit(FOUR_OF_FIVE_RULE).alias("rule_no"), F.col("row_id").alias("node"), no_link)
        placed = placed.unionByName(own9, allowMissingColumns=True)
    elif nodes.isEmpty():
        return _as_links(done, F.col("m_best"))
    placed = cut_lineage(placed, "placed")

    linking_keys = cut_lineage(nodes.select("key").distinct(), "linking-keys")
    members = holders.join(linking_keys, "key", "left_semi").select(*own_key, F.col("row_id").alias("src"))
    if four_of_five:
        # The rows that agree with a record under rule 9 are as one key that only this record looks up.
        own9 = _key_number(F.lit(FOUR_OF_FIVE_RULE), F.col("row_id")).alias("key")
        members = members.unionByName(edges9.select(own9, F.lit(BEFORE_ALL).alias("load_seq"), "src"))
        nodes = nodes.unionByName(heads9.select(own9, F.lit(BEFORE_ALL + 1).alias("load_seq"), F.col("row_id").alias("node"), "m_best"))
    # What the rows of a key and load offer: per node of theirs the lowest ID, and the best link among rows whose entity is settled.
    source = placed.select(F.col("row_id").alias("src"), "via", "node", F.col("m_best.E").alias("E"))
    link = _link(F.when(F.col("node").isNull(), F.coalesce("E", "src")), F.col("src"))
    # Rows linked through the key itself have their entity from earlier rows of it, which offer it with a lower ID.
    others = members.join(source, "src", "left").where(~F.col("key").eqNullSafe(F.col("via")))
    offers = others.groupBy(*own_key, "node").agg(F.min(link).alias("offer"))
    in_master = nodes.where("m_best IS NOT NULL").groupBy("key").agg(F.min("m_best").alias("offer"))
    in_master = in_master.select("key", F.lit(BEFORE_ALL).alias("load_seq"), F.lit(None).cast("long").alias("node"), "offer")
    offers = cut_lineage(offers.unionByName(in_master).select(*own_key, "node", "offer.E", "offer.M"), "offers")
    takers = nodes.select(*own_key, F.col("node").alias("taker"))

    links, offers, takers = _settled_links(offers, takers)
    if not takers.isEmpty():
        links = links.unionByName(_iterated_links(offers, takers))
    return _as_links(placed.join(links, "node", "left"), F.coalesce("link", "m_best"))


def _before(offered: DataFrame, takers: DataFrame, **least: Column) -> DataFrame:
    """Each of ``takers`` (``key, load_seq, taker``) with the least of some values that earlier loads offer under its key.

    A key has one row for each load by then, however many records hold it.
    """
    both = offered.unionByName(takers, allowMissingColumns=True)
    per_load = both.groupBy("key", "load_seq").agg(*[F.min(value).alias(name) for name, value in least.items()], F.max("taker").alias("taker"))
    earlier = Window.partitionBy("key").orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select("key", "load_seq", "taker", *[F.min(name).over(earlier).alias(name) for name in least]).where("taker IS NOT NULL")


def _settled_links(offers: DataFrame, takers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links of nodes that see only settled entities (``node, link``), and the offers and takers that are left.

    What such a node offers is settled then, too, so this is repeated as long as it settles most nodes.
    """
    found = None
    left = None
    while True:
        unsettled = F.when(F.col("node").isNotNull(), F.lit(0))
        settled = F.when(F.col("node").isNull() & F.col("M").isNotNull(), _link(F.col("E"), F.col("M")))
        seen = cut_lineage(_before(offers, takers, link=settled, unsettled=unsettled), "settled")
        links = seen.where("unsettled IS NULL").select(F.col("taker").alias("node"), "link")
        found = links if found is None else found.unionByName(links)
        takers = seen.where("unsettled IS NOT NULL").select("key", "load_seq", "taker")
        before, left = left or seen.count(), takers.count()
        if left == 0:
            return found, offers, takers
        entities = links.select("node", F.col("link.E").alias("now"))
        known = offers.join(takers.select("key").distinct(), "key", "left_semi").join(entities, "node", "left")
        node = F.when(F.col("now").isNull(), F.col("node")).alias("node")
        offers = known.select("key", "load_seq", node, F.coalesce("now", "E").alias("E"), "M").groupBy("key", "load_seq", "node")
        offers = cut_lineage(offers.agg(F.min(F.struct("E", "M")).alias("offer")).select("key", "load_seq", "node", "offer.E", "offer.M"), "offers")
        if 2 * left > before:
            return found, offers, takers


def _iterated_links(offers: DataFrame, takers: DataFrame) -> DataFrame:
    """Links (``node, link``) of nodes that depend on each other: the least entity on offer, taken anew until none changes."""
    # A node begins as an entity of its own.
    entities = takers.select(F.col("taker").alias("node"), F.col("taker").alias("now"))
    now = F.coalesce("now", "E")
    previous_total = None
    for rounds in count(1):
        entities = cut_lineage(_before(offers.join(entities, "node", "left"), takers, now=now).select(F.col("taker").alias("node"), "now"), "round")
        # Entities never increase, so an unchanged sum means that none changed.
        total = entities.agg(F.sum(F.col("now").cast("decimal(38,0)"))).first()[0]
        if total == previous_total:
            log.info("entity links converged after %d rounds", rounds)
            break
        previous_total = total
    # The matched rows are looked up once, when the entities are settled.
    links = _before(offers.join(entities, "node", "left"), takers, link=F.when(F.col("M").isNotNull(), _link(now, F.col("M"))))
    return links.select(F.col("taker").alias("node"), "link")


def _as_links(rows: DataFrame, link: Column) -> DataFrame:
    return rows.select("row_id", F.col("rule_no").cast("int").alias("rule_no"), link["M"].alias("matched_id"), link["E"].alias("EntityId"))


def _stamps(label: Column) -> list[Column]:
    stamp = audit_stamp(label)
    return [stamp.alias("Load_date"), stamp.alias("LastModifiedDate")]


def root_rows(records: DataFrame) -> DataFrame:
    """Root rows of records starting a new entity, in master column order."""
    return records.select(
        F.col("row_id").cast("long").alias("ID"),
        *[F.col(c) for c in ATTRIBUTE_FIELDS],
        F.lit(-1).cast("long").alias("RelatedID"),
        F.col("row_id").cast("long").alias("EntityId"),
        *original_columns(),
        *composite_key_columns(),
        *_stamps(F.col("batch")),
        F.lit(None).cast("string").alias("CompareStatus"),
        F.col("load_seq").cast("long").alias("load_seq"),
    )


def root_originals(rows: DataFrame) -> DataFrame:
    """First-seen values per entity, taken from root rows: ``EntityId, Original*``."""
    return rows.where(F.col("RelatedID") == -1).select(
        F.col("ID").alias("EntityId"), *[F.col(name) for name, _ in ORIGINAL_COLUMNS]
    )


def master_rows(records: DataFrame, links: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """New master rows of the loads: roots for unmatched records, versions with the entity's lineage and first-seen values for matched ones.

    Links fetch the first-seen values before they meet the records, so whole records are shuffled once.
    """
    originals = records.select(F.col("row_id").alias("EntityId"), *original_columns())
    if master is not None:
        originals = originals.unionByName(root_originals(master))
    linked = links.select("row_id", "EntityId").join(originals, "EntityId")
    is_root = F.col("EntityId").isNull()
    return records.join(linked, "row_id", "left").select(
        F.col("row_id").cast("long").alias("ID"),
        *[F.col(c) for c in ATTRIBUTE_FIELDS],
        F.coalesce("EntityId", F.lit(-1)).cast("long").alias("RelatedID"),
        F.coalesce("EntityId", "row_id").cast("long").alias("EntityId"),
        *[F.when(is_root, F.col(source)).otherwise(F.col(name)).alias(name) for name, source in ORIGINAL_COLUMNS],
        *composite_key_columns(),
        *_stamps(F.col("batch")),
        F.when(~is_root, F.lit("0")).alias("CompareStatus"),
        F.col("load_seq").cast("long").alias("load_seq"),
    ).select(*MASTER_COLUMNS)


def resolve(records: DataFrame, master: DataFrame | None = None, index: DataFrame | None = None, four_of_five: bool = False) -> tuple[DataFrame, DataFrame]:
    """Resolve the loads in ``records`` against ``master`` through its key ``index``: ``(new master rows, links)``."""
    links = cut_lineage(link_records(records, master, index, four_of_five), "links")
    return master_rows(records, links, master), links


def reference_rows(records: DataFrame, master: DataFrame | None, first_id: int) -> DataFrame:
    """Master rows of one load in the original application's row shapes.

    Every (record, earlier master row, rule) pair adds a version row with the
    matched row's entity, first-seen values and composite keys (inherited,
    not recomputed), and every record also adds a root row.  Within the load,
    IDs follow record order (``row_id``), then rule, then matched ID, with
    the record's root last.  Versions are matched again by later loads, so
    the row count grows geometrically with how often a customer reappears;
    this mode is meant for small loads and audits of the original behaviour.
    """
    from linkwise.operators.positions import with_positions
    from linkwise.schemas import COMPOSITE_KEYS

    roots = root_rows(records).withColumn("_order", F.struct(
        F.col("ID").alias("p"), F.lit(1).alias("kind"), F.lit(0).alias("rule_no"), F.lit(0).cast("long").alias("m")
    ))
    rows = roots
    if master is not None:
        inherited = [name for name, _ in ORIGINAL_COLUMNS] + [name for name, _ in COMPOSITE_KEYS]
        matched = master.select(F.col("ID").alias("_mid"), F.col("EntityId").alias("_mE"), *[F.col(c).alias(f"_m_{c}") for c in inherited])
        pairs = rule_keys(records, ["row_id"]).join(
            rule_keys(master.withColumnRenamed("ID", "_mid"), ["_mid"]), RULE_KEY
        ).select("row_id", "rule_no", "_mid")
        versions = records.join(pairs, "row_id").join(matched, "_mid").select(
            F.col("row_id").cast("long").alias("ID"),
            *[F.col(c) for c in ATTRIBUTE_FIELDS],
            F.col("_mE").cast("long").alias("RelatedID"),
            F.col("_mE").cast("long").alias("EntityId"),
            *[F.col(f"_m_{c}").alias(c) for c in inherited],
            *_stamps(F.col("batch")),
            F.lit("0").alias("CompareStatus"),
            F.col("load_seq").cast("long").alias("load_seq"),
            F.struct(F.col("row_id").alias("p"), F.lit(0).alias("kind"), F.col("rule_no").cast("int").alias("rule_no"),
                     F.col("_mid").cast("long").alias("m")).alias("_order"),
        )
        rows = roots.unionByName(versions.select(*roots.columns))
    numbered = with_positions(rows, [F.col("_order")], "_new_id", start=first_id)
    return numbered.withColumn("ID", F.col("_new_id")).withColumn(
        "EntityId", F.when(F.col("RelatedID") == -1, F.col("_new_id")).otherwise(F.col("EntityId"))
    ).select(*MASTER_COLUMNS)
