"""Resolution semantics on small hand-built loads, properties, and replay safety."""

import datetime as dt

from pyspark.sql import functions as F

from linkwise.operators import resolve
from linkwise.operators.loads import sequence_loads
from linkwise.operators.rules import RULE_KEY
from linkwise.plans.resolution import new_store, resolve_loads_into, resolve_pending
from linkwise.schemas import FEED_COLUMNS, LANDED_FIELDS
from linkwise.sources.tables import read_phone_plan
from conftest import data_dir

FEED_DDL = ", ".join(f"{c} string" for c in LANDED_FIELDS) + ", source_file string, landed_at timestamp"


def feed_rows(spark, rows):
    """Build landed lines from dicts; unspecified fields are null.  The people are made up for the test."""
    out = []
    for r in rows:
        out.append(tuple(r.get(c) for c in LANDED_FIELDS) + (r["source_file"], r["landed_at"]))
    return spark.createDataFrame(out, FEED_DDL).select(*FEED_COLUMNS)


def line(batch, landed, file, id, first_name, username, ip, dob=None, postcode=None, **extra):
    return dict(id=id, first_name=first_name, username=username, ip_address=ip, DOB=dob, Postcode=postcode,
                batch=batch, source_file=file, landed_at=landed, **extra)


A, B, C = "2024_01_01_00_00_00", "2024_01_02_00_00_00", "2024_01_03_00_00_00"
TA, TB, TC = dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 2, 0, 1), dt.datetime(2024, 1, 3, 0, 1)

LINEAGE_LINES = [
    line(A, TA, "a.csv", "1", "Ann", "ann1", "10.0.0.1", "1980-01-01", "AB1"),
    line(A, TA, "a.csv", "2", "Bob", "bob2", "10.0.0.2", "1975-05-05", "CD2"),
    line(A, TA, "a.csv", "3", "Ann", "ann1", "10.0.0.3"),
    line(B, TB, "b.csv", "1", "Ann", "annk", "10.0.0.1", "1975-05-05", "CD2"),
    line(B, TB, "b.csv", "2", "Ann", "other", "10.0.0.9"),
    line(B, TB, "b.csv", "3", "bob", "bob2", "10.0.0.2"),
    line(C, TC, "c.csv", "1", "Ann", "annk", "10.0.0.7"),
]

EXPECTED_LINEAGE = {
    0: (-1, 0), 1: (-1, 1), 2: (-1, 2),   # empty master; no matching within a load
    3: (0, 0),                            # rule 1 to entity 0 beats rule 5 to entity 1
    4: (-1, 4),                           # nulls never match
    5: (-1, 5),                           # comparison is case-sensitive
    6: (0, 0),                            # rule 2 to the version row written for load B
}


def _resolve(spark, feed, **kw):
    store = new_store(spark, "test")
    resolve_pending(store, feed, read_phone_plan(spark, data_dir()), **kw)
    return store


def test_lineage_all_loads_at_once(spark):
    store = _resolve(spark, feed_rows(spark, LINEAGE_LINES))
    got = {r.ID: (r.RelatedID, r.EntityId) for r in store.master().collect()}
    assert got == EXPECTED_LINEAGE
    rows = {r.ID: r for r in store.master().collect()}
    assert rows[3].OriginalPostcode == "AB1" and rows[6].OriginalPostcode == "AB1"
    assert rows[3].CompareStatus == "0" and rows[0].CompareStatus is None
    assert rows[3].Firstname_Postcode == "Ann_CD2"
    assert rows[3].Load_date == "01-02-2024 00:00:00"
    assert [r.batch for r in store.ledger().orderBy("load_seq").collect()] == [A, B, C]


def test_lineage_one_load_at_a_time_equals_all_at_once(spark):
    feed = feed_rows(spark, LINEAGE_LINES)
    plan = read_phone_plan(spark, data_dir())
    store = new_store(spark, "test")
    for _ in range(3):
        resolve_pending(store, feed, plan, only_first=1)
    got = {r.ID: (r.RelatedID, r.EntityId) for r in store.master().collect()}
    assert got == EXPECTED_LINEAGE


def test_replay_and_redelivery_change_nothing(spark):
    lines = LINEAGE_LINES + [dict(l, source_file="b-again.csv", landed_at=dt.datetime(2024, 1, 9)) for l in LINEAGE_LINES if l["batch"] == B]
    feed = feed_rows(spark, lines)
    plan = read_phone_plan(spark, data_dir())
    store = new_store(spark, "test")
    resolve_pending(store, feed, plan)
    before = sorted(map(tuple, store.master().collect()))
    resolve_pending(store, feed, plan)   # nothing pending: no change
    assert sorted(map(tuple, store.master().collect())) == before
    assert store.ledger().count() == 3


def test_crash_before_ledger_then_retry(spark):
    feed = feed_rows(spark, LINEAGE_LINES)
    plan = read_phone_plan(spark, data_dir())
    store = new_store(spark, "test")
    loads = sequence_loads(feed)

    def crash():
        raise RuntimeError("simulated failure between the table writes and the ledger write")

    try:
        resolve_loads_into(store, feed, plan, loads, before_ledger=crash)
    except RuntimeError:
        pass
    assert store.master().count() == 0          # uncommitted partitions are invisible
    resolve_pending(store, feed, plan)           # retry rewrites the same partitions
    got = {r.ID: (r.RelatedID, r.EntityId) for r in store.master().collect()}
    assert got == EXPECTED_LINEAGE
    assert store.staging().count() == len(LINEAGE_LINES)


def test_bad_ids_are_rejected_not_fatal(spark):
    lines = LINEAGE_LINES[:3] + [line(A, TA, "a.csv", "x", "Zed", "zed", "10.9.9.9"), line(A, TA, "a.csv", None, "Yan", "yan", "10.9.9.8")]
    store = _resolve(spark, feed_rows(spark, lines))
    assert store.master().count() == 3


def test_master_laws_on_feed(spark):
    store = _resolve(spark, spark.read.parquet(f"{data_dir()}/customer_feed.parquet"))
    master = store.master()
    n = master.count()
    assert master.select("ID").distinct().count() == n
    assert master.agg(F.min("ID"), F.max("ID")).first() == (0, n - 1)
    roots = master.where("RelatedID = -1").select(F.col("ID").alias("root"))
    versions = master.where("RelatedID != -1")
    assert versions.join(roots, versions["EntityId"] == roots["root"], "left_anti").count() == 0
    assert versions.where("RelatedID != EntityId OR CompareStatus != '0' OR ID < EntityId").count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    feed = spark.read.parquet(f"{data_dir()}/customer_feed.parquet")
    a = _resolve(spark, feed).master()
    b = _resolve(spark, feed.repartition(13, "Postcode")).master()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reference_row_shapes(spark):
    from linkwise.plans.resolution import resolve_reference_pending

    feed = feed_rows(spark, [l for l in LINEAGE_LINES if l["batch"] in (A, B)])
    store = new_store(spark, "test")
    resolve_reference_pending(store, feed, read_phone_plan(spark, data_dir()))
    rows = sorted(store.master().collect(), key=lambda r: r.ID)
    assert [r.ID for r in rows] == list(range(8))
    # Load A: three roots.  Load B, record 1: rule 1 pair with row 0, rule 5 pair with row 1, then its root;
    # records 2 and 3 match nothing and get roots only.
    assert [(r.RelatedID, r.EntityId) for r in rows] == [(-1, 0), (-1, 1), (-1, 2), (0, 0), (1, 1), (-1, 5), (-1, 6), (-1, 7)]
    assert rows[3].Firstname_Postcode == "Ann_AB1"          # inherited from the matched row
    assert rows[5].Firstname_Postcode == "Ann_CD2"          # the root's own keys


def test_four_of_five_links_what_exact_rules_miss(spark):
    # Made-up people: the later record agrees on first name, last name, DOB and email, but on none of the exact rules.
    lines = [
        line(A, TA, "a.csv", "1", "Cy", "cy1", "10.1.1.1", "1990-02-02", "ZZ1", last_name="Ng", email="cy@ng.io"),
        line(B, TB, "b.csv", "2", "Cy", "cy2", "10.1.1.2", "1990-02-02", "YY2", last_name="Ng", email="cy@ng.io"),
    ]
    feed = feed_rows(spark, lines)
    plain = {r.ID: (r.RelatedID, r.EntityId) for r in _resolve(spark, feed).master().collect()}
    with_rule9 = {r.ID: (r.RelatedID, r.EntityId) for r in _resolve(spark, feed, four_of_five=True).master().collect()}
    assert plain == {0: (-1, 0), 1: (-1, 1)}
    assert with_rule9 == {0: (-1, 0), 1: (0, 0)}


def test_nodes_with_settled_entities_are_linked_once(spark, monkeypatch):
    # Made-up customers: 40 return in every load under the same name and address; one changes names, so that its rows link in a chain.
    rows = [(load * 100 + i, load, f"N{i}", f"10.0.0.{i}", f"u{i}") for load in range(8) for i in range(40)]
    rows += [(load * 100 + 99, load, "Chain", f"10.1.{load // 2}.0", f"c{(load + 1) // 2}") for load in range(8)]
    records = spark.createDataFrame(rows, "row_id long, load_seq long, first_name string, ip_address string, username string")
    for column in ("last_name", "DOB", "City", "Postcode", "Address1", "MobilePhone"):
        records = records.withColumn(column, F.lit(None).cast("string"))
    written, cut = {}, resolve.cut_lineage

    def watched(df, name):
        table = cut(df, name)
        written[name] = written.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(resolve, "cut_lineage", watched)
    links = {r.row_id: (r.EntityId, r.matched_id) for r in resolve.link_records(records).collect()}
    expected = {load * 100 + i: (i, i) for load in range(1, 8) for i in range(40)}
    assert links == expected | {load * 100 + 99: (99, load * 100 - 1) for load in range(1, 8)}
    assert written.get("settled", 0) + written.get("round", 0) < 2 * written["nodes"]


def test_key_index_takes_shared_keys_from_the_root_alone(spark):
    master = _resolve(spark, feed_rows(spark, LINEAGE_LINES + [dict(LINEAGE_LINES[0], batch=C, source_file="c.csv", landed_at=TC)])).master()
    every = resolve.rule_keys(master, ["ID", "EntityId"])
    leading = resolve.leading_keys(master)
    # The returning record shares first name and postcode, and birth date and postcode, with its root.
    assert every.count() - leading.count() == 2
    best = every.groupBy(*RULE_KEY).agg(F.min(F.struct(F.col("EntityId").alias("E"), F.col("ID").alias("M"))).alias("m_best"))
    index = resolve.master_key_index(master)
    assert sorted(map(tuple, index.collect())) == sorted(map(tuple, best.select(*index.columns).collect()))


def test_links_without_each_rule_come_from_one_key_lookup(spark):
    # Made-up customers: the second row agrees with the first under rules 1 and 2, the third under rule 2 alone.
    rows = [(0, 1, "Ann", "10.0.0.1", "ann"), (1, 2, "Ann", "10.0.0.1", "ann"), (2, 3, "Ann", "10.0.0.3", "ann")]
    records = spark.createDataFrame(rows, "row_id long, load_seq long, first_name string, ip_address string, username string")
    for column in ("last_name", "DOB", "City", "Postcode", "Address1", "MobilePhone"):
        records = records.withColumn(column, F.lit(None).cast("string"))
    holders = resolve.holders_without_each_rule(resolve.key_holders(records, None), 3)
    links = sorted((r.row_id % 3, r.row_id // 3, r.rule_no, r.EntityId // 3) for r in resolve.link_records(records, holders=holders).collect())
    assert links == [(0, 1, 1, 0), (0, 2, 2, 0), (1, 1, 2, 0), (1, 2, 2, 0), (2, 1, 1, 0)]
