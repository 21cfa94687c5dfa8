"""Key index, rule impact, exclusion alerts and customer payments against plain computations over the smallest tables."""

from collections import defaultdict

import pytest
from conftest import data_dir
from linkwise.operators.rules import EXACT_RULES
from linkwise.plans import entities, resolution


@pytest.fixture(scope="module")
def store(spark):
    return resolution.standing_store(spark, data_dir())


def rule_key(row, columns):
    parts = tuple(row[c] for c in columns)
    return None if None in parts else parts


def test_stored_index_is_that_of_the_final_master(spark, store):
    best = {}
    for r in store.master().collect():
        for rule_no, columns in EXACT_RULES:
            if key := rule_key(r, columns):
                best[rule_no, key] = min(best.get((rule_no, key), (r["EntityId"], r["ID"])), (r["EntityId"], r["ID"]))
    found = resolution.stored_key_index(spark, data_dir()).collect()
    assert {(r["rule_no"], tuple(r["key_parts"])): (r["entity_id"], r["matched_id"]) for r in found} == best
    assert len(found) == len(best)


def test_a_small_load_reads_the_index_without_dealing_it_out(spark, store):
    """The keys of the load are sent to the index; only what they meet there is shuffled."""
    from linkwise.operators.rules import RULE_KEY, rule_keys
    from linkwise.session import cut_lineage

    load = cut_lineage(rule_keys(store.staging().where("load_seq = 2"), []).distinct())
    text = store.keys().join(load, RULE_KEY, "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in text
    assert "hashpartitioning(rule_no" not in text


def test_the_index_of_a_load_is_written_without_a_shuffle(spark):
    """Rows of one key need not meet: whoever reads the index takes the least of them."""
    from linkwise.schemas import MASTER_SCHEMA
    from linkwise.sources.store import KEYS_SCHEMA, TableStore
    from linkwise.session import work_dir
    from linkwise.operators.resolve import key_entries

    row = dict.fromkeys(MASTER_SCHEMA.fieldNames()) | {"RelatedID": -1, "first_name": "Ann", "Postcode": "AB1", "load_seq": 1}
    master = spark.createDataFrame([row | {"ID": i, "EntityId": i} for i in (4, 3, 9)], MASTER_SCHEMA)
    entries = key_entries(master)
    assert "Exchange" not in entries._jdf.queryExecution().executedPlan().toString()
    assert {f.name for f in KEYS_SCHEMA} == set(entries.columns)
    store = TableStore(spark, work_dir(spark, "index"))
    nothing = {name: getattr(store, name)() for name in ("staging_with_ids", "links", "files")}
    loads = spark.createDataFrame([("a", None, 1)], "batch string, first_landed_at timestamp, load_seq long")
    store.write_loads(loads, master, nothing["staging_with_ids"], nothing["links"], nothing["files"])
    assert [(r["rule_no"], r["k1"], r["k2"], tuple(r["m_best"])) for r in store.best_keys().collect()] == [(4, "Ann", "AB1", (3, 3))]


def test_rule_impact_equals_nine_sequential_rebuilds(spark, store):
    loads = defaultdict(list)
    for r in sorted(store.staging_with_ids().collect(), key=lambda r: r["master_id"]):
        loads[r["load_seq"]].append(r)
    expected = []
    for dropped in range(9):
        index, entity = {}, {}
        for _, load in sorted(loads.items()):
            for r in load:
                met = [index[k] for k in ((n, rule_key(r, c)) for n, c in EXACT_RULES if n != dropped) if k in index]
                entity[r["master_id"]] = met[0] if met else r["master_id"]
            for r in load:
                for k in ((n, rule_key(r, c)) for n, c in EXACT_RULES):
                    if k[1]:
                        index[k] = min(index.get(k, entity[r["master_id"]]), entity[r["master_id"]])
        of_account, of_entity = defaultdict(set), defaultdict(set)
        for r in (r for load in loads.values() for r in load if r["Userid"] is not None):
            of_account[r["Userid"]].add(entity[r["master_id"]])
            of_entity[entity[r["master_id"]]].add(r["Userid"])
        roots = sum(k == v for k, v in entity.items())
        expected.append((dropped, roots, len(entity) - roots, *(sum(len(x) > 1 for x in of.values()) for of in (of_account, of_entity))))
    assert sorted(map(tuple, entities.rule_impact(spark, data_dir(), store).collect())) == expected
