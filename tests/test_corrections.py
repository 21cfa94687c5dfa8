"""Reviewed links and withdrawn labels, compared with plain Python over the same master."""

import datetime as dt

import pytest
from conftest import data_dir

from linkwise.operators.rules import EXACT_RULES
from linkwise.plans import corrections, resolution
from linkwise.plans.resolution import new_store, resolve_pending
from linkwise.sources.tables import read_feed, read_phone_plan, read_table


@pytest.fixture(scope="module")
def store(spark):
    return resolution.standing_store(spark, data_dir())


def regrouped(accounts, links, reviews):
    """``(customer_id, accounts, disputed)`` of each account."""
    oldest = dt.datetime.min
    latest = {}
    for number, a, b, verdict, at in reviews:
        if verdict in ("same", "different") and a != b and {a, b} <= accounts:
            pair = (min(a, b), max(a, b))
            latest[pair] = max(latest.get(pair, (oldest, -1, "")), (at or oldest, number, verdict))
    verdicts = {pair: v for pair, (_, _, v) in latest.items()}
    edges = {(min(a, b), max(a, b)) for a, b in links} | set(verdicts)
    edges -= {pair for pair, v in verdicts.items() if v == "different"}
    leader = {a: a for a in accounts}

    def find(a):
        while leader[a] != a:
            a = leader[a]
        return a

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        leader[b] = a
    groups = {a: find(a) for a in accounts}
    size = {c: list(groups.values()).count(c) for c in set(groups.values())}
    disputed = {a for pair, v in verdicts.items() if v == "different" and groups[pair[0]] == groups[pair[1]] for a in pair}
    return {a: (c, size[c], a in disputed) for a, c in groups.items()}


def as_dict(rows):
    return {r["id"]: (r["customer_id"], r["accounts"], r["disputed"]) for r in rows.collect()}


def test_latest_verdict_on_each_pair_stands(spark):
    """Made-up accounts and verdicts: repeated, reversed, undated, unknown and circular ones."""
    day = [dt.datetime(2024, 5, n) for n in range(1, 5)]
    links = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 4), (6, 6), (7, 8)]
    reviews = [
        (1, 1, 2, "different", day[0]), (2, 5, 4, "different", day[1]), (3, 4, 5, "same", day[0]), (4, 8, 7, "same", None),
        (5, 7, 8, "different", None), (6, 9, 6, "same", day[2]), (7, 9, 9, "different", day[2]), (8, 9, 6, "Different", day[3]),
        (9, 1, 99, "same", day[3]), (10, None, 3, "same", day[3]), (6, 9, 6, "same", day[2]), (11, 10, 1, None, day[3]),
    ]
    got = corrections.regroup_accounts(
        spark.createDataFrame([(n,) for n in [*range(1, 11), 1]], "id int"), spark.createDataFrame(links, "a int, b int"),
        spark.createDataFrame(reviews, "review_id long, account_a long, account_b long, verdict string, reviewed_at timestamp"),
    )
    assert as_dict(got) == regrouped(set(range(1, 11)), links, reviews)
    assert as_dict(got)[1] == (1, 3, True)


def test_customers_after_review(spark, store):
    account = {r["master_id"]: r["id"] for r in store.staging_with_ids().collect()}
    links = [(account[r["ID"]], account[r["matched_id"]]) for r in store.links().collect()]
    reviews = [
        (r["review_id"], r["account_a"], r["account_b"], r["verdict"], r["reviewed_at"])
        for r in read_table(spark, data_dir(), "link_reviews").collect()
    ]
    assert as_dict(corrections.apply_link_reviews(spark, data_dir())) == regrouped(set(account.values()), links, reviews)


def relinked(rows):
    """The entity of each row when loads follow each other; rows keep their IDs."""
    index, entity = {}, {}
    for load in sorted({r["load_seq"] for r in rows}):
        mine = [(r["ID"], [(n, *(r[c] for c in columns)) for n, columns in EXACT_RULES if all(r[c] is not None for c in columns)]) for r in rows if r["load_seq"] == load]
        for row, keys in mine:
            entity[row] = next((index[k] for k in keys if k in index), row)
        for row, keys in mine:
            for k in keys:
                index[k] = min(index.get(k, entity[row]), entity[row])
    return entity


@pytest.mark.parametrize("withdrawn", [1, 2])
def test_withdrawn_label_leaves_the_master(spark, store, withdrawn):
    before = store.master().collect()
    after = relinked([r for r in before if r["load_seq"] != withdrawn])
    expected = {r["ID"]: (r["EntityId"], after.get(r["ID"])) for r in before if r["EntityId"] != after.get(r["ID"])}
    got = {r["ID"]: (r["old_entity_id"], r["new_entity_id"]) for r in corrections.withdraw_batch(spark, data_dir(), withdrawn).collect()}
    assert got == expected
    assert {r["ID"] for r in before if r["load_seq"] == withdrawn} <= set(got)


def test_corrected_delivery_of_the_last_label_gets_new_ids(spark, store):
    last, highest = store.high_water()
    corrected = new_store(spark)
    corrections.withdraw_load(store, last, corrected)
    assert corrected.staging().where(f"load_seq = {last}").isEmpty()
    resolve_pending(corrected, read_feed(spark, data_dir()), read_phone_plan(spark, data_dir()))
    old, new = (s.master().where(f"load_seq = {last}").select("ID", "username", "RelatedID").orderBy("ID").collect() for s in (store, corrected))
    assert new[0]["ID"] == highest + 1
    assert [r["username"] for r in new] == [r["username"] for r in old]
    assert [r["RelatedID"] for r in new] == [r["RelatedID"] for r in old]
