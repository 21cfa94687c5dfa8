"""Landing round trips and streaming jobs: exact raw copies, restarts, and stream = batch resolution."""

import pytest
from conftest import data_dir
from linkwise.plans import resolution


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_tables_are_queryable_by_name(spark):
    store = resolution.bootstrap_store(spark, data_dir())
    names = store.register_views(prefix="t_")
    assert names == ["t_master", "t_staging", "t_links", "t_ledger"]
    row = spark.sql("SELECT count(*) AS n, count(DISTINCT EntityId) AS e FROM t_master").first()
    assert row.n == row.e == store.master().count()
    assert spark.sql("SELECT load_seq FROM t_ledger").first().load_seq == 1
