"""Plan checks: matching and cleansing stay equi-joins and JVM expressions; scans prune and push down."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from linkwise.operators.loads import sequence_loads
from linkwise.operators.records import load_lines
from linkwise.operators.cleanse import cleanse
from linkwise.operators import resolve
from linkwise.operators.resolve import best_exact_rule
from linkwise.operators.rules import KEY_COLUMNS
from linkwise.plans import entities, matching
from linkwise.sources.tables import read_feed, read_phone_plan

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_plan_has_no_python_or_nested_loops(spark):
    feed = read_feed(spark, data_dir())
    df = cleanse(load_lines(feed, sequence_loads(feed)).drop("source_file", "landed_at"), read_phone_plan(spark, data_dir()))
    text = plan_text(df)
    assert not any(f in text for f in FORBIDDEN), text


def test_matching_plan_has_no_python_or_nested_loops(spark):
    base, incoming = matching.base_and_incoming(spark, data_dir())
    text = plan_text(matching.rule_pairs(base, incoming)) + plan_text(best_exact_rule(incoming, None))
    assert not any(f in text for f in FORBIDDEN), text


def test_linking_writes_numbers_in_place_of_key_texts(spark, monkeypatch):
    written, cut = [], resolve.cut_lineage

    def watched(df, name):
        written.append(set(df.columns))
        return cut(df, name)

    monkeypatch.setattr(resolve, "cut_lineage", watched)
    _, incoming = matching.base_and_incoming(spark, data_dir())
    resolve.link_records(incoming)
    assert written and not any(columns & set(KEY_COLUMNS) for columns in written)


def test_four_of_five_uses_blocking_equi_joins(spark):
    text = plan_text(matching.match_four_of_five(spark, data_dir()))
    assert not any(f in text for f in FORBIDDEN), text


def test_feed_scan_prunes_columns_and_pushes_filters(spark):
    df = read_feed(spark, data_dir()).where(F.col("batch") == "x").select("batch", "landed_at")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,x)]" in text
    assert "ReadSchema: struct<batch:string,landed_at:timestamp>" in text


@pytest.mark.parametrize("job", ["row_counts", "transitive_entity_clusters", "approx_hot_match_keys", "within_batch_duplicates", "entity_merge_candidates"])
def test_reports_shuffle_digests_of_keys(spark, monkeypatch, job):
    plans = []

    cut = entities.cut_lineage

    def watched(df, name):
        plans.append(plan_text(df))
        return cut(df, name)

    monkeypatch.setattr(entities, "cut_lineage", watched)
    plans.append(plan_text(getattr(entities, job)(spark, data_dir())))
    assert re.search(r"hashpartitioning\([^)]*digest_1", "".join(plans))
