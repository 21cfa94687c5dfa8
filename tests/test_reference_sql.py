"""Each job compared with its reference SQL, run by DuckDB over the same tables."""

import pytest

from conftest import data_dir
from helpers import assert_same_rows
from linkwise.plans import  matching, resolution


def test_assigned_ids_are_those_of_the_master(spark, tmp_path):
    folder = data_dir("sf0.001")
    matching.assign_ids(spark, folder).write.parquet(f"{tmp_path}/ids")
    got = spark.read.parquet(f"{tmp_path}/ids").toPandas()
    expected = resolution.standing_store(spark, folder).staging_with_ids().select("batch", "id", "master_id").toPandas()
    assert sorted(got["master_id"]) == list(range(len(got)))
    assert_same_rows(got, expected)
