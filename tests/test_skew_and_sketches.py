"""A key shared by a third of all records, and the error bounds of the sketch-based reports."""

import datetime as dt
import tempfile

import duckdb

from conftest import data_dir
from helpers import assert_same_rows, duckdb_over
from linkwise.plans import entities, feed, reference_sql as R
from linkwise.plans.resolution import resolve_all_batches
from linkwise.schemas import FEED_COLUMNS, LANDED_FIELDS


def _hot_feed_rows(n_labels=6, per_label=60):
    """Made-up customers: one third carry the same placeholder birth date and postcode."""
    rows = []
    for lab in range(n_labels):
        label = f"2024_02_{lab + 1:02d}_00_00_00"
        landed = dt.datetime(2024, 2, lab + 1, 0, 5)
        for i in range(per_label):
            person = (lab * 7 + i) % 150
            hot = i % 3 == 0
            row = {c: None for c in LANDED_FIELDS}
            row.update(
                id=str(person), Userid=str(1000 + person), first_name=f"N{person % 40}", last_name=f"L{person}",
                username=f"u{person}" if lab % 2 == 0 else f"u{person}x", ip_address=f"10.0.{lab}.{i}",
                DOB="1900-01-01" if hot else f"1980-01-{(person % 28) + 1:02d}",
                Postcode="00000" if hot else f"P{person % 90}", Address1=f"{person % 60} High St", City=f"C{person % 9}",
                Country="US", MobilePhone=f"202555{person:04d}", email=f"p{person}@example.com", batch=label,
            )
            rows.append(tuple(row[c] for c in LANDED_FIELDS) + (f"f{lab}.csv", landed))
    return rows


def test_hot_placeholder_key_resolves_like_reference(spark):
    folder = tempfile.mkdtemp(prefix="linkwise-hot-")
    ddl = ", ".join(f"{c} string" for c in LANDED_FIELDS) + ", source_file string, landed_at timestamp"
    spark.createDataFrame(_hot_feed_rows(), ddl).select(*FEED_COLUMNS).write.parquet(f"{folder}/customer_feed.parquet")
    spark.read.parquet(f"{data_dir()}/phone_plan.parquet").write.parquet(f"{folder}/phone_plan.parquet")
    spark.createDataFrame([], "batch string").write.parquet(f"{folder}/batch_tracker.parquet")
    got = resolve_all_batches(spark, folder).toPandas()
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("customer_feed", "batch_tracker", "phone_plan"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert_same_rows(got, con.sql(R.RESOLVED_MASTER_SQL).df())


def test_distinct_people_estimates_within_bounds(spark):
    est = entities.approx_distinct_people_by_batch(spark, data_dir()).toPandas().set_index("batch")
    exact = duckdb_over(data_dir()).sql(R.STAGING_SQL.replace(
        "SELECT id, Userid", "SELECT batch, count(DISTINCT CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND DOB IS NOT NULL THEN (first_name, last_name, DOB) END) AS people, count(DISTINCT email) AS emails FROM (SELECT id, Userid"
    ).rstrip() + ") GROUP BY batch").df().set_index("batch")
    # Within 2% in at least 95% of rows, and never off by more than 5%.
    for est_col, exact_col in (("est_people", "people"), ("est_emails", "emails")):
        errors = [abs(est.loc[label, est_col] - row[exact_col]) / max(row[exact_col], 1) for label, row in exact.iterrows()]
        assert max(errors) <= 0.05
        assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors) or len(errors) < 20


def test_column_cardinality_within_bounds(spark):
    est = feed.approx_column_cardinality(spark, data_dir()).toPandas().set_index("column_name")
    exact = duckdb_over(data_dir()).sql(R.COLUMN_PROFILE_SQL).df().set_index("column_name")
    for name, row in exact.iterrows():
        assert abs(est.loc[name, "est_distinct"] - row["distinct_values"]) <= 0.02 * max(row["distinct_values"], 1)


def test_heavy_hitters_cover_threshold(spark):
    got = entities.approx_hot_match_keys(spark, data_dir()).toPandas()
    hot = entities.hot_match_keys(spark, data_dir(), top=1).toPandas()
    listed = {(r.rule_no, tuple(r.key_parts)) for r in got.itertuples()}
    for r in hot.itertuples():
        assert (r.rule_no, tuple(r.key_parts)) in listed
