"""Landing of fetched files and loading of files without quoting, on made-up records."""

import datetime as dt

from conftest import data_dir
from linkwise.plans import intake
from linkwise.schemas import FEED_COLUMNS, LANDED_FIELDS, RECORD_FIELDS
from linkwise.session import work_dir
from linkwise.sources.tables import read_feed
from linkwise.sources.unquoted import HEADER, land_unquoted, parse_unquoted


def _feed(spark, records):
    """Feed lines from (id, username, address, file, time); the other fields are null."""
    rows = []
    for i, user, address, file, at in records:
        values = {"id": i, "username": user, "Address1": address, "batch": "2024_01_01_00_00_00", "source_file": file, "landed_at": at}
        rows.append(tuple(values.get(c) for c in FEED_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in FEED_COLUMNS))


def test_fetches_keep_their_values_and_get_the_label_of_their_time(spark):
    out = intake.land_fetched_csv(spark, data_dir())
    feed = read_feed(spark, data_dir())
    kept = [*RECORD_FIELDS, "source_file"]
    assert out.select(*kept).exceptAll(feed.select(*kept)).isEmpty() and out.count() == feed.count()
    labels = {r.source_file: r.batch for r in out.select("source_file", "batch").distinct().collect()}
    times = feed.groupBy("source_file").agg({"landed_at": "min"}).toPandas().set_index("source_file").iloc[:, 0]
    assert labels == {f: t.strftime("%Y_%m_%d_%H_%M_%S") for f, t in times.items()}


def test_unquoted_lines_are_judged_one_by_one(spark):
    at = dt.datetime(2024, 1, 1)
    feed = _feed(spark, [
        (" 7 ", 'a"b\\', " 1 High St ", "a.csv", at),
        ("8", "comma", "Flat 1, High St", "a.csv", at),
        ("x9", "bad id", "1 High St", "a.csv", at),
        ("10", "split", "1 High\r\nSt", "b.csv", at),
        (None, None, None, "b.csv", at),
    ])
    folder = work_dir(spark, "unquoted")
    land_unquoted(feed, folder)
    lines = parse_unquoted(spark, folder).collect()
    assert sorted((r.source_file, r.reason or "") for r in lines) == [
        ("a.csv", ""), ("a.csv", "fields"), ("a.csv", "id"), ("b.csv", "fields"), ("b.csv", "fields"), ("b.csv", "id")]
    good = next(r for r in lines if r.reason is None)
    assert (good.id, good.username, good.Address1, good.City) == (7, 'a"b\\', " 1 High St ", None)
    assert all(r[c] is None for r in lines if r.reason for c in LANDED_FIELDS)
    texts = spark.read.text(f"{folder}/source_file=a.csv", wholetext=True).collect()
    assert [t.value.split("\n")[0] for t in texts] == [HEADER]
