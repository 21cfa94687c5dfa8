"""Laws that split the landed feed: accepted plus rejected lines, new plus seen labels."""

from conftest import data_dir
from linkwise.plans import feed
from linkwise.sources.tables import read_feed


def test_accepted_and_rejected_lines_make_the_feed(spark):
    lines = read_feed(spark, data_dir("odd"))
    accepted = feed.ingest_landed_csv(spark, data_dir("odd")).count()
    rejected = feed.quarantine_bad_ids(spark, data_dir("odd"))
    assert accepted + rejected.count() == lines.count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"missing", "malformed", "out_of_range"}


def test_new_and_seen_label_lines_make_the_feed(spark):
    lines = read_feed(spark, data_dir("odd"))
    fresh = feed.filter_new_batches(spark, data_dir("odd"))
    seen = lines.join(feed.seen_batches(spark, data_dir("odd")), "batch", "left_semi")
    assert fresh.count() + seen.count() == lines.count()
    assert fresh.join(seen.select("batch").distinct(), "batch", "left_semi").count() == 0
