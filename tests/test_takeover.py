"""Labels of an acquired brand are loaded once, whole, whatever the order and number of deliveries."""

import datetime as dt
from linkwise.streaming.takeover import complete_files


def test_labels_wait_for_whole_files(spark):
    """Made-up manifest and deliveries: a short file, one that comes again whole, a missing one, an unknown one."""
    manifest = [("a", "a1", 3), ("a", "a2", 1), ("a", "a2", 1), ("b", "b1", 2), ("b", "b2", 2), ("c", "c1", 5)]
    day = [dt.datetime(2024, 5, n) for n in range(1, 9)]
    deliveries = [("a1", day[0], 2), ("a1", day[3], 3), ("a1", day[5], 4), ("a2", day[1], 1), ("b1", day[1], 9), ("c1", day[2], 4), ("x", day[2], 9)]
    got = complete_files(
        spark.createDataFrame(deliveries, "source_file string, landed_at timestamp, landed_lines long"),
        spark.createDataFrame(manifest, "batch string, source_file string, lines long"),
    )
    assert sorted(map(tuple, got.collect())) == [("a", "a1", day[3], day[3]), ("a", "a2", day[1], day[3])]
