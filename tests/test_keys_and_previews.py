"""Key checks that find planted faults, and the small ordered previews."""

from __future__ import annotations

from velostar.operators.keys import key_violations
from velostar.operators.profiling import preview, station_preview


def test_null_and_repeated_keys_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "a")], "n int, s string")
    single = key_violations(rows, "t", ["n"]).first()
    assert (single.null_keys, single.duplicate_keys, single.row_count) == (1, 2, 5)
    double = key_violations(rows, "t", ["n", "s"]).first()
    assert (double.key_columns, double.null_keys, double.duplicate_keys) == ("n,s", 2, 1)
    empty = key_violations(rows.limit(0), "t", ["n"]).first()
    assert (empty.null_keys, empty.duplicate_keys, empty.row_count) == (0, 0, 0)


def test_previews_are_ordered(spark):
    stations = spark.createDataFrame(
        [("3", None), ("2", "Oak St"), ("1", "Oak St"), ("4", "Elm St")], "station_id string, station_name string"
    )
    assert [r.station_id for r in station_preview(stations).collect()] == ["4", "1", "2", "3"]
    assert [r.station_id for r in station_preview(stations, k=2).collect()] == ["4", "1"]
    assert [r.station_id for r in preview(stations, ["station_id"], n=3).collect()] == ["1", "2", "3"]
