"""Idempotent reloads, all-or-nothing publishing and restartable streams."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from velostar.plans import jobs, storage
from velostar.plans import warehouse as W
from velostar.session import work_root

from builders import (
    ARCHIVE_SCHEMA, GOLDEN_WEATHER, POLL_SCHEMA, RIDE_SCHEMA, golden_rows, golden_source, write_docs, write_rides, write_table,
)


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_reload_month_touches_only_its_file(spark, tmp_path):
    rows = golden_rows("JC-202307-bikeshare-tripdata.csv") + golden_rows("JC-202308-bikeshare-tripdata.csv")
    src = str(tmp_path / "src")
    os.makedirs(src)
    pq.write_table(pa.Table.from_pylist(rows, schema=RIDE_SCHEMA), os.path.join(src, "ride_csv_rows.parquet"))
    full = _multiset(jobs.stage_trips(spark, src))
    first = _multiset(jobs.reload_trip_month(spark, src))
    second = _multiset(jobs.reload_trip_month(spark, src))
    assert first == second and len(first) == 11
    from velostar.plans.staging import read_staged_trips

    assert _multiset(read_staged_trips(spark, work_root(spark, src))) == full


def test_failed_key_check_keeps_published_warehouse(spark, tmp_path, monkeypatch):
    src = golden_source(str(tmp_path / "src"))
    jobs.refresh_warehouse(spark, src).collect()
    work = work_root(spark, src)
    before = W.warehouse_info(spark, work)
    bad = spark.createDataFrame([("fact_trips", "date_sk", 0, 2)],
                                "table_name string, key_columns string, null_keys bigint, duplicate_keys bigint")
    monkeypatch.setattr(W, "check_primary_keys", lambda tables: bad)
    with pytest.raises(W.KeyViolation):
        jobs.refresh_warehouse(spark, src)
    assert W.warehouse_info(spark, work) == before


def _write_parts(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, rows in parts:
        pq.write_table(pa.Table.from_pylist(rows, schema=RIDE_SCHEMA), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_streams_resume_without_loss_or_repeats(spark, tmp_path):
    rows = golden_rows()
    src = str(tmp_path / "src")
    table = os.path.join(src, "ride_csv_rows.parquet")
    write_docs(src, [(1, dt.datetime(2024, 1, 1), GOLDEN_WEATHER)])
    # First run sees two files; the late file arrives before the restart.
    _write_parts(table, [(0, rows[:8]), (1, rows[8:15])])
    first = _multiset(jobs.stream_trip_staging(spark, src))
    jobs.stream_daily_trip_counts(spark, src).collect()
    jobs.stream_hourly_station_starts(spark, src).collect()
    _write_parts(table, [(2, rows[15:]), (3, rows[:4])])
    staged = _multiset(jobs.stream_trip_staging(spark, src))
    batch = _multiset(jobs.stage_trips(spark, src))
    assert len(first) < len(staged) and staged == batch
    daily = {r["date_key"]: r["trips"] for r in jobs.stream_daily_trip_counts(spark, src).collect()}
    expect = {}
    for r in batch:
        expect[r[2].date()] = expect.get(r[2].date(), 0) + 1
    assert daily == expect
    hourly = sum(r["trips"] for r in jobs.stream_hourly_station_starts(spark, src).collect())
    assert hourly == len(batch)
    # Running again with no new input changes nothing.
    assert _multiset(jobs.stream_trip_staging(spark, src)) == staged


def test_incremental_restaging_touches_only_changed_files(spark, tmp_path):
    from velostar.plans import staging, storage

    july = golden_rows("JC-202307-bikeshare-tripdata.csv")
    august = golden_rows("JC-202308-bikeshare-tripdata.csv")
    src = str(tmp_path / "src")
    table = os.path.join(src, "ride_csv_rows.parquet")
    _write_parts(table, [(0, july), (1, august)])
    work = work_root(spark, src)
    staging.current_staged_trips(spark, src, work).collect()
    before = storage.split_table_info(spark, f"{work}/staged_trips")["parts"]

    # August is republished without its first ride, and September arrives.
    september = golden_rows("JC-202309-bikeshare-tripdata.csv")
    _write_parts(table, [(1, august[1:]), (2, september)])
    current = _multiset(staging.current_staged_trips(spark, src, work))
    after = storage.split_table_info(spark, f"{work}/staged_trips")["parts"]
    assert after["JC-202307-bikeshare-tripdata.csv"] == before["JC-202307-bikeshare-tripdata.csv"]
    assert after["JC-202308-bikeshare-tripdata.csv"] != before["JC-202308-bikeshare-tripdata.csv"]
    assert current == _multiset(jobs.stage_trips(spark, src))
    assert len(current) == 11 + 10 + 11


def test_failure_while_writing_keeps_published_warehouse(spark, tmp_path, monkeypatch):
    src = golden_source(str(tmp_path / "src"))
    jobs.refresh_warehouse(spark, src).collect()
    work = work_root(spark, src)
    before = W.warehouse_info(spark, work)

    def broken(trips, dims):
        raise RuntimeError("lost the cluster while building the fact")

    monkeypatch.setattr(W, "fact_trips", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_warehouse(spark, src)
    assert W.warehouse_info(spark, work) == before
    assert jobs.build_fact_trips(spark, src).count() == 6


def _zipped(rows):
    """A monthly archive holding the given rides."""
    text = io.StringIO()
    writer = csv.DictWriter(text, [c for c in rows[0] if c != "source_file"], extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("rides.csv", text.getvalue())
    return out.getvalue()


def _land(folder, contents):
    rows = [{"path": f"/landed/{i}.zip", "url": f"https://rides.invalid/{i}", "landed_at": dt.datetime(2024, 1, 1),
             "length": len(c), "content": c} for i, c in enumerate(contents)]
    write_table(folder, "ride_archives", rows, ARCHIVE_SCHEMA)


def test_archives_and_monthly_files_share_one_warehouse(spark, tmp_path):
    rows = golden_rows()
    apart, together = str(tmp_path / "apart"), str(tmp_path / "together")
    for folder, monthly in ((apart, rows[:4]), (together, rows)):
        write_rides(folder, monthly)
        write_docs(folder, [(1, dt.datetime(2024, 1, 1), GOLDEN_WEATHER)])
    # The last archive is cut off, made up for the test.
    whole = _zipped(rows[4:])
    _land(apart, [whole, whole[:40]])
    alone = _multiset(jobs.build_fact_trips(spark, apart))
    want = _multiset(jobs.build_fact_trips(spark, together))
    for _ in range(2):  # loading again counts no ride twice
        assert _multiset(jobs.load_archives_into_warehouse(spark, apart)) == want != alone
    assert _multiset(jobs.build_fact_trips(spark, apart)) == alone
    unreadable = storage.read_current(spark, f"{work_root(spark, apart)}/unreadable_archives")
    assert [r.path for r in unreadable.collect()] == ["/landed/1.zip"]
    # Without readable archives only the monthly rides are left.
    _land(apart, [b"no archive"])
    assert _multiset(jobs.load_archives_into_warehouse(spark, apart)) == alone


def test_repeated_weather_date_blocks_both_warehouses(spark, tmp_path):
    src = golden_source(str(tmp_path / "src"))
    _land(src, [_zipped(golden_rows())])
    jobs.refresh_warehouse(spark, src).collect()
    both = _multiset(jobs.load_archives_into_warehouse(spark, src))
    work = work_root(spark, src)
    roots = [f"{work}/{name}" for name in ("warehouse", "warehouse_with_archives")]
    before = [storage.current_info(spark, root) for root in roots]
    # One day written in two ways, made up for the test, gives the weather dimension the same key twice.
    twice = {"daily": {**{k: v[:2] for k, v in GOLDEN_WEATHER["daily"].items()}, "time": ["2023-07-01", "2023-7-1"]}}
    write_docs(src, [(1, dt.datetime(2024, 1, 1), twice)])
    for job in (jobs.refresh_warehouse, jobs.load_archives_into_warehouse):
        with pytest.raises(W.KeyViolation, match="dim_weather"):
            job(spark, src)
    assert [storage.current_info(spark, root) for root in roots] == before
    assert _multiset(spark.read.parquet(f"{before[1]['folder']}/fact_trips")) == both


def test_rejected_polls_are_kept_once_across_restarts(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    good = '{"current_weather": {"time": "2024-01-01T00:00", "temperature": 1.0}}'
    # Made-up responses, some of them damaged.
    bodies = {1: (200, good), 2: (502, "<html>"), 3: (200, good[:30]), 4: (200, good + " x"), 5: (200, '{"error": true}'),
              6: (200, "null"), 7: (429, good), 8: (200, '{"current_weather": {"time": 5}}')}
    reasons = {2: "status", 3: "not_json", 4: "not_json", 5: "no_observation", 6: "no_observation", 7: "status", 8: "no_observation"}

    def land(name, ids):
        rows = [{"poll_id": i, "polled_at": day, "landed_at": day, "http_status": bodies[i][0], "body": bodies[i][1]} for i in ids]
        os.makedirs(tmp_path / "weather_polls.parquet", exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema=POLL_SCHEMA), tmp_path / "weather_polls.parquet" / name)

    src = str(tmp_path)
    land("a.parquet", [1, 2, 3, 3, 5])
    first = {r.poll_id: r.reason for r in jobs.stream_poll_quarantine(spark, src).collect()}
    assert first == {i: reasons[i] for i in (2, 3, 5)}
    land("b.parquet", [2, 4, 6, 1, 7, 7, 8])
    for _ in range(2):
        rows = jobs.stream_poll_quarantine(spark, src).collect()
        assert {r.poll_id: r.reason for r in rows} == reasons and len(rows) == len(reasons)
    kept = {r.poll_id for r in jobs.parse_current_weather(spark, src).collect()}
    assert kept | set(reasons) == set(bodies) and not kept & set(reasons)


def test_a_new_month_reads_no_rows_of_the_others(spark, tmp_path, monkeypatch):
    from velostar.plans import staging

    months = [golden_rows(f"JC-2023{m:02d}-bikeshare-tripdata.csv") for m in (7, 8, 9)]
    src = str(tmp_path / "a source")
    table = os.path.join(src, "ride_csv_rows.parquet")
    _write_parts(table, [(0, months[0]), (1, months[1])])
    work = work_root(spark, src)
    staging.current_staged_trips(spark, src, work)
    read = []
    rides_in = staging._rides_in
    monkeypatch.setattr(staging, "_rides_in", lambda spark, folder, files: read.extend(files) or rides_in(spark, folder, files))
    _write_parts(table, [(2, months[2])])
    assert staging.current_staged_trips(spark, src, work).count() == 33
    assert {f.rsplit("/", 1)[1] for f in read} == {"part-002.parquet"}
    # The same rows in another file are no change; a month spread over two files is restaged from both.
    read.clear()
    os.replace(os.path.join(table, "part-000.parquet"), os.path.join(table, "part-009.parquet"))
    assert staging.current_staged_trips(spark, src, work).count() == 33
    _write_parts(table, [(5, months[1])])
    assert staging.current_staged_trips(spark, src, work).count() == 44
    assert {f.rsplit("/", 1)[1] for f in read} == {"part-009.parquet", "part-001.parquet", "part-005.parquet"}
    assert _multiset(staging.read_staged_trips(spark, work)) == _multiset(jobs.stage_trips(spark, src))


def test_polls_are_appended_once(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)

    def land(ids):  # made-up responses, every third one failed
        rows = [{"poll_id": i, "polled_at": day, "landed_at": day, "http_status": 502 if i % 3 == 0 else 200,
                 "body": json.dumps({"current_weather": {"time": f"2024-01-01T00:{i:02d}", "temperature": i}})} for i in ids]
        write_table(str(tmp_path), "weather_polls", rows, POLL_SCHEMA)

    root = f"{work_root(spark, str(tmp_path))}/current_weather"
    for ids, folders in ((range(5), 1), (range(5), 1), (range(3, 9), 2)):
        land(ids)
        assert jobs.parse_current_weather(spark, str(tmp_path)).count() == sum(i % 3 != 0 for i in ids)
        assert len(storage.current_info(spark, root)["folders"]) == folders
    assert sorted(r.poll_id for r in storage.read_appended(spark, root).collect()) == [1, 2, 4, 5, 7, 8]


def test_staging_writes_rows_as_they_come(spark, tmp_path):
    # Rides of two months take turns in one raw file; sorting them by month would need memory for all of a task's rows.
    months = [golden_rows(f"JC-2023{m:02d}-bikeshare-tripdata.csv") for m in (8, 7)]
    src = str(tmp_path / "src")
    write_rides(src, [r for pair in zip(*months) for r in pair])
    jobs.stage_trips(spark, src)
    jobs.stream_trip_staging(spark, src)
    work = work_root(spark, src)
    for table in ("staged_trips/data", "streams/staged_trips"):
        files = sorted(Path(work, table).rglob("*.parquet"))
        assert len(files) == 1
        written = pq.ParquetFile(files[0]).read(["source_file"]).column(0).to_pylist()
        assert written == [m[0]["source_file"] for m in months] * 11


def test_split_table_reads_only_rows_in_force(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k string, n int")

    def read(values=None):
        return sorted(r.n for r in storage.read_split_table(spark, root, "k string, n int", values).collect())

    root = str(tmp_path / "table")
    storage.replace_split_table(rows(("a", 1), ("b", 2), ("b", 2), (None, 3), ("", 4), ("c", 5)), root, "k")
    assert read() == [1, 2, 2, 3, 4, 5] and read(["b", "x"]) == [2, 2]
    storage.replace_split_values(rows(("b", 6)), root, "k", ["b", "c"])
    assert read() == [1, 3, 4, 6] and read(["b"]) == [6] and read(["c"]) == []
    storage.replace_split_values(rows(("b", 7), ("c", 8)), root, "k", ["b", "c"])
    storage.replace_split_values(rows(), root, "k", ["a"])
    assert read() == [3, 4, 7, 8] and read(["a"]) == [] and read(["b", ""]) == [4, 7]
    storage.replace_split_table(rows(("b", 9)), root, "k")
    assert read() == [9]
