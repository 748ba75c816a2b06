"""Landed ZIP archives and the fetch report."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from velostar.plans import jobs

from builders import ARCHIVE_SCHEMA, ATTEMPT_SCHEMA, write_table

HEADER_A = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
            "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")
# The same columns in another order, as older monthly files have them.
HEADER_B = ("ride_id,member_casual,rideable_type,started_at,ended_at,start_lat,start_lng,end_lat,end_lng,"
            "start_station_name,start_station_id,end_station_name,end_station_id")


def _row_a(i, name="Alpha", sid="5300.10"):
    return f"r{i},classic,2023-07-01 08:00:00,2023-07-01 08:10:00,{name},{sid},Beta,S2,40.7,-74.0,40.8,-74.1,member"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def _archives(tmp_path):
    # Made-up archives: a large CSV with a macOS sidecar, quoted fields after a
    # README, the other column order, a truncated copy and one without a CSV.
    big = "\n".join([HEADER_A] + [_row_a(i) for i in range(60_001)]) + "\n"
    quoted = "\n".join([
        HEADER_A,
        'q1,classic,2023-07-01 08:00:00,2023-07-01 08:10:00,"Main St, North",S1,"He said ""hi""",S2,40.7,-74.0,40.8,-74.1,member',
        'q2,classic,2023-07-01 08:00:00,2023-07-01 08:10:00,"Two\nLines",S1,Beta,S2,NaN,-74.0,40.8,-74.1,member',
        'q3,classic,2023-07-01 08:00:00,2023-07-01 08:10:00,Alpha,NA,Beta,S2,40.7,-74.0,40.8,-74.1,member',
    ]) + "\n"
    # A line with one field too many, deep inside a long file.
    ragged = "\n".join([HEADER_A] + [_row_a(i) for i in range(120_000)] + [_row_a("x") + ",extra"]
                        + [_row_a(i) for i in range(120_000, 120_005)]) + "\n"
    reordered = HEADER_B + "\nb1,casual,electric,2023-07-02 09:00:00,2023-07-02 09:20:00,40.7,-74.0,40.8,-74.1,Alpha,S1,Beta,S2\n"
    good = _zip([("big.csv", big), ("__MACOSX/._big.csv", "sidecar")])
    contents = {
        "a/big.zip": good,
        "a/quoted.zip": _zip([("README.txt", "read me"), ("quoted.csv", quoted)]),
        "a/reordered.zip": _zip([("b.csv", reordered)]),
        "a/ragged.zip": _zip([("ragged.csv", ragged)]),
        "a/truncated.zip": good[: len(good) // 2],
        "a/nocsv.zip": _zip([("notes.txt", "none")]),
    }
    t = dt.datetime(2026, 1, 1)
    rows = [{"path": p, "url": f"https://files.invalid/{p}", "landed_at": t, "length": len(c), "content": c}
            for p, c in contents.items()]
    write_table(str(tmp_path), "ride_archives", rows, ARCHIVE_SCHEMA)
    return str(tmp_path)


def test_ingest_and_report(spark, tmp_path):
    source = _archives(tmp_path)
    staged = jobs.ingest_trip_archives(spark, source)
    per_path = {r["path"]: r["count"] for r in staged.groupBy("path").count().collect()}
    assert per_path == {"a/big.zip": 60_001, "a/quoted.zip": 1, "a/reordered.zip": 1, "a/ragged.zip": 120_006}
    q1 = staged.filter("ride_id = 'q1'").first()
    assert q1["start_station_name"] == "Main St, North" and q1["end_station_name"] == 'He said "hi"'
    assert staged.filter("ride_id = 'r0'").first()["start_station_id"] == "5300.10"
    b1 = staged.filter("ride_id = 'b1'").first()
    assert (b1["member_casual"], b1["rideable_type"], b1["duration_minutes"]) == ("casual", "electric", 20.0)
    # A rerun replaces each archive's rows instead of adding to them.
    assert jobs.ingest_trip_archives(spark, source).count() == 60_003 + 120_006
    ragged_ids = [r["ride_id"] for r in staged.filter("path = 'a/ragged.zip'").select("ride_id").collect()]
    assert len(set(ragged_ids)) == len(ragged_ids) and "rx" in ragged_ids

    report = {r["path"]: tuple(r)[1:] for r in jobs.archive_ingest_report(spark, source).collect()}
    assert report == {
        "a/big.zip": (True, "big.csv", 60_001, 60_001),
        "a/quoted.zip": (True, "quoted.csv", 3, 1),
        "a/reordered.zip": (True, "b.csv", 1, 1),
        "a/ragged.zip": (True, "ragged.csv", 120_006, 120_006),
        "a/truncated.zip": (False, None, 0, 0),
        "a/nocsv.zip": (False, None, 0, 0),
    }


def test_load_report(spark, tmp_path):
    source = _archives(tmp_path)
    t = dt.datetime(2026, 1, 1)

    def attempt(i, url, n, status, error=None):
        return {"attempt_id": i, "url": url, "attempt": n, "requested_at": t, "http_status": status,
                "error": error, "bytes": None}

    rows = [
        attempt(1, "https://files.invalid/a/big.zip", 1, None, "timeout"),
        attempt(2, "https://files.invalid/a/big.zip", 2, 200),
        attempt(3, "https://files.invalid/a/truncated.zip", 1, 200),
        attempt(4, "https://files.invalid/missing.zip", 1, 404),
        attempt(5, "https://files.invalid/broken.zip", 1, 500),
        attempt(6, "https://files.invalid/down.zip", 1, None, "timeout"),
        attempt(7, "https://files.invalid/down.zip", 2, None, "timeout"),
        attempt(8, "https://files.invalid/down.zip", 3, None, "no route"),
    ]
    write_table(source, "fetch_attempts", rows, ATTEMPT_SCHEMA)
    got = {r["url"].rsplit("/", 1)[1]: tuple(r)[1:] for r in jobs.load_report(spark, source).collect()}
    assert got == {
        "big.zip": (2, 200, "loaded"),
        "truncated.zip": (1, 200, "failed"),
        "missing.zip": (1, 404, "missing"),
        "broken.zip": (1, 500, "http_error"),
        "down.zip": (3, None, "failed"),
    }


def test_real_archives_match_brute_force(spark):
    """Unzip with the standard library, parse with ``csv``, stage with the reference SQL."""
    import csv

    import duckdb
    import pyarrow as pa

    from conftest import _norm, _sort_key, data_dir
    from velostar.operators.cleaning import STAGED_TRIPS_SQL
    from velostar.sources.tables import TRIP_COLUMNS, TRIP_DOUBLE_COLUMNS

    source = data_dir("sf0.01")
    archives = spark.read.parquet(f"{source}/ride_archives.parquet").select("path", "content").collect()
    records, raw_counts = [], {}
    for row in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(row["content"])))
            member = next(n for n in zf.namelist() if n.endswith(".csv"))
            text = zf.read(member).decode("utf-8")
        except Exception:
            raw_counts[row["path"]] = 0
            continue
        rows = list(csv.DictReader(io.StringIO(text, newline="")))
        raw_counts[row["path"]] = len(rows)
        for r in rows:
            rec = {c: r.get(c) for c in TRIP_COLUMNS}
            rec["source_file"] = row["path"]
            records.append(rec)
    con = duckdb.connect()
    schema = pa.schema([(c, pa.string()) for c in TRIP_COLUMNS] + [("source_file", pa.string())])
    text_rows = pa.Table.from_pylist(records, schema=schema)
    con.register("text_rows", text_rows)
    casts = ", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" if c in TRIP_DOUBLE_COLUMNS else c for c in TRIP_COLUMNS)
    con.execute(f"CREATE VIEW ride_csv_rows AS SELECT {casts}, source_file FROM text_rows")
    cur = con.execute(STAGED_TRIPS_SQL)
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)

    got_df = jobs.ingest_trip_archives(spark, source).withColumnRenamed("path", "source_file").select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_sort_key)
    assert got == want
    report = {r["path"]: r["raw_rows"] for r in jobs.archive_ingest_report(spark, source).collect()}
    assert report == raw_counts


def test_real_load_report_matches_brute_force(spark):
    """Work out each url's outcome from the fetch log and the archives' bytes in plain Python."""
    from conftest import data_dir

    source = data_dir("sf0.01")
    readable = set()
    for row in spark.read.parquet(f"{source}/ride_archives.parquet").select("url", "content").collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(row["content"])))
            member = next(n for n in zf.namelist() if n.endswith(".csv"))
            zf.read(member)
            readable.add(row["url"])
        except Exception:
            pass
    per_url = {}
    for r in spark.read.parquet(f"{source}/fetch_attempts.parquet").collect():
        per_url.setdefault(r["url"], []).append((r["attempt"], r["http_status"]))
    want = {}
    for url, tries in per_url.items():
        attempts, status = len(tries), max(tries)[1]
        if status is None:
            outcome = "failed"
        elif status == 200:
            outcome = "loaded" if url in readable else "failed"
        elif status == 404:
            outcome = "missing"
        else:
            outcome = "http_error"
        want[url] = (attempts, status, outcome)
    got = {r["url"]: tuple(r)[1:] for r in jobs.load_report(spark, source).collect()}
    assert got == want
