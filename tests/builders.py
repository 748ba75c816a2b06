"""Small raw tables built by the tests, written as Parquet into a temporary folder."""

from __future__ import annotations

import datetime as dt
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_FIELDS = [
    ("ride_id", pa.string()), ("rideable_type", pa.string()), ("started_at", pa.string()),
    ("ended_at", pa.string()), ("start_station_name", pa.string()), ("start_station_id", pa.string()),
    ("end_station_name", pa.string()), ("end_station_id", pa.string()), ("start_lat", pa.float64()),
    ("start_lng", pa.float64()), ("end_lat", pa.float64()), ("end_lng", pa.float64()),
    ("member_casual", pa.string()),
]
RIDE_SCHEMA = pa.schema(TRIP_FIELDS + [("source_file", pa.string())])
DOC_SCHEMA = pa.schema([("doc_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us")),
                        ("body", pa.string())])
POLL_SCHEMA = pa.schema([("poll_id", pa.int64()), ("polled_at", pa.timestamp("us")),
                         ("landed_at", pa.timestamp("us")), ("http_status", pa.int32()), ("body", pa.string())])
ARCHIVE_SCHEMA = pa.schema([("path", pa.string()), ("url", pa.string()), ("landed_at", pa.timestamp("us")),
                            ("length", pa.int64()), ("content", pa.binary())])
ATTEMPT_SCHEMA = pa.schema([("attempt_id", pa.int64()), ("url", pa.string()), ("attempt", pa.int32()),
                            ("requested_at", pa.timestamp("us")), ("http_status", pa.int32()),
                            ("error", pa.string()), ("bytes", pa.int64())])

# The golden rides: made-up records, each pinning one cleaning or warehouse rule.
GOLDEN_CSV = """ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual
k01,classic,2023-07-01 08:00:00,2023-07-01 08:10:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
k02,classic,2023-07-01 09:00:00,2023-07-01 09:01:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
k02,classic,2023-07-01 09:00:00,2023-07-01 09:01:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
k03,electric,2023-07-01 23:50:00,2023-07-02 00:10:00,Alpha Plaza,S1,Beta,S2,40.72,-74.00,40.80,-74.10,casual
k04,classic,2023-07-02 10:00:00,2023-07-03 10:00:00,Beta,S2,Alpha,S1,40.80,-74.10,40.70,-74.00,casual
k05,electric,2023-07-03 12:00:00.000,2023-07-03 12:01:00.300,Beta,S2,Delta,5300.10,40.80,-74.10,40.75,-73.99,member
k06,classic,2023-07-04 07:00:00,2023-07-04 07:30:00,Alpha,S1,Gamma,S3,40.70,-74.00,0.0,0.0,member
k07,classic,2023-03-12 01:50:00,2023-03-12 03:10:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
f01,,2023-07-01 10:00:00,2023-07-01 10:05:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
f02,classic,2023-07-01 10:00:00,2023-07-01 10:05:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,
f03,classic,2023-07-05 10:00:00,2023-07-05 10:05:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
d01,classic,2023-07-01 11:00:00.900,2023-07-01 11:01:00.100,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
d02,classic,2023-07-01 11:00:00,2023-07-02 11:00:01,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
d03,classic,2023-11-05 01:55:00,2023-11-05 01:05:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
d04,classic,2023-07-01 11:00:00,,Alpha,S1,Beta,S2,40.70,-74.00,40.80,-74.10,member
n01,classic,2023-07-01 12:00:00,2023-07-01 12:05:00,Alpha,,Beta,S2,40.70,-74.00,40.80,-74.10,member
n02,classic,2023-07-01 12:00:00,2023-07-01 12:05:00,Alpha,S1,Beta,,40.70,-74.00,40.80,-74.10,member
n03,classic,2023-07-01 12:00:00,2023-07-01 12:05:00,Alpha,S1,Beta,S2,40.70,-74.00,NaN,-74.10,member
n04,classic,2023-07-01 12:00:00,2023-07-01 12:05:00,Alpha,S1,Beta,S2,40.70,-74.00,40.80,,member
g01,classic,2023-07-01 13:00:00,2023-07-01 13:05:00,Alpha,S1,Beta,S2,0.0,0.0,40.80,-74.10,member
g02,classic,2023-07-01 13:00:00,2023-07-01 13:05:00,Alpha,S1,Beta,S2,40.0,-74.00,40.80,-74.10,member
g03,classic,2023-07-01 13:00:00,2023-07-01 13:05:00,Alpha,S1,Beta,S2,40.70,-73.0,40.80,-74.10,member
g04,classic,2023-07-01 13:00:00,2023-07-01 13:05:00,Alpha,S1,Beta,S2,,-74.00,40.80,-74.10,member
"""

# One made-up daily weather document matching the golden rides.
GOLDEN_WEATHER = {"daily": {
    "time": ["2023-03-12", "2023-07-01", "2023-07-02", "2023-07-03", "2023-07-04", "2023-07-06"],
    "temperature_2m_max": [7.0, 28.0, 27.0, 25.0, 26.0, 30.0],
    "temperature_2m_min": [0.5, 19.0, 20.0, 18.0, 19.5, 22.0],
    "precipitation_sum": [0.0, 0.0, 5.0, 5.1, None, 0.1]}}


def _num(x: str):
    return float(x) if x not in ("",) else None


def golden_rows(source_file: str = "JC-202307-bikeshare-tripdata.csv") -> list[dict]:
    import csv

    rows = []
    for rec in csv.DictReader(io.StringIO(GOLDEN_CSV)):
        row = {k: (_num(v) if k in ("start_lat", "start_lng", "end_lat", "end_lng") else v) for k, v in rec.items()}
        row["source_file"] = source_file
        rows.append(row)
    return rows


def write_rides(folder: str, rows: list[dict], name: str = "ride_csv_rows.parquet") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=RIDE_SCHEMA), path)
    return path


def write_docs(folder: str, docs: list[tuple[int, dt.datetime, dict | str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    rows = [{"doc_id": i, "url": f"https://weather.invalid/{i}", "fetched_at": t,
             "body": b if isinstance(b, str) else json.dumps(b)} for i, t, b in docs]
    pq.write_table(pa.Table.from_pylist(rows, schema=DOC_SCHEMA), os.path.join(folder, "weather_docs.parquet"))


def write_table(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def golden_source(folder: str) -> str:
    write_rides(folder, golden_rows())
    write_docs(folder, [(1, dt.datetime(2024, 1, 1), GOLDEN_WEATHER)])
    return folder
