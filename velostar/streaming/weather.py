"""Current-weather polls as a stream: observations on one side, rejected polls on the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.sources.weather import earliest_observation_per_time, observation_rows, parse_polls, quarantined_polls, reject_reason
from velostar.streaming.sinks import committing_writer, read_committed
from velostar.streaming.trips import _run, read_stream


def stream_current_weather(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Keep, per observation time, the earliest good poll (ties: smaller poll_id).

    Bad polls, by the same test as in the batch parser, go to the quarantine, which is
    brought up to date first (``stream_poll_quarantine``).  No watermark
    is set, so polls landing days late still compete for their slot; the
    state holds one small row per 15-minute slot.
    """
    stream_poll_quarantine(spark, source_dir, work)
    out = f"{work}/streams/current_weather"
    obs = observation_rows(parse_polls(read_stream(spark, source_dir, "weather_polls")))
    best = earliest_observation_per_time(obs)
    _run(
        best.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/streams/_checkpoints/current_weather")
        .foreachBatch(committing_writer(out))
    )
    schema = (
        "observation_time string, location string, temperature_celsius double, "
        "windspeed_kmh double, polled_at timestamp_ntz"
    )
    batches = read_committed(spark, out, schema)
    latest = F.max_by(F.struct("location", "temperature_celsius", "windspeed_kmh", "polled_at"), "batch_id")
    return batches.groupBy("observation_time").agg(latest.alias("v")).select(
        "observation_time", "v.location", "v.temperature_celsius", "v.windspeed_kmh", "v.polled_at"
    )


REJECTED_POLLS = (
    "poll_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string, reason string"
)


def stream_poll_quarantine(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Keep every rejected poll once, with the reason, however late it lands.

    The stream's state holds the ids of the polls rejected so far, so a repeated row is
    recognised in a later batch and after a restart too.  Good polls never enter it.
    """
    out = f"{work}/streams/poll_quarantine"
    rejected = quarantined_polls(parse_polls(read_stream(spark, source_dir, "weather_polls")))
    _run(
        rejected.dropDuplicates(["poll_id"]).withColumn("reason", reject_reason())
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{work}/streams/_checkpoints/poll_quarantine")
        .foreachBatch(committing_writer(out))
    )
    return read_committed(spark, out, REJECTED_POLLS).drop("batch_id")
