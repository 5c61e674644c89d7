"""Plays per event-time hour over arriving log files, each play counted once however late it is.

A play is recognised by a SHA-256 digest of the event's fields. Each micro-batch stores its digests
by event day and counts those that no earlier batch stored for the same days, so the past that a
batch reads is that of its own days only, and nothing is held in memory between batches. Both
folders of a batch are overwritten, so a replayed batch replaces itself. The result is the sum of
all batches' counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import epoch_millis_to_ts
from starloom.plans import music
from starloom.streaming.ingest import LOG_FILE_PATTERN

MILLIS_PER_DAY = 86_400_000
SEEN_SCHEMA = "event string, start_time timestamp, batch_id long, event_day long"


def play_digests(events: DataFrame) -> DataFrame:
    """Distinct plays as ``event`` (a digest), ``start_time`` and ``event_day`` (days since 1970)."""
    fields = F.to_json(F.struct(*schemas.LOG_RECORD.fieldNames()), {"ignoreNullFields": "false"})
    return music.plays(events).where("ts is not null").select(
        F.sha2(fields, 256).alias("event"), epoch_millis_to_ts("ts").alias("start_time"),
        F.floor(F.col("ts") / MILLIS_PER_DAY).alias("event_day")).dropDuplicates(["event"])


class HourlyPlays:
    """Runs the hourly count over the log files under ``log_root``; output below ``root``."""

    def __init__(self, spark: SparkSession, root: str, log_root: str,
                 pattern: str = LOG_FILE_PATTERN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_root = log_root.rstrip("/")
        self.pattern = pattern

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch's new plays; safe to replay."""
        (play_digests(batch).write.mode("overwrite").partitionBy("event_day")
         .parquet(f"{self.root}/seen/batch_id={batch_id}"))
        seen = self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.root}/seen")
        own = seen.where(F.col("batch_id") == batch_id)
        days = [row.event_day for row in own.select("event_day").distinct().collect()]
        earlier = seen.where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
        new = own.join(earlier.select("event_day", "event"), ["event_day", "event"], "left_anti")
        (new.groupBy(F.window("start_time", "1 hour").alias("w")).agg(F.count("*").alias("plays"))
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")
         .write.mode("overwrite").parquet(f"{self.root}/counts/batch_id={batch_id}"))

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file not yet seen, then stop."""
        # Copied or restored files can be much older than the newest one.
        reader = (self.spark.readStream.schema(schemas.LISTEN_EVENTS)
                  .option("maxFileAge", "36500d"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.json(f"{self.log_root}/{self.pattern}").writeStream
                 .foreachBatch(self.apply_batch)
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def result(self) -> DataFrame:
        """Plays of every hour that has any."""
        return self.spark.read.parquet(f"{self.root}/counts").groupBy(
            "window_start", "window_end").agg(F.sum("plays").alias("plays"))
