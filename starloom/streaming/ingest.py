"""Incremental ingestion of log day files into the relational star.

A file stream with ``trigger(availableNow=True)`` picks up only files it has not seen (the
checkpoint records them), so a run with no new files changes nothing and a restart resumes
after the last committed batch. Each micro-batch is applied with ``foreachBatch``:

- users: a batch stores one row for each of its own users, with the event-time positions of
  their first and last play, and leaves those of earlier batches alone. Reading merges a user's
  rows by these positions, so late rows still give the profile of the earliest play and the
  level of the latest.
- time: the batch's distinct play times that no earlier batch stored, written to the batch's
  own folder. Earlier batches are read only within the batch's time range (Parquet statistics
  skip the rest), so each batch costs its own size, not the table's.
- songplays: written to the batch's own folder with overwrite, so a replayed batch replaces
  its earlier attempt instead of appending twice. Ids go on from those of earlier batches.

A batch's plays are stored first, in a folder of their own, and all three tables are built from
there, so a first batch that holds the whole log needs no executor memory for it. The folder is
removed when the batch ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import digits_to_int
from starloom.operators import dense_ids, pick_row
from starloom.plans import music
from starloom.session import temporary_folder
from starloom.sources import catalog

# Day files below the log root: YYYY/MM/YYYY-MM-DD-events.json
LOG_FILE_PATTERN = "*/*/*.json"

LOOKUP_SCHEMA = ("title string, artist_name string, duration double, song_id string, "
                 "artist_id string")


def user_candidates(events: DataFrame) -> DataFrame:
    """Per user in a batch: profile at the earliest play, level at the latest, and the
    event-time positions of both."""
    rows = music.plays(events).select(
        digits_to_int("userId").alias("user_id"),
        F.struct("ts", "sessionId", "itemInSession").alias("_k"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level").where(F.col("user_id").isNotNull())

    def first(c):
        return F.min(F.struct(F.col("_k").alias("k"), F.col(c).isNull().alias("n"),
                              F.col(c).alias("v")))["v"].alias(c)

    return rows.groupBy("user_id").agg(
        first("first_name"), first("last_name"), first("gender"),
        F.max(F.struct(F.col("_k").alias("k"), F.col("level").alias("v")))["v"].alias("level"),
        F.min("_k").alias("_first"), F.max("_k").alias("_last"))


def merge_users(candidates: DataFrame) -> DataFrame:
    """One row per user from the candidates of any batches: earliest profile, latest level."""
    def first(c):
        # Ties of the first play are settled column by column, known values before NULL, as in
        # a batch: how the log is divided into batches must not matter.
        return F.min(F.struct("_first", F.col(c).isNull().alias("n"), F.col(c).alias("v")))["v"]

    return candidates.groupBy("user_id").agg(
        *(first(c).alias(c) for c in ("first_name", "last_name", "gender")),
        F.max(F.struct("_last", "level"))["level"].alias("level"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))


class LogIngest:
    """Loads log day files under ``log_root`` (matching ``pattern``) into a relational star
    below ``root``."""

    def __init__(self, spark: SparkSession, root: str, log_root: str, database: str,
                 pattern: str = LOG_FILE_PATTERN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_root = log_root.rstrip("/")
        self.pattern = pattern
        self.db = database
        self.checkpoint = f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def create(self) -> None:
        catalog.create_database(self.spark, self.db, self.root)
        if not self.spark.catalog.tableExists(self.table("song_lookup")):
            self.spark.sql(f"CREATE TABLE {self.table('song_lookup')} ({LOOKUP_SCHEMA}) USING parquet "
                           f"LOCATION '{self.root}/song_lookup/v-empty'")

    def load_catalogue(self, catalogue: DataFrame) -> None:
        """Store the song lookup (one row per title, artist name and duration: the smallest
        song id) before any log file is loaded."""
        lookup = pick_row(catalogue, ["title", "artist_name", "duration"], ["song_id"],
                          ["song_id", "artist_id"])
        catalog.replace_contents(self.spark, self.table("song_lookup"), lookup,
                                 f"{self.root}/song_lookup")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of log rows; safe to replay."""
        with temporary_folder(self.spark, f"{self.root}/plays") as folder:
            music.plays(batch).write.parquet(folder)
            plays = self.spark.read.schema(batch.schema).parquet(folder)
            (user_candidates(plays).write.mode("overwrite")
             .parquet(f"{self.root}/users/batch_id={batch_id}"))
            self._store_new_times(plays, batch_id)
            self._store_songplays(plays, batch_id)

    def _store_songplays(self, plays: DataFrame, batch_id: int) -> None:
        lookup = self.spark.table(self.table("song_lookup"))
        cond = ((plays["song"] == lookup["title"]) & (plays["artist"] == lookup["artist_name"])
                & (plays["length"] == lookup["duration"]))
        matched = plays.join(lookup, cond, "left").select(
            *music.play_columns(), lookup["song_id"], lookup["artist_id"])
        rows = dense_ids(matched, "songplay_id", self._plays_before(batch_id) + 1)
        (rows.select(*music.FACT_COLUMNS).write.mode("overwrite")
         .parquet(f"{self.root}/songplays/batch_id={batch_id}"))

    def _plays_before(self, batch_id: int) -> int:
        """Songplays that earlier batches stored; they have the ids from 1 to this number."""
        if not catalog.path_exists(self.spark, f"{self.root}/songplays"):
            return 0
        return self.songplays().where(F.col("batch_id") < batch_id).count()

    def _store_new_times(self, batch: DataFrame, batch_id: int) -> None:
        times = music.dim_time_relational(batch)
        low, high = times.agg(F.min("start_time"), F.max("start_time")).first()
        new = times
        if low is not None and catalog.path_exists(self.spark, f"{self.root}/time"):
            earlier = (self.spark.read.parquet(f"{self.root}/time")
                       .where((F.col("batch_id") < batch_id)
                              & F.col("start_time").between(low, high))
                       .select("start_time"))
            new = times.join(earlier, "start_time", "left_anti")
        new.write.mode("overwrite").parquet(f"{self.root}/time/batch_id={batch_id}")

    def users(self) -> DataFrame:
        """One row per user, as all batches so far give it."""
        return merge_users(self.spark.read.parquet(f"{self.root}/users")).drop("_first", "_last")

    def times(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/time").drop("batch_id")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Load every file not yet seen, then stop."""
        # Copied or restored files can be much older than the newest one.
        reader = (self.spark.readStream.schema(schemas.LISTEN_EVENTS)
                  .option("maxFileAge", "36500d"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.json(f"{self.log_root}/{self.pattern}").writeStream
                 .foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def songplays(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/songplays")

    def counts(self) -> DataFrame:
        """Rows of songplays, users and time as stored."""
        parts = []
        for name, df in (("songplays", self.songplays()),
                         ("users", self.users()),
                         ("time", self.times())):
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])
