"""Load semantics of the stars: first-wins inserts, upserts and replacing writes.

Each load is a pure function of the stored table and the incoming batch. Applying a sequence
of file-by-file batches equals one batch whose order starts with the file name, so a backfill
over many files is one aggregation instead of one job per file; the incremental path
(``starloom.streaming.ingest``) applies the same functions per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import digits_to_int
from starloom.operators import insert_ignore, upsert_columns, upsert_replace
from starloom.plans.music import USER_COLUMNS, plays

ARTIST_SCHEMA = ("artist_id string, name string, location string, latitude double, "
                 "longitude double")
USER_SCHEMA = ("user_id int, first_name string, last_name string, gender string, "
               "level string")
REPLACE_SCHEMA = ("session_id bigint, item_in_session bigint, user_id string, page string, "
                  "song string, ts bigint")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def artist_batch(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("artist_id", F.col("artist_name").alias("name"),
                            F.col("artist_location").alias("location"),
                            F.col("artist_latitude").alias("latitude"),
                            F.col("artist_longitude").alias("longitude"), "source_file",
                            "song_id")


def insert_artists_in_two_batches(catalogue: DataFrame) -> DataFrame:
    """Artists inserted first from songs of year 0, then from the others; first row wins
    within a batch in (source_file, song_id) order, and stored rows are never changed."""
    spark = catalogue.sparkSession
    stored = empty(spark, ARTIST_SCHEMA)
    order = ["source_file", "song_id"]
    batches = [catalogue.where(F.col("year") == 0), catalogue.where(~(F.col("year") == 0))]
    for batch in batches:
        stored = insert_ignore(stored, artist_batch(batch), ["artist_id"], order)
    return stored


def upsert_user_levels(events: DataFrame) -> DataFrame:
    """Users from plays applied file by file (file-name order, then (ts, sessionId,
    itemInSession), larger level later): new users inserted whole, known users take the
    play's level only."""
    batch = (plays(events)
             .select(digits_to_int("userId").alias("user_id"),
                     F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), "gender", "level", "source_file",
                     "ts", "sessionId", "itemInSession")
             .where(F.col("user_id").isNotNull()))
    order = ["source_file", "ts", "sessionId", "itemInSession", "level"]
    stored = empty(events.sparkSession, USER_SCHEMA)
    return upsert_columns(stored, batch, ["user_id"], order, ["level"]).select(*USER_COLUMNS)


def replace_by_session_item(events: DataFrame) -> DataFrame:
    """Rows keyed by (sessionId, itemInSession) written file by file in name order, each
    file in ts order with ties ordered by (userId, page, song); the last write survives."""
    batch = events.select(F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"),
                          F.col("userId").alias("user_id"), "page", "song", "ts",
                          "source_file")
    order = ["source_file", "ts", "user_id", "page", "song"]
    stored = empty(events.sparkSession, REPLACE_SCHEMA)
    return upsert_replace(stored, batch, ["session_id", "item_in_session"], order)


def distinct_users_query(events: DataFrame) -> DataFrame:
    """Distinct users among plays, under the query's own column names."""
    return plays(events).select(digits_to_int("userId").alias("userIdNumber"), "firstName",
                                "lastName", "gender", "level").distinct()
