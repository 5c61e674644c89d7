"""Health reports on the raw inputs: where the log and the catalogue are dirty.

- ``late_rows_by_lag``: rows delivered in a day file later than their own event day, per
  file and lag in days.
- ``artist_variants``: artist ids whose catalogue rows disagree on name, location or
  coordinates (an artist dimension keyed by id must pick one of them).
- ``song_twins``: catalogue records sharing title, artist name and duration under different
  song ids (a play matching one of them matches all, and multiplies in the lake and warehouse
  songplays).

All three are plain aggregations; groups are reported as counts and bounds, never as
collected lists, so a large group stays one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import epoch_millis_to_ts

FILE_DAY = r"(\d{4}-\d{2}-\d{2})"


def late_rows_by_lag(events: DataFrame) -> DataFrame:
    """Per (day file, lag in days): rows whose UTC event date is before the file's date."""
    file_day = F.to_date(F.regexp_extract("source_file", FILE_DAY, 1))
    lag = F.datediff(file_day, F.to_date(epoch_millis_to_ts("ts")))
    return (events.select("source_file", lag.alias("lag_days")).where(F.col("lag_days") > 0)
            .groupBy("source_file", "lag_days").agg(F.count(F.lit(1)).alias("rows")))


def artist_variants(catalogue: DataFrame) -> DataFrame:
    """Artist ids with more than one distinct (name, location, latitude, longitude)."""
    variants = (catalogue.groupBy("artist_id", "artist_name", "artist_location",
                                  "artist_latitude", "artist_longitude")
                .agg(F.count(F.lit(1)).alias("_songs")))
    return (variants.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_songs").cast("long").alias("songs"))
            .where(F.col("variants") > 1))


def song_twins(catalogue: DataFrame) -> DataFrame:
    """(title, artist name, duration) keys held by more than one song id."""
    return (catalogue.groupBy("title", "artist_name", "duration")
            .agg(F.count_distinct("song_id").alias("songs"),
                 F.min("song_id").alias("first_song_id"), F.max("song_id").alias("last_song_id"))
            .where(F.col("songs") > 1))
