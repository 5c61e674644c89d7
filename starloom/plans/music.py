"""The music star (songplays, users, songs, artists, time) in four load profiles.

The profiles share inputs but define their tables differently:

==================  ==============  ===============  ===============  ====================
aspect              lake            relational       warehouse        scheduled
==================  ==============  ===============  ===============  ====================
unmatched play      dropped         kept, NULL ids   dropped          kept, NULL ids
several matches     multiply        smallest song    multiply         multiply, shared id
duration match      exact           exact            exact            whole seconds
play id             unique long     1..N             unique long      md5 of session+time
start_time          milliseconds    milliseconds     milliseconds     whole seconds
weekday             Sunday = 1      Monday = 0       Sunday = 0       Sunday = 0
==================  ==============  ===============  ===============  ====================

A play is a log row whose page is exactly 'NextSong'. The warehouse and scheduled profiles
stage the log first, and staging rejects rows whose user id is neither empty nor all digits.

Scale notes: the play-to-catalogue joins are equi-joins left to the planner (broadcast only
when the catalogue side measures under the threshold, else sort-merge with adaptive splitting
of skewed partitions, since a few songs and one user dominate the log). Dimensions are
``distinct`` or keyed ``min``/``max`` aggregates, which combine map-side.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    digits_to_int, epoch_millis_to_second, epoch_millis_to_ts, is_digits_or_empty,
    play_hash_key, time_parts, to_whole_decimal, whole_seconds,
)
from starloom.operators import dense_ids, lookup_first, pick_columns, pick_row, unique_ids

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays (page exactly 'NextSong'); repeated rows stay."""
    return events.where(F.col("page") == "NextSong")


def staged(events: DataFrame) -> DataFrame:
    """Log rows a typed staging table accepts: the user id is empty or all digits."""
    return events.where(is_digits_or_empty("userId"))


def play_columns() -> list:
    """The play's own fact columns: start time (ms), user id, level, session, location,
    browser."""
    return [epoch_millis_to_ts("ts").alias("start_time"),
            digits_to_int("userId").alias("user_id"), F.col("level"),
            F.col("sessionId").alias("session_id"), F.col("location"),
            F.col("userAgent").alias("user_agent")]


# ---- dimensions -----------------------------------------------------------------------------

def dim_songs(catalogue: DataFrame) -> DataFrame:
    """Distinct song rows of the catalogue (lake)."""
    return catalogue.select("song_id", "title", "artist_id", F.col("year").cast("int"),
                            "duration").distinct()


def songs_first_per_id(catalogue: DataFrame) -> DataFrame:
    """One song row per song id, the first loaded in (source_file, song_id) order (relational)."""
    cols = ["title", "artist_id", "year", "duration"]
    base = catalogue.select("song_id", "source_file", "title", "artist_id",
                            F.col("year").cast("int").alias("year"), "duration")
    return pick_row(base, ["song_id"], ["source_file"], cols).select(*SONG_COLUMNS)


def songs_all_rows(catalogue: DataFrame) -> DataFrame:
    """Every catalogue row as a song row, no dedup (warehouse)."""
    return catalogue.select("song_id", "title", "artist_id", F.col("year").cast("int"),
                            "duration")


def songs_whole_seconds(catalogue: DataFrame) -> DataFrame:
    """Distinct song rows with the duration truncated to whole seconds (scheduled)."""
    return catalogue.select("song_id", "title", "artist_id", F.col("year").cast("int"),
                            to_whole_decimal("duration").alias("duration")).distinct()


def _artist_select(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("artist_id", F.col("artist_name").alias("name"),
                            F.col("artist_location").alias("location"),
                            F.col("artist_latitude").alias("latitude"),
                            F.col("artist_longitude").alias("longitude"))


def dim_artists(catalogue: DataFrame) -> DataFrame:
    """Distinct artist rows seen in the catalogue (lake); differing rows of one id all stay."""
    return _artist_select(catalogue).distinct()


def dim_artists_first_per_id(catalogue: DataFrame) -> DataFrame:
    """One row per artist id: the first catalogue row in (source_file, song_id) order."""
    base = catalogue.select("artist_id", "source_file", "song_id",
                            F.col("artist_name").alias("name"),
                            F.col("artist_location").alias("location"),
                            F.col("artist_latitude").alias("latitude"),
                            F.col("artist_longitude").alias("longitude"))
    return pick_row(base, ["artist_id"], ["source_file", "song_id"], ARTIST_COLUMNS[1:])


def dim_artists_warehouse(catalogue: DataFrame) -> DataFrame:
    """Every catalogue row as an artist row; missing location '' and coordinates 0.0."""
    return catalogue.select("artist_id", F.col("artist_name").alias("name"),
                            F.coalesce("artist_location", F.lit("")).alias("location"),
                            F.coalesce("artist_latitude", F.lit(0.0)).alias("latitude"),
                            F.coalesce("artist_longitude", F.lit(0.0)).alias("longitude"))


def artists_whole_degrees(catalogue: DataFrame) -> DataFrame:
    """Distinct artist rows with coordinates truncated to whole degrees (scheduled)."""
    return catalogue.select("artist_id", F.col("artist_name").alias("name"),
                            F.col("artist_location").alias("location"),
                            to_whole_decimal("artist_latitude").alias("latitude"),
                            to_whole_decimal("artist_longitude").alias("longitude")).distinct()


def _user_select(rows: DataFrame) -> DataFrame:
    return rows.select(digits_to_int("userId").alias("user_id"),
                       F.col("firstName").alias("first_name"),
                       F.col("lastName").alias("last_name"), "gender", "level")


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct user rows among plays; a user seen on two levels has two rows."""
    return _user_select(plays(events)).distinct()


def dim_users_current(events: DataFrame) -> DataFrame:
    """One row per user: profile from the earliest play, level from the latest, in event time.

    Plays are ordered by (ts, sessionId, itemInSession), whichever file delivered them.
    """
    rows = plays(events).select(
        digits_to_int("userId").alias("user_id"), "ts", "sessionId", "itemInSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level").where(F.col("user_id").isNotNull())
    picked = pick_columns(rows, ["user_id"], ["ts", "sessionId", "itemInSession"],
                          first=["first_name", "last_name", "gender"], last=["level"])
    return picked.select(*USER_COLUMNS)


def dim_time(times: DataFrame, weekday: str, distinct: bool = True) -> DataFrame:
    """Calendar parts of a ``start_time`` column; one row per distinct time unless told not."""
    base = times.select("start_time")
    if distinct:
        base = base.distinct()
    return base.select("start_time", *time_parts("start_time", weekday))


def dim_time_lake(events: DataFrame) -> DataFrame:
    return dim_time(plays(events).select(epoch_millis_to_ts("ts").alias("start_time")),
                    "sunday_one")


def dim_time_relational(events: DataFrame) -> DataFrame:
    return dim_time(plays(events).select(epoch_millis_to_ts("ts").alias("start_time")),
                    "monday_zero")


def dim_time_warehouse(events: DataFrame) -> DataFrame:
    """Distinct times of all staged events, of any page."""
    return dim_time(staged(events).select(epoch_millis_to_ts("ts").alias("start_time")),
                    "sunday_zero")


def dim_time_scheduled(fact: DataFrame) -> DataFrame:
    """One row per scheduled fact row (no dedup), whole-second times."""
    return dim_time(fact, "sunday_zero", distinct=False)


# ---- facts ----------------------------------------------------------------------------------

def fact_plays_lake(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays matched to songs by (title, duration), then to artists by name alone.

    Unmatched plays vanish and several matches multiply; the song's own artist id is not used.
    """
    songs = dim_songs(catalogue).select(F.col("song_id"), F.col("title").alias("_title"),
                                        F.col("duration").alias("_duration"))
    artists = dim_artists(catalogue).select(F.col("artist_id"), F.col("name").alias("_name"))
    p = plays(events)
    joined = (p.join(songs, (p["song"] == songs["_title"]) & (p["length"] == songs["_duration"]))
              .join(artists, p["artist"] == artists["_name"]))
    rows = joined.select(*play_columns(), "song_id", "artist_id")
    rows = unique_ids(rows, "songplay_id")
    return rows.select(*FACT_COLUMNS, F.year("start_time").alias("year"),
                       F.month("start_time").alias("month"))


def with_song(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The log rows of plays, each with the smallest matching song id and its artist, or NULLs."""
    lookup = catalogue.select("title", "artist_name", "duration", "song_id", "artist_id")
    return lookup_first(plays(events), lookup, [("song", "title"), ("artist", "artist_name"),
                                                ("length", "duration")],
                        ["song_id"], ["song_id", "artist_id"])


def matched_plays_relational(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Exactly one row per play, with the smallest matching song id (and its artist) or NULLs."""
    return with_song(events, catalogue).select(*play_columns(), "song_id", "artist_id", "song")


def fact_plays_relational(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Relational songplays with serial ids 1..N."""
    rows = matched_plays_relational(events, catalogue).drop("song")
    return dense_ids(rows, "songplay_id").select(*FACT_COLUMNS)


def fact_plays_warehouse(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Staged plays matching the catalogue on (title, artist name, duration), exactly."""
    p = plays(staged(events))
    songs = catalogue.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
                             F.col("duration").alias("_duration"), "song_id", "artist_id")
    joined = p.join(songs, (p["song"] == songs["_title"]) & (p["artist"] == songs["_name"])
                    & (p["length"] == songs["_duration"]))
    rows = joined.select(*play_columns(), "song_id", "artist_id")
    return unique_ids(rows, "songplay_id").select(*FACT_COLUMNS)


def fact_plays_scheduled(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every staged play, matched on whole seconds, with whole-second times and an md5 id."""
    p = plays(staged(events)).withColumn("_secs", whole_seconds("length"))
    songs = catalogue.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
                             whole_seconds("duration").alias("_dsecs"), "song_id", "artist_id")
    joined = p.join(songs, (p["song"] == songs["_title"]) & (p["artist"] == songs["_name"])
                    & (p["_secs"] == songs["_dsecs"]), "left")
    start = epoch_millis_to_second("ts")
    return joined.select(
        play_hash_key("sessionId", start).alias("songplay_id"), start.alias("start_time"),
        digits_to_int("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def songs_played_in_year(events: DataFrame, catalogue: DataFrame, year: int = 2023
                         ) -> DataFrame:
    """Relational songplays of one year that matched a song, with the song's title.

    A match requires title = song, so the catalogue title of the matched id is the play's song.
    """
    first, after = (int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) * 1000
                    for y in (year, year + 1))
    in_year = events.where((F.col("ts") >= first) & (F.col("ts") < after))
    rows = matched_plays_relational(in_year, catalogue).where(F.col("song_id").isNotNull())
    return rows.select("start_time", "session_id", "user_id", F.col("song").alias("title"))


def scheduled_star(events: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """The five tables of the scheduled profile, as lazy DataFrames."""
    fact = fact_plays_scheduled(events, catalogue)
    return {
        "songplays": fact,
        "users": dim_users(staged(events)),
        "songs": songs_whole_seconds(catalogue),
        "artists": artists_whole_degrees(catalogue),
        "time": dim_time_scheduled(fact),
    }
