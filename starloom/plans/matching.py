"""How plays find their catalogue song: what each music star makes of them, and near misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import is_digits_or_empty, whole_seconds
from starloom.operators import dense_ids, lookup_first
from starloom.plans import music

PLAY_KEY = ["song", "artist", "length"]


def _count_matches(rows: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]],
                   name: str) -> DataFrame:
    """Adds how many rows of ``lookup`` each row matches; the number of rows stays."""
    keys = [F.col(key).alias(f"_key{i}") for i, (_, key) in enumerate(on)]
    counts = lookup.groupBy(*keys).agg(F.count("*").alias("_matches"))
    same = [rows[column] == counts[f"_key{i}"] for i, (column, _) in enumerate(on)]
    return rows.join(counts, same, "left").select(
        *[rows[c] for c in rows.columns], F.coalesce("_matches", F.lit(0)).alias(name))


def compare_music_stars(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How many rows a play has in the facts of the lake, relational, warehouse and scheduled stars,
    and the ``plays`` for which that is so. 0 rows: the star drops the play.

    Plays of one song, artist and length fare alike, so they are counted first. The catalogue is
    counted by each star's join key, so no join multiplies rows.
    """
    seconds = catalogue.withColumn("seconds", whole_seconds("duration"))
    rows = (music.plays(events)
            .withColumn("accepted", F.coalesce(is_digits_or_empty("userId"), F.lit(False)))
            .groupBy(*PLAY_KEY, "accepted").agg(F.count("*").alias("plays"))
            .withColumn("seconds", whole_seconds("length")))
    rows = _count_matches(rows, music.dim_songs(catalogue), [("song", "title"), ("length", "duration")],
                          "songs")
    rows = _count_matches(rows, music.dim_artists(catalogue), [("artist", "name")], "artists")
    by_name = [("song", "title"), ("artist", "artist_name")]
    rows = _count_matches(rows, catalogue, [*by_name, ("length", "duration")], "exact")
    rows = _count_matches(rows, seconds, [*by_name, ("seconds", "seconds")], "rounded")

    def if_accepted(count: Column) -> Column:
        return F.when(F.col("accepted"), count).otherwise(0)
    return rows.groupBy(
        (F.col("songs") * F.col("artists")).alias("lake_rows"),
        F.lit(1).cast("long").alias("relational_rows"),
        if_accepted(F.col("exact")).alias("warehouse_rows"),
        if_accepted(F.greatest("rounded", F.lit(1))).alias("scheduled_rows"),
    ).agg(F.sum("plays").alias("plays"))


def recoverable_plays(matched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The songs, artists and lengths of plays without a song that have one but for letter case, outer
    spaces or a fraction of a second: its ids (of several, the smallest song id) and the ``plays``.

    ``matched`` has the plays as ``music.with_song`` returns them.
    """
    def near(title: str, artist: str, length: str) -> list[Column]:
        return [F.lower(F.trim(title)).alias("near_title"), F.lower(F.trim(artist)).alias("near_artist"),
                whole_seconds(length).alias("near_length")]

    missed = matched.where("song_id is null").groupBy(*PLAY_KEY).agg(F.count("*").alias("plays"))
    keys = ["near_title", "near_artist", "near_length"]
    found = lookup_first(missed.select("*", *near(*PLAY_KEY)),
                         catalogue.select("song_id", "artist_id", *near("title", "artist_name", "duration")),
                         [(key, key) for key in keys], ["song_id"], ["song_id", "artist_id"])
    return found.where("song_id is not null").select(*PLAY_KEY, "song_id", "artist_id", "plays")


def repaired_plays(matched: DataFrame, recovered: DataFrame) -> DataFrame:
    """The relational fact with the recovered ids filled in; all else is as before."""
    found = recovered.select(*[F.col(c).alias(f"found_{c}") for c in [*PLAY_KEY, "song_id", "artist_id"]])
    # Only plays without a song can be among the recovered ones.
    same = [matched[c] == found[f"found_{c}"] for c in PLAY_KEY]
    rows = matched.join(found, same, "left").select(
        *music.play_columns(), F.coalesce("song_id", "found_song_id").alias("song_id"),
        F.coalesce("artist_id", "found_artist_id").alias("artist_id"))
    return dense_ids(rows, "songplay_id").select(*music.FACT_COLUMNS)
