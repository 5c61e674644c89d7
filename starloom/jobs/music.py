"""Music-star, listening-history and listening-report jobs over ``<root>/<table>.parquet``."""

from __future__ import annotations

import logging
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom import tables
from starloom.jobs.storage import stored, stored_by_month, stored_clustered
from starloom.plans import catalogue as catalogue_reports
from starloom.plans import (
    erasure, history, listening, matching, music, pipelines, playback, recommendations, related,
    royalties,
)
from starloom.session import prepare, scratch_path
from starloom.sources import sinks

log = logging.getLogger(__name__)


def _events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.listen_events(spark, root)


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.song_catalogue(spark, root)


# ---- music star ----

def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_songs(_catalogue(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_artists(_catalogue(spark, root))


def dim_artists_first_per_id(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_artists_first_per_id(_catalogue(spark, root))


def dim_artists_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_artists_warehouse(_catalogue(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_users(_events(spark, root))


def dim_users_current(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_users_current(_events(spark, root))


def dim_time_lake(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension, stored by year and month."""
    return stored_by_month(music.dim_time_lake(_events(spark, root)), "time")


def dim_time_relational(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_time_relational(_events(spark, root))


def dim_time_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_time_warehouse(_events(spark, root))


def dim_time_scheduled(spark: SparkSession, root: str) -> DataFrame:
    fact = music.fact_plays_scheduled(_events(spark, root), _catalogue(spark, root))
    return music.dim_time_scheduled(fact)


def fact_plays_lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake's fact, stored by year and month."""
    fact = music.fact_plays_lake(_events(spark, root), _catalogue(spark, root))
    return stored_by_month(fact, "songplays", sinks.write_multiplied)


def fact_plays_relational(spark: SparkSession, root: str) -> DataFrame:
    return music.fact_plays_relational(_events(spark, root), _catalogue(spark, root))


def fact_plays_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return music.fact_plays_warehouse(_events(spark, root), _catalogue(spark, root))


def fact_plays_scheduled(spark: SparkSession, root: str) -> DataFrame:
    return music.fact_plays_scheduled(_events(spark, root), _catalogue(spark, root))


def songs_played_in_year(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    return music.songs_played_in_year(_events(spark, root), _catalogue(spark, root), year)


# ---- listening history ----

def _extract(spark: SparkSession, root: str) -> DataFrame:
    return history.event_extract(_events(spark, root), keep_origin=True)


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """What was played at each place of a session, stored by session."""
    return stored_clustered(history.session_history(_extract(spark, root)), "session_history",
                            ["session_id"], ["item_in_session"])


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's plays, stored by user and session."""
    return stored_clustered(history.user_history(_extract(spark, root)), "user_history",
                            ["user_id", "session_id"], ["item_in_session"])


def listen_history(spark: SparkSession, root: str) -> DataFrame:
    """Each song's listeners, stored by song."""
    return stored_clustered(history.listen_history(_extract(spark, root)), "listen_history",
                            ["song"], ["user_id"])


def session_item_lookup(spark: SparkSession, root: str, session_id: int | None = None,
                        item: int = 4) -> DataFrame:
    """One place of a session, looked up in the table stored by session."""
    return history.session_item_lookup(session_history(spark, root), session_id, item)


def user_session_playlist(spark: SparkSession, root: str, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """One user's session, looked up in a table stored by session only: readers find the files of a
    key with a single column."""
    plays = stored_clustered(history.user_history(_extract(spark, root)), "user_sessions",
                             ["session_id"], ["user_id", "item_in_session"])
    return history.user_session_playlist(plays, user_id, session_id)


def song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """One song's listeners, looked up in the table stored by song."""
    return history.song_listeners(listen_history(spark, root), title)


# ---- listening reports ----

def daily_listening_summary(spark: SparkSession, root: str) -> DataFrame:
    return listening.daily_listening_summary(_events(spark, root))


def top_artists_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return listening.top_artists_by_month(_events(spark, root), k)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return listening.session_summary(_events(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_level_history(_events(spark, root))


def approx_distinct_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    return listening.approx_distinct_listeners_per_song(_events(spark, root))


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return listening.approx_play_length_quantiles(_events(spark, root))


def log_file_health(spark: SparkSession, root: str) -> DataFrame:
    return listening.log_file_health(_events(spark, root))


def unmatched_plays_report(spark: SparkSession, root: str) -> DataFrame:
    return listening.unmatched_plays_report(_events(spark, root), _catalogue(spark, root))


def top_songs_overall(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return listening.top_songs_overall(_events(spark, root), k)


def peak_streams_by_day(spark: SparkSession, root: str) -> DataFrame:
    return playback.peak_streams_by_day(_events(spark, root))


def related_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return related.related_songs(_events(spark, root), k)


# ---- royalties and matching ----

def royalty_statement(spark: SparkSession, root: str, pool: Decimal = Decimal("1000000.00")) -> DataFrame:
    """Every month's pool shared among the artists; stored, and returned only if each month adds up."""
    counts = stored(royalties.artist_plays(_events(spark, root), _catalogue(spark, root)), "artist_plays")
    statement = stored(royalties.royalty_statement(counts, pool), "royalties")
    wrong = royalties.wrong_totals(statement, pool).first()
    if wrong:
        raise ValueError(f"royalties of {wrong.year}-{wrong.month} add up to {wrong.paid}, not {pool}")
    return statement


def compare_music_stars(spark: SparkSession, root: str) -> DataFrame:
    return matching.compare_music_stars(_events(spark, root), _catalogue(spark, root))


def recover_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Stores the relational fact with recovered songs filled in; what was recovered."""
    catalogue = _catalogue(spark, root)
    matched = music.with_song(_events(spark, root), catalogue)
    recovered = stored(matching.recoverable_plays(matched, catalogue), "recovered_plays")
    stored(matching.repaired_plays(matched, recovered), "songplays")
    return recovered


# ---- input health ----

def late_rows_by_lag(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_reports.late_rows_by_lag(_events(spark, root))


def artist_variants(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_reports.artist_variants(_catalogue(spark, root))


def song_twins(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_reports.song_twins(_catalogue(spark, root))


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_level_month(_events(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_activity_summary(_events(spark, root))


def level_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    return listening.level_changes_by_month(_events(spark, root))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    return listening.listener_retention(_events(spark, root))


# ---- listeners ----

def song_recommendations(spark: SparkSession, root: str, cutoff: datetime = datetime(2023, 12, 1),
                         k: int = 10) -> DataFrame:
    """Songs for each listener, learned from plays before the cutoff. Logs how many of them the
    listeners play later, beside the same share for the most popular songs."""
    events, path = _events(spark, root), scratch_path(spark, "recommendations")
    found = recommendations.recommend_songs(events, cutoff, k)
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    popular = recommendations.recommend_popular(events, cutoff, k)
    for row in recommendations.hit_rates(events, cutoff, learned=found, popular=popular).collect():
        log.info("recommendations: %s", row.asDict())
    return found


def erase_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Writes the lake star, then erases everyone who cancelled from it; what was removed."""
    events, lake = _events(spark, root), scratch_path(spark, "lake")
    pipelines.music_lake_etl(spark, events, _catalogue(spark, root), lake)
    return erasure.erase_listeners(spark, lake, erasure.cancelled_listeners(events))
