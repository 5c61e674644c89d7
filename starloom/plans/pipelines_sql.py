"""Reference SQL (DuckDB dialect) stating the row counts the pipelines store."""

from starloom.plans import arrivals_sql, music_sql
from starloom.plans.music_sql import TS_MS, UID


def table_counts(tables: dict[str, str]) -> str:
    """One row per table: the row count of each statement."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t_{i}"
        for i, (name, sql) in enumerate(tables.items()))


MUSIC_LAKE_ETL_SQL = table_counts({
    "songs": music_sql.DIM_SONGS_SQL,
    "artists": music_sql.DIM_ARTISTS_SQL,
    "users": music_sql.DIM_USERS_SQL,
    "time": music_sql.DIM_TIME_LAKE_SQL,
    "songplays": music_sql.FACT_LAKE_ROWS_SQL,
})

MUSIC_RELATIONAL_ETL_SQL = table_counts({
    "songs": "SELECT DISTINCT song_id FROM song_catalogue",
    "artists": "SELECT DISTINCT artist_id FROM song_catalogue",
    "users": f"SELECT DISTINCT {UID} AS u FROM listen_events "
             f"WHERE page = 'NextSong' AND {UID} IS NOT NULL",
    "time": f"SELECT DISTINCT {TS_MS} FROM listen_events WHERE page = 'NextSong'",
    "songplays": "SELECT * FROM listen_events WHERE page = 'NextSong'",
})

_STAGED_PLAYS = ("SELECT * FROM listen_events WHERE page = 'NextSong' AND "
                 "(userId = '' OR regexp_full_match(userId, '[0-9]+'))")

MUSIC_SCHEDULED_REFRESH_SQL = table_counts({
    "songplays": music_sql.FACT_PLAYS_SCHEDULED_SQL,
    "users": f"SELECT DISTINCT {UID}, firstName, lastName, gender, level FROM ({_STAGED_PLAYS}) p",
    "songs": "SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM song_catalogue",
    "artists": "SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), "
               "trunc(artist_longitude) FROM song_catalogue",
    "time": music_sql.FACT_PLAYS_SCHEDULED_SQL,
})

ARRIVALS_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join([
    f"SELECT * FROM ({arrivals_sql.foreign_key_checks_sql('fact', 'fact_arrivals')}) a",
    f"SELECT * FROM ({arrivals_sql.CHECK_NOT_NULL_SQL}) b",
    f"SELECT * FROM ({arrivals_sql.CHECK_NOT_EMPTY_SQL}) c",
])
