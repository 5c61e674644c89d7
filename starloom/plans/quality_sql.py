"""Reference SQL (DuckDB dialect) stating what the music-star quality checks return.

The arrivals checks' statements live with the arrivals star's (``arrivals_sql``).
"""

from starloom.plans.music_sql import UID, _BASE
from starloom.tables import INPUT_SCHEMAS

_SCHEDULED_STAR = _BASE + f""",
users AS (SELECT DISTINCT {UID} AS user_id, firstName AS first_name, lastName AS last_name,
                 gender, level FROM staged WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
                 CAST(trunc(duration) AS DECIMAL(18,0)) AS duration FROM song_catalogue),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
                   CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
            FROM song_catalogue),
time AS (SELECT start_time FROM scheduled_fact)
"""


def _pk(table: str, column: str) -> str:
    return (f"SELECT 'primary_key' AS constraint_type, '{table}' AS table_name, "
            f"'{column}' AS column_name, CAST(coalesce((SELECT sum(n) FROM ("
            f"SELECT {column} AS k, count(*) AS n FROM {table} GROUP BY 1) g "
            f"WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations")


def _fk(column: str, parent: str, key: str) -> str:
    return (f"SELECT 'foreign_key', 'songplays', '{column}', (SELECT count(*) FROM "
            f"scheduled_fact WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))")


CHECK_CONSTRAINTS_SQL = _SCHEDULED_STAR + \
    "\nUNION ALL ".join([
        _pk("scheduled_fact", "songplay_id").replace("'scheduled_fact' AS table_name",
                                                     "'songplays' AS table_name"),
        _pk("users", "user_id"), _pk("songs", "song_id"), _pk("artists", "artist_id"),
        _pk("time", "start_time"),
        "SELECT 'not_null', 'songplays', 'start_time', (SELECT count(*) FROM scheduled_fact "
        "WHERE start_time IS NULL)",
        _fk("user_id", "users", "user_id"), _fk("song_id", "songs", "song_id"),
        _fk("artist_id", "artists", "artist_id"), _fk("start_time", "time", "start_time"),
    ])

CHECK_SQL_EXPECTATION_SQL = _SCHEDULED_STAR + """
SELECT 'users_null_id' AS check_name, count(*) AS observed, 0 AS expected,
       count(*) = 0 AS passed FROM users WHERE user_id IS NULL
UNION ALL
SELECT 'songplays_null_time', count(*), 0, count(*) = 0 FROM scheduled_fact
WHERE start_time IS NULL
HAVING (SELECT count(*) FROM users WHERE user_id IS NULL) = 0"""


def _text_limit(table: str, source: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column.lower()}' AS column_name, 256 AS max_bytes,
       coalesce(max(strlen({column})), 0) AS longest_bytes,
       count(*) FILTER (strlen({column}) > 256) AS violations
FROM {source}"""


CHECK_TEXT_LIMITS_SQL = " UNION ALL ".join(
    [_text_limit("staging_events", "listen_events", c) for c in (
        "artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
        "song", "userAgent")]
    + [_text_limit("staging_songs", "song_catalogue", c) for c in (
        "artist_id", "artist_name", "artist_location", "song_id", "title")])


def _profile(table: str, column: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE trim({column}) = '')" if text else "0"
    least, most = ("NULL", "NULL") if text else (f"min({column})", f"max({column})")
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS nulls, {blanks} AS blanks, count(DISTINCT {column}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL
                                     GROUP BY {column}) g), 0) AS top_count,
       CAST({least} AS DOUBLE) AS min_value, CAST({most} AS DOUBLE) AS max_value
FROM {table}"""


PROFILE_SOURCES_SQL = "\nUNION ALL".join(
    _profile(table, field.name, field.dataType.simpleString() == "string")
    for table, schema in INPUT_SCHEMAS.items() for field in schema)
