"""Reference SQL (DuckDB dialect) stating what the load and storage jobs return.

Spark orders NULL first in ascending struct comparisons, so every ordering that breaks ties
on nullable columns states its NULL placement explicitly.
"""

from starloom.plans import arrivals_sql, history_sql
from starloom.plans.music_sql import DIM_USERS_SQL, TS_MS, UID

INSERT_IGNORE_EXISTING_SQL = """
WITH first_batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                                              ORDER BY source_file, song_id) AS rn
                 FROM song_catalogue WHERE year = 0) t WHERE rn = 1),
second_batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                                              ORDER BY source_file, song_id) AS rn
                 FROM song_catalogue WHERE NOT (year = 0)) t
  WHERE rn = 1 AND artist_id NOT IN (SELECT artist_id FROM first_batch))
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM first_batch
UNION ALL
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM second_batch"""

UPSERT_USER_LEVEL_SQL = f"""
WITH p AS (SELECT {UID} AS user_id, * FROM listen_events WHERE page = 'NextSong'),
k AS (SELECT * FROM p WHERE user_id IS NOT NULL),
first_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY source_file, ts, sessionId, itemInSession,
      level NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn
    FROM k) t WHERE rn = 1),
last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY source_file DESC, ts DESC, sessionId DESC,
      itemInSession DESC, level DESC NULLS LAST) AS rn FROM k) t WHERE rn = 1)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM first_row f JOIN last_row l ON f.user_id = l.user_id"""

UPSERT_REPLACE_LATEST_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, userId AS user_id, page,
       song, ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY sessionId, itemInSession
        ORDER BY source_file DESC, ts DESC, userId DESC NULLS LAST, page DESC NULLS LAST,
                 song DESC NULLS LAST) AS rn
      FROM listen_events) t WHERE rn = 1"""

INSERT_SELECT_BY_POSITION_SQL = (
    f"SELECT * FROM ({DIM_USERS_SQL}) a UNION ALL SELECT * FROM ({DIM_USERS_SQL}) b")

STAGE_RELOAD_SQL = """
SELECT 'first' AS step, count(*) AS row_count FROM song_catalogue
UNION ALL SELECT 'append', 2 * count(*) FROM song_catalogue
UNION ALL SELECT 'truncate', count(*) FROM song_catalogue"""

WRITE_PARQUET_GUARDED_SQL = """
SELECT 'first' AS attempt, true AS succeeded, count(*) AS rows_after FROM song_catalogue
UNION ALL SELECT 'second', false, count(*) FROM song_catalogue"""

WRITE_PARTITIONED_YEAR_MONTH_SQL = f"""
SELECT CAST(year({TS_MS}) AS INTEGER) AS year, CAST(month({TS_MS}) AS INTEGER) AS month,
       count(*) AS row_count
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2"""

WRITE_CLUSTERED_TABLE_SQL = history_sql.SESSION_HISTORY_SQL

LOAD_ARRIVALS_MONTH_SQL = arrivals_sql.FACT_ARRIVALS_SQL.replace(
    "\nSELECT * FROM fact", "\nSELECT year, month, count(*) AS row_count FROM fact "
                            "GROUP BY year, month")

READ_PARQUET_GLOB_SQL = arrivals_sql.FACT_ARRIVALS_SQL.replace(
    "\nSELECT * FROM fact", "\nSELECT year, month, count(*) AS row_count FROM fact "
                            "WHERE year = 2016 AND month IN (4, 5, 6) GROUP BY year, month")
