"""Reference SQL (DuckDB dialect) stating what the music-star queries return.

Queries whose play ids are open (any distinct value, or 1..N in any order) have no statement
here; tests check their other columns against ``fact_rows_without_id`` statements and their
ids by property.
"""

# userId as an int when all digits, else NULL.
UID = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"
# ts (epoch ms) as a timestamp with milliseconds, and cut to whole seconds.
TS_MS = "make_timestamp(ts * 1000)"
TS_SECONDS = "make_timestamp((ts // 1000) * 1000000)"

_BASE = f"""
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
staged AS (SELECT * FROM listen_events
           WHERE userId = '' OR regexp_full_match(userId, '[0-9]+')),
scheduled_fact AS (
  SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({TS_SECONDS}, '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
         {TS_SECONDS} AS start_time, {UID} AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM (SELECT * FROM staged WHERE page = 'NextSong') p
  LEFT JOIN song_catalogue s
    ON p.song = s.title AND p.artist = s.artist_name
   AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(s.duration) AS BIGINT))
"""


def _time(source: str, weekday: str, distinct: bool = True) -> str:
    inner = f"SELECT {'DISTINCT ' if distinct else ''}start_time FROM ({source}) t"
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST({weekday} AS INTEGER) AS weekday
FROM ({inner}) u"""


DIM_SONGS_SQL = _BASE + """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_catalogue"""

DIM_ARTISTS_SQL = _BASE + """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalogue"""

DIM_ARTISTS_FIRST_PER_ID_SQL = _BASE + """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, song_id) AS rn
      FROM song_catalogue) t WHERE rn = 1"""

DIM_ARTISTS_WAREHOUSE_SQL = _BASE + """
SELECT artist_id, artist_name AS name, coalesce(artist_location, '') AS location,
       coalesce(artist_latitude, 0.0) AS latitude, coalesce(artist_longitude, 0.0) AS longitude
FROM song_catalogue"""

DIM_USERS_SQL = _BASE + f"""
SELECT DISTINCT {UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM plays"""

DIM_USERS_CURRENT_SQL = _BASE + f"""
SELECT user_id,
       min(firstName) FILTER (WHERE r_first = 1) AS first_name,
       min(lastName) FILTER (WHERE r_first = 1) AS last_name,
       min(gender) FILTER (WHERE r_first = 1) AS gender,
       max(level) FILTER (WHERE r_last = 1) AS level
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS r_first,
             rank() OVER (PARTITION BY user_id
                          ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS r_last
      FROM (SELECT {UID} AS user_id, * FROM plays) p WHERE user_id IS NOT NULL) t
GROUP BY user_id"""

DIM_TIME_LAKE_SQL = _BASE + _time(f"SELECT {TS_MS} AS start_time FROM plays",
                                  "dayofweek(start_time) + 1")
DIM_TIME_RELATIONAL_SQL = _BASE + _time(f"SELECT {TS_MS} AS start_time FROM plays",
                                        "isodow(start_time) - 1")
DIM_TIME_WAREHOUSE_SQL = _BASE + _time(f"SELECT {TS_MS} AS start_time FROM staged",
                                       "dayofweek(start_time)")
DIM_TIME_SCHEDULED_SQL = _BASE + _time("SELECT start_time FROM scheduled_fact",
                                       "dayofweek(start_time)", distinct=False)

FACT_PLAYS_SCHEDULED_SQL = _BASE + "SELECT * FROM scheduled_fact"

SONGS_PLAYED_IN_YEAR_SQL = _BASE + f"""
SELECT {TS_MS} AS start_time, sessionId AS session_id, {UID} AS user_id, song AS title
FROM plays p
WHERE EXISTS (SELECT 1 FROM song_catalogue s
              WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
  AND year({TS_MS}) = 2023"""

# Fact rows without their open ids, for tests of the id-bearing facts.
FACT_LAKE_ROWS_SQL = _BASE + f"""
SELECT {TS_MS} AS start_time, {UID} AS user_id, p.level, s.song_id, a.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year({TS_MS}) AS INTEGER) AS year, CAST(month({TS_MS}) AS INTEGER) AS month
FROM plays p
JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue) s
  ON p.song = s.title AND p.length = s.duration
JOIN (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
             artist_longitude FROM song_catalogue) a
  ON p.artist = a.artist_name"""

FACT_RELATIONAL_ROWS_SQL = _BASE + f"""
SELECT {TS_MS} AS start_time, {UID} AS user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p
LEFT JOIN (SELECT title, artist_name, duration, song_id, artist_id FROM (
             SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration
                                          ORDER BY song_id) AS rn FROM song_catalogue) t
           WHERE rn = 1) m
  ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration"""

FACT_WAREHOUSE_ROWS_SQL = _BASE + f"""
SELECT {TS_MS} AS start_time, {UID} AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM staged WHERE page = 'NextSong') p
JOIN song_catalogue s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration"""

ERASE_LISTENERS_SQL = _BASE + f"""
, erased AS (SELECT DISTINCT {UID} AS user_id FROM listen_events
             WHERE auth = 'Cancelled' AND {UID} IS NOT NULL),
profiles AS (SELECT DISTINCT {UID} AS user_id, firstName, lastName, gender, level FROM plays),
stored AS (SELECT {UID} AS user_id FROM plays p
           JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue) s
             ON p.song = s.title AND p.length = s.duration
           JOIN (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                        artist_longitude FROM song_catalogue) a ON p.artist = a.artist_name)
SELECT user_id, (SELECT count(*) FROM profiles p WHERE p.user_id = e.user_id) AS profile_rows,
       (SELECT count(*) FROM stored s WHERE s.user_id = e.user_id) AS plays
FROM erased e"""

ROYALTY_STATEMENT_SQL = _BASE + f"""
, songs AS (SELECT title, artist_name, duration, arg_min(artist_id, song_id) AS artist_id
            FROM song_catalogue GROUP BY 1, 2, 3),
counts AS (SELECT year({TS_MS}) AS year, month({TS_MS}) AS month, artist_id, count(*) AS plays
           FROM (SELECT DISTINCT * FROM plays) p
           LEFT JOIN songs s ON song = title AND artist = artist_name AND length = duration
           GROUP BY 1, 2, 3),
shares AS (SELECT *, CAST(100000000 AS HUGEINT) * plays AS due,
                  CAST(sum(plays) OVER (PARTITION BY year, month) AS HUGEINT) AS total FROM counts),
ranked AS (SELECT *, due // total AS cents,
                  row_number() OVER (PARTITION BY year, month ORDER BY due % total DESC,
                                     artist_id NULLS LAST) AS place FROM shares)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, artist_id, plays,
       CAST((cents + CASE WHEN place <= 100000000 - sum(cents) OVER (PARTITION BY year, month)
                          THEN 1 ELSE 0 END) AS DECIMAL(18, 2)) / 100 AS amount
FROM ranked"""

COMPARE_MUSIC_STARS_SQL = """
WITH plays AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM listen_events WHERE page = 'NextSong'),
staged AS (SELECT * FROM plays WHERE userId = '' OR regexp_full_match(userId, '[0-9]+')),
lake AS (SELECT id, count(*) AS n FROM plays
         JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue) s
           ON song = title AND length = duration
         JOIN (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                      artist_longitude FROM song_catalogue) a ON artist = a.artist_name GROUP BY id),
warehouse AS (SELECT id, count(*) AS n FROM staged
              JOIN song_catalogue ON song = title AND artist = artist_name AND length = duration GROUP BY id),
scheduled AS (SELECT id, count(*) AS n FROM staged
              LEFT JOIN song_catalogue ON song = title AND artist = artist_name
                AND CAST(trunc(length) AS BIGINT) = CAST(trunc(duration) AS BIGINT) GROUP BY id)
SELECT coalesce(l.n, 0) AS lake_rows, 1 AS relational_rows, coalesce(w.n, 0) AS warehouse_rows,
       coalesce(s.n, 0) AS scheduled_rows, count(*) AS plays
FROM plays p LEFT JOIN lake l USING (id) LEFT JOIN warehouse w USING (id) LEFT JOIN scheduled s USING (id)
GROUP BY 1, 2, 3, 4"""

RECOVER_UNMATCHED_PLAYS_SQL = _BASE + """
, missed AS (SELECT song, artist, length, count(*) AS plays FROM plays p
             WHERE NOT EXISTS (SELECT 1 FROM song_catalogue s WHERE s.title = p.song
                               AND s.artist_name = p.artist AND s.duration = p.length)
             GROUP BY 1, 2, 3)
SELECT song, artist, length, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id,
       any_value(plays) AS plays
FROM missed JOIN song_catalogue
  ON lower(trim(song)) = lower(trim(title)) AND lower(trim(artist)) = lower(trim(artist_name))
 AND CAST(trunc(length) AS BIGINT) = CAST(trunc(duration) AS BIGINT)
GROUP BY 1, 2, 3"""
