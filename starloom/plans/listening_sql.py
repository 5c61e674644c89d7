"""Reference SQL (DuckDB dialect) stating what the exact listening reports return.

The two sketch-based reports (approximate listeners and quantiles) have no statement here;
tests compare them with exact answers within their stated error bounds.
"""

from starloom.plans.music_sql import TS_MS, UID

_PLAYS = "WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong')\n"

DAILY_LISTENING_SUMMARY_SQL = _PLAYS + f"""
SELECT CAST({TS_MS} AS DATE) AS day, count(*) AS plays, count(DISTINCT {UID}) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM (SELECT DISTINCT * FROM plays) p GROUP BY 1"""

TOP_ARTISTS_BY_MONTH_SQL = _PLAYS + f"""
SELECT year, month, rank, artist, plays FROM (
  SELECT year, month, artist, plays,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist)
              AS INTEGER) AS rank
  FROM (SELECT CAST(year({TS_MS}) AS INTEGER) AS year, CAST(month({TS_MS}) AS INTEGER) AS month,
               artist, count(*) AS plays
        FROM (SELECT DISTINCT * FROM plays) p WHERE artist IS NOT NULL
        GROUP BY 1, 2, 3) c) r
WHERE rank <= 5"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, min({UID}) AS user_id,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       (max(ts) - min(ts)) / 1000.0 AS span_seconds
FROM (SELECT DISTINCT * FROM listen_events) e GROUP BY sessionId"""

USER_LEVEL_HISTORY_SQL = _PLAYS + f"""
SELECT user_id, level, valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT user_id, level, {TS_MS} AS valid_from,
         lead({TS_MS}) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level)
           AS valid_to
  FROM (SELECT *, lag(level) OVER (PARTITION BY user_id
                                   ORDER BY ts, sessionId, itemInSession, level) AS prev
        FROM (SELECT DISTINCT {UID} AS user_id, ts, sessionId, itemInSession, level
              FROM (SELECT DISTINCT * FROM plays) d) p
        WHERE user_id IS NOT NULL) q
  WHERE prev IS NULL OR prev <> level) s"""

LOG_FILE_HEALTH_SQL = f"""
SELECT source_file, sum(n) AS rows, sum(n - 1) AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE CAST({TS_MS} AS DATE)
                < CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)), 0)
         AS late_rows,
       coalesce(sum(n) FILTER (WHERE page = 'NextSong'), 0) AS plays
FROM (SELECT *, count(*) AS n FROM listen_events GROUP BY ALL) c
GROUP BY source_file"""

UNMATCHED_PLAYS_REPORT_SQL = _PLAYS + """
SELECT song, artist, count(*) AS plays, bool_or(hit) AS whole_second_match FROM (
  SELECT p.song, p.artist, EXISTS (
           SELECT 1 FROM song_catalogue s
           WHERE s.title = p.song AND s.artist_name = p.artist
             AND CAST(trunc(s.duration) AS BIGINT) = CAST(trunc(p.length) AS BIGINT)) AS hit
  FROM plays p
  WHERE NOT EXISTS (SELECT 1 FROM song_catalogue s
                    WHERE s.title = p.song AND s.artist_name = p.artist
                      AND s.duration = p.length)) u
GROUP BY song, artist"""

TOP_SONGS_OVERALL_SQL = _PLAYS + """
SELECT song, artist, plays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT song, artist, count(*) AS plays,
         row_number() OVER (ORDER BY count(*) DESC, song, artist NULLS LAST) AS rank
  FROM plays WHERE song IS NOT NULL GROUP BY song, artist) r
WHERE rank <= 10"""

PLAYS_BY_LEVEL_MONTH_SQL = _PLAYS + f"""
SELECT CAST(year({TS_MS}) AS INTEGER) AS year, CAST(month({TS_MS}) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT {UID}) AS listeners
FROM (SELECT DISTINCT * FROM plays) p GROUP BY 1, 2, 3"""

USER_ACTIVITY_SUMMARY_SQL = _PLAYS + f"""
SELECT user_id, count(DISTINCT sessionId) AS sessions, count(*) AS plays,
       count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS active_days,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT {UID} AS user_id, sessionId, ts FROM (SELECT DISTINCT * FROM plays) d) p
WHERE user_id IS NOT NULL GROUP BY user_id"""

LEVEL_CHANGES_BY_MONTH_SQL = _PLAYS + f"""
SELECT CAST(year({TS_MS}) AS INTEGER) AS year, CAST(month({TS_MS}) AS INTEGER) AS month,
       prev AS from_level, level AS to_level, count(*) AS changes
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id
                                 ORDER BY ts, sessionId, itemInSession, level) AS prev
      FROM (SELECT DISTINCT {UID} AS user_id, ts, sessionId, itemInSession, level
            FROM (SELECT DISTINCT * FROM plays) d) p
      WHERE user_id IS NOT NULL) q
WHERE prev IS NOT NULL AND prev <> level GROUP BY 1, 2, 3, 4"""

LISTENER_RETENTION_SQL = _PLAYS + f"""
, active AS (SELECT DISTINCT {UID} AS user_id, CAST(date_trunc('week', {TS_MS}) AS DATE) AS week
             FROM plays WHERE {UID} IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
starters AS (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS listeners, count(*) / any_value(n) AS share
FROM active JOIN cohorts USING (user_id) JOIN starters USING (cohort_week) GROUP BY 1, 2"""

PEAK_STREAMS_BY_DAY_SQL = _PLAYS + """
, runs AS (SELECT ts AS s, ts + CAST(trunc(length) AS BIGINT) * 1000 AS e
           FROM (SELECT DISTINCT * FROM plays) p WHERE trunc(length) >= 1),
days AS (SELECT s, e, unnest(generate_series(s // 86400000, (e - 1) // 86400000)) AS d FROM runs),
changes AS (SELECT d, greatest(s, d * 86400000) AS instant, 1 AS change FROM days
            UNION ALL SELECT d, e, -1 FROM days),
moments AS (SELECT d, instant, sum(sum(change)) OVER (PARTITION BY d ORDER BY instant) AS running
            FROM changes GROUP BY d, instant)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(running AS BIGINT) AS peak,
       make_timestamp(instant * 1000) AS peak_at
FROM (SELECT *, row_number() OVER (PARTITION BY d ORDER BY running DESC, instant) AS place FROM moments) m
WHERE place = 1"""

RELATED_SONGS_SQL = _PLAYS + """
, held AS (SELECT DISTINCT sessionId, song, artist FROM plays WHERE song IS NOT NULL),
pairs AS (SELECT a.song, a.artist, b.song AS related_song, b.artist AS related_artist, count(*) AS sessions
          FROM held a JOIN held b ON a.sessionId = b.sessionId
               AND (a.song <> b.song OR a.artist IS DISTINCT FROM b.artist) GROUP BY 1, 2, 3, 4)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, related_song, related_artist, sessions
FROM (SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, related_song,
                                   related_artist NULLS LAST) AS rank FROM pairs) r
WHERE rank <= 10"""
