"""Reference SQL (DuckDB dialect) stating what the input health reports return."""

from starloom.plans.music_sql import TS_MS

LATE_ROWS_BY_LAG_SQL = f"""
SELECT source_file, lag_days, count(*) AS rows FROM (
  SELECT source_file,
         CAST(CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
              - CAST({TS_MS} AS DATE) AS INTEGER) AS lag_days
  FROM listen_events) t
WHERE lag_days > 0 GROUP BY source_file, lag_days"""

ARTIST_VARIANTS_SQL = """
SELECT artist_id, count(*) AS variants, sum(n) AS songs FROM (
  SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
         count(*) AS n
  FROM song_catalogue GROUP BY ALL) v
GROUP BY artist_id HAVING count(*) > 1"""

SONG_TWINS_SQL = """
SELECT title, artist_name, duration, count(DISTINCT song_id) AS songs,
       min(song_id) AS first_song_id, max(song_id) AS last_song_id
FROM song_catalogue GROUP BY title, artist_name, duration
HAVING count(DISTINCT song_id) > 1"""
