"""Reference SQL (DuckDB dialect) stating what the listening-history queries return."""

from starloom.plans.music_sql import UID

_EXTRACT = f"""
WITH extract AS (
  SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
         lastName AS last_name, length, level, location, sessionId AS session_id, song,
         {UID} AS user_id, source_file, ts
  FROM listen_events WHERE artist IS NOT NULL AND artist <> ''),
session_history AS (
  SELECT session_id, item_in_session, max(artist) FILTER (WHERE r = 1) AS artist,
         max(song) FILTER (WHERE r = 1) AS song,
         CAST(max(length) FILTER (WHERE r = 1) AS FLOAT) AS length
  FROM (SELECT *, rank() OVER (PARTITION BY session_id, item_in_session
                               ORDER BY source_file DESC, ts DESC) AS r FROM extract) t
  GROUP BY session_id, item_in_session),
user_history AS (
  SELECT user_id, session_id, item_in_session,
         max(first_name) FILTER (WHERE r = 1) AS first_name,
         max(last_name) FILTER (WHERE r = 1) AS last_name,
         max(artist) FILTER (WHERE r = 1) AS artist, max(song) FILTER (WHERE r = 1) AS song
  FROM (SELECT *, rank() OVER (PARTITION BY user_id, session_id, item_in_session
                               ORDER BY source_file DESC, ts DESC) AS r
        FROM extract WHERE user_id IS NOT NULL) t
  GROUP BY user_id, session_id, item_in_session),
listen_history AS (
  SELECT song, user_id, max(first_name) FILTER (WHERE r = 1) AS first_name,
         max(last_name) FILTER (WHERE r = 1) AS last_name
  FROM (SELECT *, rank() OVER (PARTITION BY song, user_id ORDER BY source_file DESC, ts DESC)
               AS r FROM extract WHERE user_id IS NOT NULL AND song IS NOT NULL) t
  GROUP BY song, user_id)
"""

EVENT_EXTRACT_SQL = _EXTRACT + """
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location,
       session_id, song, user_id FROM extract"""

SESSION_HISTORY_SQL = _EXTRACT + "SELECT * FROM session_history"
USER_HISTORY_SQL = _EXTRACT + "SELECT * FROM user_history"
LISTEN_HISTORY_SQL = _EXTRACT + "SELECT * FROM listen_history"

SESSION_ITEM_LOOKUP_SQL = _EXTRACT + """
SELECT * FROM session_history
WHERE item_in_session = 4
  AND session_id = (SELECT min(session_id) FROM session_history WHERE item_in_session = 4)"""

USER_SESSION_PLAYLIST_SQL = _EXTRACT + """
SELECT h.item_in_session, h.first_name, h.last_name, h.artist, h.song
FROM user_history h
JOIN (SELECT user_id, session_id FROM user_history GROUP BY user_id, session_id
      ORDER BY count(*) DESC, user_id, session_id LIMIT 1) t
  ON h.user_id = t.user_id AND h.session_id = t.session_id
ORDER BY h.item_in_session"""

SONG_LISTENERS_SQL = _EXTRACT + """
SELECT h.user_id, h.first_name, h.last_name
FROM listen_history h
JOIN (SELECT song FROM listen_history GROUP BY song ORDER BY count(*) DESC, song LIMIT 1) t
  ON h.song = t.song
ORDER BY h.user_id"""
