"""Key derivation: hashed play ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def play_hash_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case md5 hex of the session id's text followed by 'yyyy-MM-dd HH:mm:ss'.

    NULL when either part is NULL; two plays of one session in one second share an id.
    """
    session_id = F.col(session_id) if isinstance(session_id, str) else session_id
    start_time = F.col(start_time) if isinstance(start_time, str) else start_time
    text = F.concat(session_id.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"))
    return F.md5(text)
