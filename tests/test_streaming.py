"""Incremental ingestion and the hourly stream over files that arrive in waves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from rowcheck import assert_same_rows, duck
from starloom import schemas, tables
from starloom.plans.music_sql import TS_MS, UID
from starloom.session import unique_name
from starloom.streaming.hourly import HourlyPlays
from starloom.streaming.ingest import LogIngest, merge_users, user_candidates


def _write_files(con, root, where):
    cols = [d[0] for d in con.execute("SELECT * FROM listen_events LIMIT 0").description]
    for row in con.execute(f"SELECT * FROM listen_events WHERE {where}").fetchall():
        rec = dict(zip(cols, row))
        path = os.path.join(root, rec["source_file"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(rec) + "\n")


@pytest.fixture
def waves(small_root):
    """Log files written in two waves (before and from November), as arrivals would."""
    con = duck(small_root)
    root = tempfile.mkdtemp(prefix="run-")
    return con, root, ["source_file < 'log_data/2023/11'", "source_file >= 'log_data/2023/11'"]


def test_ingest_resumes_without_loss_or_repeats(spark, small_root, waves):
    con, root, parts = waves
    ingest = LogIngest(spark, f"{root}/star", f"{root}/in/log_data", unique_name("ingest_t"))
    ingest.create()
    ingest.load_catalogue(tables.song_catalogue(spark, small_root))
    for where in parts:
        _write_files(con, f"{root}/in", where)
        ingest.run()
    first = {r.table_name: r.row_count for r in ingest.counts().collect()}
    ingest.run()
    assert {r.table_name: r.row_count for r in ingest.counts().collect()} == first
    ids = ingest.songplays().selectExpr("min(songplay_id)", "max(songplay_id)",
                                        "count(distinct songplay_id)").first()
    assert tuple(ids) == (1, first["songplays"], first["songplays"])
    want = con.execute(f"""
        SELECT (SELECT count(*) FROM listen_events WHERE page = 'NextSong'),
               (SELECT count(DISTINCT {UID}) FROM listen_events WHERE page = 'NextSong'),
               (SELECT count(DISTINCT {TS_MS}) FROM listen_events WHERE page = 'NextSong')
    """).fetchone()
    assert (first["songplays"], first["users"], first["time"]) == want
    from starloom.plans.music_sql import DIM_USERS_CURRENT_SQL
    assert_same_rows(ingest.users(), DIM_USERS_CURRENT_SQL, small_root)


def test_users_do_not_depend_on_batches(spark):
    """Invented users: two rows of one first play, each with a part of the profile."""
    rows = [{"page": "NextSong", "userId": "1", "ts": 5, "sessionId": 1, "itemInSession": 0,
             "firstName": first, "gender": gender, "level": "free"}
            for first, gender in (("Ada", None), ("Bea", "F"))]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LISTEN_EVENTS)
    parts = [user_candidates(spark.createDataFrame([row], columns)) for row in rows]
    whole = user_candidates(spark.createDataFrame(rows, columns))
    for one, other in (parts, parts[::-1], (whole, whole)):
        merged = merge_users(one.unionByName(other)).collect()
        assert [(r.first_name, r.gender) for r in merged] == [("Ada", "F")]


def test_a_batch_stores_its_own_users_only_and_keeps_no_copy_of_its_plays(spark, small_root):
    root = tempfile.mkdtemp(prefix="run-")
    ingest = LogIngest(spark, root, f"{root}/in", unique_name("ingest_b"))
    ingest.create()
    events = tables.listen_events(spark, small_root)
    ingest.apply_batch(events, 0)

    def files():
        return {os.path.join(where, name): os.path.getmtime(os.path.join(where, name))
                for where, _, names in os.walk(f"{root}/users") for name in names if name.endswith(".parquet")}

    before, users = files(), ingest.users().count()
    ingest.apply_batch(events.where("userId = '777'"), 1)
    added = files().keys() - before.keys()
    assert before.items() <= files().items() and all("batch_id=1/" in name for name in added)
    assert spark.read.parquet(*added).count() == 1 and ingest.users().count() == users
    assert os.listdir(f"{root}/plays") == []


def test_ingest_batch_replay_changes_nothing(spark, small_root, waves):
    con, root, _ = waves
    _write_files(con, f"{root}/in", "true")
    ingest = LogIngest(spark, f"{root}/star", f"{root}/in/log_data", unique_name("ingest_r"))
    ingest.create()
    ingest.load_catalogue(tables.song_catalogue(spark, small_root))
    batch = tables.listen_events(spark, small_root)
    ingest.apply_batch(batch, 0)
    once = sorted(map(tuple, ingest.counts().collect()))
    ingest.apply_batch(batch, 0)
    assert sorted(map(tuple, ingest.counts().collect())) == once


def test_hourly_stream_counts_every_play_once(spark, small_root, waves):
    con, root, parts = waves
    hourly = HourlyPlays(spark, f"{root}/out", f"{root}/in/log_data")
    for where in parts:
        _write_files(con, f"{root}/in", where)
        hourly.run()
    hourly.run()
    assert_same_rows(hourly.result(), f"""
        SELECT date_trunc('hour', {TS_MS}) AS window_start,
               date_trunc('hour', {TS_MS}) + INTERVAL 1 HOUR AS window_end, count(*) AS plays
        FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events
              WHERE page = 'NextSong') p GROUP BY 1, 2""", small_root)


def test_hourly_counts_late_plays_old_files_and_repeats_exactly(spark):
    """Invented plays: one 20 days late, one in a file with an old time, one delivered twice."""
    root = tempfile.mkdtemp(prefix="run-")
    hour, day = 3_600_000, 86_400_000
    now = 20_000 * day

    def deliver(name, *times, age=0):
        path = f"{root}/in/2024/10/{name}.json"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.writelines(json.dumps({"page": "NextSong", "userId": "1", "ts": t}) + "\n"
                           for t in times)
        stamp = os.path.getmtime(path) - age
        os.utime(path, (stamp, stamp))

    hourly = HourlyPlays(spark, f"{root}/out", f"{root}/in")
    deliver("a", now, now + 1, now + hour)
    hourly.run()
    deliver("b", now - 20 * day, now + 1, now + 2)
    deliver("c", now + hour + 5, age=10 * 86_400)
    hourly.run(max_files_per_trigger=1)
    want = {now - 20 * day: 1, now: 3, now + hour: 2}

    def counts():
        rows = hourly.result().selectExpr("unix_millis(window_start) AS t", "plays").collect()
        return {row.t: row.plays for row in rows}

    assert counts() == want
    files = spark.read.schema("page string, userId string, ts long").json(f"{root}/in/2024/10/a.json")
    whole = spark.createDataFrame([], schemas.LISTEN_EVENTS).unionByName(
        files, allowMissingColumns=True)
    hourly.apply_batch(whole, 0)
    assert counts() == want
