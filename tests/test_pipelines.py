"""Pipeline behaviour: refusing existing output, reruns, the quality gate, raw-file inputs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowcheck import duck
from starloom import tables
from starloom.plans import music, pipelines, quality
from starloom.plans.pipelines_sql import MUSIC_RELATIONAL_ETL_SQL


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_lake_refuses_existing_output(spark, small_root, out):
    events, cat = tables.listen_events(spark, small_root), tables.song_catalogue(spark, small_root)
    first = counts(pipelines.music_lake_etl(spark, events, cat, out))
    with pytest.raises(pipelines.OutputExists):
        pipelines.music_lake_etl(spark, events, cat, out)
    assert counts(pipelines._counts(spark, {n: f"{out}/{n}" for n in first})) == first
    assert os.path.isdir(f"{out}/songplays") and any(
        d.startswith("year=") for d in os.listdir(f"{out}/songplays"))


def test_relational_rerun_appends_only_the_fact(spark, small_root, out):
    events, cat = tables.listen_events(spark, small_root), tables.song_catalogue(spark, small_root)
    star = pipelines.RelationalStar(spark, out)
    star.create()
    star.load_catalogue(cat)
    star.load_log(events, cat)
    once = counts(star.counts())
    star.load_catalogue(cat)
    star.load_log(events, cat)
    twice = counts(star.counts())
    assert {k: v for k, v in twice.items() if k != "songplays"} == {
        k: v for k, v in once.items() if k != "songplays"}
    assert twice["songplays"] == 2 * once["songplays"]
    ids = spark.table(star.table("songplays")).agg(F.min("songplay_id"), F.max("songplay_id"),
                                                   F.count_distinct("songplay_id")).first()
    assert tuple(ids) == (1, twice["songplays"], twice["songplays"])
    want = {r[0]: r[1] for r in duck(small_root).execute(MUSIC_RELATIONAL_ETL_SQL).fetchall()}
    assert once == want
    assert star.key_checks().where(F.col("violations") > 0).collect() == []


def test_scheduled_refresh_is_repeatable_and_gated(spark, small_root, out):
    events, cat = tables.listen_events(spark, small_root), tables.song_catalogue(spark, small_root)
    first = counts(pipelines.music_scheduled_refresh(spark, events, cat, f"{out}/a", "sched_a"))
    again = counts(pipelines.music_scheduled_refresh(spark, events, cat, f"{out}/a", "sched_a"))
    assert first == again
    # A play by a user with an empty id puts a NULL user id into users: the gate must fail.
    anonymous = events.where(F.col("page") == "NextSong").limit(1).withColumn("userId", F.lit(""))
    with pytest.raises(quality.CheckFailed):
        pipelines.music_scheduled_refresh(spark, events.unionByName(anonymous), cat,
                                          f"{out}/c")


def _dump(rows, root, key="source_file"):
    for row in rows:
        path = os.path.join(root, row[key])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(row) + "\n")


def test_warehouse_from_json_files(spark, small_root, out):
    con = duck(small_root)
    cols = [d[0] for d in con.execute("SELECT * FROM listen_events LIMIT 0").description]
    _dump([dict(zip(cols, r)) for r in con.execute("SELECT * FROM listen_events").fetchall()],
          f"{out}/raw")
    cols = [d[0] for d in con.execute("SELECT * FROM song_catalogue LIMIT 0").description]
    _dump([dict(zip(cols, r)) for r in con.execute("SELECT * FROM song_catalogue").fetchall()],
          f"{out}/raw")
    got = counts(pipelines.music_warehouse_etl(spark, f"{out}/raw", f"{out}/wh"))
    events = tables.listen_events(spark, small_root)
    cat = tables.song_catalogue(spark, small_root)
    assert got["staging_events"] == music.staged(events).count()
    assert got["staging_songs"] == got["songs"] == got["artists"] == cat.count()
    assert got["songplays"] == music.fact_plays_warehouse(events, cat).count()
    assert got["users"] == music.dim_users(music.staged(events)).count()
    assert got["time"] == music.dim_time_warehouse(events).count()
