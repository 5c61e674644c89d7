"""Every job over the tables compared with its reference SQL (DuckDB) at the smallest scale."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rowcheck import assert_same_rows, data_dir, duck
from starloom.jobs import arrivals, music
from starloom.plans import (
     listening_sql, music_sql,
    
)


@pytest.mark.parametrize("job,sql,dense", [
    (music.fact_plays_lake, music_sql.FACT_LAKE_ROWS_SQL, False),
    (music.fact_plays_relational, music_sql.FACT_RELATIONAL_ROWS_SQL, True),
    (music.fact_plays_warehouse, music_sql.FACT_WAREHOUSE_ROWS_SQL, False),
])
def test_fact_rows_and_ids(spark, small_root, job, sql, dense):
    df = job(spark, small_root).cache()
    assert_same_rows(df, sql, small_root, [c for c in df.columns if c != "songplay_id"])
    n, distinct, low, high = df.agg(F.count(F.lit(1)), F.count_distinct("songplay_id"),
                                    F.min("songplay_id"), F.max("songplay_id")).first()
    assert n == distinct
    if dense:
        assert (low, high) == (1, n)


@pytest.fixture(scope="session")
def large_root() -> str:
    return data_dir("sf0.1")


def test_approx_listeners_within_ten_percent(spark, large_root):
    got = {(r.song, r.artist): r.approx_listeners
           for r in music.approx_distinct_listeners_per_song(spark, large_root).collect()}
    exact = duck(large_root).execute(f"""
        SELECT song, artist, count(DISTINCT {music_sql.UID}) FROM listen_events
        WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for song, artist, n in exact:
        assert abs(got[(song, artist)] - n) <= 0.1 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, mid_root):
    con = duck(mid_root)
    lengths = {}
    for day, length in con.execute(f"""
            SELECT CAST({music_sql.TS_MS} AS DATE), length FROM listen_events
            WHERE page = 'NextSong' AND length IS NOT NULL""").fetchall():
        lengths.setdefault(day, []).append(length)
    result = music.approx_play_length_quantiles(spark, mid_root).collect()
    assert len(result) == len(lengths)
    for r in result:
        values = sorted(lengths[r.day])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a quantile must be an actual length of the day"
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("bucket_ms", [1, 1000, 86_400_000, 10 ** 13])
def test_level_history_independent_of_bucket_width(spark, small_root, bucket_ms):
    from starloom import tables
    from starloom.plans.listening import user_level_history
    df = user_level_history(tables.listen_events(spark, small_root), bucket_ms)
    assert_same_rows(df, listening_sql.USER_LEVEL_HISTORY_SQL, small_root)
