"""Recommending songs to listeners, and erasing listeners from the stored star."""

from __future__ import annotations

import os
from datetime import datetime
from starloom import tables
from starloom.plans.listening import level_periods
from starloom.plans.recommendations import hit_rates, recommend_popular, recommend_songs

CUTOFF = datetime(2023, 12, 1)
BEFORE, AFTER = 1_700_000_000_000, 1_702_000_000_000
EVENTS = "userId string, song string, artist string, ts long, page string"


def _play(user, song, ts=BEFORE, artist="A", page="NextSong"):
    return str(user), song, artist, ts, page


def test_recommendations_are_unplayed_and_complete(spark):
    """Made-up plays: two groups of listeners, each with its own songs."""
    rows = [_play(user, f"{user % 2}-{i}", artist=f"artist {user % 2}")
            for user in range(40) for i in range(12) if (user + i) % 5]
    rows += [_play(7, f"1-{i}", artist="artist 1") for i in range(12)] * 2
    rows += [_play("x7", "odd user"), _play(3, None), _play(3, "other page", page="Home"),
             _play(3, "later", AFTER), _play(2, "no artist", artist=None)]
    events = spark.createDataFrame(rows, EVENTS)
    found: dict = {}
    for row in recommend_songs(events, CUTOFF, 10, groups=2).orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append(row)
    played = {(int(u), s, a) for u, s, a, ts, p in rows if s and u.isdigit() and ts < AFTER and p == "NextSong"}
    songs = {(s, a) for _, s, a in played}
    assert set(found) == set(range(40))
    for user, own in found.items():
        unplayed = {(s, a) for s, a in songs if (user, s, a) not in played}
        got = [(row.song, row.artist) for row in own]
        assert len(got) == len(set(got)) == min(10, len(unplayed)) and set(got) <= unplayed
        assert [row["rank"] for row in own] == [*range(1, len(own) + 1)]
        assert [row.score for row in own] == sorted((row.score for row in own), reverse=True)
        if user != 7:  # first the songs of one's own group
            missing = sum(1 for s, a in unplayed if a == f"artist {user % 2}")
            assert all(row.artist == f"artist {user % 2}" for row in own[:missing])


def test_recommendations_hit_about_as_often_as_popular_songs(spark, mid_root):
    events = tables.listen_events(spark, mid_root)
    rates = {row.recommended: row for row in hit_rates(
        events, CUTOFF, learned=recommend_songs(events, CUTOFF),
        popular=recommend_popular(events, CUTOFF)).collect()}
    assert rates["learned"].judged > 500
    assert rates["learned"].hit_rate >= 0.5 * rates["popular"].hit_rate


def test_no_plays_before_the_cutoff(spark):
    assert recommend_songs(spark.createDataFrame([_play(1, "s", AFTER)], EVENTS), CUTOFF).count() == 0


def _files(folder: str) -> dict[str, list[str]]:
    return {where: sorted(names) for where, _, names in os.walk(folder)}


def test_missing_levels_in_different_minutes_are_one_period(spark):
    rows = [("1", None, BEFORE + minute * 60_000, 1, minute, "NextSong") for minute in range(3)]
    rows.append(("1", "paid", BEFORE + 200_000, 1, 9, "NextSong"))
    events = spark.createDataFrame(
        rows, "userId string, level string, ts long, sessionId long, itemInSession long, page string")
    assert [row.level for row in level_periods(events).orderBy("valid_from").collect()] == [None, "paid"]
