"""Songs played in the same sessions, against counting every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.plans.related import related_songs

EVENTS = "sessionId long, song string, artist string, page string"


def _slow(rows: list[tuple], k: int) -> set[tuple]:
    sessions: dict[int, set] = {}
    for session, song, artist, page in rows:
        if page == "NextSong" and song is not None:
            sessions.setdefault(session, set()).add((song, artist))
    shared = Counter((a, b) for own in sessions.values() for a in own for b in own if a != b)
    found = set()
    for song in {a for a, _ in shared}:
        best = sorted(((-n, b[0], b[1] is None, b[1] or "", b) for (a, b), n in shared.items() if a == song))
        found |= {(*song, rank, *b, -n) for rank, (n, *_, b) in enumerate(best[:k], 1)}
    return found


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_any_block_size_finds_the_same_songs(spark, block):
    """Made-up plays: one session with every song, small ones, repeats, and songs without an artist."""
    pick = random.Random(3)
    songs = [(f"song {i % 20}", pick.choice([None, "", "A", "é", "😀"])) for i in range(40)]
    rows = [(1, *song, "NextSong") for song in songs]
    rows += [(pick.randrange(2, 12), *pick.choice(songs), "NextSong") for _ in range(80)]
    rows += [(50, "alone", "A", "NextSong"), (2, None, "A", "NextSong"), (2, "other page", "A", "Home")]
    found = related_songs(spark.createDataFrame(rows + rows[:30], EVENTS), 3, block).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == _slow(rows, 3)


def test_many_songs_that_share_few_sessions(spark):
    """Made-up plays of 200,000 songs: what a task does must depend on the pairs, not on all songs."""
    plays = spark.range(200_000).selectExpr("id div 2 as sessionId", "string(id) as song",
                                            "string(null) as artist", "'NextSong' as page")
    found = related_songs(plays)
    assert found.where("rank = 1 and sessions = 1 and int(song) div 2 = int(related_song) div 2"
                       " and song != related_song").count() == found.count() == 200_000


def test_no_plays(spark):
    assert related_songs(spark.createDataFrame([], EVENTS)).count() == 0
