"""The generic operators on small rows built here, checked against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators import (
    insert_ignore, keep_known, lookup_first, pick_columns, pick_row, top_k,
    top_k_per_group, upsert_columns, upsert_replace,
)
from starloom.operators.checks import missing_keys
from starloom.plans.quality import constraint_checks, text_limits


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_insert_ignore_keeps_stored(spark):
    stored = spark.createDataFrame([], "k int, v string")
    first = insert_ignore(stored, spark.createDataFrame([(1, "a", 1)], "k int, v string, o int"),
                          ["k"], ["o"])
    second = insert_ignore(first, spark.createDataFrame([(1, "b", 0), (2, "c", 0)],
                                                        "k int, v string, o int"), ["k"], ["o"])
    assert rows(second) == [(1, "a"), (2, "c")]


def test_insert_ignore_first_in_batch_order(spark):
    stored = spark.createDataFrame([], "k int, v string")
    batch = spark.createDataFrame([(1, "late", 9), (1, "early", 1), (None, "n", 0)],
                                  "k int, v string, o int")
    out = insert_ignore(stored, batch, ["k"], ["o"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "early"), (None, "n")],
                                                              key=str)


def test_upsert_replace_last_write_wins(spark):
    stored = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b", 2), (1, "c", 1), (2, "d", 1)],
                                  "k int, v string, o int")
    assert rows(upsert_replace(stored, batch, ["k"], ["o"])) == [(1, "b"), (2, "d")]


def test_upsert_columns_updates_only_level(spark):
    # One invented user changes level free -> paid -> free; the surname changes last.
    stored = spark.createDataFrame([], "user_id int, last_name string, level string")
    batch = spark.createDataFrame([(7, "Smith", "free", 1), (7, "Smith", "paid", 2),
                                   (7, "Jones", "free", 3)],
                                  "user_id int, last_name string, level string, o int")
    out = upsert_columns(stored, batch, ["user_id"], ["o"], ["level"])
    assert rows(out) == [(7, "Smith", "free")]
    again = upsert_columns(out, spark.createDataFrame([(7, "Brown", "paid", 0)],
                                                      "user_id int, last_name string, "
                                                      "level string, o int"),
                           ["user_id"], ["o"], ["level"])
    assert rows(again) == [(7, "Smith", "paid")]


def test_pick_columns_prefers_values_at_ties(spark):
    df = spark.createDataFrame([(1, 5, None, "x"), (1, 5, "b", "y"), (1, 5, "a", None),
                                (1, 6, "z", "w")], "k int, o int, a string, b string")
    out = pick_columns(df, ["k"], ["o"], first=["a"], last=["b"]).first()
    assert (out.a, out.b) == ("a", "w")


def test_pick_row_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 20), rnd.randint(0, 5), rnd.choice(["p", "q", None]))
            for _ in range(400)]
    df = spark.createDataFrame(data, "k int, o int, v string")
    got = {r.k: r.v for r in pick_row(df, ["k"], ["o"], ["v"]).collect()}
    want = {}
    for k, o, v in sorted(data, key=lambda t: (t[1], t[2] is not None, t[2] or "")):
        want.setdefault(k, v)
    assert got == want


def test_lookup_first_keeps_row_count(spark):
    plays = spark.createDataFrame([("s1", 1.0), ("s2", 2.0)], "song string, length double")
    cat = spark.createDataFrame([("s1", 1.0, "B"), ("s1", 1.0, "A")],
                                "title string, duration double, song_id string")
    out = lookup_first(plays, cat, [("song", "title"), ("length", "duration")], ["song_id"],
                       ["song_id"])
    assert rows(out, "song", "song_id") == sorted([("s1", "A"), ("s2", None)], key=str)
    inner = plays.join(cat, (plays.song == cat.title) & (plays.length == cat.duration))
    left = plays.join(cat, (plays.song == cat.title) & (plays.length == cat.duration), "left")
    assert (inner.count(), left.count(), out.count()) == (2, 3, 2)


def test_keep_known_never_multiplies_and_drops_null(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,), (1,), (None,)], "code int")
    assert rows(keep_known(fact, [("k", dim, "code", True)])) == [(1,)]


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "n string, c int")
    out = top_k(df, [F.col("c").desc(), F.col("n")], 2)
    assert rows(out) == [("a", 3, 2), ("c", 5, 1)]
    g = spark.createDataFrame([(1, "x", 2), (1, "y", 2), (1, "z", 1), (2, "w", 1)],
                              "g int, n string, c int")
    per = top_k_per_group(g, ["g"], [F.col("c").desc(), F.col("n")], 1)
    assert rows(per) == [(1, "x", 2, 1), (2, "w", 1, 1)]


def test_missing_keys_counts_distinct_with_null(spark):
    fact = spark.createDataFrame([(9,), (9,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "code int")
    assert missing_keys(fact, "k", [(dim, "code")], "t").first().observed == 2


def test_constraints_null_foreign_key_passes(spark):
    sp = spark.createDataFrame([("a", None, 9, "s", "r"), ("a", None, None, "s", "r")],
                               "songplay_id string, start_time timestamp, user_id int, "
                               "song_id string, artist_id string")
    empty_users = spark.createDataFrame([(1,)], "user_id int")
    star = {"songplays": sp, "users": empty_users,
            "songs": spark.createDataFrame([("s",)], "song_id string"),
            "artists": spark.createDataFrame([("r",)], "artist_id string"),
            "time": spark.createDataFrame([], "start_time timestamp")}
    got = {(r.constraint_type, r.table_name, r.column_name): r.violations
           for r in constraint_checks(star).collect()}
    assert got[("primary_key", "songplays", "songplay_id")] == 2
    assert got[("foreign_key", "songplays", "user_id")] == 1
    assert got[("not_null", "songplays", "start_time")] == 2
    assert got[("foreign_key", "songplays", "start_time")] == 0


def test_length_limits_count_longer_values(spark):
    df = spark.createDataFrame([("abc", "é", None), ("abcdef", None, None), (None, "y ", None)],
                               "a string, B string, c string")
    checks = text_limits(df, "t", ["a", "B", "c"], 3)
    assert {tuple(r) for r in checks.collect()} == {
        ("t", "a", 3, 6, 1), ("t", "b", 3, 2, 0), ("t", "c", 3, 0, 0)}
    assert [r.violations for r in text_limits(df, "t", ["B"], 1).collect()] == [2]
