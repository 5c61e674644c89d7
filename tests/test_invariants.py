"""Invariants: file-by-file loads equal one ordered load, reruns change nothing, and results do
not depend on how the input is partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowcheck import normalized
from starloom import tables
from starloom.jobs import arrivals, music
from starloom.operators import insert_ignore, upsert_columns, upsert_replace
from starloom.plans import music as music_plans
from starloom.session import run_concurrently

SCHEMA = "k int, name string, level string, f string, t int"


def _batches(seed: int):
    # Invented load batches for the test: keys, names and levels in three "files".
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 8), rnd.choice(["ann", "bob", None]), rnd.choice(["free", "paid"]),
             f"file{rnd.randint(1, 3)}", rnd.randint(0, 5)) for _ in range(120)]
    return rows


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_file_by_file_upsert_equals_one_ordered_batch(spark, seed):
    rows = _batches(seed)
    stored = spark.createDataFrame([], "k int, name string, level string")
    step = stored
    for name in ("file1", "file2", "file3"):
        batch = spark.createDataFrame([r for r in rows if r[3] == name], SCHEMA)
        step = upsert_columns(step, batch, ["k"], ["t", "level"], ["level"])
        step = spark.createDataFrame(step.collect(), stored.schema)
    once = upsert_columns(stored, spark.createDataFrame(rows, SCHEMA), ["k"], ["f", "t", "level"],
                          ["level"])
    assert _rows(step) == _rows(once)


@pytest.mark.parametrize("op", ["insert_ignore", "upsert_replace"])
def test_applying_a_batch_twice_changes_nothing(spark, op):
    rows = _batches(4)
    stored = spark.createDataFrame([], "k int, name string, level string")
    batch = spark.createDataFrame(rows, SCHEMA)
    fn = {"insert_ignore": insert_ignore, "upsert_replace": upsert_replace}[op]
    once = fn(stored, batch, ["k"], ["f", "t"])
    once = spark.createDataFrame(once.collect(), stored.schema)
    twice = fn(once, batch.where(F.lit(False)), ["k"], ["f", "t"])
    assert _rows(once) == _rows(twice)
    if op == "insert_ignore":
        assert _rows(fn(once, batch, ["k"], ["f", "t"])) == _rows(once)


@pytest.mark.parametrize("job", [music.dim_users_current, music.session_history,
                                 music.user_level_history, music.log_file_health,
                                 arrivals.fact_arrivals, arrivals.busiest_port],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, small_root, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(job(spark, small_root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_reshuffled_input_gives_the_same_star(spark, small_root):
    events = tables.listen_events(spark, small_root)
    for build in (music_plans.dim_users_current, music_plans.dim_time_lake,
                  music_plans.dim_artists_first_per_id):
        source = tables.song_catalogue(spark, small_root) if "artists" in build.__name__ \
            else events
        reshuffled = source.repartition(11, F.rand(seed=5))
        assert _rows(build(source)) == _rows(build(reshuffled))


def test_concurrent_steps_raise_the_first_failure():
    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_concurrently(lambda: 1, fail)
    assert run_concurrently(lambda: 1, lambda: 2) == [1, 2]
