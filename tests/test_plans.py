"""Plan shape: native expressions only, no cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from starloom import tables
from starloom.jobs import arrivals, music, quality
from starloom.plans import arrivals as star


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def lazy_fact(spark, root):
    return star.fact_arrivals(tables.arrival_sources(spark, root))


def test_play_filter_reaches_the_scan(spark, small_root):
    text = formatted(music.dim_time_relational(spark, small_root))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in text


def test_scan_reads_only_needed_columns(spark, small_root):
    text = formatted(music.dim_users(spark, small_root))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<firstName:string,gender:string,lastName:string,"
                      "level:string,page:string,userId:string>"]


def test_code_lists_are_broadcast_into_the_fact(spark, small_root):
    text = formatted(lazy_fact(spark, small_root))
    assert text.count("BroadcastHashJoin LeftSemi") == 5
    assert "SortMergeJoin" not in text


def test_reports_aggregate_before_joining_dimensions(spark, small_root):
    text = formatted(arrivals.arrivals_by_mode(spark, small_root))
    tree = text.split("\n\n")[0]
    join_at = tree.index("BroadcastHashJoin Inner")
    assert "HashAggregate" in tree[join_at:]


def test_periods_reach_the_scan(spark, small_root):
    for job, column in ((arrivals.visas_by_category, "arrdate"),
                        (arrivals.arrivals_by_state, "arrdate"),
                        (music.songs_played_in_year, "ts")):
        pushed = [line for line in formatted(job(spark, small_root)).splitlines()
                  if line.startswith("PushedFilters") and f"LessThan({column}," in line]
        assert pushed, job.__name__


@pytest.mark.parametrize("job,table,most", [
    (arrivals.visas_by_category, "arrival_records", 1),
    (arrivals.arrivals_by_period, "arrival_records", 1),
    (arrivals.arrivals_by_week, "arrival_records", 1),
    (quality.check_constraints, "listen_events", 0),
])
def test_number_of_scans(spark, small_root, job, table, most):
    scans = [line for line in formatted(job(spark, small_root)).splitlines()
             if line.startswith("Location") and table in line]
    assert len(scans) == most


def test_stored_layouts(spark, small_root):
    for job in (arrivals.fact_arrivals, music.fact_plays_lake, music.dim_time_lake):
        files = job(spark, small_root).inputFiles()
        assert files and all("/year=" in file and "/month=" in file for file in files)
    by_session = music.session_history(spark, small_root).groupBy("session_id").count()
    assert "Exchange" not in formatted(by_session)


def test_lookups_open_only_the_files_of_their_key(spark, small_root):
    """Without this setting, plans don't tell how many buckets they read."""
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    for lookup in (music.session_item_lookup, music.user_session_playlist, music.song_listeners):
        assert "SelectedBucketsCount: 1 out of 4" in formatted(lookup(spark, small_root))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


@pytest.mark.parametrize("job", [
    music.session_summary, music.log_file_health, music.top_artists_by_month,
    music.plays_by_level_month, music.daily_listening_summary])
def test_repeats_are_looked_for_in_parts_of_the_log(spark, small_root, job):
    """Rows are dealt out before any task gathers them; the plan lists what runs first last."""
    tree = job(spark, small_root)._jdf.queryExecution().sparkPlan().toString()
    assert tree.rindex("Exchange") > tree.rindex("Aggregate")
