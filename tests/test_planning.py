"""Streams at one moment, royalties, recovered plays, forecasts and anonymous groups, on made-up rows
and by their rules."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowcheck import normalized
from starloom import tables
from starloom.jobs import arrivals as arrival_jobs
from starloom.plans import arrivals as star
from starloom.plans import forecast, matching, music
from starloom.plans.playback import DAY_MS, peak_streams_by_day
from starloom.plans.royalties import royalty_statement, wrong_totals

NOON = 1_700_000_000_000 // DAY_MS * DAY_MS + DAY_MS // 2


@pytest.mark.parametrize("span_ms", [1_000, 60_000, 10 * DAY_MS])
def test_peaks_equal_counting_at_every_start(spark, span_ms):
    """Made-up plays, some of them over midnight, of more than a day or without a whole second."""
    midnight = NOON + DAY_MS // 2
    starts = [(NOON, 10.9), (NOON + 9_999, 5.0), (NOON + 10_000, 3.0), (NOON, 0.9), (NOON, None),
              (midnight - 5_000, 5.0), (midnight - 4_000, 60.0), (midnight - 4_000, 2 * 86_400.0),
              (NOON + 300_000, -4.0), *((NOON + 777 * i, 1.0 + i % 7) for i in range(60))]
    events = spark.createDataFrame([(*row, i, "NextSong") for i, row in enumerate(starts)] * 2,
                                   "ts long, length double, sessionId long, page string")
    runs = [(ts, ts + int(length) * 1000) for ts, length in starts if length and length >= 1]
    want = {}
    for day in range(min(a for a, _ in runs) // DAY_MS, (max(b for _, b in runs) - 1) // DAY_MS + 1):
        moments = {max(a, day * DAY_MS) for a, b in runs if a < (day + 1) * DAY_MS and b > day * DAY_MS}
        peak, sooner = max((sum(a <= at < b for a, b in runs), -at) for at in moments)
        want[date(1970, 1, 1) + timedelta(day)] = peak, -sooner
    got = peak_streams_by_day(events, span_ms).select("day", "peak", F.unix_millis("peak_at")).collect()
    assert {day: (peak, at) for day, peak, at in got} == want and len(got) == len(want)


def test_spare_cents_go_to_the_largest_fractions(spark):
    rows = [(2023, 1, artist, 1) for artist in ("c", "a", None, "b", "d", "e")]
    rows += [(2023, 2, "a", 2), (2023, 2, "b", 1), (2023, 3, None, 7)]
    statement = royalty_statement(
        spark.createDataFrame(rows, "year int, month int, artist_id string, plays long"), Decimal("1.00"))
    amounts = {(row.month, row.artist_id): int(row.amount * 100) for row in statement.collect()}
    assert amounts == {(1, "a"): 17, (1, "b"): 17, (1, "c"): 17, (1, "d"): 17, (1, "e"): 16, (1, None): 16,
                       (2, "a"): 67, (2, "b"): 33, (3, None): 100}
    assert wrong_totals(statement, Decimal("1.00")).count() == 0
    assert wrong_totals(statement, Decimal("1.01")).count() == 3


def test_repair_changes_only_plays_that_it_recovers(spark, mid_root):
    events, catalogue = tables.listen_events(spark, mid_root), tables.song_catalogue(spark, mid_root)
    matched = music.with_song(events, catalogue)
    recovered = matching.recoverable_plays(matched, catalogue).cache()
    columns = music.FACT_COLUMNS[1:]
    before = Counter(map(tuple, music.fact_plays_relational(events, catalogue).select(columns).collect()))
    repaired = matching.repaired_plays(matched, recovered)
    after = Counter(map(tuple, repaired.select(columns).collect()))
    assert before.total() == after.total()
    changed, song = after - before, columns.index("song_id")
    assert changed.total() == recovered.agg(F.sum("plays")).first()[0] > 0
    assert all(row[song] for row in changed) and not any(row[song] for row in before - after)


def test_forecast_beats_repeating_the_last_week(spark, mid_root):
    first, last = date(2016, 12, 1), date(2016, 12, 31)
    fact = star.fact_arrivals(tables.arrival_sources(spark, mid_root)).cache()
    found = forecast.forecast_arrivals(fact, first, last)
    own, repeated = (forecast.forecast_error(rows, fact).first() for rows in (
        found, forecast.forecast_arrivals(fact, first, last, weeks=1, pull=0)))
    assert own.mean_squared_error <= repeated.mean_squared_error
    assert abs(own.expected - own.actual) <= own.actual / 4
    ports = fact.where(F.col("arr_date") < first).select("arr_port").distinct().count()
    assert found.count() == 31 * ports and found.where("expected is null or expected < 0").count() == 0
    past = forecast.forecast_arrivals(fact.where(F.col("arr_date") < first), first, last)
    assert normalized(map(tuple, past.collect())) == normalized(map(tuple, found.collect()))


def test_forecast_job_covers_every_day(spark, small_root):
    found = arrival_jobs.forecast_port_arrivals(spark, small_root)
    ports = found.select("arr_port").distinct().count()
    assert ports and found.count() == found.select("day", "arr_port").distinct().count() == 31 * ports


def test_arrivals_since_the_first_date(spark):
    """Made-up day counts; Python's first date is the open start of a period."""
    rows = spark.createDataFrame([(-5.0,), (20_000.9,), (30_000.0,), (None,)], "arrdate double")
    found = star.arrived_between(rows, date.min, date(2016, 1, 1)).collect()
    assert sorted(row.arrdate for row in found) == [-5.0, 20_000.9]


def _can_be_cut(places: list, k: int) -> bool:
    return any(sum(x <= cut for x in places) >= k <= sum(x > cut for x in places) for cut in set(places))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_groups_are_as_small_as_they_can_be(spark, request, folder, k=10):
    root = request.getfixturevalue(folder)
    groups = arrival_jobs.anonymise_arrivals(spark, root, k).collect()
    src = tables.arrival_sources(spark, root)
    born: dict = {}
    for row in star.dim_traveller(src.arrivals).where("birth_year is not null").collect():
        born[row.cicid] = min(row.birth_year, born.get(row.cicid, row.birth_year))
    records: dict = {}
    for row in star.fact_arrivals(src).where("arr_date is not null").collect():
        if row.cic_id in born:
            records.setdefault(row.country_of_origin, []).append((row.arr_date, born[row.cic_id], row.dep_date))
    records = {country: rows for country, rows in records.items() if len(rows) >= k}
    assert {group.country_of_origin for group in groups} == set(records)
    assert sum(group.arrivals for group in groups) == sum(map(len, records.values()))
    for group in groups:
        own = [row for row in records[group.country_of_origin]
               if group.arr_from <= row[0] <= group.arr_to and group.born_from <= row[1] <= group.born_to]
        assert len(own) == group.arrivals >= k
        days, years, _ = map(list, zip(*own))
        assert (min(days), max(days), min(years), max(years)) == tuple(group[1:5])
        assert not _can_be_cut(days, k) and not _can_be_cut(years, k)
        stays = [(out - day).days for day, _, out in own if day <= out != date(9999, 12, 31)]
        assert group.avg_stay_days == (pytest.approx(sum(stays) / len(stays)) if stays else None)
    for a, b in combinations(groups, 2):
        assert (a.country_of_origin != b.country_of_origin or a.arr_to < b.arr_from or b.arr_to < a.arr_from
                or a.born_to < b.born_from or b.born_to < a.born_from)
