"""Analytic questions over the arrivals star.

Every report first reduces the fact to counts per join key (a partial + final hash aggregate),
and only then joins the dimension. The dimensions here come from fixed-size code lists, so the
join after the reduction moves a handful of rows; the one exception, the traveller dimension,
is as large as the records and is joined with a shuffle on the record number.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import OPEN_END_DATE, date_parts
from starloom.operators import rank_bounded
from starloom.plans.arrivals import bounded

PERIOD_GRAINS = {
    "year": ["year"],
    "quarter": ["year", "quarter"],
    "month": ["year", "month"],
    "week": ["year", "week_of_year"],
}


def visas_by_category(fact: DataFrame, visa_dim: DataFrame, year: int = 2016, month: int = 4
                      ) -> DataFrame:
    """Arrivals per visa category in one month, limited to known visas.

    ``visa_dim`` needs only its ``code`` column (``arrivals.visa_codes`` gives it without
    scanning the records).
    """
    rows = fact.where((F.col("year") == year) & (F.col("month") == month))
    visas = bounded(visa_dim.select(F.col("code").alias("_visa")).distinct())
    rows = rows.join(visas, rows["visa_code"] == visas["_visa"], "left_semi")
    return rows.groupBy("visa_code").agg(F.count(F.lit(1)).alias("arrivals"))


def visas_total(by_category: DataFrame) -> DataFrame:
    """Sum of the per-category counts; NULL when there are none."""
    return by_category.agg(F.sum("arrivals").cast("long").alias("total"))


def _counts(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def arrivals_by_mode(fact: DataFrame, mode_dim: DataFrame) -> DataFrame:
    """Arrivals per travel mode name, ranked 1 = most used (ties by name)."""
    counts = _counts(fact, "arr_mode_code")
    modes = bounded(mode_dim)
    joined = counts.join(modes, counts["arr_mode_code"] == modes["code"])
    per_mode = joined.groupBy("mode").agg(F.sum("_n").cast("long").alias("no_of_entries"))
    return rank_bounded(per_mode, [F.col("no_of_entries").desc(), F.col("mode").asc()])


def busiest_port(fact: DataFrame, port_names: DataFrame, week: int = 14,
                 year: int | None = None) -> DataFrame:
    """Arrivals per port name in one ISO week (of any year unless ``year`` is given), ranked.

    A port code known under several names counts under each of them.
    """
    rows = fact.where(F.weekofyear("arr_date") == week)
    if year is not None:
        rows = rows.where(F.year("arr_date") == year)
    counts = _counts(rows, "arr_port")
    names = bounded(port_names)
    joined = counts.join(names, counts["arr_port"] == names["code"])
    per_name = joined.groupBy("port_name").agg(F.sum("_n").cast("long").alias("no_of_entries"))
    return rank_bounded(per_name, [F.col("no_of_entries").desc(), F.col("port_name").asc()])


def arrivals_by_state(fact: DataFrame, states_dim: DataFrame, start: str = "2016-01-01",
                      end: str = "2016-12-31") -> DataFrame:
    """Arrivals per state in [start, end]; a state's many city rows do not multiply counts.

    ``states_dim`` needs only (state_code, state_name) (``arrivals.state_names``).
    """
    rows = fact.where(F.col("arr_date").between(F.lit(start).cast("date"),
                                                F.lit(end).cast("date")))
    counts = _counts(rows, "arr_state_code")
    states = bounded(states_dim.select("state_code", "state_name").distinct())
    joined = counts.join(states, counts["arr_state_code"] == states["state_code"])
    return joined.groupBy("state_code", "state_name").agg(
        F.sum("_n").cast("long").alias("arrivals"))


def occupations_by_visa(fact: DataFrame, traveller_dim: DataFrame,
                        visatype: str = "F1") -> DataFrame:
    """Occupations of travellers who arrived on one visa type (exact, case-sensitive).

    Each distinct traveller row counts once per fact row of its record number. The join comes
    first: it partitions the travellers by record number and drops those without a matching
    fact row, and the dedup of (traveller row, count) then reuses that partitioning instead of
    shuffling the whole dimension on all its columns.
    """
    counts = _counts(fact.where(F.col("visatype") == visatype), "cic_id")
    joined = traveller_dim.join(counts, traveller_dim["cicid"] == counts["cic_id"])
    distinct_rows = joined.select(*traveller_dim.columns, "_n").distinct()
    return distinct_rows.groupBy("occup").agg(F.sum("_n").cast("long").alias("travellers"))


def arrivals_by_age_band(fact: DataFrame, traveller_dim: DataFrame, width: int = 10
                         ) -> DataFrame:
    """Arrivals per visa category and traveller age band ([0, 10), [10, 20), ...).

    Each fact row counts once per distinct traveller row of its record number, as in
    ``occupations_by_visa``; a missing age gives a NULL band.
    """
    counts = fact.groupBy("cic_id", "visa_code").agg(F.count(F.lit(1)).alias("_n"))
    joined = traveller_dim.join(counts, traveller_dim["cicid"] == counts["cic_id"])
    distinct_rows = joined.select(*traveller_dim.columns, "visa_code", "_n").distinct()
    band = (F.floor(F.col("age_in_years") / width) * width).cast("int")
    return distinct_rows.groupBy("visa_code", band.alias("age_band")).agg(
        F.sum("_n").cast("long").alias("arrivals"))


def _counts_by_date(fact: DataFrame) -> DataFrame:
    """Arrivals per date with its calendar parts. The date dimension has every arrival date, so
    they are computed from the few dates rather than looked up there."""
    counts = _counts(fact.where(F.col("arr_date").isNotNull()), "arr_date")
    return counts.select("_n", F.col("arr_date").alias("date"), *date_parts("arr_date"))


def arrivals_by_period(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Arrivals per calendar period (year, quarter, month or week)."""
    return _counts_by_date(fact).groupBy(*PERIOD_GRAINS[grain]).agg(F.sum("_n").cast("long").alias("arrivals"))


def arrivals_by_week(fact: DataFrame) -> DataFrame:
    """Arrivals per ISO week, keyed by the ISO week-year (the year of the week's Thursday), so
    the first days of January can belong to the previous year's last week."""
    thursday = F.date_add(F.date_trunc("week", F.col("date")).cast("date"), 3)
    return _counts_by_date(fact).groupBy(F.year(thursday).alias("iso_year"),
                          F.col("week_of_year").alias("iso_week")).agg(
        F.sum("_n").cast("long").alias("arrivals"))


def arrivals_stay_by_visa(fact: DataFrame) -> DataFrame:
    """Length of stay per visa category for arrivals with a recorded departure."""
    stays = (fact.where((F.col("dep_date") != F.lit("9999-12-31").cast("date"))
                        & (F.col("dep_date") >= F.col("arr_date")))
             .select("visa_code", F.datediff("dep_date", "arr_date").alias("stay")))
    return stays.groupBy("visa_code").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.avg("stay").cast("double").alias("avg_stay_days"),
        F.max("stay").cast("int").alias("max_stay_days"))


def arrivals_by_country_month(fact: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Arrivals per (year, month) and country-of-origin name."""
    counts = fact.groupBy("year", "month", "country_of_origin").agg(
        F.count(F.lit(1)).alias("_n"))
    countries = bounded(country_dim)
    joined = counts.join(countries, counts["country_of_origin"] == countries["code"])
    return joined.groupBy("year", "month", F.col("name").alias("country_name")).agg(
        F.sum("_n").cast("long").alias("arrivals"))


def port_traffic_by_mode(fact: DataFrame, mode_dim: DataFrame) -> DataFrame:
    """Arrivals per (port, mode) and each mode's share of the port's arrivals."""
    counts = fact.groupBy("arr_port", "arr_mode_code").agg(F.count(F.lit(1)).alias("_n"))
    modes = bounded(mode_dim)
    joined = counts.join(modes, counts["arr_mode_code"] == modes["code"])
    per = joined.groupBy("arr_port", "mode").agg(F.sum("_n").cast("long").alias("arrivals"))
    port_total = per.groupBy(F.col("arr_port").alias("_port")).agg(
        F.sum("arrivals").alias("_total"))
    return (per.join(port_total, per["arr_port"] == port_total["_port"])
            .select("arr_port", "mode", "arrivals",
                    (F.col("arrivals") / F.col("_total")).cast("double").alias("share")))


def visitors_present_by_day(fact: DataFrame, first: date, last: date) -> DataFrame:
    """Visitors by day and state of their address: ``arrived``, ``departed`` and ``present``, from
    ``first`` to ``last`` without gaps. The day of departure counts as present; visitors who arrived
    before ``first`` count while they stay.

    The fact is reduced to arrivals and departures per state and day, with all earlier days as one,
    so the running sums go over one row for each day of the period.
    """
    before = first - timedelta(days=1)
    stays = fact.where("dep_date >= arr_date")
    moves = stays.select("arr_state_code", F.explode(F.array(
        F.struct(F.col("arr_date").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("left")),
        F.struct(F.col("dep_date").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("left"))))
        .alias("move"))
    daily = moves.groupBy("arr_state_code", F.greatest("move.day", F.lit(before)).alias("day")).agg(
        F.sum("move.came").alias("came"), F.sum("move.left").alias("left"))
    daily = daily.where(F.col("day") <= last).union(_calendar(stays, before, last))
    daily = daily.groupBy("arr_state_code", "day").agg(F.sum("came").alias("arrived"),
                                                      F.sum("left").alias("departed"))
    so_far = Window.partitionBy("arr_state_code").orderBy("day")
    present = F.sum("arrived").over(so_far) - F.sum("departed").over(so_far) + F.col("departed")
    return (daily.withColumn("present", present).where(F.col("day") >= first)
            .select("day", "arr_state_code", "arrived", "departed", "present"))


def _calendar(stays: DataFrame, first: date, last: date) -> DataFrame:
    """Every day for every state, without movements."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    return stays.select("arr_state_code").distinct().select(
        "arr_state_code", days, F.lit(0).alias("came"), F.lit(0).alias("left"))


# Dimensions of the cube by name, with the fact columns of each.
CUBE_DIMENSIONS = {"month": ["year", "month"], "visa": ["visa_code"], "mode": ["arr_mode_code"],
                   "state": ["arr_state_code"], "country": ["country_of_origin"]}


def arrivals_cube(fact: DataFrame) -> DataFrame:
    """Arrivals, distinct ports and average days of stay for every combination of the dimensions'
    values, under every subset of the dimensions (``grouped_by``).

    The fact is read once, into one row for each combination and port. Grouping these by port in
    every subset first leaves distinct ports to be counted as rows.
    """
    stay = F.when((F.col("dep_date") >= F.col("arr_date"))
                  & (F.col("dep_date") != F.lit(OPEN_END_DATE).cast("date")),
                  F.date_diff("dep_date", "arr_date"))
    columns = [c for group in CUBE_DIMENSIONS.values() for c in group]
    cells = fact.groupBy(*columns, "arr_port").agg(
        F.count("*").alias("arrivals"), F.sum(stay).alias("days"), F.count(stay).alias("stays"))
    cells = cells.select(*(F.struct(*group).alias(f"_{name}") for name, group in CUBE_DIMENSIONS.items()),
                         F.struct("arr_port").alias("_port"), "arrivals", "days", "stays")
    names = [f"_{name}" for name in CUBE_DIMENSIONS]
    subsets = [["_port", *some] for n in range(len(names) + 1) for some in combinations(names, n)]
    by_port = cells.groupingSets(subsets, "_port", *names).agg(
        F.grouping_id().alias("subset"), *(F.sum(c).alias(c) for c in ("arrivals", "days", "stays")))
    totals = by_port.groupBy("subset", *names).agg(
        F.sum("arrivals").alias("arrivals"), F.count("_port.arr_port").alias("ports"),
        (F.sum("days") / F.sum("stays")).alias("avg_stay_days"))
    grouped_by = F.concat_ws(",", *(F.when(F.col(f"_{name}").isNotNull(), name) for name in CUBE_DIMENSIONS))
    return totals.select(
        grouped_by.alias("grouped_by"),
        *(F.col(f"_{name}.{c}").alias(c) for name, group in CUBE_DIMENSIONS.items() for c in group),
        "arrivals", "ports", "avg_stay_days")
