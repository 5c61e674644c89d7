"""Arrivals jobs: each takes ``(spark, root)`` and returns a DataFrame. The fact and its rejected
records are stored and read back; the dimensions and reports are lazy."""

from __future__ import annotations

import logging
from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom import tables
from starloom.jobs.storage import stored, stored_by_month
from starloom.plans import arrival_reports as reports
from starloom.plans import arrivals as star
from starloom.plans import anonymity, forecast, register
from starloom.session import prepare, run_concurrently, scratch_path
from starloom.sources import sinks

log = logging.getLogger(__name__)


def _src(spark: SparkSession, root: str) -> star.ArrivalSources:
    prepare(spark)
    return tables.arrival_sources(spark, root)


def dim_mode(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_mode(_src(spark, root).travel_modes)


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_country(_src(spark, root).country_codes)


def dim_ports(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_ports(_src(spark, root).port_codes)


def dim_airports(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_airports(_src(spark, root).airport_codes)


def dim_states(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return star.dim_states(src.state_codes, src.city_demographics)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(_src(spark, root).arrivals)


def dim_visa(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return star.dim_visa(src.visa_categories, src.arrivals)


def dim_traveller(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_traveller(_src(spark, root).arrivals)


def stage_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return star.stage_arrivals(_src(spark, root).arrivals)


def fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact, stored by year and month."""
    return stored_by_month(star.fact_arrivals(_src(spark, root)), "fact_arrivals")


def month_range(year: int, month: int) -> tuple[date, date]:
    """The first and the last day of a month."""
    return date(year, month, 1), date(year, month, monthrange(year, month)[1])


def rejected_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records that the fact leaves out and why, stored beside the fact."""
    src, folder = _src(spark, root), scratch_path(spark, "arrivals")
    fact, rejected = star.fact_arrivals(src), star.rejected_arrivals(src)
    run_concurrently(
        lambda: sinks.write_partitioned(fact, f"{folder}/fact_arrivals", ["year", "month"]),
        lambda: sinks.write_parquet_guarded(rejected, f"{folder}/rejected_arrivals"))
    return spark.read.schema(rejected.schema).parquet(f"{folder}/rejected_arrivals")


def visas_by_category(spark: SparkSession, root: str, year: int = 2016,
                      month: int = 4) -> DataFrame:
    src = _src(spark, root)
    return reports.visas_by_category(star.fact_arrivals(src, month_range(year, month)),
                                     star.visa_codes(src.visa_categories), year, month)


def visas_total(spark: SparkSession, root: str, year: int = 2016, month: int = 4) -> DataFrame:
    return reports.visas_total(visas_by_category(spark, root, year, month))


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return reports.arrivals_by_mode(star.fact_arrivals(src), star.dim_mode(src.travel_modes))


def busiest_port(spark: SparkSession, root: str, week: int = 14,
                 year: int | None = None) -> DataFrame:
    src = _src(spark, root)
    return reports.busiest_port(star.fact_arrivals(src), star.port_names(src), week, year)


def arrivals_by_state(spark: SparkSession, root: str, start: str = "2016-01-01",
                      end: str = "2016-12-31") -> DataFrame:
    src = _src(spark, root)
    fact = star.fact_arrivals(src, (date.fromisoformat(start), date.fromisoformat(end)))
    return reports.arrivals_by_state(fact, star.state_names(src.state_codes), start, end)


def occupations_by_visa(spark: SparkSession, root: str, visatype: str = "F1") -> DataFrame:
    src = _src(spark, root)
    return reports.occupations_by_visa(star.fact_arrivals(src),
                                       star.dim_traveller(src.arrivals), visatype)


def arrivals_by_age_band(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    src = _src(spark, root)
    return reports.arrivals_by_age_band(star.fact_arrivals(src),
                                        star.dim_traveller(src.arrivals), width)


def arrivals_by_period(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    return reports.arrivals_by_period(star.fact_arrivals(_src(spark, root)), grain)


def arrivals_by_week(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_week(star.fact_arrivals(_src(spark, root)))


def arrivals_stay_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_stay_by_visa(star.fact_arrivals(_src(spark, root)))


def arrivals_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return reports.arrivals_by_country_month(star.fact_arrivals(src),
                                             star.dim_country(src.country_codes))


def port_traffic_by_mode(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return reports.port_traffic_by_mode(star.fact_arrivals(src), star.dim_mode(src.travel_modes))


def visitors_present_by_day(spark: SparkSession, root: str, first: date = date(2016, 1, 1),
                            last: date = date(2016, 12, 31)) -> DataFrame:
    """Visitors in the country on each day of a period, by state of their address."""
    return reports.visitors_present_by_day(star.fact_arrivals(_src(spark, root)), first, last)


def arrivals_cube(spark: SparkSession, root: str) -> DataFrame:
    """The summary cube of the arrivals fact, stored as a table."""
    cube = reports.arrivals_cube(star.fact_arrivals(_src(spark, root)))
    path = scratch_path(spark, "arrivals_cube")
    sinks.write_parquet_guarded(cube, path)
    return spark.read.schema(cube.schema).parquet(path)


def arrivals_register_load(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly register file loaded by itself into a new star; what each one added."""
    src = _src(spark, root)
    star_tables = register.ArrivalsRegister(spark, src, scratch_path(spark, "register_star"))
    receipts = register.load_register(star_tables, register.register_files(src.arrivals))
    return spark.createDataFrame(receipts, register.RECEIPT_SCHEMA)


def forecast_port_arrivals(spark: SparkSession, root: str, first: date = date(2016, 12, 1),
                           last: date = date(2016, 12, 31)) -> DataFrame:
    """Each port's expected arrivals on every day of a period, learned from those before it. Logs the
    error beside that of repeating the last week."""
    src = _src(spark, root)
    before = star.fact_arrivals(src, (date.min, first - timedelta(days=1)))
    found = stored(forecast.forecast_arrivals(before, first, last), "forecast")
    arrived = star.fact_arrivals(src, (first, last))
    repeated = forecast.forecast_arrivals(before, first, last, weeks=1, pull=0)
    for name, rows in (("forecast", found), ("last week repeated", repeated)):
        log.info("%s: %s", name, forecast.forecast_error(rows, arrived).first().asDict())
    return found


def anonymise_arrivals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Arrivals in groups of at least ``k``, published as a table once every group's size is checked."""
    src = _src(spark, root)
    groups = stored(anonymity.anonymous_groups(star.fact_arrivals(src), star.dim_traveller(src.arrivals), k),
                    "arrival_groups")
    small = groups.where(groups["arrivals"] < k).count()
    if small:
        raise ValueError(f"{small} groups have fewer than {k} arrivals")
    return stored(groups, "published_arrivals")
