"""Forecasts of daily arrivals at each port."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks that a forecast learns from, and how many further weeks of ordinary days pull each weekday
# towards the port's mean.
WEEKS = 8
PULL = 8


def forecast_arrivals(fact: DataFrame, first: date, last: date, weeks: int = WEEKS,
                      pull: int = PULL) -> DataFrame:
    """The arrivals ``expected`` at each ``arr_port`` on each ``day`` from ``first`` to ``last``.

    Only arrivals before ``first`` count, and only ports with some are forecast. A weekday's
    expectation is its mean over the last ``weeks``, pulled towards the port's daily mean: a single
    weekday has few arrivals at most ports. With one week and no pull, last week is repeated.
    """
    recent = F.col("arr_date") >= F.lit(first - timedelta(weeks=weeks))
    on_weekday = [F.count_if(recent & (F.weekday("arr_date") == day)) for day in range(7)]
    ports = fact.where(F.col("arr_date") < F.lit(first)).groupBy("arr_port").agg(
        F.array(*on_weekday).alias("seen"), (F.count_if(recent) / (7 * weeks)).alias("mean"))
    days = ports.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    expected = (F.get("seen", F.weekday("day")) + pull * F.col("mean")) / (weeks + pull)
    return days.select("day", "arr_port", expected.alias("expected"))


def forecast_error(forecast: DataFrame, fact: DataFrame) -> DataFrame:
    """``mean_squared_error``, and the sums of ``expected`` and ``actual`` arrivals."""
    actual = fact.groupBy(F.col("arr_date").alias("day"), "arr_port").agg(F.count("*").alias("arrived"))
    both = forecast.join(actual, ["day", "arr_port"], "left").fillna(0, ["arrived"])
    return both.agg(F.avg(F.pow(F.col("expected") - F.col("arrived"), 2)).alias("mean_squared_error"),
                    F.sum("expected").alias("expected"), F.sum("arrived").alias("actual"))
