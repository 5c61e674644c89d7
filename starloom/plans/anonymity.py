"""Publishing arrivals in groups that hide each traveller among others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import OPEN_END_DATE

GROUP_SCHEMA = ("country_of_origin int, arr_from int, arr_to int, born_from int, born_to int, "
                "arrivals long, stays long, stay_days long")


def anonymous_groups(fact: DataFrame, travellers: DataFrame, k: int) -> DataFrame:
    """Arrivals in groups of at least ``k``, by country of origin, arrival dates and birth years, with
    their mean stay in days.

    No group can be cut in two between two days or birth years without one side falling below
    ``k``. Records without a birth year are left out, then countries with fewer than ``k``. Of
    several birth years that travellers have under one id, the earliest counts.

    Records are first counted by country, day and birth year. A country has only as many such counts
    as the calendar allows, however many travellers it sends, so one task can cut it up.
    """
    born = travellers.groupBy(F.col("cicid").alias("cic_id")).agg(F.min("birth_year").alias("born"))
    stay = F.when((F.col("dep_date") != F.lit(OPEN_END_DATE).cast("date"))
                  & (F.col("dep_date") >= F.col("arr_date")), F.date_diff("dep_date", "arr_date"))
    cells = (fact.join(born, "cic_id").where("born is not null and arr_date is not null")
             .groupBy("country_of_origin", F.unix_date("arr_date").alias("day"), "born")
             .agg(F.count("*").alias("arrivals"), F.count(stay).alias("stays"),
                  F.coalesce(F.sum(stay), F.lit(0)).alias("stay_days")))
    groups = cells.groupBy("country_of_origin").applyInPandas(_grouper(k), GROUP_SCHEMA)
    return groups.select(
        "country_of_origin", *[F.date_from_unix_date(c).alias(c) for c in ("arr_from", "arr_to")],
        "born_from", "born_to", "arrivals",
        F.try_divide(F.col("stay_days").cast("double"), F.col("stays")).alias("avg_stay_days"))


def _grouper(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def group(cells: pd.DataFrame) -> pd.DataFrame:
        day, born, count = (cells[c].to_numpy() for c in ("day", "born", "arrivals"))
        if count.sum() < k:
            return pd.DataFrame(columns=["country_of_origin", "arr_from", "arr_to", "born_from", "born_to",
                                         "arrivals", "stays", "stay_days"])
        parts = [cells.iloc[part] for part in _cut([day, born], count, k)]
        return pd.DataFrame({
            "country_of_origin": cells["country_of_origin"].iloc[0],
            "arr_from": [part["day"].min() for part in parts], "arr_to": [part["day"].max() for part in parts],
            "born_from": [part["born"].min() for part in parts], "born_to": [part["born"].max() for part in parts],
            **{c: [part[c].sum() for part in parts] for c in ("arrivals", "stays", "stay_days")}})
    return group


def _cut(sides: list[np.ndarray], count: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Divides cells, given by their places on each side, until no part can be cut any more.

    A part is cut where its counts are most even, across the side on which it is longest compared
    with the whole.
    """
    whole = [np.ptp(side) or 1 for side in sides]
    waiting = [np.arange(len(count))]
    while waiting:
        part = waiting.pop()
        longest = sorted(range(len(sides)), key=lambda i: -np.ptp(sides[i][part]) / whole[i])
        for places in (sides[i][part] for i in longest):
            order = np.argsort(places, kind="stable")
            below = np.cumsum(count[part][order])
            between = np.flatnonzero(np.diff(places[order]))
            between = between[(below[between] >= k) & (below[-1] - below[between] >= k)]
            if len(between):
                middle = between[np.argmin(np.abs(2 * below[between] - below[-1]))] + 1
                waiting += [part[order[:middle]], part[order[middle:]]]
                break
        else:
            yield part
