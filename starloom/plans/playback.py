"""How many songs play at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_millis_to_ts, whole_seconds
from starloom.plans.music import plays

DAY_MS = 86_400_000
# Width of the spans that are ordered by themselves (a minute).
SPAN_MS = 60_000


def peak_streams_by_day(events: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """``day``, ``peak``: the most plays that ran at one moment of it, and ``peak_at``: the first such
    moment. Days are in UTC; repeated rows count once.

    A play runs for its length in whole seconds, without the last moment; plays without a length or
    shorter than a second never run. A play that is on at midnight starts anew on the next day.

    Starts and ends are added up per moment, then ordered within spans. Only one row for each span
    is ordered within a day, so a day needs no task with all its plays.
    """
    start, day = F.col("ts"), F.col("day")
    runs = (plays(events).where("length is not null").distinct()
            .select("ts", (start + whole_seconds("length") * 1000).alias("end")).where("end > ts"))
    on_days = runs.withColumn("day", F.explode(F.sequence(
        F.floor(start / DAY_MS), F.floor((F.col("end") - 1) / DAY_MS))))
    change = F.explode(F.array(
        F.struct(F.greatest(start, day * DAY_MS).alias("at"), F.lit(1).alias("by")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    moments = (on_days.select("day", change.alias("change")).select("day", "change.*")
               .where(F.col("at") < (day + 1) * DAY_MS)
               .groupBy("day", F.floor(F.col("at") / span_ms).alias("span"), "at")
               .agg(F.sum("by").alias("by")))
    running = F.sum("by").over(Window.partitionBy("day", "span").orderBy("at"))
    spans = moments.withColumn("running", running).groupBy("day", "span").agg(
        F.sum("by").alias("by"), F.max(F.struct("running", (-F.col("at")).alias("sooner"))).alias("top"))
    earlier = Window.partitionBy("day").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("by").over(earlier), F.lit(0))
    tops = spans.select("day", F.struct((before + F.col("top.running")).alias("peak"),
                                        "top.sooner").alias("top"))
    return tops.groupBy("day").agg(F.max("top").alias("top")).select(
        F.date_from_unix_date(day.cast("int")).alias("day"), "top.peak",
        epoch_millis_to_ts(-F.col("top.sooner")).alias("peak_at"))
