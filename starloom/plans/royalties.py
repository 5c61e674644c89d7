"""Sharing a monthly royalty pool among artists by their plays, to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans import music

MONTH = ["year", "month"]
# Lost fractions of a cent fall into so many bands, so that no month is sorted as a whole.
BANDS = 1000


def artist_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays per month and artist (repeated rows once); those without a catalogue song have no artist."""
    rows = music.matched_plays_relational(music.plays(events).distinct(), catalogue)
    return rows.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                        "artist_id").agg(F.count("*").alias("plays"))


def royalty_statement(counts: DataFrame, pool: Decimal) -> DataFrame:
    """Each artist's ``amount`` of every month's pool, from ``artist_plays``, which is read twice.

    Shares are rounded down to whole cents. The cents left over go, one each, to those who lost the
    largest fraction of a cent, ties by artist id with missing ids last. So a month's amounts add up
    to the pool. All of this is in whole numbers.
    """
    cents = int(pool * 100)
    totals = counts.groupBy(*MONTH).agg(F.sum("plays").alias("total"))
    due = f"(cast({cents} as decimal(18,0)) * cast(plays as decimal(18,0)))"
    shares = (counts.join(totals, MONTH)
              .withColumn("cents", F.expr(f"{due} div total"))
              .withColumn("lost", F.expr(f"cast({due} % total as decimal(18,0))"))
              .withColumn("band", F.expr(f"lost * {BANDS} div total")))
    month = Window.partitionBy(*MONTH)
    ahead = month.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = shares.groupBy(*MONTH, "band").agg(F.count("*").alias("artists"), F.sum("cents").alias("cents"))
    spare = bands.select(*MONTH, "band", (F.lit(cents) - F.sum("cents").over(month)
                                          - F.coalesce(F.sum("artists").over(ahead), F.lit(0))).alias("spare"))
    place = F.row_number().over(Window.partitionBy(*MONTH, "band").orderBy(
        F.desc("lost"), F.col("artist_id").asc_nulls_last()))
    paid = F.col("cents") + (place <= F.col("spare")).cast("int")
    return shares.join(spare, [*MONTH, "band"]).select(
        *MONTH, "artist_id", "plays", (paid.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("amount"))


def wrong_totals(statement: DataFrame, pool: Decimal) -> DataFrame:
    """Months whose amounts don't add up to the pool."""
    return statement.groupBy(*MONTH).agg(F.sum("amount").alias("paid")).where(F.col("paid") != F.lit(pool))
