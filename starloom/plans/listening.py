"""Reports over the listening log: daily activity, rankings, sessions, level history,
approximate distinct counts and quantiles, file health and unmatched plays.

All reports are aggregations that combine map-side. Where a report needs an order within a
user (level history), the ordered window runs per (user, minute) and only per-minute
summaries are ordered per user, so one user holding a large share of the log does not put
all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import digits_to_int, epoch_millis_to_ts, whole_seconds
from starloom.operators import top_k, top_k_per_group
from starloom.plans.music import plays

# Log2 of the distinct-listener sketch's size; small groups are counted almost exactly.
LISTENER_SKETCH_BITS = 12
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def _day(ts: str = "ts"):
    return F.to_date(epoch_millis_to_ts(ts))


def _placed(rows: DataFrame) -> DataFrame:
    """Log rows with equal ones together. Log files are many times as large in memory, so repeats are
    looked for in these parts, not among all rows of a file first."""
    return rows.repartition("sessionId", "ts")


def _distinct(rows: DataFrame) -> DataFrame:
    """Log rows without repeats."""
    return _placed(rows).distinct()


def daily_listening_summary(events: DataFrame) -> DataFrame:
    """Per event date: plays (repeated rows once), distinct listeners and paid plays."""
    p = _distinct(plays(events))
    rows = p.select(_day().alias("day"), digits_to_int("userId").alias("user_id"), "level")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))


def top_artists_by_month(events: DataFrame, k: int = 5) -> DataFrame:
    """The k most played artists of each month (repeated rows once, ties by artist)."""
    p = _distinct(plays(events)).where(F.col("artist").isNotNull())
    start = epoch_millis_to_ts("ts")
    counts = (p.select(F.year(start).alias("year"), F.month(start).alias("month"), "artist")
              .groupBy("year", "month", "artist").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(counts, ["year", "month"],
                             [F.col("plays").desc(), F.col("artist").asc()], k)
    return (ranked.select("year", "month", F.col("rank").cast("int"), "artist", "plays")
            .orderBy("year", "month", "rank"))


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: user, first and last event, events, plays and span in seconds."""
    rows = _distinct(events)
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(digits_to_int("userId")).alias("user_id"),
        epoch_millis_to_ts(F.min("ts")).alias("first_event"),
        epoch_millis_to_ts(F.max("ts")).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        ((F.max("ts") - F.min("ts")) / 1000.0).cast("double").alias("span_seconds"))


# Width of the event-time buckets that bound ordered windows within one user (minutes).
LEVEL_BUCKET_MS = 60_000


def user_level_history(events: DataFrame, bucket_ms: int = LEVEL_BUCKET_MS) -> DataFrame:
    """Each user's subscription level as validity periods, in event time."""
    return level_periods(events, bucket_ms).drop("from_level")


def level_changes_by_month(events: DataFrame, bucket_ms: int = LEVEL_BUCKET_MS) -> DataFrame:
    """Subscription level changes per month of event time: (from_level, to_level, changes)."""
    periods = level_periods(events, bucket_ms).where(F.col("from_level").isNotNull())
    return periods.groupBy(F.year("valid_from").alias("year"),
                           F.month("valid_from").alias("month"), "from_level",
                           F.col("level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("changes"))


def level_periods(events: DataFrame, bucket_ms: int = LEVEL_BUCKET_MS) -> DataFrame:
    """Each user's subscription level as validity periods, with the level before each one.

    A period starts at a user's first play and at every play whose level differs from the
    previous play's; it ends where the next period starts.

    No window holds all of a user's plays: plays are compared with their predecessor inside
    (user, time bucket) partitions, and the predecessor of a bucket's first play is the last
    play of the user's previous non-empty bucket, read from a per-bucket summary (one row per
    bucket, so even the busiest user's summary is small). Period ends are found the same way.
    """
    order = ["ts", "sessionId", "itemInSession", "level"]
    rows = (_distinct(plays(events))
            .select(digits_to_int("userId").alias("user_id"), *order,
                    F.floor(F.col("ts") / bucket_ms).alias("_bucket"))
            .where(F.col("user_id").isNotNull()))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    rows = (rows.withColumn("_prev", F.lag("level").over(in_bucket))
            .withColumn("_first", F.row_number().over(in_bucket) == 1))
    packed = F.struct(*[F.col(c) for c in order])
    buckets = rows.groupBy("user_id", "_bucket").agg(F.max(packed)["level"].alias("_last"))
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    buckets = buckets.select("user_id", "_bucket",
                             F.lag("_last").over(by_bucket).alias("_prev_bucket"),
                             (F.row_number().over(by_bucket) == 1).alias("_first_bucket"))
    rows = rows.join(buckets, ["user_id", "_bucket"])
    previous = F.when(F.col("_first"), F.col("_prev_bucket")).otherwise(F.col("_prev"))
    starts = rows.where(F.col("_first") & F.col("_first_bucket")
                        | ~previous.eqNullSafe(F.col("level")))
    starts = starts.select("user_id", "level", *order[:3], "_bucket",
                           epoch_millis_to_ts("ts").alias("valid_from"),
                           previous.alias("from_level"))
    # The next start: inside the bucket if there is one, else the first start of the user's
    # next bucket that has starts.
    start_order = ["ts", "sessionId", "itemInSession", "level"]
    nxt_in_bucket = F.lead("valid_from").over(
        Window.partitionBy("user_id", "_bucket").orderBy(*start_order))
    firsts = starts.groupBy("user_id", "_bucket").agg(
        F.min(F.struct(*[F.col(c) for c in start_order], F.col("valid_from")))["valid_from"]
        .alias("_bucket_first"))
    firsts = firsts.select("user_id", "_bucket", F.lead("_bucket_first").over(
        Window.partitionBy("user_id").orderBy("_bucket")).alias("_next_bucket_first"))
    with_next = (starts.withColumn("_next", nxt_in_bucket)
                 .join(firsts, ["user_id", "_bucket"]))
    valid_to = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    return with_next.select("user_id", "level", "valid_from", valid_to.alias("valid_to"),
                            valid_to.isNull().alias("is_current"), "from_level")


def approx_distinct_listeners_per_song(events: DataFrame,
                                       bits: int = LISTENER_SKETCH_BITS) -> DataFrame:
    """Estimated distinct listeners per (song, artist) with a HyperLogLog sketch."""
    p = plays(events).where(F.col("song").isNotNull())
    listeners = F.hll_sketch_estimate(F.hll_sketch_agg(digits_to_int("userId"), bits))
    return p.groupBy("song", "artist").agg(
        F.coalesce(listeners, F.lit(0)).cast("double").alias("approx_listeners"))


def approx_play_length_quantiles(events: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of played length per day."""
    p = plays(events).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy(_day().alias("day")).agg(q.alias("_q"))
    return out.select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def log_file_health(events: DataFrame) -> DataFrame:
    """Per day file: rows, exact repeats, rows dated before the file's day, and plays."""
    copies = _placed(events).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    late = _day() < file_day
    return copies.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("_n"))), F.lit(0))
        .cast("long").alias("plays"))


def unmatched_plays_report(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays no catalogue record matches exactly, per (song, artist), flagging plays that
    match title and artist with the same whole seconds."""
    p = plays(events)
    exact = catalogue.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                             F.col("duration").alias("_d")).distinct()
    unmatched = p.join(exact, (p["song"] == exact["_t"]) & (p["artist"] == exact["_a"])
                       & (p["length"] == exact["_d"]), "left_anti")
    near = (catalogue.select(F.col("title").alias("_nt"), F.col("artist_name").alias("_na"),
                             whole_seconds("duration").alias("_ns")).distinct()
            .withColumn("_hit", F.lit(True)))
    flagged = unmatched.join(near, (unmatched["song"] == near["_nt"])
                             & (unmatched["artist"] == near["_na"])
                             & (whole_seconds(unmatched["length"]) == near["_ns"]), "left")
    return flagged.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.bool_or("_hit"), F.lit(False)).alias("whole_second_match"))


def top_songs_overall(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (song, artist) pairs; ties by song, then artist (NULL last)."""
    p = plays(events).where(F.col("song").isNotNull())
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc_nulls_last()]
    return top_k(counts, order, k).select("song", "artist", "plays",
                                          F.col("rank").cast("int"))


def plays_by_level_month(events: DataFrame) -> DataFrame:
    """Per (year, month) of event time and subscription level: plays (repeated rows once) and
    distinct listeners."""
    p = _distinct(plays(events))
    start = epoch_millis_to_ts("ts")
    rows = p.select(F.year(start).alias("year"), F.month(start).alias("month"), "level",
                    digits_to_int("userId").alias("user_id"))
    return rows.groupBy("year", "month", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user (all-digit user id): sessions, plays, active days, first and last play."""
    p = (_distinct(plays(events))
         .select(digits_to_int("userId").alias("user_id"), "sessionId", "ts")
         .where(F.col("user_id").isNotNull()))
    return p.groupBy("user_id").agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(_day()).alias("active_days"),
        epoch_millis_to_ts(F.min("ts")).alias("first_play"),
        epoch_millis_to_ts(F.max("ts")).alias("last_play"))


def listener_retention(events: DataFrame) -> DataFrame:
    """Of the listeners whose first play was in a week (``cohort_week``, its Monday), how many play
    ``weeks_since`` weeks later, and their share of that week's starters.

    A listener's distinct weeks are gathered in one shuffle; there are only as many as the log has.
    """
    week = F.date_trunc("week", epoch_millis_to_ts("ts")).cast("date")
    weeks = (plays(events).select(digits_to_int("userId").alias("user_id"), week.alias("week"))
             .where("user_id is not null").groupBy("user_id").agg(F.collect_set("week").alias("weeks")))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    counts = active.groupBy("cohort_week", since).agg(F.count("*").alias("listeners"))
    starters = F.first("listeners").over(Window.partitionBy("cohort_week").orderBy("weeks_since"))
    return counts.withColumn("share", F.col("listeners") / starters)
