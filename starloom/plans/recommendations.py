"""Songs that listeners may like, learned from what all listeners play.

Listeners with similar tastes, by the artists they play, form a few groups. A song's score for a
group is the share of its listeners who play it, drawn towards the share among all listeners where
the group is small. Each listener gets the best songs of their group that they haven't played.

Nobody is compared with every song: a listener who has played n songs finds their k best unplayed
ones among the first n + k of the ranking. So candidates grow with the plays, not with listeners
times songs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import digits_to_int
from starloom.operators import dense_ids, top_k_per_group
from starloom.plans.music import plays
from starloom.session import scratch_path

ARTIST_SLOTS = 32  # artists share the places of a taste vector by their hash
PRIOR_LISTENERS = 100.0  # how many listeners of average taste each group is given on top


def song_plays(events: DataFrame) -> DataFrame:
    """``user_id``, ``item`` (song and artist; a missing artist equals another) and ``ts`` of every
    play that names its song and whose user id is all digits."""
    rows = plays(events).select(digits_to_int("userId").alias("user_id"),
                                F.struct("song", "artist").alias("item"), "ts")
    return rows.where("user_id is not null and item.song is not null")


def _millis(moment: datetime) -> int:
    return int(moment.replace(tzinfo=moment.tzinfo or timezone.utc).timestamp() * 1000)


def played_songs(events: DataFrame, cutoff: datetime) -> DataFrame:
    """``user_id``, ``item``, ``plays`` before the cutoff (UTC), stored as they are read often."""
    folder = scratch_path(events.sparkSession, "played")
    (song_plays(events).where(F.col("ts") < _millis(cutoff)).groupBy("user_id", "item")
     .agg(F.count("*").alias("plays")).write.parquet(folder))
    return events.sparkSession.read.parquet(folder)


def taste_groups(played: DataFrame, groups: int) -> DataFrame:
    """``user_id`` and ``taste``: the group of listeners who play similar artists."""
    slot = F.pmod(F.hash("item.artist"), F.lit(ARTIST_SLOTS)).cast("string")
    slots = [str(i) for i in range(ARTIST_SLOTS)]
    vectors = (played.withColumn("slot", slot).groupBy("user_id").pivot("slot", slots)
               .agg(F.sum(F.log1p("plays"))).na.fill(0.0, slots))
    vectors = VectorAssembler(inputCols=slots, outputCol="artists").transform(vectors)
    if vectors.isEmpty():
        return played.select("user_id", F.lit(0).alias("taste"))
    model = KMeans(k=groups, featuresCol="artists", predictionCol="taste", distanceMeasure="cosine",
                   seed=1, maxIter=10).fit(vectors)
    return model.transform(vectors).select("user_id", "taste")


def recommend(played: DataFrame, tastes: DataFrame, k: int) -> DataFrame:
    """``user_id``, ``rank`` (from 1), ``song``, ``artist``, ``score``: each listener's ``k`` best
    songs that others played and they didn't, or all of these if there are fewer."""
    spark = played.sparkSession
    sizes = {taste: size for taste, size in tastes.groupBy("taste").count().collect()}
    if not sizes:
        return spark.createDataFrame([], "user_id int, rank int, song string, artist string, score double")
    own = played.join(tastes, "user_id").groupBy("item", "taste").agg(F.count("*").alias("own"))
    everyone = own.groupBy("item").agg(
        F.sum("own").alias("listeners"), F.map_from_entries(F.collect_list(F.struct("taste", "own")))
        .alias("own"))  # one entry for each group at most
    group_sizes = F.array(*(F.struct(F.lit(taste).alias("taste"), F.lit(size).alias("size"))
                            for taste, size in sizes.items()))
    scored = everyone.withColumn("group", F.explode(group_sizes)).select(
        F.col("group.taste").alias("taste"), "item",
        ((F.coalesce(F.try_element_at("own", F.col("group.taste")), F.lit(0))
          + PRIOR_LISTENERS / sum(sizes.values()) * F.col("listeners"))
         / (F.col("group.size") + PRIOR_LISTENERS)).alias("score"))
    ranked = dense_ids(scored.orderBy("taste", F.desc("score"), "item"), "place")
    first = ranked.groupBy("taste").agg(F.min("place").alias("first"))
    ranked = ranked.join(F.broadcast(first), "taste").withColumn("place", F.col("place") - F.col("first"))

    reach = played.groupBy("user_id").agg(F.count("*").alias("reach")).join(tastes, "user_id")
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.col("reach") + k - 1)).alias("place")
    candidates = reach.select("user_id", "taste", places).join(ranked, ["taste", "place"])
    unplayed = candidates.join(played.select("user_id", "item"), ["user_id", "item"], "left_anti")
    best = top_k_per_group(unplayed, ["user_id"], [F.col("place")], k)
    return best.select("user_id", "rank", "item.song", "item.artist", "score")


def recommend_songs(events: DataFrame, cutoff: datetime, k: int = 10, groups: int = 8) -> DataFrame:
    """Recommendations for every listener with plays before the cutoff, learned from these only."""
    played = played_songs(events, cutoff)
    return recommend(played, taste_groups(played, groups), k)


def recommend_popular(events: DataFrame, cutoff: datetime, k: int = 10) -> DataFrame:
    """The songs with most listeners before the cutoff that each listener hasn't played."""
    played = played_songs(events, cutoff)
    return recommend(played, played.select("user_id", F.lit(0).alias("taste")).distinct(), k)


def hit_rates(events: DataFrame, cutoff: datetime, **recommended: DataFrame) -> DataFrame:
    """For each named set of recommendations: ``judged``, its rows for listeners who also play from
    the cutoff on, and ``hit_rate``, the share of these whose song the listener then plays."""
    later = song_plays(events).where(F.col("ts") >= _millis(cutoff)).select("user_id", "item").distinct()
    active = later.select("user_id").distinct()
    rates = []
    for name, rows in recommended.items():
        judged = rows.select("user_id", F.struct("song", "artist").alias("item")).join(
            active, "user_id", "left_semi")
        hits = judged.join(later.withColumn("hit", F.lit(1)), ["user_id", "item"], "left")
        rates.append(hits.agg(F.count("*").alias("judged"), (F.count("hit") / F.count("*"))
                              .alias("hit_rate")).select(F.lit(name).alias("recommended"), "*"))
    found = rates[0]
    for more in rates[1:]:
        found = found.union(more)
    return found
