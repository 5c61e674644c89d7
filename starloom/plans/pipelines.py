"""End-to-end pipelines: raw inputs in, checked tables out.

Each pipeline writes below an output folder the caller names and returns one row per table
written, counted from what was stored (read back), not from the plans that produced it.

- ``music_lake_etl``: catalogue and log to five Parquet tables; refuses existing output.
- ``music_relational_etl``: keyed tables loaded catalogue-first with first-wins inserts and a
  level upsert; reruns add no dimension rows and append the plays again.
- ``music_warehouse_etl``: reset, stage raw JSON (by key name and through ordered paths, with
  a load-error table), then insert the five star tables from staging.
- ``music_scheduled_refresh``: one repeatable full refresh ending in a quality gate.
- ``listening_history_load``: daily CSVs to a quoted extract and three keyed tables.
- ``arrivals_star_etl``: eight dimensions and the partitioned fact, then twenty checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.functions import time_parts
from starloom.operators import dense_ids, insert_ignore, unique_ids, upsert_columns
from starloom.operators.checks import report
from starloom.plans import arrivals as star
from starloom.plans import history, music, quality
from starloom.session import run_concurrently, unique_name
from starloom.sources import catalog, sinks, staging
from starloom.sources.files import read_csv_folder

log = logging.getLogger(__name__)


def _counts(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per table: its name and the rows stored at its path (one job for all)."""
    parts = [spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _table_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    for table in names.values():
        spark.sql(f"REFRESH TABLE {table}")
    parts = [spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, table in names.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- lake -----------------------------------------------------------------------------------

# Partition columns of the lake tables.
LAKE_PARTITIONS = {"songs": ["year", "artist_id"], "artists": [], "users": [],
                   "time": ["year", "month"], "songplays": ["year", "month"]}
# Tables whose partition folders are many and small (about one per artist and year): their
# files are spread over all task slots instead of being sized by bytes.
LAKE_MANY_FOLDERS = {"songs"}


class OutputExists(RuntimeError):
    """The output folder already holds one of the tables."""


def music_lake_etl(spark: SparkSession, events: DataFrame, catalogue: DataFrame, out: str,
                   partitions: dict[str, list[str]] | None = None) -> DataFrame:
    """Write the lake star (songs, artists, users, time, songplays) as Parquet under ``out``.

    Nothing is written when any of the five tables already exists.
    """
    partitions = partitions or LAKE_PARTITIONS
    tables = {"songs": music.dim_songs(catalogue), "artists": music.dim_artists(catalogue),
              "users": music.dim_users(events), "time": music.dim_time_lake(events),
              "songplays": music.fact_plays_lake(events, catalogue)}
    paths = {name: f"{out.rstrip('/')}/{name}" for name in tables}
    existing = [name for name, path in paths.items() if catalog.path_exists(spark, path)]
    if existing:
        raise OutputExists(f"output already holds {', '.join(existing)}")
    slots = spark.sparkContext.defaultParallelism

    def writer(name: str, df: DataFrame):
        if partitions.get(name):
            spread = slots if name in LAKE_MANY_FOLDERS else None
            return lambda: sinks.write_partitioned(df, paths[name], partitions[name],
                                                   spread=spread)
        return lambda: sinks.write_parquet_guarded(df, paths[name])

    fact = tables.pop("songplays")
    run_concurrently(*[writer(name, df) for name, df in tables.items()])
    sinks.write_multiplied(fact, paths["songplays"], partitions.get("songplays", []))
    return _counts(spark, paths)


# ---- relational -----------------------------------------------------------------------------

RELATIONAL_SCHEMAS = {
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": ("artist_id string, name string, location string, latitude double, "
                "longitude double"),
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "time": ("start_time timestamp, hour int, day int, week int, month int, year int, "
             "weekday int"),
    "songplays": ("songplay_id bigint, start_time timestamp, user_id int, level string, "
                  "song_id string, artist_id string, session_id bigint, location string, "
                  "user_agent string"),
}


class RelationalStar:
    """The keyed relational star in a catalog database below ``root``.

    Dimension loads are merges written to a new location and switched to; the fact is
    appended. Keys: songs.song_id, artists.artist_id, users.user_id, time.start_time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = database or unique_name("relational")

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def create(self) -> None:
        """Create the database and any missing table, empty."""
        catalog.create_database(self.spark, self.db, self.root)
        for name, ddl in RELATIONAL_SCHEMAS.items():
            if not self.spark.catalog.tableExists(self.table(name)):
                self.spark.sql(f"CREATE TABLE {self.table(name)} ({ddl}) USING parquet "
                               f"LOCATION '{self.root}/{name}/v-empty'")

    def _merge(self, name: str, merged: DataFrame) -> None:
        catalog.replace_contents(self.spark, self.table(name), merged, f"{self.root}/{name}")

    def load_catalogue(self, catalogue: DataFrame) -> None:
        """Songs and artists: the first row per id in (source_file, song_id) order wins, and a
        stored id is never changed."""
        songs = catalogue.select("song_id", "title", "artist_id",
                                 F.col("year").cast("int").alias("year"), "duration",
                                 "source_file")
        songs_merged = insert_ignore(self.spark.table(self.table("songs")), songs, ["song_id"],
                                     ["source_file"])
        artists_merged = insert_ignore(self.spark.table(self.table("artists")),
                                       music.dim_artists_first_per_id(catalogue),
                                       ["artist_id"], ["artist_id"])
        run_concurrently(lambda: self._merge("songs", songs_merged),
                         lambda: self._merge("artists", artists_merged))

    def load_log(self, events: DataFrame, catalogue: DataFrame) -> None:
        """Users (insert new, update the level from the latest play), time (first wins) and
        songplays (appended, serial ids continuing after the stored maximum). Plays are
        matched against the catalogue rows on (title, artist name, duration)."""
        users = upsert_columns(self.spark.table(self.table("users")),
                               music.dim_users_current(events), ["user_id"], ["user_id"],
                               ["level"])
        times = insert_ignore(self.spark.table(self.table("time")),
                              music.dim_time_relational(events), ["start_time"], ["start_time"])
        run_concurrently(lambda: self._merge("users", users), lambda: self._merge("time", times))
        facts = music.matched_plays_relational(events, catalogue).drop("song")
        start = self.spark.table(self.table("songplays")).agg(
            F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0] + 1
        rows = dense_ids(facts, "songplay_id", start).select(*music.FACT_COLUMNS)
        catalog.insert_by_position(rows, self.table("songplays"))

    def key_checks(self) -> DataFrame:
        """Primary keys of the four dimensions and the fact's references, as violations."""
        t = {name: self.spark.table(self.table(name)) for name in RELATIONAL_SCHEMAS}
        return quality.constraint_checks(t)

    def counts(self) -> DataFrame:
        return _table_counts(self.spark, {n: self.table(n) for n in RELATIONAL_SCHEMAS})


def music_relational_etl(spark: SparkSession, events: DataFrame, catalogue: DataFrame,
                         out: str, runs: int = 1) -> DataFrame:
    """Load the catalogue, then the log, into the keyed relational star; returns the row
    counts after the first run. Key checks are logged after every run."""
    target = RelationalStar(spark, out)
    target.create()
    first = None
    for _ in range(runs):
        target.load_catalogue(catalogue)
        target.load_log(events, catalogue)
        report(target.key_checks().withColumnRenamed("violations", "observed")
               .withColumn("expected", F.lit(0).cast("long"))
               .withColumn("passed", F.col("observed") == 0)
               .withColumnRenamed("constraint_type", "check"))
        if first is None:
            first = target.counts().collect()
    return spark.createDataFrame(first, "table_name string, row_count bigint")


# ---- warehouse ------------------------------------------------------------------------------

def _warehouse_tables(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """The five star tables built from the typed staging tables."""
    plays = staged_events.where(F.col("page") == "NextSong")
    songs = staged_songs.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                                F.col("duration").alias("_d"), "song_id", "artist_id")
    matched = plays.join(songs, (plays["song"] == songs["_t"]) & (plays["artist"] == songs["_a"])
                         & (plays["length"] == songs["_d"]))
    fact = unique_ids(matched.select(
        F.col("ts").alias("start_time"), F.col("userid").alias("user_id"), "level", "song_id",
        "artist_id", F.col("sessionid").alias("session_id"), "location",
        F.col("useragent").alias("user_agent")), "songplay_id").select(*music.FACT_COLUMNS)
    users = plays.select(F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
                         F.col("lastname").alias("last_name"), "gender", "level").distinct()
    times = staged_events.select(F.col("ts").alias("start_time")).distinct()
    return {
        "songplays": fact,
        "users": users,
        "songs": staged_songs.select("song_id", "title", "artist_id", "year", "duration"),
        "artists": staged_songs.select(
            "artist_id", F.col("artist_name").alias("name"),
            F.coalesce("artist_location", F.lit("")).alias("location"),
            F.coalesce("artist_latitude", F.lit(0.0)).alias("latitude"),
            F.coalesce("artist_longitude", F.lit(0.0)).alias("longitude")),
        "time": times.select("start_time", *time_parts("start_time", "sunday_zero")),
    }


def music_warehouse_etl(spark: SparkSession, json_root: str, out: str) -> DataFrame:
    """Reset the warehouse, stage raw catalogue and log JSON under ``json_root``, then insert
    the five star tables; load errors are kept in their own table."""
    db = catalog.create_database(spark, unique_name("warehouse"), out)
    songs_raw = staging.stage_json_by_name(spark, f"{json_root.rstrip('/')}/song_data")
    events_staged, rejected = staging.stage_json_by_paths(spark, json_root, "log_data")
    names = {"staging_events": schemas.STAGING_EVENTS, "staging_songs": schemas.STAGING_SONGS}
    for name, schema in names.items():
        catalog.reset_table(spark, f"{db}.{name}", schema, f"{out}/{name}")
    run_concurrently(
        lambda: catalog.stage(events_staged, f"{db}.staging_events"),
        lambda: catalog.stage(songs_raw, f"{db}.staging_songs"),
        lambda: rejected.write.mode("errorifexists").option("path", f"{out}/load_errors")
        .saveAsTable(f"{db}.load_errors"))
    for name in names:
        spark.sql(f"REFRESH TABLE {db}.{name}")
    star_tables = _warehouse_tables(spark.table(f"{db}.staging_events"),
                                    spark.table(f"{db}.staging_songs"))
    for name, df in star_tables.items():
        catalog.reset_table(spark, f"{db}.{name}", df.schema, f"{out}/{name}")
    run_concurrently(*[(lambda n=name, d=df: catalog.insert_by_position(d, f"{db}.{n}"))
                       for name, df in star_tables.items()])
    return _table_counts(spark, {n: f"{db}.{n}" for n in
                                 ["staging_events", "staging_songs", *star_tables]})


# ---- scheduled ------------------------------------------------------------------------------

def music_scheduled_refresh(spark: SparkSession, events: DataFrame, catalogue: DataFrame,
                            out: str, database: str | None = None) -> DataFrame:
    """Full refresh: drop and recreate, stage, build the fact, then the dimensions, then gate.

    Raises ``quality.CheckFailed`` after loading when users hold a NULL user id.
    """
    db = catalog.create_database(spark, database or unique_name("scheduled"), out)
    stage_events = f"{db}.staging_events"
    stage_songs = f"{db}.staging_songs"
    catalog.reset_table(spark, stage_events, schemas.LISTEN_EVENTS, f"{out}/staging_events")
    catalog.reset_table(spark, stage_songs, schemas.SONG_CATALOGUE, f"{out}/staging_songs")
    run_concurrently(
        lambda: catalog.stage(music.staged(events).select(*schemas.LISTEN_EVENTS.fieldNames()),
                              stage_events),
        lambda: catalog.stage(catalogue.select(*schemas.SONG_CATALOGUE.fieldNames()),
                              stage_songs))
    for table in (stage_events, stage_songs):
        spark.sql(f"REFRESH TABLE {table}")
    staged_events, staged_songs = spark.table(stage_events), spark.table(stage_songs)

    fact = music.fact_plays_scheduled(staged_events, staged_songs)
    catalog.reset_table(spark, f"{db}.songplays", fact.schema, f"{out}/songplays")
    catalog.insert_by_position(fact, f"{db}.songplays")
    spark.sql(f"REFRESH TABLE {db}.songplays")
    dims = {
        "users": music.dim_users(staged_events),
        "songs": music.songs_whole_seconds(staged_songs),
        "artists": music.artists_whole_degrees(staged_songs),
        "time": music.dim_time_scheduled(spark.table(f"{db}.songplays")),
    }
    for name, df in dims.items():
        catalog.reset_table(spark, f"{db}.{name}", df.schema, f"{out}/{name}")
    run_concurrently(*[(lambda n=name, d=df: catalog.insert_by_position(d, f"{db}.{n}"))
                       for name, df in dims.items()])
    tables = {n: f"{db}.{n}" for n in ["songplays", "users", "songs", "artists", "time"]}
    counts = _table_counts(spark, tables).collect()
    quality.run_sql_checks(spark, quality.SCHEDULED_CHECKS, tables, raise_on_failure=True)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---- listening history ----------------------------------------------------------------------

def listening_history_load(spark: SparkSession, csv_folder: str, out: str,
                           buckets: int | None = None) -> DataFrame:
    """Daily event CSVs to a quoted extract, then three keyed, clustered tables.

    There are as many buckets as the session has shuffle partitions by default. Sessions and users are
    put into their buckets before repeated keys are dropped, so that their rows are shuffled once only.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = read_csv_folder(spark, csv_folder, schema=_history_csv_schema(), with_file=True)
    extract = history.event_extract(events, keep_origin=True)
    sinks.write_quoted_csv(history.extract_file_rows(extract), f"{out}/event_extract", files=None)
    db = catalog.create_database(spark, unique_name("history"), out)
    layouts = {
        "session_history": (history.session_history(extract.repartition(buckets, "session_id")), ["session_id"],
                            ["item_in_session"]),
        "user_history": (history.user_history(extract.repartition(buckets, "user_id", "session_id")),
                         ["user_id", "session_id"],
                         ["item_in_session"]),
        "listen_history": (history.listen_history(extract), ["song"], ["user_id"]),
    }
    run_concurrently(*[
        (lambda n=name, d=df, b=by, o=order:
         sinks.write_clustered(d, f"{db}.{n}", f"{out}/{n}", b, o, buckets))
        for name, (df, by, order) in layouts.items()])
    extract_count = (spark.read.options(header="true", escape='"').csv(f"{out}/event_extract")
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit("event_extract").alias("table_name"), "row_count"))
    return extract_count.unionByName(_table_counts(spark, {n: f"{db}.{n}" for n in layouts}))


def _history_csv_schema() -> StructType:
    return StructType([f for f in schemas.LOG_RECORD.fields if f.name != "userAgent"])


# ---- arrivals -------------------------------------------------------------------------------

# Stored table names of the arrivals star, by builder name.
ARRIVAL_TABLE_NAMES = {
    "dim_mode": "mode_dim", "dim_country": "country_dim", "dim_ports": "ports_dim",
    "dim_airports": "airports_dim", "dim_states": "states_dim", "dim_date": "date_dim",
    "dim_visa": "visa_dim", "dim_traveller": "non_imm_dim", "fact_arrivals": "immigration_fact",
}


def write_arrivals_star(src: star.ArrivalSources, out: str) -> dict[str, str]:
    """Write the eight dimensions and the fact (partitioned by year, month); returns the
    stored path of each table by builder name."""
    tables = quality.arrival_tables(src)
    paths = {name: f"{out.rstrip('/')}/{ARRIVAL_TABLE_NAMES[name]}" for name in tables}

    def writer(name: str, df: DataFrame):
        if name == "fact_arrivals":
            return lambda: sinks.write_partitioned(df, paths[name], ["year", "month"])
        return lambda: sinks.write_parquet_guarded(df, paths[name])

    run_concurrently(*[writer(name, df) for name, df in tables.items()])
    return paths


def check_written_arrivals(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The twenty checks over the tables as stored."""
    return quality.all_arrival_checks({name: spark.read.parquet(path)
                                       for name, path in paths.items()})


def arrivals_star_etl(spark: SparkSession, src: star.ArrivalSources, out: str) -> DataFrame:
    """Sources to the nine star tables, then the twenty checks on what was written (failures
    are logged, not raised). Returns the stored row count of each table."""
    paths = write_arrivals_star(src, out)
    report(check_written_arrivals(spark, paths))
    return _counts(spark, {ARRIVAL_TABLE_NAMES[n]: p for n, p in paths.items()})
