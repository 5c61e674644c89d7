"""Data-quality jobs over the arrivals star and the scheduled music star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import tables
from starloom.operators.checks import union_all
from starloom.plans import arrivals as star
from starloom.plans import music, profiles, quality
from starloom.session import prepare, scratch_path, unique_name


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged arrival keys missing from their dimensions (five rows)."""
    prepare(spark)
    src = tables.arrival_sources(spark, root)
    return quality.foreign_key_checks(star.stage_arrivals(src.arrivals),
                                      quality.arrival_key_sets(src), "stage_arrivals")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return quality.not_null_checks(quality.arrival_tables(tables.arrival_sources(spark, root)))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return quality.not_empty_checks(quality.arrival_tables(tables.arrival_sources(spark, root)))


def _scheduled(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    prepare(spark)
    return music.scheduled_star(tables.listen_events(spark, root),
                                tables.song_catalogue(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys, not-null and references of the scheduled star as violation counts. The five
    tables are stored first, so that each is built once and the checks read what was stored."""
    folder = scratch_path(spark, "scheduled")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    star_tables = _scheduled(spark, root)
    star_tables["songplays"] = stored("songplays", star_tables["songplays"])
    star_tables["time"] = music.dim_time_scheduled(star_tables["songplays"])
    for name in ("users", "songs", "artists", "time"):
        star_tables[name] = stored(name, star_tables[name])
    return quality.constraint_checks(star_tables)


def check_sql_expectation(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled refresh's ordered SQL checks; raises after reporting a failure."""
    names = {}
    for name, df in _scheduled(spark, root).items():
        view = unique_name(name)
        df.createOrReplaceTempView(view)
        names[name] = view
    return quality.run_sql_checks(spark, quality.SCHEDULED_CHECKS, names)


def check_text_limits(spark: SparkSession, root: str) -> DataFrame:
    """Text values that are too long for the warehouse's staging tables, by column."""
    prepare(spark)
    inputs = {"staging_events": tables.listen_events, "staging_songs": tables.song_catalogue}
    return union_all([quality.text_limits(inputs[name](spark, root), name, columns,
                                          quality.STAGED_TEXT_BYTES)
                      for name, columns in quality.STAGED_TEXT.items()])


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    """What each column of the ten raw tables holds, before a load."""
    prepare(spark)
    return profiles.profile_tables({name: tables.read_table(spark, root, name)
                                    for name in tables.INPUT_SCHEMAS})
