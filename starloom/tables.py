"""Loading the input tables from a folder of Parquet files (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.plans.arrivals import ArrivalSources

# Declared schemas of the inputs; code lists are all strings.
INPUT_SCHEMAS = {
    "listen_events": schemas.LISTEN_EVENTS,
    "song_catalogue": schemas.SONG_CATALOGUE,
    "arrival_records": schemas.ARRIVAL_RECORDS,
    **{name: schemas.code_list_schema(name) for name in schemas.CODE_LISTS},
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (no inference, exact column types)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def song_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalogue")


# Table behind each field of ArrivalSources.
ARRIVAL_TABLES = {
    "arrivals": "arrival_records",
    "visa_categories": "visa_categories",
    "travel_modes": "travel_modes",
    "country_codes": "country_codes",
    "state_codes": "state_codes",
    "port_codes": "port_codes",
    "airport_codes": "airport_codes",
    "city_demographics": "city_demographics",
}


class _TableSources:
    """ArrivalSources whose tables are opened on first use, so a job that needs one code
    list does not list and open all eight inputs."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ARRIVAL_TABLES:
            raise AttributeError(name)
        df = read_table(self._spark, self._root, ARRIVAL_TABLES[name])
        setattr(self, name, df)
        return df


def arrival_sources(spark: SparkSession, root: str) -> ArrivalSources:
    """The records and the seven code lists of the arrivals star, opened on first use."""
    return _TableSources(spark, root)
