"""Explicit schemas of the raw inputs and of the staging tables.

Reading with a declared schema skips the inference pass over JSON and pins the column types
that joins depend on (durations are doubles compared exactly, epoch times are longs).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per logged user action, as the day files of the log deliver them.
LISTEN_EVENTS = _schema(
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", LongType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", LongType()), ("song", StringType()), ("status", LongType()),
    ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
    ("source_file", StringType()),
)

# The log's own fields, without the file that delivered them.
LOG_RECORD = StructType([f for f in LISTEN_EVENTS.fields if f.name != "source_file"])

# One row per song record of the catalogue.
SONG_CATALOGUE = _schema(
    ("song_id", StringType()), ("num_songs", LongType()), ("artist_id", StringType()),
    ("artist_latitude", DoubleType()), ("artist_longitude", DoubleType()),
    ("artist_location", StringType()), ("artist_name", StringType()), ("title", StringType()),
    ("duration", DoubleType()), ("year", LongType()), ("source_file", StringType()),
)

# Fields of one catalogue JSON record (the file path is not part of the record).
SONG_RECORD = _schema(
    ("num_songs", LongType()), ("artist_id", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("artist_location", StringType()),
    ("artist_name", StringType()), ("song_id", StringType()), ("title", StringType()),
    ("duration", DoubleType()), ("year", LongType()),
)

# One row per admission record; the register stores numbers as doubles.
ARRIVAL_RECORDS = _schema(
    ("cicid", DoubleType()), ("i94yr", DoubleType()), ("i94mon", DoubleType()),
    ("i94cit", DoubleType()), ("i94res", DoubleType()), ("i94port", StringType()),
    ("arrdate", DoubleType()), ("i94mode", DoubleType()), ("i94addr", StringType()),
    ("depdate", DoubleType()), ("i94bir", DoubleType()), ("i94visa", DoubleType()),
    ("dtadfile", StringType()), ("visapost", StringType()), ("occup", StringType()),
    ("biryear", DoubleType()), ("gender", StringType()), ("airline", StringType()),
    ("admnum", DoubleType()), ("fltno", StringType()), ("visatype", StringType()),
)

# Code lists, every column a string as read from delimited text: (file name, separator, columns).
CODE_LISTS = {
    "visa_categories": (",", ["code", "visa_desc"]),
    "travel_modes": (",", ["code", "mode"]),
    "country_codes": (",", ["code", "name"]),
    "state_codes": (",", ["code", "state"]),
    "port_codes": (";", ["code", "ports"]),
    "airport_codes": (",", ["ident", "type", "name", "elevation_ft", "iso_country",
                            "iso_region", "municipality", "gps_code", "iata_code",
                            "local_code", "coordinates"]),
    "city_demographics": (";", ["city", "state", "median_age", "male_population",
                                "female_population", "total_population",
                                "number_of_veterans", "foreign_born",
                                "average_household_size", "state_code", "race",
                                "race_count"]),
}


def code_list_schema(name: str) -> StructType:
    return _schema(*[(c, StringType()) for c in CODE_LISTS[name][1]])


# Typed staging table for catalogue JSON loaded by key name.
STAGING_SONGS = _schema(
    ("num_songs", IntegerType()), ("artist_id", StringType()),
    ("artist_latitude", DoubleType()), ("artist_longitude", DoubleType()),
    ("artist_location", StringType()), ("artist_name", StringType()),
    ("song_id", StringType()), ("title", StringType()), ("duration", DoubleType()),
    ("year", IntegerType()),
)

# Typed staging table for log JSON loaded through an ordered list of paths:
# (staging column, JSON key, type). The order is the staging table's column order.
STAGING_EVENT_PATHS = [
    ("artist", "artist", StringType()),
    ("auth", "auth", StringType()),
    ("firstname", "firstName", StringType()),
    ("gender", "gender", StringType()),
    ("iteminsession", "itemInSession", IntegerType()),
    ("lastname", "lastName", StringType()),
    ("length", "length", DoubleType()),
    ("level", "level", StringType()),
    ("location", "location", StringType()),
    ("method", "method", StringType()),
    ("page", "page", StringType()),
    ("registration", "registration", DoubleType()),
    ("sessionid", "sessionId", LongType()),
    ("song", "song", StringType()),
    ("status", "status", IntegerType()),
    ("ts", "ts", TimestampType()),
    ("useragent", "userAgent", StringType()),
    ("userid", "userId", IntegerType()),
]

STAGING_EVENTS = _schema(*[(name, dtype) for name, _, dtype in STAGING_EVENT_PATHS])

# Keyed users table of the music stars.
USERS_TABLE = _schema(
    ("user_id", IntegerType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType()),
)
