"""Data-quality checks of the arrivals star and the scheduled music star.

Arrivals: key integrity (distinct fact keys missing from their dimension, NULL matching
NULL), missing keys and empty tables. Each check is one small aggregate and the checks of a
run form one DataFrame, so one job computes them all.

Music: declared keys of the scheduled star checked as counts of violating rows, and an
ordered list of SQL expectations that stops at the first mismatch.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import code_to_int
from starloom.operators.checks import missing_keys, union_all
from starloom.plans import arrivals as star

log = logging.getLogger(__name__)

# (fact column, dimension table name) of the five foreign keys, in report order.
ARRIVAL_FOREIGN_KEYS = ["visa_code", "arr_mode_code", "country_of_origin", "arr_port",
                        "arr_state_code"]


def arrival_key_sets(src: star.ArrivalSources) -> dict[str, list[tuple[DataFrame, str]]]:
    """The dimension keys each fact column must exist in.

    The visa and state dimensions keep every code of their code list (left joins), so their
    key sets are read straight from the code lists.
    """
    return {
        "visa_code": [(src.visa_categories.select(code_to_int("code").alias("code")), "code")],
        "arr_mode_code": [(star.dim_mode(src.travel_modes), "code")],
        "country_of_origin": [(star.dim_country(src.country_codes), "code")],
        "arr_port": [(star.dim_ports(src.port_codes), "code"),
                     (star.airport_local_codes(src.airport_codes), "local_code")],
        "arr_state_code": [(src.state_codes.select(F.col("code").alias("state_code")),
                            "state_code")],
    }


def foreign_key_checks(fact: DataFrame, key_sets: dict, table_name: str) -> DataFrame:
    """Five rows: distinct values of each key column absent from its dimension keys."""
    return union_all([missing_keys(fact, col, key_sets[col], table_name)
                      for col in ARRIVAL_FOREIGN_KEYS])


# Key column of each arrivals table checked for NULLs, and whether the table must be non-empty.
TABLE_CHECKS = {
    "dim_visa": ("code", True),
    "dim_mode": ("code", True),
    "dim_country": ("code", True),
    "dim_ports": ("code", True),
    "dim_airports": ("ident", True),
    "dim_states": ("state_code", True),
    "dim_traveller": ("cicid", True),
    "fact_arrivals": ("adm_num", False),
}


def table_checks(tables: dict[str, DataFrame], kinds: Sequence[str] = ("not_null", "not_empty")
                 ) -> DataFrame:
    """NULL-key and empty-table checks; each table is scanned once for both."""
    parts = []
    for name, (column, must_have_rows) in TABLE_CHECKS.items():
        rows = []
        if "not_null" in kinds:
            rows.append(F.struct(F.lit("not_null").alias("check"),
                                 F.lit(column).alias("column_name"),
                                 F.col("_nulls").alias("observed"), F.lit(0).cast("long")
                                 .alias("expected"), (F.col("_nulls") == 0).alias("passed")))
        if "not_empty" in kinds and must_have_rows:
            rows.append(F.struct(F.lit("not_empty").alias("check"),
                                 F.lit("*").alias("column_name"),
                                 F.col("_rows").alias("observed"), F.lit(1).cast("long")
                                 .alias("expected"), (F.col("_rows") >= 1).alias("passed")))
        if not rows:
            continue
        stats = tables[name].agg(F.count(F.lit(1)).alias("_rows"),
                                 F.count_if(F.col(column).isNull()).alias("_nulls"))
        parts.append(stats.select(F.explode(F.array(*rows)).alias("_c")).select(
            "_c.check", F.lit(name).alias("table_name"), "_c.column_name", "_c.observed",
            "_c.expected", "_c.passed"))
    return union_all(parts)


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Eight rows: NULL keys of the seven code-list dimensions, the travellers and the fact."""
    return table_checks(tables, ("not_null",))


def not_empty_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Seven rows: row counts of every dimension except the date dimension."""
    return table_checks(tables, ("not_empty",))


def arrival_tables(src: star.ArrivalSources) -> dict[str, DataFrame]:
    """The star as lazy DataFrames, keyed by builder name."""
    return {
        "dim_mode": star.dim_mode(src.travel_modes),
        "dim_country": star.dim_country(src.country_codes),
        "dim_ports": star.dim_ports(src.port_codes),
        "dim_airports": star.dim_airports(src.airport_codes),
        "dim_states": star.dim_states(src.state_codes, src.city_demographics),
        "dim_date": star.dim_date(src.arrivals),
        "dim_visa": star.dim_visa(src.visa_categories, src.arrivals),
        "dim_traveller": star.dim_traveller(src.arrivals),
        "fact_arrivals": star.fact_arrivals(src),
    }


def all_arrival_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The twenty checks over (written) star tables: foreign keys on the fact, NULL keys and
    empty tables."""
    key_sets = {
        "visa_code": [(tables["dim_visa"], "code")],
        "arr_mode_code": [(tables["dim_mode"], "code")],
        "country_of_origin": [(tables["dim_country"], "code")],
        "arr_port": [(tables["dim_ports"], "code"), (tables["dim_airports"], "local_code")],
        "arr_state_code": [(tables["dim_states"], "state_code")],
    }
    return union_all([foreign_key_checks(tables["fact_arrivals"], key_sets, "fact_arrivals"),
                      table_checks(tables)])


# ---- scheduled music star ----

def _pk_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("primary_key").alias("constraint_type"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"), "violations")


def _fk_violations(child: DataFrame, table: str, column: str, parent: DataFrame,
                   parent_key: str) -> DataFrame:
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    keys = parent.select(F.col(parent_key).alias("_p")).where(F.col("_p").isNotNull())
    orphans = values.join(keys, values["_v"] == keys["_p"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit("foreign_key").alias("constraint_type"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"), "violations")


def constraint_checks(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Ten rows (constraint_type, table_name, column_name, violations) over a music star."""
    sp, users, songs = star_tables["songplays"], star_tables["users"], star_tables["songs"]
    artists, time = star_tables["artists"], star_tables["time"]
    not_null = sp.agg(F.count_if(F.col("start_time").isNull()).cast("long").alias("violations")
                      ).select(F.lit("not_null").alias("constraint_type"),
                               F.lit("songplays").alias("table_name"),
                               F.lit("start_time").alias("column_name"), "violations")
    return union_all([
        _pk_violations(sp, "songplays", "songplay_id"),
        _pk_violations(users, "users", "user_id"),
        _pk_violations(songs, "songs", "song_id"),
        _pk_violations(artists, "artists", "artist_id"),
        _pk_violations(time, "time", "start_time"),
        not_null,
        _fk_violations(sp, "songplays", "user_id", users, "user_id"),
        _fk_violations(sp, "songplays", "song_id", songs, "song_id"),
        _fk_violations(sp, "songplays", "artist_id", artists, "artist_id"),
        _fk_violations(sp, "songplays", "start_time", time, "start_time"),
    ])


# Text columns of the warehouse's staging tables, by the input they are staged from.
STAGED_TEXT = {
    "staging_events": ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
                       "method", "page", "song", "userAgent"],
    "staging_songs": ["artist_id", "artist_name", "artist_location", "song_id", "title"],
}
STAGED_TEXT_BYTES = 256


def text_limits(rows: DataFrame, table: str, columns: Sequence[str], max_bytes: int) -> DataFrame:
    """One row per text column: the bytes of its longest value, and how many rows are longer than
    ``max_bytes``. A missing value never is. One aggregate covers all columns."""
    size = {c: F.octet_length(F.col(c)) for c in columns}
    measured = F.array(*(F.struct(
        F.lit(table).alias("table_name"), F.lit(c.lower()).alias("column_name"),
        F.lit(max_bytes).alias("max_bytes"),
        F.coalesce(F.max(size[c]), F.lit(0)).alias("longest_bytes"),
        F.count_if(size[c] > max_bytes).alias("violations")) for c in columns))
    return rows.agg(measured.alias("measured")).select(F.inline("measured"))


# Checks of the scheduled refresh: (name, SQL over the star's tables, expected first cell).
SCHEDULED_CHECKS = [
    ("users_null_id", "SELECT count(*) FROM {users} WHERE user_id IS NULL", 0),
    ("songplays_null_time", "SELECT count(*) FROM {songplays} WHERE start_time IS NULL", 0),
]


class CheckFailed(AssertionError):
    """A data-quality gate did not pass."""


def run_sql_checks(spark: SparkSession, checks: Sequence[tuple[str, str, object]],
                   tables: dict[str, str], raise_on_failure: bool = True) -> DataFrame:
    """Run each check's SQL in order and compare its first cell with the expected value.

    ``tables`` maps the placeholders in the SQL to table or view names. Checks after the first
    mismatch are not run. The result rows are logged and returned; with ``raise_on_failure``
    a mismatch raises after it has been reported.
    """
    rows = []
    failed = None
    for name, sql, expected in checks:
        first = spark.sql(sql.format(**tables)).first()
        observed = None if first is None else first[0]
        passed = observed == expected
        rows.append((name, None if observed is None else int(observed), int(expected), passed))
        log.info("check %s observed=%s expected=%s passed=%s", name, observed, expected, passed)
        if not passed:
            failed = name
            break
    result = spark.createDataFrame(
        rows, "check_name string, observed bigint, expected bigint, passed boolean")
    if failed is not None:
        log.error("check %s failed; later checks skipped", failed)
        if raise_on_failure:
            raise CheckFailed(f"data-quality check {failed} failed")
    return result
