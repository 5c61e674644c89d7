"""The border-arrivals star: eight dimensions and the arrivals fact.

Inputs are the admission records (large, grows with time) and seven code lists (fixed size).
Every builder is a lazy ``DataFrame -> DataFrame`` function; nothing here triggers an action.

Scale notes: the fact keeps a record only if its five keys exist in the code-list-based
dimensions. Those key sets are bounded by the code lists, so they are broadcast and the filter
runs map-side before the one wide shuffle (the record dedup). The visa and state key sets are
taken straight from their code lists: a left join keeps every code, so the dimension's key set
equals the code list's, and the fact never has to rescan the records to build them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    OPEN_END_DATE, code_to_int, contains_none_of, date_parts, parse_date,
    register_days_to_date, split_coordinates, strip_leading_zeros, unpad_code, whole_number,
)
from starloom.functions.time import REGISTER_EPOCH
from starloom.operators import flag_known, keep_known
from starloom.operators.joins import maybe_broadcast

# Name markers of code-list rows that describe no real country or port.
COUNTRY_MARKERS = ["No Country Code", "INVALID"]
PORT_MARKERS = ["No PORT Code"]
# Fill value for a missing airport attribute.
UNKNOWN = "UNKNOWN"

FACT_COLUMNS = ["adm_num", "cic_id", "country_of_origin", "arr_port", "arr_mode_code",
                "arr_state_code", "arr_date", "dep_date", "visa_code", "visatype",
                "visa_issuing_state", "airline", "flt_no", "date_added", "year", "month"]


@dataclass
class ArrivalSources:
    """Raw inputs of the arrivals star."""

    arrivals: DataFrame
    visa_categories: DataFrame
    travel_modes: DataFrame
    country_codes: DataFrame
    state_codes: DataFrame
    port_codes: DataFrame
    airport_codes: DataFrame
    city_demographics: DataFrame


def dim_mode(travel_modes: DataFrame) -> DataFrame:
    """One row per travel mode: code as int, name unchanged."""
    return travel_modes.select(code_to_int("code").alias("code"), F.col("mode"))


def dim_country(country_codes: DataFrame) -> DataFrame:
    """Countries whose name marks neither an invalid nor a missing code."""
    return (country_codes.where(contains_none_of("name", COUNTRY_MARKERS))
            .select(code_to_int("code").alias("code"), F.col("name")))


def dim_ports(port_codes: DataFrame) -> DataFrame:
    """Ports whose name does not mark a missing code; names are not trimmed."""
    return port_codes.where(contains_none_of("ports", PORT_MARKERS)).select("code", "ports")


def airport_local_codes(airport_codes: DataFrame) -> DataFrame:
    """The local codes of the airport dimension (as a set; duplicates may repeat)."""
    return (airport_codes.where(F.col("iata_code").isNotNull())
            .select(unpad_code(F.coalesce("local_code", F.lit(UNKNOWN))).alias("local_code")))


def dim_airports(airport_codes: DataFrame) -> DataFrame:
    """Airfields with an IATA code: defaults filled, local codes unpadded, coordinates split.

    The local code is filled first and unpadded second, so a missing code reads 'UNKNOWN' and
    '000' becomes ''. The first coordinate is named latitude.
    """
    first, second = split_coordinates(F.col("coordinates"))
    return (airport_codes.where(F.col("iata_code").isNotNull())
            .select("ident", "type", "name", "elevation_ft", "iso_country",
                    F.coalesce("iso_region", F.lit(UNKNOWN)).alias("iso_region"),
                    F.coalesce("municipality", F.lit(UNKNOWN)).alias("municipality"),
                    F.coalesce("gps_code", F.lit(UNKNOWN)).alias("gps_code"),
                    "iata_code",
                    unpad_code(F.coalesce("local_code", F.lit(UNKNOWN))).alias("local_code"),
                    first.alias("latitude"), second.alias("longitude"))
            .distinct())


def dim_states(state_codes: DataFrame, city_demographics: DataFrame) -> DataFrame:
    """State by city: each state with the distinct (city, population) rows known for it."""
    states = state_codes.select(F.col("code").alias("state_code"),
                                F.col("state").alias("state_name")).distinct()
    cities = city_demographics.select("city", F.col("state_code").alias("_city_state"),
                                      F.col("total_population").alias("total_city_pop")
                                      ).distinct()
    joined = states.join(cities, states["state_code"] == cities["_city_state"], "left")
    return joined.select("state_code", "state_name", "city", "total_city_pop")


def state_names(state_codes: DataFrame) -> DataFrame:
    """Distinct (state_code, state_name) of the state dimension.

    The dimension left-joins each state to its cities, so every state keeps at least one row
    and its distinct (code, name) pairs are exactly the code list's: no city join is needed.
    """
    return state_codes.select(F.col("code").alias("state_code"),
                              F.col("state").alias("state_name")).distinct()


def visa_codes(visa_categories: DataFrame) -> DataFrame:
    """The codes of the visa dimension: every category's code (the dimension's left join to
    the visa types seen keeps each category), so the records need not be scanned."""
    return visa_categories.select(code_to_int("code").alias("code"))


def dim_date(arrivals: DataFrame) -> DataFrame:
    """Every distinct arrival or departure date of the raw records, with calendar parts."""
    days = arrivals.select(F.explode(F.array("arrdate", "depdate")).alias("_days"))
    dates = (days.where(F.col("_days").isNotNull())
             .select(register_days_to_date("_days").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    return dates.select("date", *date_parts("date"))


def dim_visa(visa_categories: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Visa category by visa type seen in the records; unseen categories keep a NULL type."""
    cats = visa_categories.select(code_to_int("code").alias("code"),
                                  F.col("visa_desc").alias("desc"))
    pairs = arrivals.select(whole_number("i94visa").alias("_visa"),
                            F.col("visatype").alias("type")).distinct()
    joined = cats.join(pairs, cats["code"] == pairs["_visa"], "left")
    return joined.select("code", "type", "desc")


def dim_traveller(arrivals: DataFrame) -> DataFrame:
    """Person attributes per raw record (no dedup); a missing occupation reads 'UNK'."""
    return arrivals.select(
        whole_number("cicid").alias("cicid"),
        whole_number("biryear").alias("birth_year"),
        whole_number("i94bir").alias("age_in_years"),
        F.col("gender"),
        F.coalesce("occup", F.lit("UNK")).alias("occup"),
        whole_number("i94res").alias("country_of_res"),
    )


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rename, cast, convert dates and fill defaults, one output row per input row."""
    mode = whole_number("i94mode")
    arr_date = register_days_to_date("arrdate")
    return arrivals.select(
        whole_number("admnum", "long").alias("adm_num"),
        whole_number("cicid").alias("cic_id"),
        whole_number("i94cit").alias("country_of_origin"),
        F.col("i94port").alias("arr_port"),
        mode.alias("arr_mode_code"),
        F.coalesce("i94addr", F.lit("UNK")).alias("arr_state_code"),
        arr_date.alias("arr_date"),
        F.coalesce(register_days_to_date("depdate"),
                   F.lit(OPEN_END_DATE).cast("date")).alias("dep_date"),
        whole_number("i94visa").alias("visa_code"),
        F.col("visatype"),
        F.coalesce("visapost", F.lit("UNK")).alias("visa_issuing_state"),
        F.when(F.col("airline").isNull() & mode.isNotNull() & (mode != 1),
               F.lit("Not Applicable")).otherwise(F.col("airline")).alias("airline"),
        strip_leading_zeros("fltno").alias("flt_no"),
        parse_date("dtadfile").alias("date_added"),
        F.year(arr_date).alias("year"),
        F.month(arr_date).alias("month"),
    )


def stage_arrivals(arrivals: DataFrame) -> DataFrame:
    """Clean arrival records, whole-row duplicates removed."""
    return clean_arrivals(arrivals).distinct()


def _key_checks(src: ArrivalSources):
    """(name, fact column, key set, key column) of the five fact keys; all bounded."""
    modes = dim_mode(src.travel_modes).select(F.col("code").alias("_k"))
    countries = dim_country(src.country_codes).select(F.col("code").alias("_k"))
    ports = dim_ports(src.port_codes).select(F.col("code").alias("_k")).unionByName(
        airport_local_codes(src.airport_codes).select(F.col("local_code").alias("_k")))
    visas = visa_codes(src.visa_categories).select(F.col("code").alias("_k"))
    states = src.state_codes.select(F.col("code").alias("_k"))
    return [("mode", "arr_mode_code", modes), ("country", "country_of_origin", countries),
            ("port", "arr_port", ports), ("visa", "visa_code", visas),
            ("state", "arr_state_code", states)]


def arrived_between(arrivals: DataFrame, first: date, last: date) -> DataFrame:
    """Raw records that arrived from ``first`` to ``last``.

    The range of the raw day count lets the scan skip other files and row groups; as fractions of
    days are dropped towards zero, the dates themselves decide.
    """
    from_day, to_day = ((day - date.fromisoformat(REGISTER_EPOCH)).days for day in (first, last))
    # As text, since Spark doesn't take dates before the year 1000 from Python.
    first, last = (F.lit(day.isoformat()).cast("date") for day in (first, last))
    return arrivals.where((F.col("arrdate") > float(from_day - 1))
                          & (F.col("arrdate") < float(to_day + 1))
                          & register_days_to_date("arrdate").between(first, last))


def arrival_months(arrivals: DataFrame) -> DataFrame:
    """Every ``year`` and ``month`` with an arrival."""
    day = register_days_to_date("arrdate")
    return (arrivals.select(F.year(day).alias("year"), F.month(day).alias("month"))
            .where("year is not null").distinct())


def fact_arrivals(src: ArrivalSources, arrived: tuple[date, date] | None = None) -> DataFrame:
    """Clean arrivals whose mode, origin country, port, visa category and state are known; if
    ``arrived`` is given, only those between its two dates."""
    arrivals = arrived_between(src.arrivals, *arrived) if arrived else src.arrivals
    checks = [(col, keys, "_k", True) for _, col, keys in _key_checks(src)]
    known = keep_known(clean_arrivals(arrivals), checks)
    return known.distinct().select(*FACT_COLUMNS)


def checked_arrivals(src: ArrivalSources) -> DataFrame:
    """Clean arrivals with the key checks that they fail (``failed``), in a fixed order; those that
    fail none make up the fact."""
    key_checks = _key_checks(src)
    checks = [(f"_ok_{name}", col, keys, "_k", True) for name, col, keys in key_checks]
    flagged = flag_known(stage_arrivals(src.arrivals), checks)
    failed = F.array_compact(F.array(*[
        F.when(~F.col(f"_ok_{name}"), F.lit(name)) for name, _, _ in key_checks]))
    return flagged.select(*FACT_COLUMNS, failed.alias("failed"))


def rejected_arrivals(src: ArrivalSources) -> DataFrame:
    """Clean arrivals the fact drops, with the failed key checks."""
    return (checked_arrivals(src).where(F.size("failed") > 0)
            .select("cic_id", "adm_num", "arr_date", "failed"))


def port_names(src: ArrivalSources) -> DataFrame:
    """Distinct (code, port_name) from trimmed port names and airport names."""
    ports = dim_ports(src.port_codes).select("code", F.trim("ports").alias("port_name"))
    airports = dim_airports(src.airport_codes).select(F.col("local_code").alias("code"),
                                                      F.col("name").alias("port_name"))
    return ports.unionByName(airports).distinct()


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast hint for a dimension built from a fixed-size code list."""
    return maybe_broadcast(df, True)
