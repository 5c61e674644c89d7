"""The arrivals star, loaded one monthly register file at a time.

A file may bring records that arrived in earlier months, and records that an earlier file brought
already. So a file's clean records are compared with those stored, as whole rows, and only new ones
are added: to the fact if all their keys are known, else to the rejects. That makes a load safe to
repeat, also after one that ended halfway, and the order of files doesn't matter.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions import in_months
from starloom.plans import arrivals as star
from starloom.session import run_concurrently, scratch_path
from starloom.sources import sinks

CODE_LIST_TABLES = {
    "mode_dim": lambda src: star.dim_mode(src.travel_modes),
    "country_dim": lambda src: star.dim_country(src.country_codes),
    "ports_dim": lambda src: star.dim_ports(src.port_codes),
    "airports_dim": lambda src: star.dim_airports(src.airport_codes),
    "states_dim": lambda src: star.dim_states(src.state_codes, src.city_demographics),
}
MONTH = ["year", "month"]
FILE = ["file_year", "file_month"]


class Receipt(NamedTuple):
    """What the first load of a file added; ``records`` are its rows, copies included."""

    file_year: int
    file_month: int
    records: int
    fact_rows: int
    rejected_rows: int
    late_rows: int
    months_changed: int


RECEIPT_SCHEMA = ("file_year int, file_month int, records long, fact_rows long, rejected_rows long,"
                  " late_rows long, months_changed long")


def register_files(arrivals: DataFrame) -> list[tuple[int, int]]:
    """Year and month of every register file, in order."""
    files = arrivals.select(F.col("i94yr").cast("int"), F.col("i94mon").cast("int")).distinct()
    return sorted(tuple(row) for row in files.collect())


class ArrivalsRegister:
    """The star's nine tables and the rejected records, below ``root``."""

    def __init__(self, spark: SparkSession, src: star.ArrivalSources, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        self._src = star.ArrivalSources(*(getattr(src, name) for name in
                                          star.ArrivalSources.__dataclass_fields__))
        none = replace(self._src, arrivals=self._src.arrivals.limit(0))
        checked = star.checked_arrivals(none).schema
        self._schemas: dict[str, StructType] = {
            "immigration_fact": star.fact_arrivals(none).schema, "rejected_arrivals": checked,
            "date_dim": star.dim_date(none.arrivals).schema,
            "visa_dim": star.dim_visa(none.visa_categories, none.arrivals).schema,
            "non_imm_dim": star.dim_traveller(none.arrivals).schema}

    def create(self) -> None:
        """Writes the tables of the code lists; the others start empty."""
        run_concurrently(*(lambda n=name, build=build: sinks.write_parquet_guarded(
            build(self._src), self._path(n)) for name, build in CODE_LIST_TABLES.items()))
        for name, schema in self._schemas.items():
            empty = self._spark.createDataFrame([], schema)
            sinks.write_parquet_guarded(empty, f"{self._path(name)}")
        self._extend_visas(self._src.arrivals.limit(0))

    def table(self, name: str) -> DataFrame:
        """A stored table with the columns of its star."""
        schema = self._schemas.get(name)
        if schema is None:
            return self._spark.read.parquet(self._path(name))
        return self._spark.read.schema(schema).parquet(self._path(name)).select(*schema.names)

    def load(self, year: int, month: int) -> Receipt:
        """Loads one register file. Stored months without new rows keep their files."""
        arrivals = self._src.arrivals
        in_file = arrivals.where((F.col("i94yr") >= year) & (F.col("i94yr") < year + 1)
                                 & (F.col("i94mon") >= month) & (F.col("i94mon") < month + 1))
        added = self._new_rows(in_file)
        new_fact = F.size("failed") == 0
        row = added.agg(
            F.count_if(new_fact), F.count_if(~new_fact),
            F.count_if(new_fact & (F.col("year") * 12 + F.col("month") < year * 12 + month)),
            F.count_distinct(F.when(new_fact, F.col("year") * 12 + F.col("month")))).first()
        steps = [lambda: self._extend_dates(in_file), lambda: self._extend_visas(in_file),
                 lambda: sinks.replace_partition(star.dim_traveller(in_file), self._path("non_imm_dim"),
                                                 dict(zip(FILE, (year, month))))]
        if row[0]:
            steps.append(lambda: sinks.write_partitioned(
                added.where(new_fact).drop("failed"), self._path("immigration_fact"), MONTH, "append"))
        if row[1]:
            steps.append(lambda: sinks.write_partitioned(
                added.where(~new_fact), self._path("rejected_arrivals"), MONTH, "append"))
        run_concurrently(*steps)
        return Receipt(year, month, in_file.count(), *row)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _new_rows(self, in_file: DataFrame) -> DataFrame:
        """The file's distinct clean records, with failed checks, that aren't stored; only the
        stored months that it has records for are read."""
        months = [tuple(row) for row in star.arrival_months(in_file).collect()]
        touched = in_months(months) | F.col("year").isNull()
        checked = star.checked_arrivals(replace(self._src, arrivals=in_file))
        fact = self.table("immigration_fact").where(touched).withColumn(
            "failed", F.array().cast("array<string>"))
        rejected = self.table("rejected_arrivals").where(touched)
        folder = scratch_path(self._spark, "register")
        checked.subtract(fact.union(rejected)).write.parquet(folder)
        return self._spark.read.schema(checked.schema).parquet(folder)

    def _extend_dates(self, in_file: DataFrame) -> None:
        new = star.dim_date(in_file).join(self.table("date_dim").select("date"), "date", "left_anti")
        new.coalesce(1).write.mode("append").parquet(self._path("date_dim"))

    def _extend_visas(self, in_file: DataFrame) -> None:
        """Visa types of the file. A category has a row without a type until one is seen; as the
        table has one row for each of a few types, it is replaced whole, and only if it changes."""
        stored = {tuple(row) for row in self.table("visa_dim").collect()}
        seen = {tuple(row) for row in star.dim_visa(self._src.visa_categories, in_file).collect()}
        typed = {row for row in stored | seen if row[1] is not None}
        rows = typed | {row for row in seen if row[0] not in {code for code, *_ in typed}}
        if rows != stored:
            table = self._spark.createDataFrame(sorted(rows, key=str), self._schemas["visa_dim"])
            table.coalesce(1).write.mode("overwrite").parquet(self._path("visa_dim"))


def load_register(register: ArrivalsRegister, files: list[tuple[int, int]]) -> list[Receipt]:
    """Loads files one by one into a new star."""
    register.create()
    return [register.load(*file) for file in files]
