"""Profiles of raw tables: what each column holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import union_all

COLUMN = ["table_name", "column_name"]


def _values(table: str, rows: DataFrame) -> DataFrame:
    """One row for each value of each column: as text and, of numbers, as double."""
    def value(name: str, kind: str) -> Column:
        number = kind != "string"
        # Adding 0 makes negative zero the same value as zero.
        text = (F.col(name) + F.lit(0)).cast("string") if number else F.col(name)
        return F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                        (F.col(name).cast("double") if number else F.lit(None).cast("double")).alias("number"))
    cells = F.explode(F.array(*[value(name, kind) for name, kind in rows.dtypes]))
    return rows.select(F.lit(table).alias("table_name"), cells.alias("cell")).select("table_name", "cell.*")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column, exactly: rows, NULLs, blank texts, distinct values, rows of the most
    frequent value, and the least and greatest number. The tables have text and number columns.

    Equal values are counted before the shuffle, so that it grows with the different values, and
    each table is read once.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = union_all([_values(name, rows) for name, rows in tables.items()]).groupBy(
        *COLUMN, "value").agg(F.count("*").alias("rows"), F.min("number").alias("number"))
    columns = spark.createDataFrame([(name, column) for name, rows in tables.items() for column in rows.columns],
                                    "table_name string, column_name string")
    # Columns of empty tables have no values, but a profile.
    counts = counts.unionByName(columns.withColumn("rows", F.lit(0)), allowMissingColumns=True)

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("rows")).otherwise(0))
    return counts.groupBy(*COLUMN).agg(
        F.sum("rows").alias("row_count"), total("value is null").alias("nulls"),
        total("trim(value) = ''").alias("blanks"), F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("top_count"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"))
