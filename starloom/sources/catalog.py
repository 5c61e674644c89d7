"""Catalog tables: namespaces, reset (drop and recreate empty typed tables), loads by position.

Tables are Parquet catalog tables at explicit locations below a folder the caller chooses
(for jobs, the shared checkpoint folder), so they survive executor loss and every executor can
read them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ddl_columns(schema: StructType) -> str:
    """A column list for CREATE TABLE from a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def reset_table(spark: SparkSession, table: str, schema: StructType, location: str,
                partitioned_by: list[str] | None = None) -> str:
    """Drop the table if it exists and create it empty with the given columns.

    The new table lives in a fresh folder below ``location``, so it starts empty even when an
    earlier run left files there; earlier files are not deleted.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    fresh = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} ({ddl_columns(schema)}) USING parquet{parts} "
              f"LOCATION '{fresh}'")
    return table


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or, with ``overwrite``, replace) a query's rows by column position."""
    df.write.insertInto(table, overwrite=overwrite)


def stage(df: DataFrame, table: str, append: bool = True, location: str | None = None) -> None:
    """Load rows into a staging table, appending by default or truncating first.

    Truncating points the table at a fresh folder below ``location`` holding only the new
    rows (see ``replace_contents``), so the earlier rows stay on disk until their owner removes
    them and a failed load leaves the table as it was.
    """
    if append:
        insert_by_position(df, table)
        return
    if location is None:
        raise ValueError("truncating a staging table needs the folder for its new contents")
    columns = df.sparkSession.table(table).columns
    replace_contents(df.sparkSession, table, df.toDF(*columns), location)


def row_count(spark: SparkSession, table: str) -> int:
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).count()


def replace_contents(spark: SparkSession, table: str, df: DataFrame, location: str) -> str:
    """Write ``df`` to a new location and point the table at it.

    ``df`` may read the table itself (a merge of stored rows and a batch): the old files stay
    untouched until the switch, so a failed write leaves the table as it was. Assumes one
    writer per table.
    """
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (listed with the binary-file source)."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False
