"""Writers: guarded Parquet, partitioned Parquet, monthly partition loads, fully quoted CSV
and clustered (bucketed, sorted) tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Options for writing CSV that round-trips through the readers: every field quoted, quotes
# doubled, spaces kept, UTF-8.
QUOTED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Folders that a task writes at the same time when its rows aren't sorted; those of others are.
OPEN_FOLDERS = "12"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Lets tasks write a few folders at once instead of sorting their rows by folder. It holds for the
    whole session, so nothing else should be written meanwhile: with very many folders it is slower."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet_guarded(df: DataFrame, path: str) -> None:
    """Write Parquet, failing (and changing nothing) when the path already holds data."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str],
                      mode: str = "errorifexists", spread: int | None = None) -> None:
    """Write Parquet in one folder per partition value.

    By default rows are rebalanced by the partition columns, so each partition value is
    written by few tasks (few files) while adaptive execution splits a value that is too
    large. When the folders are many and small (the per-file cost dominates, not the bytes),
    pass ``spread``: rows are hash-partitioned by the partition columns into that many tasks,
    so every value still lands in one file and the files are written in parallel.
    """
    if spread:
        df = df.repartition(spread, *columns)
    else:
        df = df.hint("rebalance", *columns)
    df.write.mode(mode).partitionBy(*columns).parquet(path)


def write_few_folders(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """``write_partitioned`` for a few large folders, such as months. A task has rows of few of them, so it
    writes these at once; sorting its rows by folder would keep all of them in memory."""
    with unsorted_writes(df.sparkSession):
        write_partitioned(df, path, columns)


def write_multiplied(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write Parquet in one folder per partition value, for joins that give far more rows than they
    read. These rows are neither shuffled nor sorted: each task writes its own to all their folders."""
    with unsorted_writes(df.sparkSession):
        df.write.mode("errorifexists").partitionBy(*columns).parquet(path)


def replace_partition(df: DataFrame, path: str, partition: dict[str, int]) -> None:
    """Replace one partition by the rows of ``df``, also when there are none.

    ``partition`` gives the value of each partition column, outermost first. Every other partition
    keeps its files.
    """
    folder = "/".join(f"{column}={value}" for column, value in partition.items())
    df.drop(*partition).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for, once all new files are written. Every other
    partition keeps its files.

    ``df`` may read the partitions that it replaces, so its rows are together already and written
    where they are.
    """
    with unsorted_writes(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).parquet(path))


def write_quoted_csv(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Fully quoted UTF-8 CSV with a header, NULL written as an empty quoted field.

    ``files=1`` gives one file, as a single exchange stands in front of one writer; use more
    files for large extracts so the write runs in parallel. With ``None``, each task writes its own
    rows to a file, without an exchange.
    """
    rows = df.repartition(files) if files else df
    rows.write.mode("errorifexists").options(**QUOTED_CSV_OPTIONS).csv(path)


def write_clustered(df: DataFrame, table: str, path: str, by: Sequence[str],
                    order: Sequence[str], buckets: int) -> None:
    """Store rows placed by ``by`` (bucketed) and sorted by ``order`` within each bucket.

    The rows are hash-partitioned on the bucket columns into exactly ``buckets`` partitions
    first, so each task writes one bucket file.
    """
    (df.repartition(buckets, *by).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, *by).sortBy(*order).option("path", path).saveAsTable(table))


def write_clustered_files(df: DataFrame, path: str, by: Sequence[str], order: Sequence[str],
                          files: int) -> None:
    """Plain Parquet files placed by ``by`` and sorted by ``order`` within each file.

    Rows are hash-partitioned on ``by`` into ``files`` partitions, so all rows of one key sit
    in one file, and each file is sorted, so its row-group statistics let readers skip most of
    it when they look up one key.
    """
    (df.repartition(files, *by).sortWithinPartitions(*by, *order)
     .write.mode("errorifexists").parquet(path))
