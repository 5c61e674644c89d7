"""Data-quality checks as DataFrames of result rows.

Each check yields rows (check, table_name, column_name, observed, expected, passed). Checks
over one table share one aggregate, and all checks of a run are unioned into one DataFrame, so
a run is one job rather than one action per check. Whether a failure logs or raises is the
caller's choice (``report``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHECK_COLUMNS = ["check", "table_name", "column_name", "observed", "expected", "passed"]


def _rows(df: DataFrame, check: str, table: str, column: str, observed, expected: int,
          at_least: bool = False) -> DataFrame:
    obs = observed.cast("long")
    passed = (obs >= F.lit(expected)) if at_least else obs.eqNullSafe(F.lit(expected))
    return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"), obs.alias("observed"),
                     F.lit(expected).cast("long").alias("expected"), passed.alias("passed"))


def missing_keys(fact: DataFrame, fact_col: str, dims: Sequence[tuple[DataFrame, str]],
                 table: str, check: str = "foreign_key") -> DataFrame:
    """Distinct values of a fact column (NULL is one value) absent from the dimension keys.

    Set difference with NULL matching NULL, counted; expected 0.
    """
    values = fact.select(F.col(fact_col).alias("_v"))
    keys = None
    for dim, key in dims:
        part = dim.select(F.col(key).cast(values.schema["_v"].dataType).alias("_v"))
        keys = part if keys is None else keys.unionByName(part)
    missing = values.subtract(keys)
    return _rows(missing.agg(F.count(F.lit(1)).alias("n")), check, table, fact_col,
                 F.col("n"), 0)


def null_counts(df: DataFrame, table: str, columns: Sequence[str],
                check: str = "not_null") -> DataFrame:
    """NULL count of each column, one shared aggregate; expected 0."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    out = None
    for i, c in enumerate(columns):
        part = _rows(agg, check, table, c, F.col(f"_n{i}"), 0)
        out = part if out is None else out.unionByName(part)
    return out


def not_empty(df: DataFrame, table: str, check: str = "not_empty") -> DataFrame:
    """Row count of a table; passes with at least one row."""
    return _rows(df.agg(F.count(F.lit(1)).alias("n")), check, table, "*", F.col("n"), 1,
                 at_least=True)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report(results: DataFrame, raise_on_failure: bool = False) -> list:
    """Run the checks once, log every failure, and raise if asked. Returns the result rows."""
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    for r in failed:
        log.warning("check failed: %s %s.%s observed=%s expected=%s", r["check"],
                    r["table_name"], r["column_name"], r["observed"], r["expected"])
    if failed and raise_on_failure:
        raise AssertionError(f"{len(failed)} data-quality checks failed")
    return rows
