"""Session settings and shared scratch locations.

Jobs that materialise intermediate tables (pipelines, loads, streams) write below the folder
the cluster names in ``spark.checkpoint.dir``: it is the one location every executor can reach
and that survives the loss of an executor. Only a local session without that setting gets a
private temporary folder, so a job never writes to a machine-local path on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC calendar parts, adaptive execution (runtime broadcast of
# small join sides, skewed-partition splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", app: str = "starloom",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every calendar part in this library is in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A fresh folder below ``parent`` that is removed, with what was written there, at the end."""
    path = f"{parent}/tmp-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def run_concurrently(*steps, max_workers: int = 4) -> list:
    """Run independent steps (each a function of no arguments) as concurrent Spark jobs.

    Each step is submitted from its own thread, so the scheduler can overlap jobs that alone
    would leave task slots idle (many small dimension writes). Results come back in order; the
    first failure is raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(steps)))) as pool:
        futures = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
