"""Readers, staging and writers on small files built here, with odd rows."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.plans.pipelines import listening_history_load
from starloom.sources import catalog, sinks


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# A catalogue record made up for the test: quotes, commas, a trailing space and accents.
SONG = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": 2.5,
        "artist_location": "", "artist_name": 'The "Quoted", Band ', "song_id": "SO1",
        "title": "Café — Night", "duration": 201.50625, "year": 0}


def test_quoted_csv_writer_quotes_every_field(spark, folder):
    df = spark.createDataFrame([("a,b", None, ' x"y ')], "p string, q string, r string")
    sinks.write_quoted_csv(df, f"{folder}/out")
    text = "".join(open(os.path.join(f"{folder}/out", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{folder}/out")) if f.endswith(".csv"))
    assert text == '"p","q","r"\n"a,b",""," x""y "\n'


def test_guarded_write_refuses_existing_path(spark, folder):
    df = spark.range(3)
    sinks.write_parquet_guarded(df, f"{folder}/t")
    with pytest.raises(Exception):
        sinks.write_parquet_guarded(df, f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 3


def test_replace_partition_leaves_others(spark, folder):
    schema = "year int, month int, v string"

    def stored():
        return sorted(map(tuple, spark.read.parquet(f"{folder}/f").select("v", "month").collect()))

    df = spark.createDataFrame([(2016, 1, "a"), (2016, 2, "b")], schema)
    sinks.write_partitioned(df, f"{folder}/f", ["year", "month"])
    february = {"year": 2016, "month": 2}
    new = spark.createDataFrame([(2016, 2, "c"), (2016, 2, "d")], schema)
    sinks.replace_partition(new, f"{folder}/f", february)
    assert stored() == [("a", 1), ("c", 2), ("d", 2)]
    sinks.replace_partition(new.limit(0), f"{folder}/f", february)
    assert stored() == [("a", 1)]


def test_stage_appends_or_truncates(spark, folder):
    db = catalog.create_database(spark, "staging_test_db", folder)
    table = f"{db}.t"
    catalog.reset_table(spark, table, schemas.USERS_TABLE, f"{folder}/t")
    df = spark.createDataFrame([(1, "a", "b", "F", "free")], schemas.USERS_TABLE)
    catalog.stage(df, table)
    catalog.stage(df, table)
    assert catalog.row_count(spark, table) == 2
    catalog.stage(df, table, append=False, location=f"{folder}/t")
    assert catalog.row_count(spark, table) == 1
    catalog.reset_table(spark, table, schemas.USERS_TABLE, f"{folder}/t")
    assert catalog.row_count(spark, table) == 0


def test_clustered_files_keep_keys_together(spark, folder):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("k"), F.col("id").alias("item"))
    sinks.write_clustered_files(df, f"{folder}/c", ["k"], ["item"], 5)
    back = spark.read.parquet(f"{folder}/c").withColumn("_f", F.col("_metadata.file_path"))
    per_key = back.groupBy("k").agg(F.count_distinct("_f").alias("files")).collect()
    assert len(per_key) == 37 and all(r.files == 1 for r in per_key)
    assert back.count() == 2000


def test_multiplied_rows_are_written_where_they_are(spark, folder):
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 60, 1, 2).selectExpr("id", "2023 year", "int(id % 3) month")
    sinks.write_multiplied(rows, f"{folder}/multiplied", ["year", "month"])
    back = spark.read.parquet(f"{folder}/multiplied")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert len(back.inputFiles()) == 2 * 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_quoted_csv_without_an_exchange_has_a_file_for_each_task(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "concat('a \"', id, '\", b') as text")
    sinks.write_quoted_csv(rows, f"{tmp_path}/out", files=None)
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 3
    read = spark.read.options(header="true", escape='"').csv(f"{tmp_path}/out")
    assert {(int(x.id), x.text) for x in read.collect()} == {tuple(x) for x in rows.collect()}


def test_few_folders_are_written_as_others(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(100).selectExpr("id", "int(id % 2) as year", "int(id % 6) as month")
    sinks.write_few_folders(rows, f"{tmp_path}/out", ["year", "month"])
    assert len(list((tmp_path / "out").glob("year=*/month=*"))) == 6 and spark.conf.get(setting) == before
    read = spark.read.parquet(f"{tmp_path}/out").select("id", "year", "month")
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, rows.collect()))
