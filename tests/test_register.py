"""Loading the arrivals register file by file."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from rowcheck import normalized
from starloom import tables
from starloom.plans import arrivals, pipelines
from starloom.plans.register import ArrivalsRegister, Receipt, load_register, register_files
from starloom.session import scratch_path


def _sources(spark, root, rows=None) -> arrivals.ArrivalSources:
    src = tables.arrival_sources(spark, root)
    src = arrivals.ArrivalSources(*(getattr(src, f) for f in arrivals.ArrivalSources.__dataclass_fields__))
    return replace(src, arrivals=spark.createDataFrame(rows, src.arrivals.schema)) if rows else src


@pytest.fixture
def register(spark):
    return lambda src: ArrivalsRegister(spark, src, scratch_path(spark, "register_test"))


def _rows(table) -> list:
    return normalized(tuple(row) for row in table.collect())


def test_any_order_and_repeats_give_the_whole_star(spark, small_root, register):
    src = _sources(spark, small_root)
    files = register_files(src.arrivals)[:4]
    some = src.arrivals.where("i94yr = 2016 and i94mon <= 4").collect()
    src = _sources(spark, small_root, some)
    loaded = register(src)
    load_register(loaded, [files[i] for i in (2, 0, 3, 1, 0)])
    whole = pipelines.write_arrivals_star(src, scratch_path(spark, "whole"))
    for name, path in whole.items():
        name = pipelines.ARRIVAL_TABLE_NAMES[name]
        table = loaded.table(name)
        assert _rows(table) == _rows(spark.read.parquet(path).select(*table.columns)), name
    rejected = loaded.table("rejected_arrivals").select("cic_id", "adm_num", "arr_date", "failed")
    assert _rows(rejected) == _rows(arrivals.rejected_arrivals(src))


def _record(base: dict, number: int, file_month: int, day: int, **changes) -> tuple:
    return tuple((base | {"cicid": float(number), "i94yr": 2016.0, "i94mon": float(file_month),
                          "arrdate": float(day)} | changes).values())


def test_late_copied_and_rejected_records(spark, small_root, register):
    """Made-up records: day 20454 is 2016-01-01, 20485 is 2016-02-01."""
    src = _sources(spark, small_root)
    known = src.arrivals.where(f"cicid = {arrivals.fact_arrivals(src).first().cic_id}").first().asDict()
    january = [_record(known, 1, 1, 20460), _record(known, 1, 1, 20460), _record(known, 2, 1, 20461),
               _record(known, 3, 1, 20461, i94port="???")]
    february = [_record(known, 4, 2, 20462), _record(known, 5, 2, 20490), _record(known, 2, 2, 20461)]
    loaded = register(_sources(spark, small_root, january + february))
    loaded.create()
    january_fact = f"{loaded.root}/immigration_fact/year=2016/month=1".removeprefix("file:")
    assert loaded.load(2016, 1) == Receipt(2016, 1, 4, 2, 1, 0, 1)
    files = set(os.listdir(january_fact))
    assert loaded.load(2016, 2) == Receipt(2016, 2, 3, 2, 0, 1, 2)
    assert files < set(os.listdir(january_fact))
    before = {name: _rows(loaded.table(name)) for name in ("immigration_fact", "date_dim", "visa_dim",
                                                           "non_imm_dim", "rejected_arrivals")}
    assert loaded.load(2016, 1) == Receipt(2016, 1, 4, 0, 0, 0, 0)
    assert before == {name: _rows(loaded.table(name)) for name in before}
