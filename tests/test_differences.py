"""Copies of a log that differ in a few rows, all made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from cdcmart.operators.differences import compare_copies, range_sums, unmatched_rows
from cdcmart.session import new_run_folder, staged
from cdcmart.sources.schemas import ARRIVAL_SCHEMA
from tests.fixtures import t

COLUMNS = ["lineitem_id", "unit_id", "revenue", "created_at"]


def _table(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], ARRIVAL_SCHEMA)


def _compare(spark, log, copy):
    folder = new_run_folder(spark, "differences")
    hours = compare_copies(_table(spark, log), _table(spark, copy), ("log", "copy"), COLUMNS, "created_at", folder)
    kept = {(r.table_name, r.lineitem_id, r.unit_id): r.unmatched for r in spark.read.parquet(folder).collect()}
    return {r.data_at: tuple(r)[1:] for r in hours.collect()}, kept


def test_repeats_nulls_and_moved_values_are_told_apart(spark):
    one = Decimal("1")
    log = [(1, 10, one, t(9, 1, 16))] * 3 + [(None, 5, one, t(9, 1, 17)), (7, 7, None, None), (2, 2, one, t(9, 2, 1))]
    copy = [(2, 2, one, t(9, 2, 1)), (1, 10, one, t(9, 1, 16)), (5, None, one, t(9, 1, 17)), (8, 8, None, None)]
    hours, kept = _compare(spark, log, copy)
    assert hours == {t(9, 1, 16): (3, 1, 2, 0), t(9, 1, 17): (1, 1, 1, 1), None: (1, 1, 1, 1), t(9, 2, 1): (1, 1, 0, 0)}
    assert kept == {("log", 1, 10): 2, ("log", None, 5): 1, ("copy", 5, None): 1, ("log", 7, 7): 1, ("copy", 8, 8): 1}


def test_equal_and_empty_tables_leave_nothing_unmatched(spark):
    rows = [(i % 5, i, Decimal(i), t(9, 1, i % 24)) for i in range(200)]
    hours, kept = _compare(spark, rows, rows[::-1])
    assert not kept and len(hours) == 24 and all(h[0] == h[1] and h[2:] == (0, 0) for h in hours.values())
    assert _compare(spark, [], []) == ({}, {})


def test_only_the_hours_that_differ_are_read_again(spark, tmp_path):
    rows = [(i % 5, i, Decimal(1), t(9, 1 + i % 9, 3)) for i in range(900)]
    paths = {name: os.path.join(tmp_path, name) for name in ("log", "copy")}
    altered = F.when(F.col("unit_id") == 400, F.lit(2)).otherwise(F.col("revenue")).cast("decimal(27,9)")
    _table(spark, rows).write.parquet(paths["log"])
    _table(spark, rows).withColumn("revenue", altered).write.parquet(paths["copy"])
    log, copy = (spark.read.parquet(p) for p in paths.values())
    sums = staged(range_sums(log, copy, COLUMNS, "created_at"), "range-sums")
    found = unmatched_rows(log, copy, COLUMNS, "created_at", sums)
    assert sorted((r.unit_id, r.surplus) for r in found.collect()) == [(400, -1), (400, 1)]
    scans = [line for line in found._jdf.queryExecution().toString().splitlines() if "PushedFilters: [" in line and "revenue" in line]
    assert scans and all("GreaterThanOrEqual(created_at,2022-09-05T03:00" in line for line in scans)
