"""The consolidated and split mart, the interval store and reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from cdcmart import Interval, Schedule
from cdcmart.functions.intervals import ts_lit
from cdcmart.operators.mart import build_mart, split_mart
from cdcmart.operators.reconcile import reconcile
from cdcmart.plans.jobs import run_mart_load, run_split_append
from cdcmart.sources.schemas import MART_SCHEMA
from cdcmart.sources.sinks import MartStore
from tests.fixtures import mart_tables, t

DAY = Interval(t(9, 1, 15), t(9, 2, 15))


def test_consolidated_mart(spark):
    rows = sorted(tuple(r)[:8] for r in build_mart(*mart_tables(spark), DAY).collect())
    assert rows == [
        (1, "cpm", "feed", 10, t(9, 1, 15), 2, 1, Decimal("1.800000000")),
        (1, "cpm", "feed", 10, t(9, 1, 16), 1, 0, None),
        (2, "cpc", "banner", 20, t(9, 2, 14), 0, 1, Decimal("0.000000001")),
    ]


def test_split_mart_sums_to_consolidated(spark):
    split = split_mart(*mart_tables(spark), DAY)
    assert split.count() == 4
    first = sorted(tuple(r)[5:8] for r in split.where("data_at = '2022-09-01 15:00:00'").collect())
    assert first == [(0, 1, Decimal("1.500000000")), (2, 0, Decimal("0.300000000"))]


def test_reconcile_finds_the_dropped_facts(spark):
    imp, clk, li, un = mart_tables(spark)
    out = {r.data_at: r for r in reconcile(imp, clk, build_mart(imp, clk, li, un, DAY), DAY).collect()}
    assert out[t(9, 1, 17)].missing_impressions == 2
    assert out[t(9, 1, 17)].missing_revenue == Decimal("12")
    assert out[t(9, 1, 15)].missing_revenue == 0


def test_interval_bounds_must_be_whole_hours(spark):
    with pytest.raises(ValueError):
        build_mart(*mart_tables(spark), Interval(t(9, 1, 15, 30), t(9, 2, 15)))


def test_reload_is_idempotent_and_empty_reload_clears(spark, tmp_path):
    imp, clk, li, un = mart_tables(spark)
    store = MartStore(spark, str(tmp_path / "mart"), MART_SCHEMA, Schedule.daily(t(9, 1, 15)))
    audit = str(tmp_path / "audit")
    first = run_mart_load(build_mart(imp, clk, li, un, DAY), DAY, store, audit)
    again = run_mart_load(build_mart(imp, clk, li, un, DAY), DAY, store, audit)
    assert [(r.mart_count, r.query_count) for r in first + again] == [(3, 3), (3, 3)]
    assert store.read().count() == 3
    rows = run_mart_load(build_mart(imp.limit(0), clk.limit(0), li, un, DAY), DAY, store, audit)
    assert [(r.mart_count, r.query_count) for r in rows] == [(0, 0)]
    assert store.read().count() == 0
    assert spark.read.parquet(audit).count() == 3


def test_replace_interval_keeps_outside_rows_and_clears_on_empty(spark):
    from cdcmart.operators.mart import replace_interval

    imp, clk, li, un = mart_tables(spark)
    month = Interval(t(9, 1, 0), t(9, 3, 0))
    stored = build_mart(imp, clk, li, un, month)
    day_rows = build_mart(imp, clk, li, un, DAY)
    again = replace_interval(stored, day_rows, "data_at", DAY)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, stored.collect()))
    cleared = replace_interval(stored, day_rows.limit(0), "data_at", DAY)
    assert cleared.where(DAY.contains("data_at")).count() == 0
    assert cleared.count() == stored.where(DAY.outside("data_at")).count()


def test_split_mart_summed_by_cell_equals_consolidated_on_sample_tables(spark, sf_small):
    from pyspark.sql import functions as F

    from cdcmart.sources.tables import TableSource

    src = TableSource(spark, sf_small)
    tables = (src.read("ad_impression"), src.read("ad_click"), src.read("ad_lineitem"), src.read("ad_unit"))
    month = Interval(t(9, 1, 15), t(9, 30, 15))
    split = split_mart(*tables, month)
    summed = split.groupBy("data_at", "lineitem_id", "unit_id", "revenue_type", "unit_type").agg(
        F.sum("impression_count").alias("impression_count"),
        F.sum("click_count").alias("click_count"),
        F.sum("revenue_sum").cast("decimal(27,9)").alias("revenue_sum"),
    )
    cols = ["data_at", "lineitem_id", "unit_id", "revenue_type", "unit_type", "impression_count", "click_count",
            "revenue_sum"]
    whole = build_mart(*tables, month).select(*cols)
    assert summed.select(*cols).exceptAll(whole).count() == 0
    assert whole.exceptAll(summed.select(*cols)).count() == 0


def test_hourly_reload_of_a_daily_store_keeps_the_other_hours(spark, tmp_path):
    imp, clk, li, un = mart_tables(spark)
    store = MartStore(spark, str(tmp_path / "mart"), MART_SCHEMA, Schedule.daily(t(9, 1, 15)))
    audit = str(tmp_path / "audit")
    run_mart_load(build_mart(imp, clk, li, un, DAY), DAY, store, audit)
    before = sorted(map(tuple, store.read().collect()))
    hour = Interval(t(9, 1, 16), t(9, 1, 17))
    rows = run_mart_load(build_mart(imp, clk, li, un, hour), hour, store, audit)
    assert [(r.mart_count, r.query_count, r.started_at) for r in rows] == [(1, 1, t(9, 1, 16))]
    assert sorted(map(tuple, store.read().collect())) == before
    # an hour reloaded without facts is cleared, and only that hour
    rows = run_mart_load(build_mart(imp.limit(0), clk.limit(0), li, un, hour), hour, store, audit)
    assert [(r.mart_count, r.query_count) for r in rows] == [(0, 0)]
    after = sorted(map(tuple, store.read().collect()))
    assert after == [r for r in before if r[4] != t(9, 1, 16)] and len(after) == 2


def test_appending_the_split_mart_twice_doubles_every_row(spark, tmp_path):
    rows = split_mart(*mart_tables(spark), DAY)
    for _ in range(2):
        run_split_append(rows, str(tmp_path / "mart"))
    stored = sorted(map(str, spark.read.schema(rows.schema).parquet(str(tmp_path / "mart")).collect()))
    assert stored == sorted(2 * [str(r) for r in rows.collect()]) and len(stored) == 8


def test_hourly_store_keeps_apart_the_hours_of_a_clock_change(spark, tmp_path):
    """In New York the clock skips from 2:00 to 3:00 that night; the stored times are UTC and don't."""
    imp, clk, li, un = mart_tables(spark)
    row = build_mart(imp, clk, li, un, DAY).limit(1)
    two, three = datetime(2022, 3, 13, 2), datetime(2022, 3, 13, 3)
    store = MartStore(spark, str(tmp_path / "mart"), MART_SCHEMA, Schedule.hourly(datetime(2022, 3, 13)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for hour in (two, three):
            fresh = row.withColumn("data_at", ts_lit(hour)).select(*MART_SCHEMA.fieldNames())
            store.replace(fresh, Interval(hour, hour + timedelta(hours=1)))
        store.replace(row.limit(0), Interval(three, three + timedelta(hours=1)))
        assert [r.data_at for r in store.read_interval(Interval(two, two + timedelta(hours=1))).collect()] == [two]
        assert store.read().count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
