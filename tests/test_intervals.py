"""Intervals and schedules: half-open bounds, bootstrap runs, zone independence."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cdcmart import Interval, Schedule, hour_bucket
from cdcmart.functions.intervals import micros_since_epoch


def _ts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))


def test_half_open_interval_and_null(spark):
    iv = Interval(datetime(2022, 9, 1, 15), datetime(2022, 9, 2, 15))
    df = _ts(spark, ["2022-09-01 15:00:00", "2022-09-02 14:59:59.999999", "2022-09-02 15:00:00", None])
    got = [r.c for r in df.select(iv.contains("t").alias("c")).collect()]
    assert got == [True, True, False, None]
    assert [r.o for r in df.select(iv.outside("t").alias("o")).collect()] == [False, False, True, True]


def test_schedule_runs_and_bootstrap(spark):
    s = Schedule.daily(datetime(2022, 9, 1, 15))
    df = _ts(spark, ["2022-08-01 00:00:00", "2022-09-01 15:00:00", "2022-09-02 14:59:59", "2022-09-03 15:00:00",
                     "2022-09-30 15:00:00", None])
    got = [r.k for r in df.select(s.run_index_expr(F.col("t"), 0, 29, True).alias("k")).collect()]
    assert got == [0, 0, 0, 2, None, None]
    got = [r.k for r in df.select(s.run_index_expr(F.col("t"), 0, 29, False).alias("k")).collect()]
    assert got == [None, 0, 0, 2, None, None]
    assert s.closed_count(datetime(2022, 9, 20, 15, 30), timedelta(hours=1)) == 18
    with pytest.raises(ValueError):
        s.index_of(datetime(2022, 9, 2, 16))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Seoul"])
def test_time_arithmetic_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _ts(spark, ["2022-03-13 01:30:00", "2022-03-13 02:30:00", "2022-03-13 03:30:00.5",
                         "2022-11-06 01:30:00"])
        rows = df.select(micros_since_epoch("t").alias("m"), hour_bucket("t").alias("h"),
                         Schedule.hourly(datetime(2022, 3, 13)).floor_expr("t").alias("f")).collect()
        assert [r.m for r in rows] == [1647135000000000, 1647138600000000, 1647142200500000, 1667698200000000]
        assert [r.h.hour for r in rows] == [1, 2, 3, 1]
        assert [r.f for r in rows][:3] == [datetime(2022, 3, 13, 1), datetime(2022, 3, 13, 2),
                                           datetime(2022, 3, 13, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_closed_rows_keep_whole_closed_intervals(spark):
    from cdcmart.functions.intervals import closed_rows

    s = Schedule.daily(datetime(2022, 9, 1, 15))
    df = _ts(spark, ["2022-09-19 14:59:59", "2022-09-19 15:00:00", "2022-09-20 15:10:00", None])
    kept = [r.t for r in closed_rows(df, "t", s, datetime(2022, 9, 20, 15, 30), timedelta(hours=1)).collect()]
    assert kept == [datetime(2022, 9, 19, 14, 59, 59)]
