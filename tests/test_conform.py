"""Conforming to a declared schema, and declaring the tables in the catalog."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cdcmart.functions.conform import conform
from cdcmart.functions.intervals import Schedule
from cdcmart.sources.catalog import create_tables
from cdcmart.sources.schemas import MART_SCHEMA, UNIT_SCHEMA
from cdcmart.sources.sinks import MartStore


def test_conform_binds_by_name_and_fills_nulls(spark):
    df = spark.createDataFrame([("banner", 7)], "unit_type string, id int")
    out = conform(df, UNIT_SCHEMA, {"unit_type": 16})
    assert out.schema.fieldNames() == ["id", "unit_type", "created_at", "updated_at"]
    assert tuple(out.collect()[0]) == (7, "banner", None, None)
    assert out.schema["id"].dataType.simpleString() == "bigint"


def test_conform_fails_on_an_over_long_value(spark):
    df = spark.createDataFrame([(1, "x" * 17)], "id long, unit_type string")
    with pytest.raises(PySparkException):
        conform(df, UNIT_SCHEMA, {"unit_type": 16}).collect()


def test_conform_fails_on_decimal_overflow(spark):
    df = spark.createDataFrame([("1" * 20,)], "revenue_sum string").select(
        F.col("revenue_sum").cast("decimal(38,9)").alias("revenue_sum"))
    with pytest.raises(PySparkException):
        conform(df, MART_SCHEMA).collect()


def test_create_tables(spark, tmp_path):
    names = create_tables(spark, str(tmp_path), None)
    assert spark.table("ad_unit").schema.fieldNames() == ["id", "unit_type", "created_at", "updated_at"]
    assert "interval_start" in spark.table("m1_d_ad_unit_metrics").columns
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")


def test_catalog_shows_stored_intervals_and_refuses_over_long_values(spark, tmp_path):
    schedule = Schedule.daily(datetime(2022, 9, 1))
    store = MartStore(spark, str(tmp_path / "m1_d_ad_unit_metrics"), MART_SCHEMA, schedule)
    times = spark.createDataFrame([(datetime(2022, 9, day, 5),) for day in (1, 2)], "data_at timestamp_ntz")
    store.overwrite(conform(times, MART_SCHEMA))
    spark.createDataFrame([(1, "banner", None, None)], UNIT_SCHEMA).write.parquet(str(tmp_path / "ad_unit.parquet"))
    names = create_tables(spark, str(tmp_path))
    try:
        assert spark.table("m1_d_ad_unit_metrics").count() == 2
        assert spark.table("ad_unit").first().unit_type == "banner"
        spark.sql("INSERT INTO ad_unit VALUES (2, 'sixteen letters.', NULL, NULL)")
        with pytest.raises(PySparkException):
            spark.sql("INSERT INTO ad_unit VALUES (3, 'seventeen letters', NULL, NULL)")
        assert spark.table("ad_unit").count() == 2
    finally:
        for n in names:
            spark.sql(f"DROP TABLE IF EXISTS {n}")
