"""Merging on a composite key without an ``id`` column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

from cdcmart import Interval, Schedule
from cdcmart.operators.backfill import plan_backfill
from cdcmart.operators.merge import plan_merge
from cdcmart.sources.schemas import Dimension, staging_of

# a made-up price-list dimension keyed by (country, sku)
SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), False),
    T.StructField("sku", T.LongType(), False),
    T.StructField("price_tier", T.StringType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])
PRICES = Dimension(name="price_list", staging="price_list_staging", schema=SCHEMA,
                   keys=("country", "sku"), limits=(("price_tier", 8),))
DAY = Interval(datetime(2022, 9, 1, 15), datetime(2022, 9, 2, 15))


def _tables(spark):
    target = spark.createDataFrame([
        ("KR", 1, "base", datetime(2022, 8, 1)),
        ("KR", 2, "base", datetime(2022, 8, 1)),
        ("US", 1, "base", datetime(2022, 8, 1)),
    ], SCHEMA)
    staging = spark.createDataFrame([
        ("KR", 1, "promo", datetime(2022, 9, 1, 16)),
        ("KR", 1, "gold", datetime(2022, 9, 1, 18)),
        ("US", 1, "promo", datetime(2022, 9, 1, 18)),      # same sku, other country
        ("US", 2, "new", datetime(2022, 9, 2, 1)),
        (None, 3, "promo", datetime(2022, 9, 1, 20)),      # NULL key part
        ("KR", 2, "platinum+", datetime(2022, 9, 1, 20)),  # over the 8-character limit
        ("KR", 2, "late", datetime(2022, 9, 2, 15)),       # next interval
    ], staging_of(SCHEMA))
    return target, staging


def test_composite_key_merge(spark):
    target, staging = _tables(spark)
    plan = plan_merge(target, staging, PRICES, DAY)
    got = sorted((r.country, r.sku, r.price_tier) for r in plan.target.collect())
    assert got == [("KR", 1, "gold"), ("KR", 2, "base"), ("US", 1, "promo"), ("US", 2, "new")]
    reasons = sorted(r.reason for r in plan.quarantine.collect())
    assert reasons == ["null_key", "too_long"]
    audit = plan.audit.collect()[0]
    assert (audit.staging_count, audit.query_count) == (3, 3)
    assert [(r.country, r.sku) for r in plan.residual.collect()] == [("KR", 2)]


def test_composite_key_backfill_takes_the_later_run(spark):
    target, staging = _tables(spark)
    plan = plan_backfill(target, staging, PRICES, Schedule.daily(DAY.start), 0, 2)
    got = {(r.country, r.sku): r.price_tier for r in plan.target.collect()}
    assert got[("KR", 2)] == "late" and got[("KR", 1)] == "gold"
    assert plan.residual.count() == 0
