"""Small hand-made ad tables with known results.

All rows are made up for the tests; dates are in 2022 and the load
interval is [09-01 15:00, 09-02 15:00).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from cdcmart.sources.schemas import FACT_SCHEMA, LINEITEM_SCHEMA, UNIT_SCHEMA, staging_of


def t(month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> datetime:
    return datetime(2022, month, day, hour, minute, second, micro)


CREATED = t(7, 1)

TARGET_ROWS = [
    (1, "cpm", CREATED, t(8, 1)),
    (2, "cpc", CREATED, t(8, 1)),
    (3, "cpa", CREATED, t(9, 3)),
    (4, "cpm", CREATED, t(8, 1)),
]

STAGING_ROWS = [
    (1, "cpc", CREATED, t(9, 1, 15)),                    # the start is inclusive
    (1, "cpa", CREATED, t(9, 1, 20)),                    # a second change to one key
    (3, "cpm", CREATED, t(9, 2, 10)),                    # older than the target row
    (5, "cpc", CREATED, t(9, 2, 14, 59, 59, 999999)),    # new key, last instant
    (2, "cpi", CREATED, t(9, 2, 15)),                    # the end is exclusive
    (6, "cpm", CREATED, t(8, 31)),                       # loaded only by bootstrap
    (7, "cpc", CREATED, None),                           # never consumed
]


def merge_tables(spark):
    target = spark.createDataFrame(TARGET_ROWS, LINEITEM_SCHEMA)
    staging = spark.createDataFrame(STAGING_ROWS, staging_of(LINEITEM_SCHEMA))
    return target, staging


IMPRESSIONS = [
    ("u1", 1, 10, Decimal("0.1"), t(9, 1, 15)),
    ("u1", 1, 10, Decimal("0.2"), t(9, 1, 15, 59, 59, 999999)),
    ("u2", 1, 10, None, t(9, 1, 16)),
    ("u3", 99, 10, Decimal("5"), t(9, 1, 17)),
    ("u4", 1, None, Decimal("7"), t(9, 1, 17)),
    ("u5", 1, 10, Decimal("9"), t(9, 2, 15)),
]
CLICKS = [
    ("u1", 1, 10, Decimal("1.5"), t(9, 1, 15, 30)),
    ("u6", 2, 20, Decimal("0.000000001"), t(9, 2, 14, 59, 59)),
    ("u7", 2, 20, Decimal("3"), t(9, 1, 14, 59, 59)),
]


def mart_tables(spark):
    imp = spark.createDataFrame(IMPRESSIONS, FACT_SCHEMA)
    clk = spark.createDataFrame(CLICKS, FACT_SCHEMA)
    li = spark.createDataFrame([(1, "cpm", CREATED, CREATED), (2, "cpc", CREATED, CREATED)], LINEITEM_SCHEMA)
    un = spark.createDataFrame([(10, "feed", CREATED, CREATED), (20, "banner", CREATED, CREATED)], UNIT_SCHEMA)
    return imp, clk, li, un
