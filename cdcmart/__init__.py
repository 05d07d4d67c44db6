"""Incremental ad analytics on Spark.

CDC merges of staging tables into keyed dimensions, an hourly ad mart with
exact decimal revenue, idempotent interval reloads and backfills, load audits
and data-quality reports, as plain DataFrame jobs for batch or Structured
Streaming.
"""

from cdcmart.functions.intervals import Interval, Schedule, hour_bucket, ts_lit
from cdcmart.sources.schemas import LINEITEM, UNIT, Dimension

__all__ = ["Interval", "Schedule", "hour_bucket", "ts_lit", "Dimension", "LINEITEM", "UNIT"]
