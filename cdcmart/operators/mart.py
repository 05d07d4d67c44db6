"""The hourly ad mart: impressions, clicks and revenue per hour, line item and ad unit.

Plan shape: both fact logs are filtered on the raw ``created_at`` (the bounds
reach the Parquet scan as pushed filters), tagged and unioned, and rolled up
in ONE aggregation by (hour, line item, unit). The aggregation combines on the
map side, so the hot line item's millions of facts leave each map task as one
row per cell. Only then are the two dimensions joined, on far fewer rows;
Spark broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, and adaptive
execution splits a skewed join partition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule, hour_bucket
from cdcmart.operators.ordered import last_before
from cdcmart.session import staged
from cdcmart.sources.schemas import MONEY, NTZ, WIDE_MONEY

CELL = ["data_at", "lineitem_id", "unit_id"]
IMPRESSION, CLICK = "impression", "click"


def in_time(schedule: Schedule, delay: timedelta) -> Column:
    """Whether a row had arrived when its interval was loaded, ``delay`` after the interval's end."""
    end = schedule.start_expr(schedule.index_expr("created_at") + F.lit(1))
    loaded_at = F.timestamp_add("SECOND", F.lit(int(delay.total_seconds())), end)
    return F.coalesce(F.col("arrived_at") <= loaded_at, F.lit(False))


def tagged_facts(impressions: DataFrame, clicks: DataFrame, span: Interval | None, *more: Column | str) -> DataFrame:
    """Both fact logs in one frame, with ``source``, the hour bucket ``data_at`` and any ``more`` columns.

    ``span=None`` keeps every row with a non-NULL time.
    """
    def prep(df: DataFrame, source: str) -> DataFrame:
        if span is not None:
            df = df.where(span.contains("created_at"))
        else:
            df = df.where(F.col("created_at").isNotNull())
        return df.select(
            F.lit(source).alias("source"),
            hour_bucket("created_at").alias("data_at"),
            "lineitem_id",
            "unit_id",
            "revenue",
            *more,
        )

    return prep(impressions, IMPRESSION).unionByName(prep(clicks, CLICK))


def hourly_rollup(impressions: DataFrame, clicks: DataFrame, span: Interval | None) -> DataFrame:
    """Each fact log rolled up on its own by (source, hour, line item, unit).

    NULL ids form groups of their own; ``revenue_sum`` is NULL when a group
    has no non-NULL revenue.
    """
    facts = tagged_facts(impressions, clicks, span)
    return facts.groupBy("source", *CELL).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue_sum"),
    )


def fact_cells(impressions: DataFrame, clicks: DataFrame, span: Interval | None) -> DataFrame:
    """One row per (hour, line item, unit) holding a fact of either log.

    Exact repeats count each time; ``revenue_sum`` adds the non-NULL revenue
    of both logs, negatives included, and is NULL when there is none.
    """
    facts = tagged_facts(impressions, clicks, span)
    return facts.groupBy(*CELL).agg(
        F.count_if(F.col("source") == IMPRESSION).alias("impression_count"),
        F.count_if(F.col("source") == CLICK).alias("click_count"),
        F.sum("revenue").alias("revenue_sum"),
    )


def enrich(cells: DataFrame, lineitems: DataFrame, units: DataFrame) -> DataFrame:
    """Inner-join the dimension values; unknown or NULL ids drop the cell."""
    li = lineitems.select(F.col("id").alias("lineitem_id"), "revenue_type")
    un = units.select(F.col("id").alias("unit_id"), "unit_type")
    return cells.join(li, "lineitem_id", "inner").join(un, "unit_id", "inner")


def enrich_as_of(cells: DataFrame, lineitems: DataFrame, units: DataFrame, schedule: Schedule) -> DataFrame:
    """Inner-join the dimension values that stood when each cell's interval was loaded.

    The dimensions are given as versions, each valid from the run ``from_run``
    until its key's next one. Cells and versions are put into one order by run,
    and each cell takes the last version before it, so no cell is ever paired
    with more than one version.
    """
    cells = cells.withColumn("run", schedule.index_expr("data_at"))
    for versions, key, value in ((lineitems, "lineitem_id", "revenue_type"), (units, "unit_id", "unit_type")):
        known = versions.select(F.col("id").alias(key), F.col("from_run").alias("run"), F.struct(value).alias("version"))
        both = staged(cells.where(F.col(key).isNotNull()).withColumn("is_cell", F.lit(1)).unionByName(
            known.withColumn("is_cell", F.lit(0)), allowMissingColumns=True), f"{key}-in-time")
        placed = last_before(both, [key], F.col("run"), ["run", "is_cell"], F.col("version"), "valid")
        cells = placed.where("is_cell = 1 AND valid IS NOT NULL").select(*cells.columns, f"valid.{value}")
    return cells.drop("run")


def to_mart_rows(enriched: DataFrame, *more: Column) -> DataFrame:
    """Bind to the mart's declared columns, and any ``more``. The creation and update stamps are
    left NULL, as the load never sets them; the revenue sum is cast back to
    DECIMAL(27,9), and ANSI mode fails the load on overflow."""
    return enriched.select(
        "lineitem_id",
        "revenue_type",
        "unit_type",
        "unit_id",
        "data_at",
        F.col("impression_count").cast("long").alias("impression_count"),
        F.col("click_count").cast("long").alias("click_count"),
        F.col("revenue_sum").cast(MONEY).alias("revenue_sum"),
        F.lit(None).cast(NTZ).alias("created_at"),
        F.lit(None).cast(NTZ).alias("updated_at"),
        *more,
    )


def build_mart(impressions: DataFrame, clicks: DataFrame, lineitems: DataFrame, units: DataFrame,
               span: Interval | None) -> DataFrame:
    """Consolidated mart rows for a span: one row per cell, impression and
    click revenue added together. ``span=None`` covers every timed fact."""
    if span is not None:
        span.require_hour_aligned()
    cells = fact_cells(impressions, clicks, span)
    return to_mart_rows(enrich(cells, lineitems, units))


def split_mart(impressions: DataFrame, clicks: DataFrame, lineitems: DataFrame, units: DataFrame,
               span: Interval) -> DataFrame:
    """The original load's rows: each log rolled up on its own, so a cell with
    both kinds of fact gives an impression row and a click row."""
    rolled = hourly_rollup(impressions, clicks, span)
    cells = rolled.select(
        *CELL,
        F.when(F.col("source") == IMPRESSION, F.col("row_count")).otherwise(F.lit(0)).alias("impression_count"),
        F.when(F.col("source") == CLICK, F.col("row_count")).otherwise(F.lit(0)).alias("click_count"),
        "revenue_sum",
    )
    return to_mart_rows(enrich(cells, lineitems, units))


def replace_interval(existing: DataFrame, fresh: DataFrame, ts: str, iv: Interval) -> DataFrame:
    """A table with ``iv``'s rows replaced by ``fresh``, even when ``fresh`` is empty.

    Rows outside the interval, NULL times included, are kept unchanged. This
    is the DataFrame form, for tables that are rewritten whole to a new
    location; the partitioned mart store replaces interval folders instead.
    """
    return existing.where(iv.outside(ts)).unionByName(fresh.select(*existing.columns))
