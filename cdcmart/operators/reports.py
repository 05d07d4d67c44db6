"""Business reports on the mart and the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.sources.schemas import WIDE_MONEY


def performance(mart: DataFrame, schedule: Schedule) -> DataFrame:
    """Impressions, clicks, revenue and their ratios by interval and type, with totals.

    ``level`` tells what a row sums up: 'detail' (interval, revenue and unit
    type), 'day' (interval), 'type' (both types) or 'total'. The mart is
    aggregated to the detail level first; only those few rows are summed again
    for the other levels. Ratios are NULL without impressions.
    """
    by = ["started_at", "revenue_type", "unit_type"]
    detail = mart.groupBy(schedule.floor_expr("data_at").alias("started_at"), *by[1:]).agg(
        F.sum("impression_count").alias("impressions"),
        F.sum("click_count").alias("clicks"),
        F.sum("revenue_sum").alias("revenue"),
    )
    levels = detail.groupingSets([by, by[:1], by[1:], []], *by).agg(
        F.grouping_id().alias("summed"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"),
    ).where("impressions IS NOT NULL")
    # grouping_id has a bit for each column that a row sums over, the first column highest.
    level = F.when(F.col("summed") == 0, "detail").when(F.col("summed") == 3, "day").when(
        F.col("summed") == 4, "type").otherwise("total")
    shown = F.when(F.col("impressions") > 0, F.col("impressions"))
    return levels.select(
        level.alias("level"),
        *by,
        "impressions",
        "clicks",
        "revenue",
        (F.col("clicks") / shown).alias("click_rate"),
        (F.col("revenue").cast("double") * 1000 / shown).alias("revenue_per_mille"),
    )


def viewer_frequency(impressions: DataFrame, span: Interval) -> DataFrame:
    """Per line item and number of views: viewers with just that many, and with at least as many.

    Rows without a line item or a viewer are left out; repeats count as views.
    Views are counted per viewer first, so a line item with most of the log is
    spread over all tasks, and the running sum sees one row per frequency.
    """
    seen = impressions.where(span.contains("created_at") & F.col("lineitem_id").isNotNull() & (F.col("user_id") != ""))
    views = seen.groupBy("lineitem_id", "user_id").agg(F.count("*").alias("frequency"))
    counted = views.groupBy("lineitem_id", "frequency").agg(F.count("*").alias("viewers"))
    as_often = Window.partitionBy("lineitem_id").orderBy(F.desc("frequency"))
    return counted.withColumn("viewers_at_least", F.sum("viewers").over(as_often))


def viewer_days(impressions: DataFrame, schedule: Schedule, span: Interval) -> DataFrame:
    """Each viewer once per line item and interval: all that reach over any span needs of the log."""
    seen = impressions.where(span.contains("created_at") & F.col("lineitem_id").isNotNull() & (F.col("user_id") != ""))
    return seen.select("lineitem_id", "user_id", schedule.index_expr("created_at").alias("run")).distinct()


def reach_growth(days: DataFrame, schedule: Schedule, recent: int = 7) -> DataFrame:
    """Viewers per line item and interval of ``viewer_days``, and for all line items together (NULL).

    Counts the interval's viewers, those of the last ``recent`` intervals, those
    so far and the new ones, all exactly. A viewer counts as recent from one
    visit until the next, or until ``recent`` intervals have passed. So each
    visit adds one viewer and takes one away later, and running sums over the
    few intervals give every count without holding any set of viewers.
    """
    everywhere = days.select(F.lit(None).cast("long").alias("lineitem_id"), "user_id", "run").distinct()
    visits = Window.partitionBy("lineitem_id", "user_id").orderBy("run")
    followed = days.unionByName(everywhere).select(
        "lineitem_id", "run", F.lag("run").over(visits).isNull().alias("new"),
        F.least(F.lead("run").over(visits), F.col("run") + recent).alias("until"))
    came = followed.groupBy("lineitem_id", "run").agg(F.count("*").alias("viewers"), F.count_if("new").alias("new_viewers"))
    went = followed.groupBy("lineitem_id", F.col("until").alias("run")).agg(F.count("*").alias("gone"))
    so_far = Window.partitionBy("lineitem_id").orderBy("run")
    none = F.lit(0).cast("long")
    changes = came.withColumn("gone", none).unionByName(
        went.select("lineitem_id", "run", none.alias("viewers"), none.alias("new_viewers"), "gone"))
    daily = changes.groupBy("lineitem_id", "run").agg(*[F.sum(c).alias(c) for c in ("viewers", "new_viewers", "gone")])
    return daily.select(
        "lineitem_id", schedule.start_expr(F.col("run")).alias("started_at"), "viewers",
        F.sum(F.col("viewers") - F.col("gone")).over(so_far).alias(f"viewers_{recent}_days"),
        F.sum("new_viewers").over(so_far).alias("viewers_to_date"), "new_viewers").where("viewers > 0")
