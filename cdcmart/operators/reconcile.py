"""Fact-to-mart reconciliation per hour.

The mart's inner dimension joins drop facts with NULL or unknown ids, and a
count audit that repeats the load query cannot see it. Comparing per-hour
totals of the fact logs with those of the mart exposes the loss.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cdcmart.functions.intervals import Interval, ts_lit
from cdcmart.operators.dedupe import asc_nulls_last, desc_nulls_last, pick_first
from cdcmart.operators.mart import CELL, CLICK, IMPRESSION, fact_cells, tagged_facts
from cdcmart.sources.schemas import WIDE_MONEY, Dimension

# Sums of DECIMAL(27,9) are DECIMAL(37,9). Differences are taken at that type,
# which widens exactly to (38,9); subtracting two (38,9) values would round
# the scale away.
SUM_MONEY = DecimalType(37, 9)


def _zero():
    return F.lit(0).cast(SUM_MONEY)


def reconcile_cells(cells: DataFrame, mart: DataFrame, span: Interval) -> DataFrame:
    """One row per hour of ``span`` that holds a fact: fact totals (from the
    pre-join cells), mart totals and their difference. Both sides are reduced
    to one row per hour before the join, so the join is tiny whatever the
    data volume. When ``mart`` is built from the same ``cells``, Spark reuses
    the cells' shuffle and the fact logs are scanned once."""
    facts = cells.where(span.contains("data_at")).groupBy("data_at").agg(
        F.sum("impression_count").alias("fact_impressions"),
        F.sum("click_count").alias("fact_clicks"),
        F.coalesce(F.sum("revenue_sum").cast(SUM_MONEY), _zero()).alias("fact_revenue"),
    )
    stored = mart.where(span.contains("data_at")).groupBy("data_at").agg(
        F.sum("impression_count").alias("mart_impressions"),
        F.sum("click_count").alias("mart_clicks"),
        F.sum("revenue_sum").cast(SUM_MONEY).alias("mart_revenue"),
    )
    joined = facts.join(stored, "data_at", "left")
    mi = F.coalesce(F.col("mart_impressions"), F.lit(0)).cast("long")
    mc = F.coalesce(F.col("mart_clicks"), F.lit(0)).cast("long")
    mr = F.coalesce(F.col("mart_revenue"), _zero())
    fi = F.col("fact_impressions").cast("long")
    fc = F.col("fact_clicks").cast("long")
    return joined.select(
        "data_at",
        fi.alias("fact_impressions"),
        fc.alias("fact_clicks"),
        F.col("fact_revenue").cast(WIDE_MONEY).alias("fact_revenue"),
        mi.alias("mart_impressions"),
        mc.alias("mart_clicks"),
        mr.cast(WIDE_MONEY).alias("mart_revenue"),
        (fi - mi).alias("missing_impressions"),
        (fc - mc).alias("missing_clicks"),
        (F.col("fact_revenue") - mr).cast(WIDE_MONEY).alias("missing_revenue"),
    )


def reconcile(impressions: DataFrame, clicks: DataFrame, mart: DataFrame, span: Interval) -> DataFrame:
    """Reconcile a stored (or freshly built) mart with the fact logs over ``span``."""
    return reconcile_cells(fact_cells(impressions, clicks, span), mart, span)


def reconcile_known_cells(cells: DataFrame, lineitems: DataFrame, units: DataFrame, span: Interval) -> DataFrame:
    """The same report in one pass over the facts.

    The mart is exactly the cells whose line item and unit are both known,
    so instead of building it separately, each cell is flagged by left joins
    on the dimension keys and one hourly aggregation sums every cell for the
    fact side and the flagged cells for the mart side. The fact logs are
    scanned once, and a left join adds no NULL filter that could drop facts.
    """
    li = lineitems.select(F.col("id").alias("lineitem_id"), F.lit(True).alias("_li"))
    un = units.select(F.col("id").alias("unit_id"), F.lit(True).alias("_un"))
    flagged = cells.where(span.contains("data_at")).join(li, "lineitem_id", "left").join(un, "unit_id", "left")
    known = F.coalesce(F.col("_li"), F.lit(False)) & F.coalesce(F.col("_un"), F.lit(False))
    hourly = flagged.groupBy("data_at").agg(
        F.sum("impression_count").cast("long").alias("fi"),
        F.sum("click_count").cast("long").alias("fc"),
        F.coalesce(F.sum("revenue_sum").cast(SUM_MONEY), _zero()).alias("fr"),
        F.coalesce(F.sum(F.when(known, F.col("impression_count"))), F.lit(0)).cast("long").alias("mi"),
        F.coalesce(F.sum(F.when(known, F.col("click_count"))), F.lit(0)).cast("long").alias("mc"),
        F.coalesce(F.sum(F.when(known, F.col("revenue_sum"))).cast(SUM_MONEY), _zero()).alias("mr"),
    )
    return hourly.select(
        "data_at",
        F.col("fi").alias("fact_impressions"),
        F.col("fc").alias("fact_clicks"),
        F.col("fr").cast(WIDE_MONEY).alias("fact_revenue"),
        F.col("mi").alias("mart_impressions"),
        F.col("mc").alias("mart_clicks"),
        F.col("mr").cast(WIDE_MONEY).alias("mart_revenue"),
        (F.col("fi") - F.col("mi")).alias("missing_impressions"),
        (F.col("fc") - F.col("mc")).alias("missing_clicks"),
        (F.col("fr") - F.col("mr")).cast(WIDE_MONEY).alias("missing_revenue"),
    )


def explain_stored(impressions: DataFrame, clicks: DataFrame, mart: DataFrame, lineitems: DataFrame,
                   units: DataFrame, span: Interval, arrived: Column) -> DataFrame:
    """Per hour: the complete logs, the stored mart, and why facts are missing from it.

    ``arrived`` tells whether a fact was there when its interval was loaded. Facts
    that were not are late, whatever their ids; of the others, those with a NULL
    or unknown id are unknown. The rest should be in the mart: ``balanced``
    is false where the stored rows don't add up to it. Facts are aggregated to
    cells before the dimensions are joined, and one aggregation then sums both
    sides, so an hour found on only one side is reported too.
    """
    facts = tagged_facts(impressions, clicks, span, (~arrived).alias("late"))
    cells = facts.groupBy(*CELL, "late").agg(
        F.count_if(F.col("source") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("source") == CLICK).alias("clicks"),
        F.sum("revenue").alias("revenue"),
    )
    li = lineitems.select(F.col("id").alias("lineitem_id"), F.lit(True).alias("_li"))
    un = units.select(F.col("id").alias("unit_id"), F.lit(True).alias("_un"))
    part = F.when(F.col("late"), "late").when(F.col("_li") & F.col("_un"), "due").otherwise("unknown")
    explained = cells.join(li, "lineitem_id", "left").join(un, "unit_id", "left").select(
        "data_at", part.alias("part"), "impressions", "clicks", "revenue")
    stored = mart.where(span.contains("data_at")).select(
        "data_at", F.lit("mart").alias("part"), F.col("impression_count").alias("impressions"),
        F.col("click_count").alias("clicks"), F.col("revenue_sum").alias("revenue"))
    parts = {"fact": F.col("part") != "mart", **{p: F.col("part") == p for p in ("mart", "late", "unknown", "due")}}
    measures = {"impressions": "long", "clicks": "long", "revenue": WIDE_MONEY}
    hourly = explained.unionByName(stored).groupBy("data_at").agg(*[
        F.coalesce(F.sum(F.when(holds, F.col(m))), F.lit(0)).cast(kind).alias(f"{p}_{m}")
        for p, holds in parts.items() for m, kind in measures.items()])
    balanced = F.lit(True)
    for m in measures:
        balanced = balanced & (F.col(f"mart_{m}") == F.col(f"due_{m}"))
    return hourly.withColumn("balanced", balanced).drop(*[f"due_{m}" for m in measures])


def restatement(cells: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame],
                span: Interval) -> DataFrame:
    """Mart cells whose dimension labels change between two dimension versions.

    A mart reload joins the dimensions' current values, so merging changes
    restates history. Each cell is looked up in both versions with left
    joins (one pass over the cells) and kept when it enters the mart
    (``added``), leaves it (``dropped``) or changes a label (``relabelled``).
    """
    def labels(df: DataFrame, li: DataFrame, un: DataFrame, tag: str) -> DataFrame:
        li = li.select(F.col("id").alias("lineitem_id"), F.col("revenue_type").alias(f"revenue_type_{tag}"),
                       F.lit(True).alias(f"_li_{tag}"))
        un = un.select(F.col("id").alias("unit_id"), F.col("unit_type").alias(f"unit_type_{tag}"),
                       F.lit(True).alias(f"_un_{tag}"))
        return df.join(li, "lineitem_id", "left").join(un, "unit_id", "left")

    flagged = labels(labels(cells.where(span.contains("data_at")), *before, "before"), *after, "after")
    known_b = F.coalesce(F.col("_li_before") & F.col("_un_before"), F.lit(False))
    known_a = F.coalesce(F.col("_li_after") & F.col("_un_after"), F.lit(False))
    same = (F.col("revenue_type_before").eqNullSafe(F.col("revenue_type_after"))
            & F.col("unit_type_before").eqNullSafe(F.col("unit_type_after")))
    change = (F.when(~known_b & known_a, F.lit("added"))
              .when(known_b & ~known_a, F.lit("dropped"))
              .when(known_b & known_a & ~same, F.lit("relabelled")))
    return flagged.where(change.isNotNull()).select(
        "data_at",
        "lineitem_id",
        "unit_id",
        F.when(known_b, F.col("revenue_type_before")).alias("revenue_type_before"),
        F.when(known_a, F.col("revenue_type_after")).alias("revenue_type_after"),
        F.when(known_b, F.col("unit_type_before")).alias("unit_type_before"),
        F.when(known_a, F.col("unit_type_after")).alias("unit_type_after"),
        F.col("impression_count").cast("long").alias("impression_count"),
        F.col("click_count").cast("long").alias("click_count"),
        F.col("revenue_sum").cast(WIDE_MONEY).alias("revenue_sum"),
        change.alias("change"),
    )


def unlike_source(target: DataFrame, staging: DataFrame, merged: DataFrame, dim: Dimension, column: str,
                  merged_until: datetime) -> DataFrame:
    """Keys whose merged row is missing or has another ``column`` than the source sent last.

    The last image of a key is the latest of its original row and its staged
    changes, valid or not; a change wins over the original row of the same
    time, then the smallest value, NULL last. Changes without a key or time
    don't count. ``reason`` tells why the merged value differs: the change was
    'rejected' for its length, is 'pending' (from ``merged_until`` on), or an
    older change has 'overwritten' the image.
    """
    keys = list(dim.keys)
    limit = dict(dim.limits)[column]
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])
    changes = staging.where(has_key & F.col(dim.ts).isNotNull())
    images = target.select(*keys, column, dim.ts, F.lit(False).alias("staged")).unionByName(
        changes.select(*keys, column, dim.ts, F.lit(True).alias("staged")))
    last = pick_first(images, keys, [*desc_nulls_last(F.col(dim.ts)), ~F.col("staged"), *asc_nulls_last(F.col(column))])
    stored = merged.select(*keys, F.col(column).alias("merged_category"), F.lit(True).alias("present"))
    reason = (F.when(F.col("staged") & (F.char_length(column) > limit), "rejected")
              .when(F.col("staged") & (F.col(dim.ts) >= ts_lit(merged_until)), "pending").otherwise("overwritten"))
    return last.join(stored, keys, "left").where(
        F.col("present").isNull() | ~F.col("merged_category").eqNullSafe(F.col(column))).select(
        F.lit(dim.name).alias("table_name"), *keys, "merged_category", F.col(column).alias("source_category"),
        F.col(dim.ts).alias("source_updated_at"), reason.alias("reason"))
