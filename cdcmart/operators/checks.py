"""Data-quality reports over the raw ad tables.

Each report finds rows a load would refuse or silently lose. All are single
aggregations or a join on pre-aggregated rows, so a hot key or a hot value
is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, hour_bucket
from cdcmart.operators.mart import tagged_facts
from cdcmart.sources.schemas import WIDE_MONEY, Dimension


def varchar_violations(tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Values longer than their column's declared limit, counted per distinct value.

    Length is in code points, spaces included; NULL never violates, and
    values are compared exactly.
    """
    parts = []
    for table, cols in limits.items():
        if table not in tables:
            continue
        df = tables[table]
        for col, limit in cols.items():
            parts.append(
                df.where(F.char_length(F.col(col)) > F.lit(limit))
                .groupBy(F.col(col).alias("value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    "value",
                    F.char_length("value").cast("int").alias("char_length"),
                    "row_count",
                )
            )
    return _union_all(parts)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur in more than one row (NULL is one group)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(null_key | (F.col("row_count") > 1))


def table_key_violations(tables: Mapping[str, DataFrame], keys: Sequence[str] = ("id",)) -> DataFrame:
    parts = [key_violations(df, keys).select(F.lit(name).alias("table_name"), *keys, "row_count")
             for name, df in tables.items()]
    return _union_all(parts)


def stale_changes(target: DataFrame, staging: DataFrame, dim: Dimension, category: str) -> DataFrame:
    """Distinct staged rows older than the dimension row they would overwrite.

    Staging is first collapsed to distinct rows with their repeat count, so
    exact redeliveries never reach the join; a NULL time on either side is
    never stale.
    """
    cols = dim.columns
    distinct_rows = staging.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    cur = target.select(
        *[F.col(k) for k in dim.keys],
        F.col(category).alias(f"target_{category}"),
        F.col(dim.ts).alias(f"target_{dim.ts}"),
    )
    joined = distinct_rows.join(cur, list(dim.keys), "inner")
    return joined.where(F.col(f"target_{dim.ts}") > F.col(dim.ts)).select(
        *cols, f"target_{category}", f"target_{dim.ts}", "row_count"
    )


def unconsumable_changes(stagings: Mapping[str, tuple[DataFrame, str]], ts: str = "updated_at") -> DataFrame:
    """Staged rows with no change time: no interval can ever consume them."""
    parts = [
        df.where(F.col(ts).isNull()).select(
            F.lit(name).alias("table_name"), "id", F.col(category).alias("category"), "created_at"
        )
        for name, (df, category) in stagings.items()
    ]
    return _union_all(parts)


def orphan_facts(impressions: DataFrame, clicks: DataFrame, lineitems: DataFrame, units: DataFrame,
                 span: Interval) -> DataFrame:
    """Facts the mart drops for a NULL or unknown id, per (source, line item, unit).

    Facts are rolled up by (source, line item, unit) before the dimension
    lookups, so the hot line item reaches the joins as a handful of rows.
    """
    facts = tagged_facts(impressions, clicks, span)
    pairs = facts.groupBy("source", "lineitem_id", "unit_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue_sum"),
    )
    li = lineitems.select(F.col("id").alias("lineitem_id"), F.lit(True).alias("lineitem_known"))
    un = units.select(F.col("id").alias("unit_id"), F.lit(True).alias("unit_known"))
    joined = pairs.join(li, "lineitem_id", "left").join(un, "unit_id", "left")
    known_li = F.coalesce(F.col("lineitem_known"), F.lit(False))
    known_un = F.coalesce(F.col("unit_known"), F.lit(False))
    return joined.where(~(known_li & known_un)).select(
        "source",
        "lineitem_id",
        "unit_id",
        known_li.alias("lineitem_known"),
        known_un.alias("unit_known"),
        "row_count",
        "revenue_sum",
    )


def fact_repeats(impressions: DataFrame, clicks: DataFrame, span: Interval) -> DataFrame:
    """Exact repeats among the facts, per source and hour.

    The mart counts every repeat as one more impression or click (a
    redelivered log line, a double click); this shows how many of an hour's
    rows are copies. Rows are grouped whole first, NULLs alike, which is a
    map-side-combined aggregation, so even a group of copies holding a third
    of all rows reaches the shuffle as one row per map task.
    """
    def tag(df: DataFrame, source: str) -> DataFrame:
        return df.where(span.contains("created_at")).select(F.lit(source).alias("source"), *df.columns)

    facts = tag(impressions, "impression").unionByName(tag(clicks, "click"))
    copies = facts.groupBy("source", *impressions.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("source", hour_bucket("created_at").alias("data_at")).agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("n") - F.lit(1)).cast("long").alias("repeated_rows"),
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    if not parts:
        raise ValueError("nothing to report on")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
