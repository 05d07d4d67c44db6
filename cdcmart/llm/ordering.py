"""Neighbours in a total order of rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most ranges that a table is cut into.
RANGES = 4096


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with next_<column> from the next row by descending ``key``; the last row's next is the first.

    The keys are cut into ranges of about equal size, each sorted by one task.
    The highest row of a range is also sent to the range above it, as the row
    after that range's last. Rows without a key come after all others; the
    order of rows with equal keys is left open.
    """
    spark = rows.sparkSession
    ranges = min(RANGES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    limits = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    ranged = rows.withColumn("_range", F.size(F.filter(limits, lambda limit: limit <= F.col(key))))
    tops = sorted(ranged.groupBy("_range").agg(F.max(key)).collect())
    if not tops:
        tops = [(0, None)]
    highest, above = [None] * (tops[-1][0] + 1), [None] * (tops[-1][0] + 1)
    for i, (number, top) in enumerate(tops):
        highest[number], above[number] = top, tops[(i + 1) % len(tops)][0]
    kind = rows.schema[key].dataType
    at = F.col("_range")
    is_top = F.get(F.array(*[F.lit(t).cast(kind) for t in highest]), at).eqNullSafe(F.col(key))
    places = F.array(F.struct(at.alias("range"), F.lit(0).alias("guest")), F.when(is_top, F.struct(
        F.get(F.array(*[F.lit(a).cast("int") for a in above]), at).alias("range"), F.lit(1).alias("guest"))))
    sent = ranged.withColumn("_place", F.explode(F.array_compact(places)))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc_nulls_last(key))
    return sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(
        "_place.guest = 0").drop("_range", "_place")
