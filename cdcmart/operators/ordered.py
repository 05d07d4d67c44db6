"""Looking back along the rows of a key without sorting all of them in one task.

A window over a key brings all of its rows into one task, which doesn't hold
for an id with a third of all changes. Here the rows of a key are cut into parts
by their place in the order. Each part is scanned on its own, and the last value
of every part is carried to the parts after it.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a table is cut into along its order.
PARTS = 64


def even_parts(rows: DataFrame, order: Column, parts: int = PARTS) -> Column:
    """The part of a row when ``rows`` are cut into about equal ones along ``order``, a number; null is in the first."""
    cuts = rows.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    passed = [(order >= cut).cast("int") for cut in sorted(set(cuts or [0]))]
    return F.coalesce(reduce(operator.add, passed), F.lit(0))


def last_before(rows: DataFrame, keys: Sequence[str], part: Column, order: Sequence[str], value: Column, name: str,
                backward: bool = False) -> DataFrame:
    """``rows`` with the column ``name``: the last non-null ``value`` before each row of its key.

    Rows are in ascending ``order`` with null first, or looked at from the other
    end with ``backward``. ``part`` is a number that never falls along the
    order and is equal for rows that tie. Keys must not be null. ``rows`` is
    read twice, so give a written table.
    """
    way = F.desc_nulls_last if backward else F.asc_nulls_first
    parted = rows.withColumn("_part", part).withColumn("_value", value)
    place = F.when(F.col("_value").isNotNull(), F.struct(F.struct(*order).alias("at"), "_value"))
    ends = parted.groupBy(*keys, "_part").agg((F.min if backward else F.max)(place).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(way("_part")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_part", F.last("_end._value", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*map(way, order)).rowsBetween(Window.unboundedPreceding, -1)
    scanned = parted.join(carried, [*keys, "_part"]).withColumn("_last", F.last("_value", ignorenulls=True).over(inside))
    return scanned.select(*rows.columns, F.coalesce("_last", "_carried").alias(name))
