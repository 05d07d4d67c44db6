"""Looking back across parts equals a window over the whole key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cdcmart.operators.ordered import even_parts, last_before


@pytest.mark.parametrize("backward", [False, True])
def test_last_before_equals_one_window(spark, backward):
    rng = random.Random(2)
    places = rng.sample(range(5000), 900)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 40), at, rng.choice([None, None, rng.randint(0, 9)])) for at in places]
    rows += [(key, None, key) for key in (1, 2, 50)]
    table = spark.createDataFrame(rows, "id long, at long, value int")
    part = even_parts(table, F.col("at"), parts=9)
    sizes = [r["count"] for r in table.where("id = 1").groupBy(part).count().collect()]
    assert len(sizes) == 9 and max(sizes) < 100
    way = F.desc_nulls_last if backward else F.asc_nulls_first
    order = Window.partitionBy("id").orderBy(way("at")).rowsBetween(Window.unboundedPreceding, -1)
    expected = table.withColumn("found", F.last("value", ignorenulls=True).over(order))
    found = last_before(table, ["id"], part, ["at"], F.col("value"), "found", backward)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
