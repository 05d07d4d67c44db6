"""Merge properties on the odd tables and on random batch splits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cdcmart import LINEITEM, UNIT
from cdcmart.functions.intervals import Schedule
from cdcmart.operators.merge import STAGED_FLAG, fold, plan_merge
from cdcmart.sources.tables import TableSource

DAILY = Schedule.daily("2022-09-01 15:00:00")


@pytest.mark.parametrize("dim", [LINEITEM, UNIT], ids=lambda d: d.name)
@pytest.mark.parametrize("k,bootstrap", [(0, True), (1, False), (5, False)])
def test_merge_keeps_keys_unique_and_staging_whole(spark, odd_dir, dim, k, bootstrap):
    src = TableSource(spark, odd_dir)
    staging = src.read(dim.staging)
    plan = plan_merge(src.read(dim.name), staging, dim, DAILY.interval(k, bootstrap), DAILY.interval(k))
    merged = plan.target
    assert merged.count() == merged.select("id").distinct().count()
    assert merged.where(F.col("id").isNull()).count() == 0
    consumed = staging.where(plan.scope.contains(dim.ts))
    assert plan.residual.count() + consumed.count() == staging.count()
    assert plan.residual.unionByName(consumed).exceptAll(staging).count() == 0
    assert staging.exceptAll(plan.residual.unionByName(consumed)).count() == 0


@pytest.mark.parametrize("seed", [11, 12])
def test_newest_fold_is_the_same_for_any_batch_split(spark, odd_dir, seed):
    src = TableSource(spark, odd_dir)
    rows = (src.read(LINEITEM.staging)
            .where("id IS NOT NULL AND updated_at IS NOT NULL AND "
                   "(revenue_type IS NULL OR char_length(revenue_type) <= 16)").collect())
    target = src.read(LINEITEM.name)
    whole = fold(target, spark.createDataFrame(rows, LINEITEM.schema), LINEITEM, policy="newest").drop(STAGED_FLAG)
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    cuts = sorted(rnd.sample(range(1, len(rows)), 3))
    current = target
    for part in (rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])):
        nxt = fold(current, spark.createDataFrame(part, LINEITEM.schema), LINEITEM, policy="newest")
        current = spark.createDataFrame(nxt.drop(STAGED_FLAG).collect(), LINEITEM.schema)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, whole.collect()))
