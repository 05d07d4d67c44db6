"""A backfill in one pass equals replaying its runs one at a time."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from cdcmart import LINEITEM, Schedule
from cdcmart.operators.backfill import plan_backfill, staged_key_counts
from cdcmart.operators.merge import plan_merge
from cdcmart.sources.schemas import LINEITEM_SCHEMA, staging_of

ORIGIN = datetime(2022, 9, 1, 15)
SCHED = Schedule.daily(ORIGIN)
RUNS = 4
TYPES = ["cpm", "cpc", "cpa", None, "CPM ", "x" * 17]


def _random_tables(spark, seed: int):
    """Made-up staging and target rows: repeated keys, ties, NULLs and odd values."""
    rnd = random.Random(seed)

    def when():
        if rnd.random() < 0.1:
            return None
        hours = rnd.choice([-30, -1, 0, 5, 23, 24, 47, 60, 95, 96, 120])
        return ORIGIN + timedelta(hours=hours, minutes=rnd.choice([0, 0, 30]))

    target = [(i, rnd.choice(TYPES[:3]), datetime(2022, 7, 1), when()) for i in range(1, 8)]
    staging = []
    for _ in range(40):
        key = rnd.choice([None, 1, 2, 3, 4, 5, 8, 9])
        row = (key, rnd.choice(TYPES), datetime(2022, 7, rnd.choice([1, 2])), when())
        staging.append(row)
        if rnd.random() < 0.15:
            staging.append(row)
    return (spark.createDataFrame(target, LINEITEM_SCHEMA),
            spark.createDataFrame(staging, staging_of(LINEITEM_SCHEMA)))


def _replay(spark, target, staging, keep):
    audits = []
    for k in range(RUNS):
        scope = SCHED.interval(k, bootstrap=(k == 0))
        plan = plan_merge(target, staging, LINEITEM, scope, SCHED.interval(k), keep)
        audits.append(tuple(plan.audit.collect()[0]))
        target = spark.createDataFrame(plan.target.collect(), LINEITEM_SCHEMA)
        staging = spark.createDataFrame(plan.residual.collect(), staging_of(LINEITEM_SCHEMA))
    return target, staging, audits


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keep", ["latest", "earliest"])
def test_backfill_equals_replay(spark, seed, keep):
    target, staging = _random_tables(spark, seed)
    want_target, want_residual, want_audit = _replay(spark, target, staging, keep)
    plan = plan_backfill(target, staging, LINEITEM, SCHED, 0, RUNS, keep)
    assert _rows(plan.target) == _rows(want_target)
    assert sorted(map(str, plan.residual.collect())) == sorted(map(str, want_residual.collect()))
    got_audit = sorted(tuple(r) for r in plan.audit.collect())
    assert got_audit == sorted(want_audit)


def test_backfill_and_key_counts_push_time_bounds_to_the_scan(spark, tmp_path):
    target, staging = _random_tables(spark, 5)
    staging.write.parquet(str(tmp_path / "s"))
    stored = spark.read.schema(staging.schema).parquet(str(tmp_path / "s"))
    for df in (plan_backfill(target, stored, LINEITEM, SCHED, 0, RUNS).quarantine,
               staged_key_counts(stored, LINEITEM, SCHED, 0, RUNS)):
        assert "LessThan(updated_at," in df._jdf.queryExecution().executedPlan().toString()


def test_staged_key_counts_per_run(spark):
    _, staging = _random_tables(spark, 7)
    got = {r.started_at: (r.staged_rows, r.distinct_ids, r.key_groups)
           for r in staged_key_counts(staging, LINEITEM, SCHED, 0, RUNS).collect()}
    rows = staging.collect()
    for k in range(RUNS):
        iv = SCHED.interval(k)
        mine = [r for r in rows if r.updated_at is not None and iv.start <= r.updated_at < iv.end]
        ids = {r.id for r in mine}
        assert got[iv.start] == (len(mine), len(ids - {None}), len(ids))
