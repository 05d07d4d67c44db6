"""The interval merge, bootstrap, guard and full upsert on the hand-made tables."""

from __future__ import annotations

import pytest

from cdcmart import LINEITEM, Interval
from cdcmart.operators.merge import full_upsert, plan_merge, upsert_violations
from tests.fixtures import merge_tables, t

DAY = Interval(t(9, 1, 15), t(9, 2, 15))
BOOT = Interval(None, t(9, 2, 15))


def _state(plan):
    merged = sorted((r.id, r.revenue_type) for r in plan.target.collect())
    audit = plan.audit.collect()[0]
    left = sorted(r.id for r in plan.residual.collect())
    return merged, (audit.staging_count, audit.query_count), left


CASES = [
    ("earliest", False, DAY, [(1, "cpc"), (2, "cpc"), (3, "cpm"), (4, "cpm"), (5, "cpc")], (3, 3), [2, 6, 7]),
    ("latest", False, DAY, [(1, "cpa"), (2, "cpc"), (3, "cpm"), (4, "cpm"), (5, "cpc")], (3, 3), [2, 6, 7]),
    ("latest", True, DAY, [(1, "cpa"), (2, "cpc"), (3, "cpa"), (4, "cpm"), (5, "cpc")], (3, 2), [2, 6, 7]),
    ("earliest", False, BOOT, [(1, "cpc"), (2, "cpc"), (3, "cpm"), (4, "cpm"), (5, "cpc"), (6, "cpm")], (4, 6),
     [2, 7]),
    ("latest", False, BOOT, [(1, "cpa"), (2, "cpc"), (3, "cpm"), (4, "cpm"), (5, "cpc"), (6, "cpm")], (4, 6),
     [2, 7]),
]


@pytest.mark.parametrize("keep,guard,scope,merged,counts,left", CASES)
def test_merge_modes(spark, keep, guard, scope, merged, counts, left):
    target, staging = merge_tables(spark)
    plan = plan_merge(target, staging, LINEITEM, scope, Interval(t(9, 1, 15), t(9, 2, 15)), keep, guard)
    assert _state(plan) == (merged, counts, left)


def test_residual_plus_consumed_is_staging(spark):
    target, staging = merge_tables(spark)
    plan = plan_merge(target, staging, LINEITEM, DAY)
    consumed = staging.where(DAY.contains("updated_at"))
    assert plan.residual.count() + consumed.count() == staging.count()
    assert plan.residual.unionByName(consumed).exceptAll(staging).count() == 0


def test_quarantine_and_exact_repeats(spark):
    target, staging = merge_tables(spark)
    extra = spark.createDataFrame(
        [(None, "cpm", t(7, 1), t(9, 1, 18)), (8, "x" * 17, t(7, 1), t(9, 1, 18)),
         (8, "cpv", t(7, 1), t(9, 1, 19)), (8, "cpv", t(7, 1), t(9, 1, 19))],
        staging.schema,
    )
    plan = plan_merge(target, staging.unionByName(extra), LINEITEM, DAY)
    reasons = sorted(((r.id, r.reason) for r in plan.quarantine.collect()), key=lambda x: x[1])
    assert reasons == [(None, "null_id"), (8, "too_long")]
    merged = {r.id: r.revenue_type for r in plan.target.collect()}
    assert merged[8] == "cpv" and len(merged) == 6


def test_ties_on_time_go_to_smallest_value_null_last(spark):
    target, _ = merge_tables(spark)
    staging = spark.createDataFrame(
        [(4, None, t(7, 1), t(9, 1, 18)), (4, "cpv", t(7, 1), t(9, 1, 18)), (4, "cpa", t(7, 2), t(9, 1, 18)),
         (4, "cpa", t(7, 1), t(9, 1, 18))],
        target.schema,
    )
    row = [r for r in plan_merge(target, staging, LINEITEM, DAY).target.collect() if r.id == 4][0]
    assert (row.revenue_type, row.created_at) == ("cpa", t(7, 1))


def test_full_upsert_rejects_repeated_keys(spark):
    target, staging = merge_tables(spark)
    assert upsert_violations(staging, LINEITEM).count() == 1


def test_full_upsert_on_clean_staging(spark):
    target, staging = merge_tables(spark)
    clean = staging.where("id IN (2, 5)")
    assert upsert_violations(clean, LINEITEM).count() == 0
    rows = sorted((r.id, r.revenue_type) for r in full_upsert(target, clean, LINEITEM).collect())
    assert rows == [(1, "cpm"), (2, "cpi"), (3, "cpa"), (4, "cpm"), (5, "cpc")]
    nulls = full_upsert(target, clean, LINEITEM, carry=["id", "revenue_type"]).where("id = 5").collect()[0]
    assert nulls.created_at is None and nulls.updated_at is None


def test_empty_staging_and_empty_target(spark):
    target, staging = merge_tables(spark)
    plan = plan_merge(target, staging.limit(0), LINEITEM, DAY)
    assert plan.target.count() == 4
    assert tuple(plan.audit.collect()[0])[:2] == (0, 0)
    plan = plan_merge(target.limit(0), staging, LINEITEM, DAY)
    assert sorted(r.id for r in plan.target.collect()) == [1, 3, 5]


@pytest.fixture(params=["-1", "10485760"], ids=["shuffled", "broadcast"])
def join_choice(spark, request):
    """Run a test with broadcast joins off, then on."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


@pytest.mark.parametrize("keep,guard,scope,merged,counts,left", CASES)
def test_result_does_not_depend_on_the_join(spark, tmp_path, join_choice, keep, guard, scope, merged, counts, left):
    target, staging = merge_tables(spark)
    target.write.parquet(str(tmp_path / "t"))
    target = spark.read.schema(target.schema).parquet(str(tmp_path / "t"))
    plan = plan_merge(target, staging, LINEITEM, scope, Interval(t(9, 1, 15), t(9, 2, 15)), keep, guard)
    assert _state(plan) == (merged, counts, left)


@pytest.mark.parametrize("guard", [False, True])
def test_target_rows_without_a_winner_survive_even_when_repeated(spark, tmp_path, join_choice, guard):
    target, staging = merge_tables(spark)
    ids = {r.id for r in plan_merge(target, staging, LINEITEM, DAY).winners.collect()}
    repeated = target.unionByName(target)
    merged = plan_merge(repeated, staging, LINEITEM, DAY, guard_stale=guard).target
    untouched = sorted(map(str, repeated.where(~repeated.id.isin(*ids)).collect()))
    assert len(untouched) > 1
    assert sorted(map(str, merged.where(~merged.id.isin(*ids)).collect())) == untouched


def test_winner_keys_are_broadcast_by_their_written_size(spark, tmp_path):
    target, staging = merge_tables(spark)
    text = plan_merge(target, staging, LINEITEM, DAY).flagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in text and "LeftAnti" in text


def test_drain(spark):
    from cdcmart.operators.merge import drain

    _, staging = merge_tables(spark)
    assert drain(staging, "updated_at", None).count() == 0
    assert sorted(r.id for r in drain(staging, "updated_at", DAY).collect()) == [2, 6, 7]
