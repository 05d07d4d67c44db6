"""The bucketed dimension: merges leave untouched buckets alone and equal merges of the whole table."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from cdcmart import LINEITEM, Schedule
from cdcmart.operators.merge import plan_merge
from cdcmart.plans.jobs import MergeOutputs, merge_into_store, run_merge
from cdcmart.sources.dimension_store import DimensionStore
from cdcmart.sources.tables import TableSource

DAILY = Schedule.daily(datetime(2022, 9, 1, 15))


def _files(store: DimensionStore) -> set[str]:
    return {str(p) for p in Path(store.location).rglob("rows/**/*.parquet")}


def _row(spark, key, value, day):
    return spark.createDataFrame([(key, value, None, datetime(2022, 9, day))], LINEITEM.schema)


def test_a_merge_of_one_key_rewrites_one_bucket(spark, sf_mid, tmp_path):
    target = TableSource(spark, sf_mid).read("ad_lineitem")
    store = DimensionStore(spark, str(tmp_path), LINEITEM, buckets=8)
    store.merge(_row(spark, -1, "cpm", 1), 0, initial=target)
    before, places = _files(store), store.places()
    assert len(places) == 8 and store.read().count() == target.count() + 1
    store.merge(_row(spark, -1, "cpc", 2), 1)
    assert before <= _files(store)
    assert sum(folder != places[b] for b, folder in store.places().items()) == 1
    assert [r.revenue_type for r in store.read().where("id = -1").collect()] == ["cpc"]
    assert [r.revenue_type for r in store.read(0).where("id = -1").collect()] == ["cpm"]
    again = DimensionStore(spark, str(tmp_path), LINEITEM)
    again.merge(_row(spark, -1, "flat", 3), 1)  # already complete
    assert again.buckets == 8 and again.places() == store.places()
    again.merge(_row(spark, 0, "x", 1).limit(0), 2)
    assert again.places() == store.places() and again.versions() == [0, 1, 2]


def test_old_versions_go_with_the_files_that_only_they_use(spark, tmp_path):
    store = DimensionStore(spark, str(tmp_path), LINEITEM, buckets=4)
    for version, key in enumerate([1, 2, 3, 4, 1, 1, 2]):
        store.merge(_row(spark, key, f"v{version}", 1 + version), version)
        expected = sorted(store.read().collect())
        store.retain(2)
        assert sorted(store.read().collect()) == expected
    assert store.versions() == [5, 6]
    used = {f"{folder}/bucket={b}" for v in (5, 6) for b, folder in store.places(v).items()}
    assert {f[f.index("rows/"):f.rindex("/")] for f in _files(store)} == used


@pytest.mark.parametrize("guard_stale", [False, True])
def test_interval_merges_equal_those_of_the_whole_table(spark, odd_dir, tmp_path, guard_stale):
    source = TableSource(spark, odd_dir)
    whole, staging = source.read("ad_lineitem"), source.read("ad_lineitem_staging")
    store = DimensionStore(spark, str(tmp_path / "store"), LINEITEM, buckets=16)
    store.merge(whole.limit(0), 0, initial=whole)
    for k in range(2):
        scope, bounds = DAILY.interval(k, bootstrap=k == 0), DAILY.interval(k)
        one, other = (MergeOutputs.under(str(tmp_path / f"{name}{k}"), LINEITEM) for name in ("store", "whole"))
        stored = merge_into_store(store, staging, scope, one, bounds, guard_stale=guard_stale)
        report = run_merge(plan_merge(whole, staging, LINEITEM, scope, bounds, guard_stale=guard_stale), LINEITEM, other)
        assert (stored.staging_count, stored.query_count) == (report.staging_count, report.query_count)
        assert spark.read.parquet(one.residual).count() == spark.read.parquet(other.residual).count()
        whole = spark.read.schema(LINEITEM.schema).parquet(other.target)
    assert sorted(map(str, store.read().collect())) == sorted(map(str, whole.collect()))
