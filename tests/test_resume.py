"""Stopped runs are resumed in their own folder, without repeated or missing rows."""

from __future__ import annotations

import pytest

from cdcmart import LINEITEM, Interval, Schedule
from cdcmart.operators.backfill import plan_backfill
from cdcmart.operators.merge import plan_merge
from cdcmart.plans import jobs
from cdcmart.plans.jobs import MergeOutputs, run_backfill, run_merge
from cdcmart.sources.sinks import write_once
from tests.fixtures import merge_tables, t

DAY = Interval(t(9, 1, 15), t(9, 2, 15))


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes: int) -> None:
    """Let ``writes`` outputs be written, then fail."""
    done = []

    def limited(write):
        def attempt(*args):
            if len(done) == writes:
                raise Stopped
            write(*args)
            done.append(write)
        return attempt

    for name in ("append", "write_new"):
        monkeypatch.setattr(jobs, name, limited(getattr(jobs, name)))


def _tables(spark):
    """The hand-made tables, with two equal rows that lack an id."""
    target, staging = merge_tables(spark)
    return target, staging.unionByName(spark.createDataFrame([(None, "cpm", t(7, 1), t(9, 1, 18))] * 2, staging.schema))


def _written(spark, out: MergeOutputs):
    merged, left, rejected = (spark.read.parquet(p) for p in (out.target, out.residual, out.quarantine))
    return (sorted((r.id, r.revenue_type) for r in merged.collect()), sorted(r.id for r in left.collect()),
            rejected.count(), sorted(map(tuple, spark.read.parquet(out.audit).collect())))


@pytest.mark.parametrize("writes", range(4))
def test_merge_stopped_after_each_write(spark, tmp_path, monkeypatch, writes):
    plan = plan_merge(*_tables(spark), LINEITEM, DAY)
    out = MergeOutputs.under(str(tmp_path), LINEITEM)
    with monkeypatch.context() as patch:
        _stop_after(patch, writes)
        with pytest.raises(Stopped):
            run_merge(plan, LINEITEM, out)
    expected = ([(1, "cpa"), (2, "cpc"), (3, "cpm"), (4, "cpm"), (5, "cpc")], [2, 6, 7], plan.quarantine.count(),
                [(3, 3, DAY.start, DAY.end)])
    for _ in range(2):  # resuming a complete run changes nothing
        report = run_merge(plan, LINEITEM, out, resume=True)
        assert (report.staging_count, report.query_count) == (3, 3)
        assert _written(spark, out) == expected


def test_backfill_stopped_half_way(spark, tmp_path, monkeypatch):
    plan = plan_backfill(*_tables(spark), LINEITEM, Schedule.daily(t(9, 1, 15)), 0, 2)
    whole, out = (MergeOutputs.under(str(tmp_path / name), LINEITEM) for name in ("whole", "stopped"))
    run_backfill(plan, whole)
    with monkeypatch.context() as patch:
        _stop_after(patch, 2)
        with pytest.raises(Stopped):
            run_backfill(plan, out)
    run_backfill(plan, out, resume=True)
    assert _written(spark, out) == _written(spark, whole)


def test_leftovers_of_a_stopped_write(spark, tmp_path):
    rows = spark.range(3)
    (tmp_path / "begun" / "_temporary").mkdir(parents=True)
    write_once(rows, str(tmp_path / "begun"))
    assert spark.read.parquet(str(tmp_path / "begun")).count() == 3
    rows.write.parquet(str(tmp_path / "partial"))
    (tmp_path / "partial" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError):
        write_once(rows, str(tmp_path / "partial"))
