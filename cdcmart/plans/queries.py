"""Named jobs and reports over the ad tables under one source folder.

Each function takes ``(spark, source_dir)``, reads the tables
``{source_dir}/{name}.parquet`` with their declared schemas, and returns a
DataFrame. Jobs that write (merges, mart loads) write into a fresh run
folder under the session's checkpoint folder and return what they wrote,
read back, so the result is what a reader of the new tables sees.

The fixed parameters below are those of the production schedules: the
daily dimension merges and the daily mart run from 2022-09-01 15:00 (00:00
in Korea), the hand-written hourly merges from 2022-09-01 00:00, and the
logs are given an hour to arrive.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.operators import backfill as bf
from cdcmart.operators import checks, history, reports
from cdcmart.operators.dedupe import latest_by_max, pick_change
from cdcmart.operators.differences import compare_copies
from cdcmart.operators.mart import (
    build_mart,
    enrich_as_of,
    fact_cells,
    hourly_rollup,
    in_time,
    split_mart,
    to_mart_rows,
)
from cdcmart.operators.merge import UpsertRejected, plan_merge
from cdcmart.operators.reconcile import explain_stored, reconcile_known_cells, restatement, unlike_source
from cdcmart.plans.jobs import MergeOutputs, run_backfill, run_full_upsert, run_mart_load, run_merge, run_split_append
from cdcmart.session import new_run_folder, staged
from cdcmart.sources.schemas import (
    CHAR_LIMITS,
    LINEITEM,
    MART_AUDIT_SCHEMA,
    MART_SCHEMA,
    MERGE_AUDIT_SCHEMA,
    UNIT,
    Dimension,
)
from cdcmart.sources.sinks import MartStore
from cdcmart.sources.tables import TableSource

DAILY = Schedule.daily(datetime(2022, 9, 1, 15))
HOURLY = Schedule.hourly(datetime(2022, 9, 1, 0))
#: The month of logs: 29 daily runs from 2022-09-01 15:00 to 2022-09-30 15:00.
MONTH_RUNS = 29
MONTH = Interval(DAILY.start_of(0), DAILY.start_of(MONTH_RUNS))
#: The second daily run, [2022-09-02 15:00, 2022-09-03 15:00).
DAY_TWO = DAILY.interval(1)
#: An hourly run, [2022-09-05 03:00, 04:00).
HOUR_RUN = Interval(datetime(2022, 9, 5, 3), datetime(2022, 9, 5, 4))
LOG_DELAY = timedelta(seconds=3600)

def _source(spark: SparkSession, source_dir: str) -> TableSource:
    return TableSource(spark, source_dir)


def _read_back(spark: SparkSession, location: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(location)


# --------------------------------------------------------------- checks --

def varchar_limit_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than their declared limit, per table, column and value."""
    src = _source(spark, source_dir)
    names = [n for n in CHAR_LIMITS if n != "m1_d_ad_unit_metrics"]
    return checks.varchar_violations({n: src.read(n) for n in names}, {n: CHAR_LIMITS[n] for n in names})


def staging_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated ids per table: a row for a dimension is a broken key."""
    src = _source(spark, source_dir)
    names = [LINEITEM.name, LINEITEM.staging, UNIT.name, UNIT.staging]
    return checks.table_key_violations({n: src.read(n) for n in names})


def latest_change_by_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged line item changes at their id's latest change time, ties kept."""
    return latest_by_max(_source(spark, source_dir).read(LINEITEM.staging), ["id"], "updated_at")


def latest_change_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest staged image of each line item id."""
    staging = _source(spark, source_dir).read(LINEITEM.staging)
    return pick_change(staging, ["id"], "updated_at", LINEITEM.tiebreak, keep="latest")


def earliest_change_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest staged image of each line item id."""
    staging = _source(spark, source_dir).read(LINEITEM.staging)
    return pick_change(staging, ["id"], "updated_at", LINEITEM.tiebreak, keep="earliest")


def staged_key_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily run of the month: staged rows, distinct ids and key groups."""
    staging = _source(spark, source_dir).read(LINEITEM.staging)
    return bf.staged_key_counts(staging, LINEITEM, DAILY, 0, MONTH_RUNS)


def stale_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged line item changes older than the dimension row they would overwrite."""
    src = _source(spark, source_dir)
    return checks.stale_changes(src.read(LINEITEM.name), src.read(LINEITEM.staging), LINEITEM, "revenue_type")


def never_consumed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged changes without a change time, which stay in staging for good."""
    src = _source(spark, source_dir)
    return checks.unconsumable_changes({
        LINEITEM.staging: (src.read(LINEITEM.staging), "revenue_type"),
        UNIT.staging: (src.read(UNIT.staging), "unit_type"),
    })


def orphan_fact_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of the month the mart drops for a NULL or unknown id."""
    src = _source(spark, source_dir)
    return checks.orphan_facts(src.read("ad_impression", MONTH), src.read("ad_click", MONTH),
                               src.read(LINEITEM.name), src.read(UNIT.name), MONTH)


def fact_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and hour of the month: fact rows, distinct rows and exact repeats."""
    src = _source(spark, source_dir)
    return checks.fact_repeats(src.read("ad_impression", MONTH), src.read("ad_click", MONTH), MONTH)


def hourly_fact_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact log of the month rolled up by hour, line item and unit."""
    src = _source(spark, source_dir)
    return hourly_rollup(src.read("ad_impression", MONTH), src.read("ad_click", MONTH), MONTH)


def fact_mart_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of the month: fact totals against the mart's, and the loss."""
    src = _source(spark, source_dir)
    cells = fact_cells(src.read("ad_impression", MONTH), src.read("ad_click", MONTH), MONTH)
    return reconcile_known_cells(cells, src.read(LINEITEM.name), src.read(UNIT.name), MONTH)


# --------------------------------------------------------------- merges --

def _merge(spark: SparkSession, source_dir: str, dim: Dimension, scope: Interval, bounds: Interval,
           name: str, keep: str = "latest", guard_stale: bool = False):
    src = _source(spark, source_dir)
    plan = plan_merge(src.read(dim.name), src.read(dim.staging), dim, scope, bounds, keep, guard_stale)
    out = MergeOutputs.under(new_run_folder(spark, name), dim)
    inputs = (src.location(dim.name), src.location(dim.staging))
    report = run_merge(plan, dim, out, inputs)
    return report


def _bootstrap(schedule: Schedule) -> tuple[Interval, Interval]:
    return schedule.interval(0, bootstrap=True), schedule.interval(0)


def lineitem_daily_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily line item merge of the second run; the latest change per id wins."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_daily_merge")
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def unit_daily_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ad unit merge of the second run; the latest change per id wins."""
    r = _merge(spark, source_dir, UNIT, DAY_TWO, DAY_TWO, "unit_daily_merge")
    return _read_back(spark, r.outputs.target, UNIT.schema)


def lineitem_hourly_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly line item merge for 2022-09-05 03:00-04:00."""
    r = _merge(spark, source_dir, LINEITEM, HOUR_RUN, HOUR_RUN, "lineitem_hourly_merge")
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def unit_hourly_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly ad unit merge for 2022-09-05 03:00-04:00."""
    r = _merge(spark, source_dir, UNIT, HOUR_RUN, HOUR_RUN, "unit_hourly_merge")
    return _read_back(spark, r.outputs.target, UNIT.schema)


def lineitem_bootstrap_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """First daily line item merge: all staged history before its end."""
    scope, bounds = _bootstrap(DAILY)
    r = _merge(spark, source_dir, LINEITEM, scope, bounds, "lineitem_bootstrap_merge")
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def unit_bootstrap_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """First daily ad unit merge: all staged history before its end."""
    scope, bounds = _bootstrap(DAILY)
    r = _merge(spark, source_dir, UNIT, scope, bounds, "unit_bootstrap_merge")
    return _read_back(spark, r.outputs.target, UNIT.schema)


def lineitem_hourly_bootstrap_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """First hourly line item merge: all staged history before 2022-09-01 01:00."""
    scope, bounds = _bootstrap(HOURLY)
    r = _merge(spark, source_dir, LINEITEM, scope, bounds, "lineitem_hourly_bootstrap_merge")
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def unit_hourly_bootstrap_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """First hourly ad unit merge: all staged history before 2022-09-01 01:00."""
    scope, bounds = _bootstrap(HOURLY)
    r = _merge(spark, source_dir, UNIT, scope, bounds, "unit_hourly_bootstrap_merge")
    return _read_back(spark, r.outputs.target, UNIT.schema)


def lineitem_merge_as_coded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second daily line item run with the earliest change per id winning."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_as_coded", keep="earliest")
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def lineitem_merge_guard_stale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second daily line item run, never overwriting a strictly newer row."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_guard_stale", guard_stale=True)
    return _read_back(spark, r.outputs.target, LINEITEM.schema)


def unit_merge_guard_stale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second daily ad unit run, never overwriting a strictly newer row."""
    r = _merge(spark, source_dir, UNIT, DAY_TWO, DAY_TWO, "unit_merge_guard_stale", guard_stale=True)
    return _read_back(spark, r.outputs.target, UNIT.schema)


def lineitem_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the second daily line item run."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_audit")
    return _read_back(spark, r.outputs.audit, MERGE_AUDIT_SCHEMA)


def unit_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the second daily ad unit run."""
    r = _merge(spark, source_dir, UNIT, DAY_TWO, DAY_TWO, "unit_merge_audit")
    return _read_back(spark, r.outputs.audit, MERGE_AUDIT_SCHEMA)


def lineitem_bootstrap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the first daily line item run (no lower bound)."""
    scope, bounds = _bootstrap(DAILY)
    r = _merge(spark, source_dir, LINEITEM, scope, bounds, "lineitem_bootstrap_audit")
    return _read_back(spark, r.outputs.audit, MERGE_AUDIT_SCHEMA)


def unit_bootstrap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the first daily ad unit run (no lower bound)."""
    scope, bounds = _bootstrap(DAILY)
    r = _merge(spark, source_dir, UNIT, scope, bounds, "unit_bootstrap_audit")
    return _read_back(spark, r.outputs.audit, MERGE_AUDIT_SCHEMA)


def lineitem_merge_residual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line item staging left after the second daily run."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_residual")
    return _read_back(spark, r.outputs.residual, LINEITEM.schema)


def unit_merge_residual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad unit staging left after the second daily run."""
    r = _merge(spark, source_dir, UNIT, DAY_TWO, DAY_TWO, "unit_merge_residual")
    return _read_back(spark, r.outputs.residual, UNIT.schema)


def unit_bootstrap_residual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad unit staging left after the first daily run."""
    scope, bounds = _bootstrap(DAILY)
    r = _merge(spark, source_dir, UNIT, scope, bounds, "unit_bootstrap_residual")
    return _read_back(spark, r.outputs.residual, UNIT.schema)


def lineitem_merge_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the second daily line item run rejects, with the reason."""
    r = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_quarantine")
    schema = T.StructType(LINEITEM.schema.fields + [T.StructField("reason", T.StringType())])
    return _read_back(spark, r.outputs.quarantine, schema)


def lineitem_merge_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second daily line item run, repeated over its own outputs."""
    first = _merge(spark, source_dir, LINEITEM, DAY_TWO, DAY_TWO, "lineitem_merge_rerun")
    spark_tables = {
        LINEITEM.name: _read_back(spark, first.outputs.target, LINEITEM.schema),
        LINEITEM.staging: _read_back(spark, first.outputs.residual, LINEITEM.schema),
    }
    plan = plan_merge(spark_tables[LINEITEM.name], spark_tables[LINEITEM.staging], LINEITEM, DAY_TWO)
    folder = new_run_folder(spark, "lineitem_merge_rerun_second")
    out = MergeOutputs(target=f"{folder}/{LINEITEM.name}", residual=f"{folder}/{LINEITEM.staging}",
                       quarantine=first.outputs.quarantine, audit=first.outputs.audit)
    run_merge(plan, LINEITEM, out, (first.outputs.target, first.outputs.residual))
    return _read_back(spark, out.target, LINEITEM.schema)


def _full_upsert(spark: SparkSession, source_dir: str, dim: Dimension, carry, name: str) -> DataFrame:
    src = _source(spark, source_dir)
    out = MergeOutputs.under(new_run_folder(spark, name), dim)
    try:
        run_full_upsert(src.read(dim.name), src.read(dim.staging), dim, out, carry,
                        (src.location(dim.name), src.location(dim.staging)))
    except UpsertRejected:
        return spark.createDataFrame([], dim.schema)
    return _read_back(spark, out.target, dim.schema)


def lineitem_full_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original line item upsert of all staging; no rows when it must fail."""
    return _full_upsert(spark, source_dir, LINEITEM, None, "lineitem_full_upsert")


def unit_full_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original ad unit upsert, inserting only id and unit_type; no rows when it must fail."""
    return _full_upsert(spark, source_dir, UNIT, ["id", "unit_type"], "unit_full_upsert")


def _backfill(spark: SparkSession, source_dir: str, dim: Dimension, schedule: Schedule, count: int,
              keep: str, name: str) -> MergeOutputs:
    src = _source(spark, source_dir)
    plan = bf.plan_backfill(src.read(dim.name), src.read(dim.staging), dim, schedule, 0, count, keep, True)
    out = MergeOutputs.under(new_run_folder(spark, name), dim)
    run_backfill(plan, out, (src.location(dim.name), src.location(dim.staging)))
    return out


def lineitem_merge_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line item backfill over the month's 29 daily runs in one pass."""
    out = _backfill(spark, source_dir, LINEITEM, DAILY, MONTH_RUNS, "latest", "lineitem_merge_backfill")
    return _read_back(spark, out.target, LINEITEM.schema)


def unit_merge_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad unit backfill over the month's 29 daily runs in one pass."""
    out = _backfill(spark, source_dir, UNIT, DAILY, MONTH_RUNS, "latest", "unit_merge_backfill")
    return _read_back(spark, out.target, UNIT.schema)


def lineitem_merge_backfill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row per daily run of the line item backfill."""
    out = _backfill(spark, source_dir, LINEITEM, DAILY, MONTH_RUNS, "latest", "lineitem_merge_backfill_audit")
    return _read_back(spark, out.audit, MERGE_AUDIT_SCHEMA)


def unit_merge_backfill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row per daily run of the ad unit backfill."""
    out = _backfill(spark, source_dir, UNIT, DAILY, MONTH_RUNS, "latest", "unit_merge_backfill_audit")
    return _read_back(spark, out.audit, MERGE_AUDIT_SCHEMA)


def mart_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month cells whose mart labels change once both dimensions are backfilled.

    A reload joins current dimension values, so the month's merges restate
    history: cells enter the mart (their line item or unit was first staged),
    leave it, or change revenue or unit type. This lists them before anyone
    reloads.
    """
    src = _source(spark, source_dir)
    cells = fact_cells(src.read("ad_impression", MONTH), src.read("ad_click", MONTH), MONTH)
    merged = [bf.plan_backfill(src.read(d.name), src.read(d.staging), d, DAILY, 0, MONTH_RUNS).target
              for d in (LINEITEM, UNIT)]
    return restatement(cells, (src.read(LINEITEM.name), src.read(UNIT.name)), (merged[0], merged[1]), MONTH)


def unit_merge_backfill_as_coded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad unit backfill over September's 720 hourly runs, earliest change per run winning."""
    out = _backfill(spark, source_dir, UNIT, HOURLY, 720, "earliest", "unit_merge_backfill_as_coded")
    return _read_back(spark, out.target, UNIT.schema)


# ----------------------------------------------------------------- mart --

def _facts(src: TableSource, span: Interval):
    """Both fact logs for a span; date-partitioned logs are pruned to it."""
    return src.read("ad_impression", span), src.read("ad_click", span)


def _store(spark: SparkSession, folder: str) -> MartStore:
    return MartStore(spark, f"{folder}/m1_d_ad_unit_metrics", MART_SCHEMA, DAILY)


def _load(spark, src: TableSource, lineitems, units, span: Interval, folder: str):
    imp, clk = _facts(src, span)
    store = _store(spark, folder)
    audit = f"{folder}/m1_d_ad_unit_metrics_scheduler"
    rows = run_mart_load(build_mart(imp, clk, lineitems, units, span), span, store, audit)
    return store, audit, rows


def ad_mart_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart load of the first daily run."""
    src = _source(spark, source_dir)
    span = DAILY.interval(0)
    store, _, _ = _load(spark, src, src.read(LINEITEM.name), src.read(UNIT.name), span,
                        new_run_folder(spark, "ad_mart_daily_load"))
    return store.read_interval(span)


def ad_mart_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the first daily mart load."""
    src = _source(spark, source_dir)
    _, audit, _ = _load(spark, src, src.read(LINEITEM.name), src.read(UNIT.name), DAILY.interval(0),
                        new_run_folder(spark, "ad_mart_audit"))
    return _read_back(spark, audit, MART_AUDIT_SCHEMA)


def ad_mart_split_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original first-day mart load: split impression and click rows, appended."""
    src = _source(spark, source_dir)
    rows = split_mart(*_facts(src, DAILY.interval(0)), src.read(LINEITEM.name), src.read(UNIT.name),
                      DAILY.interval(0))
    location = f"{new_run_folder(spark, 'ad_mart_split_append')}/m1_d_ad_unit_metrics"
    run_split_append(rows, location)
    return _read_back(spark, location, MART_SCHEMA)


def ad_mart_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart over the month's 29 daily runs, loaded in one pass."""
    src = _source(spark, source_dir)
    store, _, _ = _load(spark, src, src.read(LINEITEM.name), src.read(UNIT.name), MONTH,
                        new_run_folder(spark, "ad_mart_backfill"))
    return store.read()


def ad_mart_backfill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mart audit row per daily run of the month's backfill."""
    src = _source(spark, source_dir)
    _, audit, _ = _load(spark, src, src.read(LINEITEM.name), src.read(UNIT.name), MONTH,
                        new_run_folder(spark, "ad_mart_backfill_audit"))
    return _read_back(spark, audit, MART_AUDIT_SCHEMA)


def ad_mart_rerun_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload 2022-09-10 15:00 over the backfilled mart; the mart must not change."""
    src = _source(spark, source_dir)
    li, un = src.read(LINEITEM.name), src.read(UNIT.name)
    folder = new_run_folder(spark, "ad_mart_rerun_interval")
    store, _, _ = _load(spark, src, li, un, MONTH, folder)
    _load(spark, src, li, un, DAILY.interval(DAILY.index_of(datetime(2022, 9, 10, 15))), folder)
    return store.read()


def ad_mart_rerun_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the hour 2022-09-05 03:00 over the backfilled daily mart; the mart must not change.

    The hour covers a daily partition only in part, so the day's other
    stored hours are kept while the hour itself is replaced.
    """
    src = _source(spark, source_dir)
    li, un = src.read(LINEITEM.name), src.read(UNIT.name)
    folder = new_run_folder(spark, "ad_mart_rerun_hour")
    store, _, _ = _load(spark, src, li, un, MONTH, folder)
    _load(spark, src, li, un, HOUR_RUN, folder)
    return store.read()


def ad_mart_closed_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart runs closed by 2022-09-20 15:30, allowing an hour for late logs."""
    src = _source(spark, source_dir)
    n = DAILY.closed_count(datetime(2022, 9, 20, 15, 30), LOG_DELAY)
    span = Interval(DAILY.start_of(0), DAILY.start_of(n))
    store, _, _ = _load(spark, src, src.read(LINEITEM.name), src.read(UNIT.name), span,
                        new_run_folder(spark, "ad_mart_closed_intervals"))
    return store.read_interval(span)


def daily_dims_then_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day's full run: both dimension merges, then the mart against them."""
    from cdcmart.plans.daily import run_day
    from cdcmart.plans.spec import bundled_spec_folder

    src = _source(spark, source_dir)
    day = run_day(spark, src, bundled_spec_folder(), DAY_TWO.start, new_run_folder(spark, "daily_dims_then_mart"))
    return day.store.read_interval(day.interval)


def ad_mart_reload_after_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first mart run reloaded against the backfilled dimensions."""
    src = _source(spark, source_dir)
    folder = new_run_folder(spark, "ad_mart_reload_after_merges")
    dims = {}
    for dim in (LINEITEM, UNIT):
        plan = bf.plan_backfill(src.read(dim.name), src.read(dim.staging), dim, DAILY, 0, MONTH_RUNS)
        out = MergeOutputs.under(folder, dim)
        run_backfill(plan, out, (src.location(dim.name), src.location(dim.staging)))
        dims[dim.name] = _read_back(spark, out.target, dim.schema)
    span = DAILY.interval(0)
    store, _, _ = _load(spark, src, dims[LINEITEM.name], dims[UNIT.name], span, folder)
    return store.read_interval(span)


def _arrivals(src: TableSource):
    return src.read("ad_impression_arrival", MONTH), src.read("ad_click_arrival", MONTH)


def _load_on_schedule(spark: SparkSession, src: TableSource, name: str) -> MartStore:
    """The month's mart from what had arrived an hour after the end of each daily interval."""
    folder = new_run_folder(spark, name)
    store = _store(spark, folder)
    imp, clk = (log.where(in_time(DAILY, LOG_DELAY)) for log in _arrivals(src))
    fresh = build_mart(imp, clk, src.read(LINEITEM.name), src.read(UNIT.name), MONTH)
    run_mart_load(fresh, MONTH, store, f"{folder}/m1_d_ad_unit_metrics_scheduler")
    return store


def ad_mart_on_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's mart with each daily interval loaded once, an hour after its end, without later logs."""
    return _load_on_schedule(spark, _source(spark, source_dir), "ad_mart_on_schedule").read()


def stored_mart_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour: the complete logs against the mart stored on schedule, with late and unknown facts apart."""
    src = _source(spark, source_dir)
    store = _load_on_schedule(spark, src, "stored_mart_reconcile")
    return explain_stored(*_arrivals(src), store.read(), src.read(LINEITEM.name), src.read(UNIT.name), MONTH,
                          in_time(DAILY, LOG_DELAY))


def ad_mart_month_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month replayed day by day: both merges, then the mart against the dimensions as they then stood.

    Both dimensions are backfilled in one pass. Each mart cell joins the
    dimension version of its own run, so the mart is loaded in one pass too.
    """
    src = _source(spark, source_dir)
    folder = new_run_folder(spark, "ad_mart_month_replay")
    versions = []
    for dim in (LINEITEM, UNIT):
        target, staging = src.read(dim.name), src.read(dim.staging)
        run_backfill(bf.plan_backfill(target, staging, dim, DAILY, 0, MONTH_RUNS), MergeOutputs.under(folder, dim),
                     (src.location(dim.name), src.location(dim.staging)))
        versions.append(history.versions_by_run(target, staging, dim, DAILY, MONTH_RUNS))
    store = _store(spark, folder)
    fresh = to_mart_rows(enrich_as_of(fact_cells(*_facts(src, MONTH), MONTH), *versions, DAILY))
    run_mart_load(fresh, MONTH, store, f"{folder}/m1_d_ad_unit_metrics_scheduler")
    return store.read()


# -------------------------------------------------------------- reports --

def ad_performance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, clicks, revenue, click rate and revenue per thousand impressions of the month, with totals."""
    return reports.performance(ad_mart_backfill(spark, source_dir), DAILY)


def viewer_frequency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many viewers each line item reached in the month, and how often each of them saw it."""
    return reports.viewer_frequency(_source(spark, source_dir).read("ad_impression", MONTH), MONTH)


def viewer_reach_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day by day, how many viewers each line item and the whole network reach, and how many are new."""
    impressions = _source(spark, source_dir).read("ad_impression", MONTH)
    return reports.reach_growth(staged(reports.viewer_days(impressions, DAILY, MONTH), "viewer-days"), DAILY)


def log_copy_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour, whether both fact logs and their arrival-stamped copies hold the same rows.

    The rows that differ are kept as ``unmatched_impression`` and
    ``unmatched_click`` in the run's folder.
    """
    src = _source(spark, source_dir)
    folder = new_run_folder(spark, "log_copy_reconcile")
    columns = ["lineitem_id", "unit_id", "revenue", "created_at"]
    hours = [
        compare_copies(src.read(f"ad_{kind}"), src.read(f"ad_{kind}_arrival"), (f"ad_{kind}", f"ad_{kind}_arrival"),
                       columns, "created_at", f"{folder}/unmatched_{kind}").select(F.lit(kind).alias("source"), "*")
        for kind in ("impression", "click")]
    return hours[0].unionByName(hours[1])


def dimension_source_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the dimensions, merged over the month, differ from what their source sent last, and why."""
    src = _source(spark, source_dir)
    li, un = (
        unlike_source(src.read(dim.name), src.read(dim.staging),
                      bf.plan_backfill(src.read(dim.name), src.read(dim.staging), dim, DAILY, 0, MONTH_RUNS).target,
                      dim, column, MONTH.end)
        for dim, column in ((LINEITEM, "revenue_type"), (UNIT, "unit_type")))
    return li.unionByName(un)


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which revenue type each line item and which unit type each ad unit had when."""
    src = _source(spark, source_dir)
    li, un = (history.value_history(src.read(dim.name), src.read(dim.staging), dim, column)
              for dim, column in ((LINEITEM, "revenue_type"), (UNIT, "unit_type")))
    return li.unionByName(un)


# ------------------------------------------------------- specs, streams --

def spec_folder_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bundled line item and ad unit specs, run for the second daily interval."""
    from cdcmart.plans.spec import bundled_spec_folder, run_spec_folder

    src = _source(spark, source_dir)
    return run_spec_folder(spark, bundled_spec_folder(), src, DAY_TWO.start,
                           new_run_folder(spark, "spec_folder_merge"))


def spec_folder_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bundled specs, run for every interval due by 2022-09-30 16:00; one audit row per spec and interval."""
    from cdcmart.plans.spec import bundled_spec_folder, catch_up_folder

    return catch_up_folder(spark, bundled_spec_folder(), _source(spark, source_dir), datetime(2022, 9, 30, 16),
                           new_run_folder(spark, "spec_folder_catch_up"))


def _stream_merge(spark: SparkSession, source_dir: str, dim: Dimension, name: str) -> DataFrame:
    from cdcmart.streaming.merge_stream import StreamMergeLayout, read_current, start_stream_merge

    src = _source(spark, source_dir)
    layout = StreamMergeLayout(new_run_folder(spark, name), src.location(dim.name))
    query = start_stream_merge(spark, src.stream(dim.staging), dim, layout)
    query.awaitTermination()
    return read_current(spark, dim, layout)


def lineitem_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line item staging merged as a stream; a stale change never wins."""
    return _stream_merge(spark, source_dir, LINEITEM, "lineitem_stream_merge")


def unit_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad unit staging merged as a stream; a stale change never wins."""
    return _stream_merge(spark, source_dir, UNIT, "unit_stream_merge")


def ad_mart_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly mart built from the two log streams, each hour emitted once closed."""
    from cdcmart.streaming.mart_stream import start_mart_stream, stream_cells

    src = _source(spark, source_dir)
    folder = new_run_folder(spark, "ad_mart_stream")
    cells = stream_cells(src.stream("ad_impression"), src.stream("ad_click"), LOG_DELAY)
    store = MartStore(spark, f"{folder}/m1_d_ad_unit_metrics", MART_SCHEMA, HOURLY)
    query = start_mart_stream(cells, lambda: src.read(LINEITEM.name), lambda: src.read(UNIT.name), store,
                              f"{folder}/_checkpoint")
    query.awaitTermination()
    return store.read()


def ad_mart_stream_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's mart from the arriving logs: each hour published an hour after its end, then restated for late facts."""
    from cdcmart.streaming.mart_restated import RestatedMart, arriving_facts, start_restated_mart

    src = _source(spark, source_dir)
    folder = new_run_folder(spark, "ad_mart_stream_restated")
    facts = arriving_facts(src.stream("ad_impression_arrival"), src.stream("ad_click_arrival"), MONTH, LOG_DELAY)
    mart = RestatedMart(folder, DAILY, lambda: (src.read(LINEITEM.name), src.read(UNIT.name)), LOG_DELAY)
    start_restated_mart(facts, mart, f"{folder}/_checkpoint").awaitTermination()
    mart.publish(spark, None, MONTH.end)  # hours that no arrival has closed
    return mart.store(spark).read()
