"""One scheduled day: merge every dimension spec, then load the mart against the merged dimensions.

This is the production order of the daily jobs. The interval must be
closed (its end plus each spec's lateness allowance at or before ``as_of``)
before anything runs; the dimension merges run in dependency order, and the
mart load joins the dimensions those merges just wrote, so line items and
units first staged that day are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, _naive_utc, ts_lit
from cdcmart.operators.mart import build_mart
from cdcmart.plans.jobs import MartAuditRow, MergeReport, run_mart_load
from cdcmart.plans.spec import MergeSpec, load_spec_folder, run_spec, run_spec_intervals
from cdcmart.sources.schemas import LINEITEM, MART_SCHEMA, MERGE_AUDIT_SCHEMA, TABLE_SCHEMAS, UNIT
from cdcmart.sources.sinks import MartStore
from cdcmart.sources.tables import TableSource


class IntervalNotClosed(RuntimeError):
    """The interval's logs may still be arriving."""


@dataclass
class DayReport:
    interval: Interval
    merges: dict[str, MergeReport]
    mart: list[MartAuditRow]
    store: MartStore


def _merge_within(spark: SparkSession, spec: MergeSpec, source: TableSource, iv: Interval, out_folder: str,
                  resume: bool, earlier: list[MergeSpec]) -> MergeReport:
    """Run all of a spec's intervals within ``iv``; the report adds up their audit rows."""
    first = spec.schedule.index_of(iv.start)
    count = spec.schedule.index_of(iv.end) - first
    if count == 1:
        return run_spec(spark, spec, source, iv.start, out_folder, resume, earlier)
    out = run_spec_intervals(spark, spec, source, first, count, out_folder, resume, earlier)
    audit = spark.read.schema(MERGE_AUDIT_SCHEMA).parquet(out.audit).where(F.col("started_at").between(
        ts_lit(iv.start), ts_lit(iv.end)))
    total = audit.agg(F.sum("staging_count"), F.sum("query_count")).first()
    return MergeReport(total[0], total[1], iv.start, iv.end, out)


def run_day(spark: SparkSession, source: TableSource, spec_folder: str, interval_start: datetime | str,
            out_folder: str, store_location: str | None = None, as_of: datetime | str | None = None,
            resume: bool = False) -> DayReport:
    """Run the merges of ``spec_folder`` and then the mart for the interval starting at ``interval_start``.

    The interval comes from the first spec's schedule; a spec that runs more
    often runs all its intervals within it. The mart store (by
    default ``{out_folder}/m1_d_ad_unit_metrics``) is partitioned on that
    schedule; its audit rows go to ``{out_folder}/m1_d_ad_unit_metrics_scheduler``.
    ``resume`` continues a stopped run of the same day in its folder.
    """
    specs = load_spec_folder(spec_folder)
    if not specs:
        raise ValueError(f"no merge specs in {spec_folder}")
    schedule = specs[0].schedule
    start = _naive_utc(interval_start)
    iv = schedule.interval(schedule.index_of(start))
    if as_of is not None:
        as_of = _naive_utc(as_of)
        for spec in specs:
            if iv.end + spec.delay > as_of:
                raise IntervalNotClosed(f"{spec.job_name}: {iv} closes at {iv.end + spec.delay}")
    merges: dict[str, MergeReport] = {}
    done: list[MergeSpec] = []
    for spec in specs:
        if not spec.ended(iv.start):
            merged = _merge_within(spark, spec, source, iv, out_folder, resume, done)
            source = source.moved({spec.destination: merged.outputs.target, spec.staging: merged.outputs.residual})
            merges[spec.destination] = merged
            done.append(spec)

    def dimension(name: str) -> DataFrame:
        if name in merges:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(merges[name].outputs.target)
        return source.read(name)

    facts = (source.read("ad_impression", iv), source.read("ad_click", iv))
    store = MartStore(spark, store_location or f"{out_folder.rstrip('/')}/m1_d_ad_unit_metrics", MART_SCHEMA,
                      schedule)
    fresh = build_mart(*facts, dimension(LINEITEM.name), dimension(UNIT.name), iv)
    rows = run_mart_load(fresh, iv, store, f"{out_folder.rstrip('/')}/m1_d_ad_unit_metrics_scheduler", resume)
    return DayReport(interval=iv, merges=merges, mart=rows, store=store)
