"""Jobs: run a planned merge or mart load and write its outputs.

Write order follows the lack of multi-table transactions: quarantine, then
the new table, then the audit row, then the residual. Inputs are never
written over, so a run that stops half-way can be resumed in its folder, or
repeated in a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval
from cdcmart.operators.backfill import BackfillPlan
from cdcmart.operators.merge import (
    MergePlan,
    UpsertRejected,
    drain,
    full_upsert,
    merge_audit,
    quarantine_rows,
    upsert_violations,
    valid_rows,
    winners_of,
)
from cdcmart.session import checkpoint_root, staged
from cdcmart.sources.dimension_store import DimensionStore
from cdcmart.sources.schemas import MART_AUDIT_SCHEMA, MERGE_AUDIT_SCHEMA, Dimension
from cdcmart.sources.sinks import MartStore, append, append_once, write_new, write_once


@dataclass(frozen=True)
class MergeOutputs:
    """Where one merge run writes: the new dimension and residual staging
    (new locations), and the appended quarantine and audit tables."""

    target: str
    residual: str
    quarantine: str
    audit: str

    @classmethod
    def under(cls, folder: str, dim: Dimension) -> "MergeOutputs":
        folder = folder.rstrip("/")
        return cls(
            target=f"{folder}/{dim.name}",
            residual=f"{folder}/{dim.staging}",
            quarantine=f"{folder}/{dim.staging}_quarantine",
            audit=f"{folder}/{dim.audit_table}",
        )


@dataclass(frozen=True)
class MergeReport:
    staging_count: int
    query_count: int
    started_at: datetime
    end_at: datetime
    outputs: MergeOutputs


def run_merge(plan: MergePlan, dim: Dimension, out: MergeOutputs, inputs: tuple[str, ...] = (),
              resume: bool = False) -> MergeReport:
    """Write a planned interval merge.

    The rows in scope are observed while the new dimension is written, so the
    merge is computed once, and the count comes from the table actually written.
    ``resume`` continues a stopped run of the same merge over the same inputs:
    what it wrote stays, and only the rest is written.
    """
    spark = plan.target.sparkSession
    put, add = (write_once, append_once) if resume else (write_new, append)
    add(plan.quarantine, out.quarantine)
    in_scope = F.count_if(F.coalesce(plan.scope.contains(dim.ts), F.lit(False))).alias("query_count")
    if resume:
        put(plan.target, out.target, inputs)
        query_count = spark.read.schema(plan.target.schema).parquet(out.target).agg(in_scope).first()[0]
    else:
        obs = Observation(f"merge_audit_{dim.name}_{uuid.uuid4().hex[:8]}")
        put(plan.target.observe(obs, in_scope), out.target, inputs)
        query_count = obs.get["query_count"]
    report = MergeReport(
        staging_count=plan.winners.count(),
        query_count=int(query_count),
        started_at=plan.bounds.start,
        end_at=plan.bounds.end,
        outputs=out,
    )
    audit_row = spark.createDataFrame(
        [(report.staging_count, report.query_count, report.started_at, report.end_at)], MERGE_AUDIT_SCHEMA
    )
    add(audit_row, out.audit)
    put(plan.residual, out.residual, inputs)
    return report


def merge_into_store(store: DimensionStore, staging: DataFrame, scope: Interval, out: MergeOutputs,
                     bounds: Interval | None = None, keep: str = "latest", guard_stale: bool = False) -> MergeReport:
    """Merge one interval of staging into a stored dimension, in place.

    The result equals ``run_merge`` over the store's current version, but only
    the buckets with changed keys are rewritten. Rejected rows, the audit row
    and the residual staging go to ``out``; its target is not used.
    """
    dim, spark, bounds = store.dim, store.spark, bounds or scope
    in_scope = staging.where(scope.contains(dim.ts))
    append(quarantine_rows(in_scope, dim), out.quarantine)
    winners = staged(winners_of(valid_rows(in_scope, dim), dim, keep), f"{dim.name}-winners")
    store.merge(winners, max(store.versions(), default=-1) + 1, "guard" if guard_stale else "replace")
    audit = merge_audit(store.read(), winners, dim, scope, bounds).first()
    append(spark.createDataFrame([audit], MERGE_AUDIT_SCHEMA), out.audit)
    write_new(drain(staging, dim.ts, scope).select(*dim.columns), out.residual)
    return MergeReport(*audit, outputs=out)


def run_backfill(plan: BackfillPlan, out: MergeOutputs, inputs: tuple[str, ...] = (), resume: bool = False) -> None:
    """Write a planned backfill: quarantine, final table, audit rows, residual.

    ``resume`` continues a stopped run of the same backfill, as in ``run_merge``.
    """
    run_shared_backfill([plan], [out], inputs, resume)


def run_shared_backfill(plans: Sequence[BackfillPlan], outs: Sequence[MergeOutputs], inputs: tuple[str, ...] = (),
                        resume: bool = False) -> None:
    """Write the backfill of a dimension with several feeds; the final table goes to the last feed's outputs."""
    put, add = (write_once, append_once) if resume else (write_new, append)
    for plan, out in zip(plans, outs, strict=True):
        add(plan.quarantine, out.quarantine)
    put(plans[-1].target, outs[-1].target, inputs)
    for plan, out in zip(plans, outs, strict=True):
        add(plan.audit, out.audit)
        put(plan.residual, out.residual, inputs)


def run_full_upsert(target: DataFrame, staging: DataFrame, dim: Dimension, out: MergeOutputs,
                    carry: list[str] | None = None, inputs: tuple[str, ...] = ()) -> None:
    """The original full upsert: fails, writing nothing, on a NULL or repeated
    staged key or an over-long value; else writes the new dimension and then
    an empty staging table."""
    if not upsert_violations(staging, dim).isEmpty():
        raise UpsertRejected(f"{dim.staging} has NULL, repeated or over-long staged keys")
    write_new(full_upsert(target, staging, dim, carry), out.target, inputs)
    write_new(drain(staging, dim.ts, None), out.residual, inputs)


@dataclass(frozen=True)
class MartAuditRow:
    mart_count: int
    query_count: int
    started_at: datetime
    end_at: datetime


def run_mart_load(fresh: DataFrame, span: Interval, store: MartStore, audit_location: str,
                  resume: bool = False) -> list[MartAuditRow]:
    """Replace ``span`` in the store by ``fresh`` and append its audit rows.

    A span of whole store intervals gets one audit row per interval; any
    other hour-aligned span (an hourly reload of a daily store) gets one row
    for the span. The fresh rows are written once as Parquet under the
    shared checkpoint folder (a columnar, compressed copy that cuts the
    lineage), so the facts are aggregated once although the rows are
    counted, stored and audited; that folder, made by this call, is removed
    once the load has been audited. ``query_count`` counts the fresh rows
    and ``mart_count`` the rows stored after the write. The collected counts
    have one entry per store interval, bounded by the schedule, not the data.
    With ``resume``, audit rows that a stopped run of the same load appended are
    not appended again.
    """
    spark = fresh.sparkSession
    span.require_hour_aligned()
    staged_at = f"{checkpoint_root(spark)}/mart-fresh-{uuid.uuid4().hex}"
    fresh.write.mode("errorifexists").parquet(staged_at)
    try:
        return _load_staged(spark.read.schema(fresh.schema).parquet(staged_at), span, store, audit_location,
                            append_once if resume else append)
    finally:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(staged_at)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _load_staged(fresh: DataFrame, span: Interval, store: MartStore, audit_location: str, add) -> list[MartAuditRow]:
    spark = fresh.sparkSession
    index = store.schedule.index_expr("data_at").alias("k")
    made = {r["k"]: r["count"] for r in fresh.groupBy(index).count().collect()}
    store.replace(fresh, span, made)
    stored = {r["k"]: r["count"] for r in store.read_interval(span).groupBy(index).count().collect()}
    first, last = store.cover(span)
    if store.aligned(span):
        rows = [MartAuditRow(stored.get(k, 0), made.get(k, 0), store.schedule.start_of(k),
                             store.schedule.start_of(k + 1)) for k in range(first, last)]
    else:
        rows = [MartAuditRow(sum(stored.values()), sum(made.values()), span.start, span.end)]
    audit_df = spark.createDataFrame(
        [(r.mart_count, r.query_count, r.started_at, r.end_at) for r in rows], MART_AUDIT_SCHEMA
    )
    add(audit_df, audit_location)
    return rows


def run_split_append(rows: DataFrame, location: str) -> None:
    """The original mart load: append, deleting nothing, so a rerun doubles it."""
    append(rows, location)
