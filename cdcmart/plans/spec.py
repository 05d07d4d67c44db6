"""Merge jobs described in YAML.

A spec names a destination dimension, its staging table and unique keys,
and the schedule it runs on. Running a folder of specs runs each merge for
one interval, in dependency order, and reports each spec's audit row.

Example::

    pipeline_type: merge_upsert
    pipeline_key: ad_lineitem            # optional
    pipeline_dag_configs:
      start_date: 2022-09-01 15:00:00    # first interval start, UTC
      schedule_interval: "0 15 * * *"    # hourly "0 * * * *" or daily "M H * * *"
      default_args: {retries: 1}         # accepted, not used
    execution_delay_seconds: 3600        # lateness allowance
    upstream_dependencies:               # specs whose merge must run first
    - dag_id: merge_upsert_ad_lineitem
    merge_upsert:
      destination_table: ad_lineitem
      staging_table: ad_lineitem_staging
      unique_keys: [id]
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.functions.intervals import Interval, Schedule, _naive_utc
from cdcmart.operators.backfill import plan_backfill, plan_shared_backfill
from cdcmart.operators.merge import plan_merge
from cdcmart.plans.jobs import MergeOutputs, MergeReport, run_backfill, run_merge, run_shared_backfill
from cdcmart.sources.schemas import CHAR_LIMITS, MERGE_AUDIT_SCHEMA, TABLE_SCHEMAS, Dimension, staging_of
from cdcmart.sources.tables import TableSource


#: Audit rows with the dimension they belong to.
AUDITS = T.StructType([T.StructField("destination", T.StringType()), *MERGE_AUDIT_SCHEMA.fields])


class SpecError(ValueError):
    """A spec misses a required field or holds an unusable value."""


@dataclass(frozen=True)
class MergeSpec:
    """One merge job; ``job_name`` is what other specs name to depend on it."""

    job_name: str
    destination: str
    staging: str
    unique_keys: tuple[str, ...]
    schedule: Schedule
    end_date: datetime | None = None
    delay: timedelta = timedelta(0)
    depends_on: tuple[str, ...] = field(default_factory=tuple)

    def ended(self, interval_start: datetime | str) -> bool:
        """Whether the job no longer runs for the interval that starts then."""
        return self.end_date is not None and _naive_utc(interval_start) > self.end_date

    def dimension(self, schema: T.StructType) -> Dimension:
        limits = tuple(CHAR_LIMITS.get(self.destination, {}).items())
        return Dimension(name=self.destination, staging=self.staging, schema=schema,
                         keys=self.unique_keys, limits=limits)


def _require(data: dict, path: str):
    node = data
    for part in path.split("."):
        if not isinstance(node, dict) or part not in node or node[part] is None:
            raise SpecError(f"missing required field {path!r}")
        node = node[part]
    return node


def schedule_from_cron(expr: str, origin: datetime) -> Schedule:
    """The two cron shapes in use: ``0 * * * *`` (hourly) and ``M H * * *`` (daily)."""
    parts = expr.split()
    if len(parts) != 5 or parts[2:] != ["*", "*", "*"] or not parts[0].isdigit():
        raise SpecError(f"unsupported schedule {expr!r}")
    if parts[1] == "*":
        if origin.minute != int(parts[0]):
            raise SpecError(f"start_date {origin} is not on schedule {expr!r}")
        return Schedule(origin, timedelta(hours=1))
    if not parts[1].isdigit() or (origin.hour, origin.minute) != (int(parts[1]), int(parts[0])):
        raise SpecError(f"start_date {origin} is not on schedule {expr!r}")
    return Schedule(origin, timedelta(days=1))


def parse_spec(data: dict) -> MergeSpec:
    """Check the required fields and build a :class:`MergeSpec`."""
    if not isinstance(data, dict):
        raise SpecError("a spec must be a mapping")
    ptype = _require(data, "pipeline_type")
    start = _require(data, "pipeline_dag_configs.start_date")
    cron = _require(data, "pipeline_dag_configs.schedule_interval")
    _require(data, "pipeline_dag_configs.default_args")
    dest = _require(data, "merge_upsert.destination_table")
    staging = _require(data, "merge_upsert.staging_table")
    keys = _require(data, "merge_upsert.unique_keys")
    if not isinstance(keys, list) or not keys:
        raise SpecError("merge_upsert.unique_keys must be a non-empty list")
    key = data.get("pipeline_key")
    origin = _naive_utc(start if isinstance(start, datetime) else str(start))
    end = data["pipeline_dag_configs"].get("end_date")
    deps = tuple(d["dag_id"] for d in data.get("upstream_dependencies") or [])
    return MergeSpec(
        job_name=f"{ptype}_{key}" if key else str(ptype),
        destination=str(dest),
        staging=str(staging),
        unique_keys=tuple(str(k) for k in keys),
        schedule=schedule_from_cron(str(cron), origin),
        end_date=None if end is None else _naive_utc(end if isinstance(end, datetime) else str(end)),
        delay=timedelta(seconds=int(data.get("execution_delay_seconds", 0))),
        depends_on=deps,
    )


def load_spec(path: str) -> MergeSpec:
    with open(path, encoding="utf-8") as fh:
        return parse_spec(yaml.safe_load(fh))


def load_spec_folder(folder: str) -> list[MergeSpec]:
    """Every ``*.yaml`` spec of a folder, ordered so a spec follows those it depends on."""
    specs = [load_spec(os.path.join(folder, n)) for n in sorted(os.listdir(folder))
             if n.endswith((".yaml", ".yml"))]
    ordered: list[MergeSpec] = []
    state: dict[int, str] = {}

    def visit(i: int) -> None:
        """Add a spec after all specs of the jobs it depends on. Specs without a key may share a job name."""
        if state.get(i) == "done":
            return
        if state.get(i) == "open":
            raise SpecError(f"dependency cycle through {specs[i].job_name}")
        state[i] = "open"
        for k, other in enumerate(specs):
            if other.job_name in specs[i].depends_on:
                visit(k)
        state[i] = "done"
        ordered.append(specs[i])

    for i in range(len(specs)):
        visit(i)
    return ordered


def _tables(spec: MergeSpec, source: TableSource) -> tuple[Dimension, DataFrame, DataFrame, tuple[str, str]]:
    """A spec's dimension, target, staging table, and the locations of both."""
    places = source.location(spec.destination), source.location(spec.staging)
    schema = TABLE_SCHEMAS.get(spec.destination) or source.spark.read.parquet(places[0]).schema
    target = source.spark.read.schema(schema).parquet(places[0])
    staging = source.spark.read.schema(staging_of(schema)).parquet(places[1])
    return spec.dimension(schema), target, staging, places


def run_spec(spark: SparkSession, spec: MergeSpec, source: TableSource, interval_start: datetime,
             out_folder: str, resume: bool = False, earlier: Sequence[MergeSpec] = ()) -> MergeReport:
    """Run one spec's merge for the interval starting at ``interval_start``;
    the schedule's first interval is a bootstrap run with no lower bound.
    ``resume`` continues a stopped run of that interval in its folder.
    ``earlier`` names the specs that have already written to ``out_folder``."""
    k = spec.schedule.index_of(interval_start)
    bounds = spec.schedule.interval(k)
    scope = spec.schedule.interval(k, bootstrap=(k == 0))
    if spec.ended(bounds.start):
        raise SpecError(f"{spec.job_name} ends at {spec.end_date}")
    dim, target, staging, places = _tables(spec, source)
    plan = plan_merge(target, staging, dim, scope, bounds)
    return run_merge(plan, dim, _outputs(spec, dim, out_folder, list(earlier)), places, resume)


def run_spec_intervals(spark: SparkSession, spec: MergeSpec, source: TableSource, first: int, count: int,
                       out_folder: str, resume: bool = False, earlier: Sequence[MergeSpec] = ()) -> MergeOutputs:
    """Run one spec's merges for ``count`` intervals from index ``first``, in one pass.

    The result equals running them one by one. Intervals that start after the
    spec's end date are left out; at least the first must be due.
    """
    while count and spec.ended(spec.schedule.start_of(first + count - 1)):
        count -= 1
    if count < 1:
        raise SpecError(f"{spec.job_name} has no interval to run")
    dim, target, staging, places = _tables(spec, source)
    out = _outputs(spec, dim, out_folder, list(earlier))
    plan = plan_backfill(target, staging, dim, spec.schedule, first, count, bootstrap=(first == 0))
    run_backfill(plan, out, places, resume)
    return out


def _outputs(spec: MergeSpec, dim: Dimension, out_folder: str, earlier: list[MergeSpec]) -> MergeOutputs:
    """Where a spec writes: a further spec of the same destination or staging table gets a folder of its own."""
    shared = any({spec.destination, spec.staging} & {other.destination, other.staging} for other in earlier)
    return MergeOutputs.under(f"{out_folder.rstrip('/')}/{len(earlier)}-{spec.job_name}" if shared else out_folder, dim)


@dataclass(frozen=True)
class CaughtUp:
    """The audit rows of a catch-up, and the source with the tables as it left them."""

    audits: DataFrame
    source: TableSource


def catch_up(spark: SparkSession, specs: Sequence[MergeSpec], source: TableSource, as_of: datetime | str,
             out_folder: str, resume: bool = False) -> CaughtUp:
    """Run specs, given in dependency order, for all their intervals due at ``as_of``.

    An interval is due once its end and the spec's lateness allowance have
    passed. Specs that share a destination take turns: in each interval they
    merge in their order, each into the result of the one before. They need the
    same schedule and unique keys, and staging tables of their own. Returns one
    audit row per spec and interval, with the destination.
    """
    audits = spark.createDataFrame([], AUDITS)
    done: list[MergeSpec] = []
    for destination in dict.fromkeys(s.destination for s in specs):
        feeds = []
        for spec in (s for s in specs if s.destination == destination):
            due = spec.schedule.closed_count(as_of, spec.delay)
            while due > 0 and spec.ended(spec.schedule.start_of(due - 1)):
                due -= 1
            if due > 0:
                feeds.append((spec, due))
        if not feeds:
            continue
        if len({(s.schedule, s.unique_keys) for s, _ in feeds}) > 1 or len({s.staging for s, _ in feeds}) < len(feeds):
            raise SpecError(f"specs for {destination} need one schedule, the same unique keys and separate staging tables")
        outs, staged, places = [], [], set()
        for spec, due in feeds:
            dim, target, staging, read_from = _tables(spec, source)
            outs.append(_outputs(spec, dim, out_folder, done))
            staged.append((staging, due))
            places.update(read_from)
            done.append(spec)
        plans = plan_shared_backfill(target, staged, dim, feeds[0][0].schedule, 0)
        run_shared_backfill(plans, outs, tuple(places), resume)
        source = source.moved({destination: outs[-1].target, **{s.staging: o.residual for (s, _), o in zip(feeds, outs, strict=True)}})
        for out in outs:
            audit = spark.read.schema(MERGE_AUDIT_SCHEMA).parquet(out.audit)
            audits = audits.unionByName(audit.select(F.lit(destination).alias("destination"), *AUDITS.names[1:]))
    return CaughtUp(audits, source)


def catch_up_folder(spark: SparkSession, folder: str, source: TableSource, as_of: datetime | str,
                    out_folder: str, resume: bool = False) -> DataFrame:
    """``catch_up`` for every spec of a folder; returns the audit rows."""
    return catch_up(spark, load_spec_folder(folder), source, as_of, out_folder, resume).audits


def run_spec_folder(spark: SparkSession, folder: str, source: TableSource, interval_start: datetime,
                    out_folder: str, resume: bool = False) -> DataFrame:
    """Run every spec of a folder for one interval, in dependency order, and
    return one audit row per spec with its destination. Each spec reads the
    tables as the specs before it left them, so several can feed one dimension.
    Specs that have ended by then are left out."""
    rows, done = [], []
    for spec in load_spec_folder(folder):
        if spec.ended(interval_start):
            continue
        r = run_spec(spark, spec, source, interval_start, out_folder, resume, done)
        source = source.moved({spec.destination: r.outputs.target, spec.staging: r.outputs.residual})
        done.append(spec)
        rows.append((spec.destination, r.staging_count, r.query_count, r.started_at, r.end_at))
    return spark.createDataFrame(rows, AUDITS)


def bundled_spec_folder() -> str:
    """The specs shipped with the package: the line item and ad unit merges."""
    return os.path.join(os.path.dirname(os.path.dirname(__file__)), "specs")


__all__ = ["MergeSpec", "SpecError", "parse_spec", "load_spec", "load_spec_folder", "run_spec",
           "run_spec_intervals", "run_spec_folder", "catch_up", "catch_up_folder", "schedule_from_cron", "bundled_spec_folder", "Interval"]
