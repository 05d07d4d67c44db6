"""Backfills: many scheduled runs replayed in one pass.

Replaying a schedule run by run costs one job per interval and rescans the
dimension each time. Instead every staged row is tagged with the run that
would consume it, and one aggregation per key picks the row that survives
the replay:

* latest wins: the key's overall latest valid row, since later runs hold
  later rows;
* earliest wins (as the hand-written merge orders it): the earliest row of
  the key's LAST run, so runs are ranked descending, then time ascending.

Audit rows are computed per run from a calendar spine of the runs, left
joined to per-run counts, so runs without rows get zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.operators.dedupe import change_rank, pick_first
from cdcmart.operators.merge import STAGED_FLAG, apply_winners, quarantine_rows, rejected
from cdcmart.session import staged
from cdcmart.sources.schemas import Dimension

RUN = "_run"


@dataclass
class BackfillPlan:
    target: DataFrame
    residual: DataFrame
    quarantine: DataFrame
    audit: DataFrame


def run_spine(spark: SparkSession, schedule: Schedule, first: int, count: int) -> DataFrame:
    """One row per run index ``first .. first+count-1`` with its bounds."""
    runs = spark.range(first, first + count).select(F.col("id").alias(RUN))
    return runs.select(
        RUN,
        schedule.start_expr(F.col(RUN)).alias("started_at"),
        schedule.start_expr(F.col(RUN) + F.lit(1)).alias("end_at"),
    )


def _span(schedule: Schedule, first: int, count: int, bootstrap: bool) -> Interval:
    """What runs ``first .. first+count-1`` consume; as a filter on the raw time it reaches the scan."""
    return Interval(None if bootstrap else schedule.start_of(first), schedule.start_of(first + count))


def plan_backfill(target: DataFrame, staging: DataFrame, dim: Dimension, schedule: Schedule,
                  first: int, count: int, keep: str = "latest", bootstrap: bool = True) -> BackfillPlan:
    """Replay runs ``first .. first+count-1`` of ``schedule`` in one pass.

    With ``bootstrap`` the first run also consumes everything before it. The
    result equals running the interval merge once per run, in order, each
    over the previous run's output.
    """
    return plan_shared_backfill(target, [(staging, count)], dim, schedule, first, keep, bootstrap)[0]


def plan_shared_backfill(target: DataFrame, feeds: Sequence[tuple[DataFrame, int]], dim: Dimension, schedule: Schedule,
                         first: int, keep: str = "latest", bootstrap: bool = True) -> list[BackfillPlan]:
    """Replay the runs of several staging tables that feed one dimension, in one pass.

    ``feeds`` holds each staging table with its number of runs from ``first``
    on. In every interval the feeds merge in their order, each into the result
    of the one before, and only then does the next interval start. So a key
    keeps the winner of the last feed in the last interval that touched it.
    Returns a plan per feed; all have the same final target. The keys' winners,
    with the first merge that touched each, are picked from staging and written
    once; everything else stays lazy.
    """
    cols, keys, n = dim.columns, list(dim.keys), len(feeds)
    valid, parts = [], []
    for place, (staging, count) in enumerate(feeds):
        span = _span(schedule, first, count, bootstrap)
        run = schedule.run_index_expr(F.col(dim.ts), first, count, bootstrap)
        in_scope = staging.where(span.contains(dim.ts)).withColumn(RUN, run)
        parts.append((span, run, staging.where(span.outside(dim.ts)).select(*cols), quarantine_rows(in_scope, dim)))
        valid.append(in_scope.where(~rejected(dim)).select(*cols, RUN, (F.col(RUN) * n + place).alias("_step")))

    rank = [-F.col("_step")] + change_rank(dim.ts, dim.tiebreak, keep)
    winners = staged(
        pick_first(reduce(DataFrame.unionByName, valid).drop(RUN), keys, rank, carry=[F.min("_step").alias("_first")]).select(*cols, "_first"),
        f"{dim.name}-winners")
    folded = apply_winners(target, winners.select(*cols), dim).drop(STAGED_FLAG)

    # Audit: the distinct valid keys that a merge consumes; and the rows in its scope after it, which are the
    # keys merged in this interval so far and the original target rows that no merge up to it has touched.
    def per_run(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(RUN).agg(F.count(F.lit(1)).alias(name))

    plans = []
    for place, ((span, run, residual, quarantine), (_, count)) in enumerate(zip(parts, feeds, strict=True)):
        consumed = per_run(valid[place].select(RUN, *keys).distinct(), "staging_count")
        merged = consumed.select(RUN, F.col("staging_count").alias("merged")) if place == 0 else per_run(
            reduce(DataFrame.unionByName, valid[:place + 1]).select(RUN, *keys).distinct(), "merged")
        untouched = per_run(
            target.where(span.contains(dim.ts)).select(*keys, run.alias(RUN)).join(winners.select(*keys, "_first"), keys, "left")
            .where(F.col("_first").isNull() | (F.col("_first") > F.col(RUN) * n + place)), "untouched")
        spine = run_spine(target.sparkSession, schedule, first, count)
        for counts in (consumed, merged, untouched):
            spine = spine.join(counts, RUN, "left")
        audit = spine.na.fill(0, ["staging_count", "merged", "untouched"]).select(
            "staging_count", (F.col("merged") + F.col("untouched")).alias("query_count"), "started_at", "end_at")
        plans.append(BackfillPlan(target=folded, residual=residual, quarantine=quarantine, audit=audit))
    return plans


def staged_key_counts(staging: DataFrame, dim: Dimension, schedule: Schedule, first: int,
                      count: int) -> DataFrame:
    """Per run interval (no bootstrap): staged rows, distinct non-NULL keys,
    and key groups with NULL as one more group; zeros for empty runs."""
    spark = staging.sparkSession
    run = schedule.run_index_expr(F.col(dim.ts), first, count, bootstrap=False)
    tagged = staging.where(_span(schedule, first, count, False).contains(dim.ts)).select(*dim.keys, run.alias(RUN))
    per_key = tagged.groupBy(RUN, *dim.keys).agg(F.count(F.lit(1)).alias("n"))
    all_keys = F.lit(True)
    for k in dim.keys:
        all_keys = all_keys & F.col(k).isNotNull()
    per_run = per_key.groupBy(RUN).agg(
        F.sum("n").alias("staged_rows"),
        F.count_if(all_keys).alias("distinct_ids"),
        F.count(F.lit(1)).alias("key_groups"),
    )
    spine = run_spine(spark, schedule, first, count)
    zero = F.lit(0)
    return spine.join(per_run, RUN, "left").select(
        "started_at",
        "end_at",
        F.coalesce(F.col("staged_rows"), zero).cast("long").alias("staged_rows"),
        F.coalesce(F.col("distinct_ids"), zero).cast("long").alias("distinct_ids"),
        F.coalesce(F.col("key_groups"), zero).cast("long").alias("key_groups"),
    )
