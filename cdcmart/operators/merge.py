"""CDC merge of a staging table into a keyed type-1 dimension.

A merge run for an interval splits staging, from one snapshot, into the rows
it consumes (``updated_at`` in the interval) and the residual. Consumed rows
with a NULL key part or an over-long value are quarantined; the rest are
folded into the dimension, one winner per key.

The winners are picked from staging alone, by an aggregation that combines on
the map side, so one hot key costs one row per map task. They are written once
to the shared checkpoint folder. The target then drops the rows whose key has a
winner, and the winners join it; Spark broadcasts their keys if the written
table is small enough, else it shuffles. A target row whose key has no winner
always survives unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, ts_lit
from cdcmart.operators.dedupe import change_rank, desc_nulls_last, pick_first
from cdcmart.session import staged
from cdcmart.sources.schemas import Dimension

STAGED_FLAG = "_staged"


def too_long(dim: Dimension) -> Column:
    """True when any limited column exceeds its declared length (NULL never does)."""
    pred = F.lit(False)
    for col, limit in dim.limits:
        pred = pred | F.coalesce(F.char_length(F.col(col)) > F.lit(limit), F.lit(False))
    return pred


def null_key(dim: Dimension) -> Column:
    pred = F.lit(False)
    for k in dim.keys:
        pred = pred | F.col(k).isNull()
    return pred


def rejected(dim: Dimension) -> Column:
    return null_key(dim) | too_long(dim)


def reject_reason(dim: Dimension) -> Column:
    label = "null_id" if tuple(dim.keys) == ("id",) else "null_key"
    return F.when(null_key(dim), F.lit(label)).otherwise(F.lit("too_long"))


def drain(staging: DataFrame, ts: str, scope: Interval | None) -> DataFrame:
    """What stays in staging after a run consumed ``scope``.

    ``scope=None`` drains everything (the original full upsert). Otherwise
    every row outside the scope stays, rows with a NULL time included:
    winners, losers of the per-key choice and rejected rows all leave.
    """
    if scope is None:
        return staging.limit(0)
    return staging.where(scope.outside(ts))


def quarantine_rows(in_scope: DataFrame, dim: Dimension) -> DataFrame:
    """In-scope rows that may not be merged, with the reason."""
    return in_scope.where(rejected(dim)).select(*dim.columns, reject_reason(dim).alias("reason"))


def valid_rows(in_scope: DataFrame, dim: Dimension) -> DataFrame:
    return in_scope.where(~rejected(dim)).select(*dim.columns)


def winners_of(changes: DataFrame, dim: Dimension, keep: str = "latest") -> DataFrame:
    """The latest (or earliest) valid change of each key, ties by the other columns ascending, NULL last."""
    return pick_first(changes.select(*dim.columns), list(dim.keys), change_rank(dim.ts, dim.tiebreak, keep)).select(*dim.columns)


def _ahead(dim: Dimension, policy: str) -> Column:
    """Whether a target row, its columns prefixed by ``_t_``, ranks before a winner."""

    def rank(prefix: str) -> Column:
        if policy == "guard":
            order = desc_nulls_last(F.col(prefix + dim.ts))
        else:
            order = change_rank(prefix + dim.ts, [prefix + c for c in dim.tiebreak], "latest")
        return F.struct(*[c.alias(f"r{i}") for i, c in enumerate(order)])

    return rank("_t_") < rank("")


def apply_winners(target: DataFrame, winners: DataFrame, dim: Dimension, policy: str = "replace") -> DataFrame:
    """The target with one winner per key applied.

    ``policy``:

    * ``replace``: a winner replaces its target row, even a newer one.
    * ``guard``: a winner is dropped when a target row of its key changed
      strictly later (a NULL time is older than any other).
    * ``newest``: a winner is dropped when a target row ranks before it by
      latest time (NULL lowest), then the other columns ascending with NULL
      last. Being a total order, applying batches one at a time, in any split,
      or twice, gives the same table.

    The result has the dimension's columns plus a boolean ``_staged`` that
    tells which rows are winners.
    """
    if policy not in ("replace", "guard", "newest"):
        raise ValueError(f"unknown policy {policy!r}")
    cols = dim.columns
    if policy != "replace":
        held = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
        same = F.lit(True)
        for k in dim.keys:
            same = same & (F.col(k) == F.col(f"_t_{k}"))
        winners = winners.join(held, same & _ahead(dim, policy), "left_anti")
    kept = target.join(winners.select(*dim.keys), list(dim.keys), "left_anti")
    return kept.select(*cols, F.lit(False).alias(STAGED_FLAG)).unionByName(winners.select(*cols, F.lit(True).alias(STAGED_FLAG)))


def fold(target: DataFrame, changes: DataFrame, dim: Dimension, keep: str = "latest",
         policy: str = "replace") -> DataFrame:
    """Pick the winners among valid changes, write them once, and apply them to the target."""
    return apply_winners(target, staged(winners_of(changes, dim, keep), f"{dim.name}-winners"), dim, policy)


@dataclass
class MergePlan:
    """The outputs of one merge run, all derived from one staging snapshot.

    ``winners`` has one row per key with a valid change in scope.
    """

    target: DataFrame
    winners: DataFrame
    flagged: DataFrame
    residual: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    scope: Interval
    bounds: Interval


def merge_audit(merged: DataFrame, winners: DataFrame, dim: Dimension, scope: Interval, bounds: Interval) -> DataFrame:
    """The run's audit row: staged keys merged, and target rows in scope after it.

    ``staging_count`` counts the keys that had a valid staged row in scope;
    ``query_count`` counts rows of the merged table whose change time is in
    scope, untouched target rows included. ``bounds`` are the nominal
    interval recorded (a bootstrap run records its schedule start).
    """
    inside = F.coalesce(scope.contains(dim.ts), F.lit(False)).cast("long")
    counted = winners.select(F.lit(1).cast("long").alias("s"), F.lit(0).cast("long").alias("q")).unionByName(
        merged.select(F.lit(0).cast("long").alias("s"), inside.alias("q")))
    return counted.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("staging_count"), F.coalesce(F.sum("q"), F.lit(0)).alias("query_count")).select(
        "staging_count",
        "query_count",
        ts_lit(bounds.start).alias("started_at"),
        ts_lit(bounds.end).alias("end_at"),
    )


def plan_merge(target: DataFrame, staging: DataFrame, dim: Dimension, scope: Interval,
               bounds: Interval | None = None, keep: str = "latest",
               guard_stale: bool = False) -> MergePlan:
    """Plan one interval's merge; ``scope`` with ``start=None`` is a bootstrap run.

    Picking the winners runs at once, everything else stays lazy.
    """
    bounds = bounds or scope
    if bounds.start is None:
        raise ValueError("the recorded bounds need a start")
    in_scope = staging.where(scope.contains(dim.ts))
    winners = staged(winners_of(valid_rows(in_scope, dim), dim, keep), f"{dim.name}-winners")
    flagged = apply_winners(target, winners, dim, "guard" if guard_stale else "replace")
    merged = flagged.drop(STAGED_FLAG)
    return MergePlan(
        target=merged,
        winners=winners,
        flagged=flagged,
        residual=drain(staging, dim.ts, scope).select(*dim.columns),
        quarantine=quarantine_rows(in_scope, dim),
        audit=merge_audit(merged, winners, dim, scope, bounds),
        scope=scope,
        bounds=bounds,
    )


class UpsertRejected(RuntimeError):
    """A full upsert found NULL, repeated or over-long staged values."""


def upsert_violations(staging: DataFrame, dim: Dimension) -> DataFrame:
    """Staged keys that make a full upsert fail: NULL, repeated, or carrying an over-long value."""
    grouped = staging.groupBy(*dim.keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(too_long(dim)).alias("too_long"),
    )
    return grouped.where(null_key(dim) | (F.col("row_count") > 1) | F.col("too_long"))


def full_upsert(target: DataFrame, staging: DataFrame, dim: Dimension,
                carry: Sequence[str] | None = None) -> DataFrame:
    """Replace target rows by the staged row of their key and insert new keys.

    There is no interval and no deduplication; callers check
    :func:`upsert_violations` first. Only ``carry`` columns (default: all) are
    taken from staging; the others are inserted as NULL.
    """
    carry = list(dim.columns if carry is None else carry)
    staged = staging.select(
        *[F.col(c) if c in carry or c in dim.keys else F.lit(None).cast(staging.schema[c].dataType).alias(c)
          for c in dim.columns]
    )
    kept = target.join(staging.select(*dim.keys), list(dim.keys), "left_anti")
    return kept.select(*dim.columns).unionByName(staged)
