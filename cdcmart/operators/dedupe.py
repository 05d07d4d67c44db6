"""Choosing one change per key.

The rank of a row is a struct of sort keys, and the winner per key is the
``min`` of ``struct(rank..., payload...)``. Being an aggregate, it combines on
the map side before the shuffle, so a key holding a third of all staged rows
still reaches the reducer as one row per map task; a window over the key
would pull every row of that key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.intervals import micros_since_epoch


def asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def desc_nulls_last(ts: Column) -> list[Column]:
    """Descending order of a timestamp, NULL ranking lowest."""
    return [ts.isNull(), -micros_since_epoch(ts)]


def asc_ts(ts: Column) -> list[Column]:
    return [ts.isNull(), micros_since_epoch(ts)]


def change_rank(ts: str, tiebreak: Sequence[str], keep: str) -> list[Column]:
    """Sort keys of a change: by change time (latest or earliest first), then
    each tiebreak column ascending with NULL last."""
    if keep not in ("latest", "earliest"):
        raise ValueError(f"keep must be 'latest' or 'earliest', not {keep!r}")
    first = desc_nulls_last(F.col(ts)) if keep == "latest" else asc_ts(F.col(ts))
    rest: list[Column] = []
    for c in tiebreak:
        rest += asc_nulls_last(F.col(c))
    return first + rest


def pick_first(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
               carry: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row whose ``rank`` is smallest.

    ``carry`` adds aggregate columns computed over all rows of the key. Ties on
    the whole rank are broken by the payload itself, so results repeat.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)] + [F.col(c) for c in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best, *carry)
    extra = [c for c in out.columns if c not in keys and c != "_best"]
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], *extra)


def pick_change(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                keep: str = "latest") -> DataFrame:
    """Top-1 change per key: the latest (or earliest) row, ties broken by
    ``tiebreak`` ascending with NULL last. Rows with a NULL key or time are
    ignored; values are copied unchanged."""
    valid = df
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    valid = valid.where(F.col(ts).isNotNull())
    out = pick_first(valid, keys, change_rank(ts, tiebreak, keep))
    return out.select(*df.columns)


def latest_by_max(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose time equals its key's latest time; tied rows all survive.

    The per-key maximum is a map-side combined aggregate, and the rows are
    kept with a semi join on (keys, time); adaptive skew handling splits a hot
    (key, time) pair on the large side.
    """
    valid = df
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    valid = valid.where(F.col(ts).isNotNull())
    latest = valid.groupBy(*keys).agg(F.max(ts).alias(ts))
    return valid.join(latest, [*keys, ts], "left_semi").select(*df.columns)
