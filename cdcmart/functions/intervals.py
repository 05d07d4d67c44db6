"""Load intervals, schedules and the time expressions built on them.

Every time column in the ad tables is a ``TIMESTAMP_NTZ`` meant as UTC. All
expressions here stay in NTZ arithmetic (field extraction and
``timestamp_add``), so no result depends on the session time zone, and a
filter on the raw column reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def _naive_utc(value: datetime | str) -> datetime:
    """A datetime as naive UTC; aware values are converted first."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; aware datetimes are converted to UTC."""
    text = _naive_utc(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to an NTZ timestamp.

    Built from the value's own fields, so it never passes through the
    session zone: ``timestamp_diff`` would, and on a daylight-saving night it
    maps two different wall-clock times to the same instant.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def _micros_of(value: datetime) -> int:
    return (value - _EPOCH) // timedelta(microseconds=1)


def hour_bucket(ts: Column | str) -> Column:
    """Truncate an NTZ timestamp to the hour, keeping the NTZ type.

    ``date_trunc`` would return a zoned timestamp and pass through the session
    zone; rebuilding the value from its fields avoids both.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


@dataclass(frozen=True)
class Interval:
    """A half-open time interval ``[start, end)``; ``start=None`` is unbounded."""

    start: datetime | None
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "end", _naive_utc(self.end))
        if self.start is not None:
            object.__setattr__(self, "start", _naive_utc(self.start))
            if self.start >= self.end:
                raise ValueError(f"empty interval [{self.start}, {self.end})")

    @classmethod
    def of(cls, start: datetime | str | None, end: datetime | str) -> "Interval":
        return cls(None if start is None else _naive_utc(start), _naive_utc(end))

    def contains(self, ts: Column | str) -> Column:
        """``start <= ts < end``; a NULL timestamp never matches."""
        c = F.col(ts) if isinstance(ts, str) else ts
        pred = c < ts_lit(self.end)
        if self.start is not None:
            pred = (c >= ts_lit(self.start)) & pred
        return pred

    def outside(self, ts: Column | str) -> Column:
        """The exact complement of :meth:`contains`; NULL timestamps are outside."""
        return ~F.coalesce(self.contains(ts), F.lit(False))

    def date_predicate(self, col: str) -> Column:
        """Partition predicate for a DATE partition column holding the event date.

        Keeps the dates the interval touches, so folders outside it are
        pruned before any file is opened; the exact time filter still runs
        on the rows.
        """
        last = (self.end - timedelta(microseconds=1)).date()
        pred = F.col(col) <= F.lit(last)
        if self.start is not None:
            pred = (F.col(col) >= F.lit(self.start.date())) & pred
        return pred

    def is_hour_aligned(self) -> bool:
        def whole(t: datetime | None) -> bool:
            return t is None or (t.minute == 0 and t.second == 0 and t.microsecond == 0)

        return whole(self.start) and whole(self.end)

    def require_hour_aligned(self) -> "Interval":
        """The mart deletes by hour bucket, so its bounds must be whole hours."""
        if not self.is_hour_aligned():
            raise ValueError(f"interval bounds must be whole hours: {self}")
        return self


def in_interval(ts: Column | str, iv: Interval) -> Column:
    return iv.contains(ts)


@dataclass(frozen=True)
class Schedule:
    """A series of back-to-back intervals ``origin + k*step`` for k = 0, 1, ...

    ``origin`` is the schedule's first interval start; its first run is the
    bootstrap run, which has no lower bound.
    """

    origin: datetime
    step: timedelta

    def __post_init__(self) -> None:
        object.__setattr__(self, "origin", _naive_utc(self.origin))
        if self.step <= timedelta(0):
            raise ValueError("schedule step must be positive")

    @classmethod
    def hourly(cls, origin: datetime | str) -> "Schedule":
        return cls(_naive_utc(origin), timedelta(hours=1))

    @classmethod
    def daily(cls, origin: datetime | str) -> "Schedule":
        return cls(_naive_utc(origin), timedelta(days=1))

    @property
    def step_micros(self) -> int:
        return self.step // timedelta(microseconds=1)

    def start_of(self, k: int) -> datetime:
        return self.origin + k * self.step

    def interval(self, k: int, bootstrap: bool = False) -> Interval:
        """Interval ``k``; with ``bootstrap`` its lower bound is dropped."""
        start = None if bootstrap else self.start_of(k)
        return Interval(start, self.start_of(k + 1))

    def index_of(self, start: datetime | str) -> int:
        start = _naive_utc(start)
        k, rem = divmod(start - self.origin, self.step)
        if rem:
            raise ValueError(f"{start} is not an interval start of {self}")
        return k

    def count_until(self, end: datetime | str) -> int:
        """Number of whole intervals from the origin that end at or before ``end``."""
        end = _naive_utc(end)
        if end < self.origin:
            return 0
        return (end - self.origin) // self.step

    def closed_count(self, as_of: datetime | str, delay: timedelta) -> int:
        """Intervals whose end plus ``delay`` is at or before ``as_of``."""
        return self.count_until(_naive_utc(as_of) - delay)

    def index_expr(self, ts: Column | str) -> Column:
        """Zero-based interval index of a timestamp (floor division, NULL stays NULL)."""
        diff = micros_since_epoch(ts) - F.lit(_micros_of(self.origin))
        step = F.lit(self.step_micros)
        # exact floor division, also for timestamps before the origin
        return ((diff - F.pmod(diff, step)) / step).cast("long")

    def run_index_expr(self, ts: Column | str, first: int, count: int, bootstrap: bool) -> Column:
        """Index of the run, among ``count`` runs from ``first``, that consumes ``ts``.

        With ``bootstrap`` the first run also takes everything before it. Rows
        outside every run get NULL.
        """
        k = self.index_expr(ts)
        last = first + count - 1
        low = k < F.lit(first)
        return (
            F.when(k.isNull(), F.lit(None).cast("long"))
            .when(low, F.lit(first) if bootstrap else F.lit(None).cast("long"))
            .when(k > F.lit(last), F.lit(None).cast("long"))
            .otherwise(k)
        )

    def start_expr(self, k: Column) -> Column:
        """NTZ start of interval ``k`` (a long column)."""
        return F.timestamp_add("MICROSECOND", k * F.lit(self.step_micros), ts_lit(self.origin))

    def floor_expr(self, ts: Column | str) -> Column:
        """NTZ start of the interval holding ``ts``."""
        return self.start_expr(self.index_expr(ts))


def closed_rows(df, ts: str, schedule: Schedule, as_of: datetime | str, delay: timedelta):
    """Rows whose schedule interval has closed by ``as_of``.

    An interval is closed when its end plus the lateness ``delay`` is at or
    before ``as_of``; the cutoff is floored to an interval boundary, so only
    whole intervals pass and a job can run without waiting on the clock.
    """
    cutoff = schedule.start_of(schedule.closed_count(as_of, delay))
    return df.where(F.col(ts) < ts_lit(cutoff))
