"""Schedule arithmetic against a plain Python model (no Spark needed)."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from cdcmart import Interval, Schedule

ORIGIN = datetime(2022, 9, 1, 15)
steps = st.sampled_from([timedelta(hours=1), timedelta(days=1), timedelta(minutes=30)])
offsets = st.integers(min_value=-10_000, max_value=10_000)


@given(steps, offsets)
def test_interval_k_contains_exactly_its_start(step, k):
    s = Schedule(ORIGIN, step)
    iv = s.interval(k)
    assert iv.start == ORIGIN + k * step and iv.end - iv.start == step
    assert s.index_of(iv.start) == k


@given(steps, st.integers(min_value=-5_000, max_value=5_000), st.integers(min_value=0, max_value=10**6))
def test_closed_count_is_the_number_of_whole_intervals(step, minutes, delay_s):
    s = Schedule(ORIGIN, step)
    as_of = ORIGIN + timedelta(minutes=minutes * 7)
    delay = timedelta(seconds=delay_s)
    n = s.closed_count(as_of, delay)
    if n > 0:
        assert s.start_of(n) + delay <= as_of
    assert s.start_of(n + 1) + delay > as_of


@given(st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2100, 1, 1)))
def test_hour_alignment(value):
    iv = Interval(value, value + timedelta(hours=1))
    whole = value.minute == 0 and value.second == 0 and value.microsecond == 0
    assert iv.is_hour_aligned() == whole
