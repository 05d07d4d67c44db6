"""Column expressions: intervals, schedules and time buckets."""
