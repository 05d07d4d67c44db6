"""Histories, arrival times and reports on small tables with known results, all made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.operators.history import value_history, versions_by_run
from cdcmart.operators.mart import build_mart, in_time
from cdcmart.operators.reconcile import explain_stored
from cdcmart.operators.reports import performance, reach_growth, viewer_days, viewer_frequency
from cdcmart.sources.schemas import ARRIVAL_SCHEMA, FACT_SCHEMA, LINEITEM
from tests.fixtures import CREATED, mart_tables, merge_tables, t

DAILY = Schedule.daily(datetime(2022, 9, 1, 15))
DAY = DAILY.interval(0)


def _arrivals(spark):
    one = Decimal("1")
    impressions = [
        (1, 10, one, t(9, 1, 16), t(9, 2, 16)),                   # the last moment that counts
        (1, 10, one, t(9, 1, 16), t(9, 2, 16, 0, 0, 1)),          # too late
        (1, 10, one, t(9, 1, 16), None),                          # never seen to arrive
        (99, 10, one, t(9, 1, 16), t(9, 1, 17)),                  # unknown line item
        (None, 10, one, t(9, 1, 17), t(9, 5)),                    # late, whatever its id
    ]
    clicks = [(2, 20, None, t(9, 1, 18), t(9, 1, 18))]
    return spark.createDataFrame(impressions, ARRIVAL_SCHEMA), spark.createDataFrame(clicks, ARRIVAL_SCHEMA)


def test_lost_and_altered_mart_rows_break_the_balance(spark):
    imp, clk = _arrivals(spark)
    _, _, li, un = mart_tables(spark)
    arrived = in_time(DAILY, timedelta(hours=1))
    mart = build_mart(imp.where(arrived), clk.where(arrived), li, un, DAY)

    def explained(stored):
        found = explain_stored(imp, clk, stored, li, un, DAY, arrived).collect()
        return {r.data_at.hour: (r.fact_impressions, r.mart_impressions, r.late_impressions, r.unknown_impressions, r.balanced)
                for r in found}

    assert explained(mart) == {16: (4, 1, 2, 1, True), 17: (1, 0, 1, 0, True), 18: (0, 0, 0, 0, True)}
    lost = explained(mart.where("click_count = 0"))
    assert not lost[18][-1] and lost[16][-1]
    assert not explained(mart.withColumn("revenue_sum", F.col("revenue_sum") + F.lit(Decimal("0.000000001"))))[16][-1]


def test_history_and_versions_of_a_dimension(spark):
    target, staging = merge_tables(spark)
    found = value_history(target, staging, LINEITEM, "revenue_type").where("id IN (1, 3, 7)").orderBy("id", "valid_from").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "cpm", t(8, 1), t(9, 1, 15)), (1, "cpc", t(9, 1, 15), t(9, 1, 20)), (1, "cpa", t(9, 1, 20), None),
        (3, "cpm", t(9, 2, 10), t(9, 3)), (3, "cpa", t(9, 3), None)]
    runs = versions_by_run(target, staging, LINEITEM, DAILY, 2).where("id IN (1, 2, 6)").orderBy("id", "from_run").collect()
    assert [(r.id, r.revenue_type, r.from_run, r.to_run) for r in runs] == [
        (1, "cpm", -1, 0), (1, "cpa", 0, 2), (2, "cpc", -1, 1), (2, "cpi", 1, 2), (6, "cpm", 0, 2)]


def test_performance_levels(spark):
    rows = performance(build_mart(*mart_tables(spark), DAY), DAILY).collect()
    assert sorted(r.level for r in rows) == ["day", "detail", "detail", "total", "type", "type"]
    total = next(r for r in rows if r.level == "total")
    assert (total.impressions, total.clicks, total.revenue) == (3, 2, Decimal("1.800000001"))
    assert abs(total.click_rate - 2 / 3) < 1e-12 and abs(total.revenue_per_mille - 600) < 1e-3
    assert next(r for r in rows if r.level == "type" and r.unit_type == "banner").click_rate is None
    assert performance(build_mart(*mart_tables(spark), Interval(t(1, 1), t(1, 2))), DAILY).count() == 0


def test_viewer_frequencies(spark):
    seen = [("a", 1), ("a", 1), ("A", 1), ("b", 1), ("", 1), (None, 1), ("a", None), ("a", 2)]
    log = spark.createDataFrame([(u, i, 1, None, CREATED) for u, i in seen], FACT_SCHEMA)
    found = viewer_frequency(log, Interval(CREATED, t(7, 2))).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 3), (1, 2, 1, 1), (2, 1, 1, 1)]


def test_reach_counts_each_viewer_once_per_span(spark):
    visits = {"a": [0, 1, 9], "b": [1], "c": [7], "": [3]}
    rows = [(viewer, line, 10, Decimal("1"), t(9, 1 + day, 16)) for viewer, days in visits.items() for day in days
            for line in ((1, 2) if viewer == "a" else (1, 1))]
    log = spark.createDataFrame(rows, FACT_SCHEMA)
    span = Interval(DAILY.start_of(0), DAILY.start_of(10))
    found = {(r.lineitem_id, r.started_at.day - 1): tuple(r)[2:]
             for r in reach_growth(viewer_days(log, DAILY, span), DAILY).collect()}
    everyone = {0: (1, 1, 1, 1), 1: (2, 2, 2, 1), 7: (1, 3, 3, 1), 9: (1, 2, 3, 0)}
    alone = {0: (1, 1, 1, 1), 1: (1, 1, 1, 0), 9: (1, 1, 1, 0)}
    assert found == {(line, day): n for line, days in ((None, everyone), (1, everyone), (2, alone)) for day, n in days.items()}
