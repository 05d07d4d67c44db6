"""The restated mart equals a full reload, however the arriving logs are split into batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.sources.schemas import ARRIVAL_SCHEMA
from cdcmart.sources.tables import TableSource, stream_table
from cdcmart.streaming.mart_restated import RestatedMart, arriving_facts, start_restated_mart

SPAN = Interval(datetime(2022, 9, 1, 15), datetime(2022, 9, 30, 15))


def test_batches_in_order_of_arrival_restate_the_mart(spark, sf_small, tmp_path):
    source = TableSource(spark, sf_small)
    logs = {name: source.read(f"{name}_arrival", SPAN) for name in ("ad_impression", "ad_click")}
    dimensions = (source.read("ad_lineitem"), source.read("ad_unit"))
    mart = RestatedMart(str(tmp_path / "out"), Schedule.daily(SPAN.start), lambda: dimensions)

    def arrive(part: str, condition: str) -> None:
        for name, log in logs.items():
            log.where(condition).coalesce(1).write.parquet(f"{tmp_path}/{name}/{part}")
        streams = [stream_table(spark, f"{tmp_path}/{name}/*", ARRIVAL_SCHEMA) for name in logs]
        start_restated_mart(arriving_facts(*streams, SPAN), mart, str(tmp_path / "checkpoint")).awaitTermination()

    arrive("a", "arrived_at < '2022-09-10 12:30:00'")
    first = mart.store(spark).read()
    assert first.agg(F.max("data_at")).first()[0] <= datetime(2022, 9, 10, 10)
    arrive("b", "arrived_at >= '2022-09-10 12:30:00' AND arrived_at < '2022-09-12 05:00:00'")
    arrive("c", "arrived_at >= '2022-09-12 05:00:00' OR arrived_at IS NULL")
    mart.publish(spark, None, SPAN.end)
    restated = mart.store(spark).read()

    whole = RestatedMart(str(tmp_path / "whole"), Schedule.daily(SPAN.start), lambda: dimensions)
    facts = arriving_facts(*logs.values(), SPAN)
    for _ in range(2):  # a replayed batch changes nothing
        whole.absorb(facts, 0)
    whole.publish(spark, None, SPAN.end)
    expected = whole.store(spark).read()
    assert sorted(map(str, restated.collect())) == sorted(map(str, expected.collect()))
    assert restated.agg(F.sum("late_impressions")).first()[0] > 0
    stored = spark.read.parquet(f"{tmp_path}/out/late").count()
    assert stored == facts.where("late").count() > 0
