"""A streamed hourly mart that takes late facts in instead of dropping them.

Every micro-batch is rolled up into partial cells, which are stored next to the
mart. An hour is published once the logs have arrived up to its end plus the
lateness allowance. Facts that arrive after that are late: they are stored, and
their hours are restated. A restatement adds up the stored partial cells of the
days it touches, so no log is read again and the mart equals a full reload.

A batch replaces its own files and then recomputes whole days of the mart, so a
batch replayed after a failure counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.intervals import Interval, Schedule, ts_lit
from cdcmart.operators.mart import CELL, CLICK, IMPRESSION, enrich, in_time, tagged_facts, to_mart_rows
from cdcmart.sources.schemas import MART_SCHEMA, MONEY, NTZ, WIDE_MONEY
from cdcmart.sources.sinks import MartStore

HOUR = timedelta(hours=1)
COUNTS = ["impression_count", "click_count", "late_impressions", "late_clicks"]
REVENUES = ["revenue_sum", "late_revenue"]
RESTATED_SCHEMA = T.StructType(
    [f for f in MART_SCHEMA.fields if f.name not in ("created_at", "updated_at")]
    + [T.StructField("late_impressions", T.LongType()), T.StructField("late_clicks", T.LongType()), T.StructField("late_revenue", MONEY)])
_PARTIAL_SCHEMA = T.StructType(
    [T.StructField("data_at", NTZ), T.StructField("lineitem_id", T.LongType()), T.StructField("unit_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, WIDE_MONEY) for c in REVENUES]
    + [T.StructField("b", T.LongType()), T.StructField("day", T.LongType())])


def arriving_facts(impressions: DataFrame, clicks: DataFrame, span: Interval | None, delay: timedelta = HOUR) -> DataFrame:
    """Both logs as one table or stream of facts, each marked as late or on time for its hour.

    The logs need an arrived_at column. A fact without one is late.
    """
    late = ~in_time(Schedule.hourly(datetime(1970, 1, 1)), delay)
    return tagged_facts(impressions, clicks, span, "created_at", "arrived_at", late.alias("late"))


@dataclass(frozen=True)
class RestatedMart:
    """The stored mart, its partial cells and its late facts, under ``folder``.

    ``dimensions`` loads the line items and ad units; it is called for every
    batch, so a restated hour gets their current values.
    """

    folder: str
    schedule: Schedule
    dimensions: Callable[[], tuple[DataFrame, DataFrame]]
    delay: timedelta = HOUR

    def store(self, spark: SparkSession) -> MartStore:
        return MartStore(spark, f"{self.folder}/mart", RESTATED_SCHEMA, self.schedule)

    def _at(self, table: str, batch_id: int) -> str:
        return f"{self.folder}/{table}/b={batch_id}"

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of ``arriving_facts`` and publish or restate the hours that it closes or changes."""
        spark = batch.sparkSession
        batch.where("late").drop("late", "data_at").write.mode("overwrite").parquet(self._at("late", batch_id))

        late, shown, clicked = F.col("late"), F.col("source") == IMPRESSION, F.col("source") == CLICK
        cells = batch.groupBy(*CELL).agg(
            F.count_if(shown).alias("impression_count"), F.count_if(clicked).alias("click_count"),
            F.count_if(shown & late).alias("late_impressions"), F.count_if(clicked & late).alias("late_clicks"),
            F.sum("revenue").cast(WIDE_MONEY).alias("revenue_sum"), F.sum(F.when(late, F.col("revenue"))).cast(WIDE_MONEY).alias("late_revenue"))
        cells.withColumn("day", self.schedule.index_expr("data_at")).write.mode("overwrite").partitionBy("day").parquet(
            self._at("cells", batch_id))

        before = None
        if batch_id:
            before = spark.read.schema("arrived_until timestamp_ntz").parquet(self._at("progress", batch_id - 1)).first()[0]
        arrived = batch.agg(F.max("arrived_at")).first()[0]
        until = max((t for t in (before, arrived) if t is not None), default=None)
        spark.createDataFrame([(until,)], "arrived_until timestamp_ntz").write.mode("overwrite").parquet(self._at("progress", batch_id))
        if until is None:
            return
        days = {r[0] for r in self._partial(spark).where(F.col("b") == batch_id).select("day").distinct().collect()}
        if before is not None:
            first, last = (self._day(t - self.delay) for t in (before - HOUR, until))
            days.update(range(first, last + 1))
        self.publish(spark, sorted(days), until - self.delay)

    def _day(self, moment: datetime) -> int:
        return (moment - self.schedule.origin) // self.schedule.step

    def _partial(self, spark: SparkSession) -> DataFrame:
        folder = f"{self.folder}/cells"
        return spark.read.schema(_PARTIAL_SCHEMA).option("basePath", folder).parquet(folder)

    def publish(self, spark: SparkSession, days: list[int] | None, ended_by: datetime) -> None:
        """Recompute the hours of ``days`` (intervals of the schedule; None for all) that ended by then."""
        partial = self._partial(spark).where(F.col("data_at") <= ts_lit(ended_by - HOUR))
        if days is not None:
            partial = partial.where(F.col("day").isin(days))
        cells = partial.groupBy(*CELL).agg(
            *[F.sum(c).alias(c) for c in COUNTS], *[F.sum(c).alias(c) for c in REVENUES])
        known = enrich(cells, *self.dimensions())
        late = [F.col(c) for c in COUNTS[2:]] + [F.col("late_revenue").cast(MONEY).alias("late_revenue")]
        self.store(spark).overwrite(to_mart_rows(known, *late).drop("created_at", "updated_at"))


def start_restated_mart(facts: DataFrame, mart: RestatedMart, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Feed a stream of ``arriving_facts`` into the mart; progress is kept in ``checkpoint``."""
    writer = facts.writeStream.foreachBatch(mart.absorb).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
