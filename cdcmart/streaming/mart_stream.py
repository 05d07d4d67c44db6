"""Streaming hourly mart from the impression and click streams.

Each log gets a watermark of its latest event time minus the lateness
allowance; the union's watermark is the smaller of the two. In append mode an
hour's cells are emitted once, when the watermark passes the hour's end, and
facts arriving after that are dropped. The aggregation state and the
consumed offsets live in the checkpoint, and each micro-batch replaces the
hours it emits in the stored mart, so a restarted query neither loses nor
double-counts facts.

Open hours may hold more cells than the executors' heaps, so their state is
kept in RocksDB, on local disk and in bounded memory.

Watermarks need zoned timestamps, so the NTZ event time is cast for the
watermark and the window start is cast back; with the session zone pinned
to UTC both casts keep the wall clock.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.operators.mart import CLICK, IMPRESSION, enrich, to_mart_rows
from cdcmart.session import conf_defaults, ensure_utc, staged_for_step
from cdcmart.sources.schemas import NTZ
from cdcmart.sources.sinks import MartStore

#: A query takes these over when it starts, and a restarted one keeps the provider of its checkpoint.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _delay_text(delay: timedelta) -> str:
    return f"{int(delay.total_seconds())} seconds"


def stream_cells(impressions: DataFrame, clicks: DataFrame, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """Closed hourly cells of both log streams, before any dimension join.

    The dimensions are deliberately not joined here: an inner join lets the
    optimizer infer ``lineitem_id IS NOT NULL`` and push it below the
    watermark, and facts with a NULL id would then stop advancing it.
    """
    ensure_utc(impressions.sparkSession)

    def prep(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("created_at").isNotNull())
            .select(
                F.lit(source).alias("source"),
                F.col("created_at").cast("timestamp").alias("event_time"),
                "lineitem_id",
                "unit_id",
                "revenue",
            )
            .withWatermark("event_time", _delay_text(delay))
        )

    facts = prep(impressions, IMPRESSION).unionByName(prep(clicks, CLICK))
    cells = facts.groupBy(F.window("event_time", "1 hour"), "lineitem_id", "unit_id").agg(
        F.count_if(F.col("source") == IMPRESSION).alias("impression_count"),
        F.count_if(F.col("source") == CLICK).alias("click_count"),
        F.sum("revenue").alias("revenue_sum"),
    )
    return cells.select(
        F.col("window.start").cast(NTZ).alias("data_at"),
        "lineitem_id",
        "unit_id",
        "impression_count",
        "click_count",
        "revenue_sum",
    )


Dims = DataFrame | Callable[[], DataFrame]


def _current(dim: Dims) -> DataFrame:
    return dim() if callable(dim) else dim


def start_mart_stream(cells: DataFrame, lineitems: Dims, units: Dims, store: MartStore, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Join each micro-batch of closed cells to the stored dimensions and
    add the mart rows to ``store``, which must hold one hour per partition.

    The dimensions may be given as loaders (callables returning a
    DataFrame), called once per micro-batch, so a long-running stream joins
    the dimension versions current when each hour closes; a DataFrame keeps
    the file listing it was created with. Every hour is emitted by one batch
    only, so a batch replayed after a failure rewrites just its own hours.

    The cells are staged before the join. Hours mostly close in a batch without
    new facts, which Spark takes for empty when it plans: it would broadcast
    all their cells through the driver. Of staged cells it knows the size.
    """
    if store.schedule.step != timedelta(hours=1):
        raise ValueError("a streamed mart needs a store with hourly partitions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        with staged_for_step(batch, "closed-cells", store.spark) as closed:
            store.overwrite(to_mart_rows(enrich(closed, _current(lineitems), _current(units))))

    writer = cells.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with conf_defaults(cells.sparkSession, STATE_CONF):
        return writer.start()

