"""Streaming CDC merge: staging consumed as a stream of appended rows.

The checkpoint records which staged files were consumed, so it replaces the
drain of the batch merge. Each micro-batch folds its valid rows into the
current dimension with the ``newest`` policy (latest change time first, then
the other columns, then staged before target). That order is total, so the
final table is the same however rows are split into batches, and a batch
replayed after a failure changes nothing.

The dimension lies in a ``DimensionStore``. Each batch writes a version of it,
in which only the buckets with changed keys are new, and its rejected rows to
``{folder}/quarantine/b=N``. A version already complete is not written again,
so a replayed batch is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.operators.merge import STAGED_FLAG, apply_winners, quarantine_rows, rejected, winners_of
from cdcmart.session import staged
from cdcmart.sources.dimension_store import DimensionStore
from cdcmart.sources.schemas import Dimension


@dataclass(frozen=True)
class StreamMergeLayout:
    """The folder that a streaming merge writes to, and the table it starts from."""

    folder: str
    initial_target: str
    buckets: int = 64

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def store(self, spark: SparkSession, dim: Dimension) -> DimensionStore:
        return DimensionStore(spark, f"{self.folder}/target", dim, self.buckets)


def batch_winners(batch: DataFrame, dim: Dimension) -> DataFrame:
    """The latest valid change of each key in a batch, written out."""
    valid = batch.where(~rejected(dim) & F.col(dim.ts).isNotNull())
    return staged(winners_of(valid, dim), f"{dim.name}-winners")


def merge_batch(batch: DataFrame, current: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """The whole next version of the dimension and the batch's rejected rows."""
    return (apply_winners(current, batch_winners(batch, dim), dim, "newest").drop(STAGED_FLAG), quarantine_rows(batch, dim))


def start_stream_merge(spark: SparkSession, changes: DataFrame, dim: Dimension, layout: StreamMergeLayout,
                       available_now: bool = True, processing_time: str | None = None,
                       retain: int | None = None) -> StreamingQuery:
    """Start merging the ``changes`` stream into the dimension.

    ``available_now`` consumes what is there and stops; otherwise batches
    run every ``processing_time``. With ``retain=n`` the query removes the
    versions it wrote itself in this process, and files that only they use,
    once ``n`` newer complete ones exist; versions from other runs, and the
    initial target, are never touched. Keep ``n`` at 2 or more when readers may
    still be reading the previous version.
    """
    if retain is not None and retain < 1:
        raise ValueError("retain must be at least 1")
    store = layout.store(spark, dim)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.versions():
            return
        quarantine_rows(batch, dim).write.mode("overwrite").parquet(f"{layout.quarantine}/b={batch_id:012d}")
        initial = spark.read.schema(dim.schema).parquet(layout.initial_target)
        store.merge(batch_winners(batch, dim), batch_id, "newest", initial)
        if retain is not None:
            store.retain(retain)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", layout.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, dim: Dimension, layout: StreamMergeLayout) -> DataFrame:
    """The dimension as the last complete batch left it."""
    store = layout.store(spark, dim)
    return store.read() if store.versions() else spark.read.schema(dim.schema).parquet(layout.initial_target)
