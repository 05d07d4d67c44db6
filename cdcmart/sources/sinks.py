"""Writing results: new table versions, appended logs and the interval-partitioned mart.

Parquet tables cannot be changed in place, and overwriting a path that the
same plan reads fails and leaves the folder empty. So a job never writes over
an input: a merged dimension or a residual staging table goes to a new
location (``errorifexists``), audit rows and quarantined rows are appended,
and the mart is replaced one schedule interval (one partition folder) at a
time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.functions.intervals import Interval, Schedule


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def write_new(df: DataFrame, location: str, inputs: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a location that must not exist yet and is not an input."""
    norm = location.rstrip("/")
    if any(norm == i.rstrip("/") for i in inputs):
        raise ValueError(f"refusing to write over an input: {location}")
    df.write.mode("errorifexists").parquet(location)


def append(df: DataFrame, location: str) -> None:
    """Append rows, deleting nothing (audit logs, quarantine, split mart)."""
    df.write.mode("append").parquet(location)


def write_once(df: DataFrame, location: str, inputs: tuple[str, ...] = ()) -> None:
    """Like ``write_new``, but leaves the location as it is if an earlier attempt finished writing it.

    A finished write is known by its ``_SUCCESS`` file. A stopped one leaves no
    rows, unless it stopped while Spark published its files; that is an error,
    since nothing here deletes files of an earlier run.
    """
    spark, place = df.sparkSession, location.rstrip("/")
    if path_exists(spark, f"{place}/_SUCCESS"):
        return
    if not path_exists(spark, place):
        write_new(df, place, inputs)
    elif spark.read.schema(df.schema).parquet(place).isEmpty():
        append(df, place)
    else:
        raise RuntimeError(f"{place} holds a part of a stopped write; remove it before the run is resumed")


def append_once(df: DataFrame, location: str) -> None:
    """Append the rows that an earlier attempt of the same run has not appended yet."""
    spark = df.sparkSession
    if path_exists(spark, location):
        df = df.exceptAll(spark.read.schema(df.schema).parquet(location))
    append(df, location)


PARTITION_COLUMN = "interval_start"
_PARTITION_FORMAT = "%Y%m%dT%H%M%S"


class MartStore:
    """The stored hourly mart, one partition folder per schedule interval.

    Rows are filed under the schedule interval that holds their ``data_at``,
    so replacing a load interval means overwriting whole partition folders:
    those with fresh rows by dynamic partition overwrite in one write, and
    those that lose all their rows by overwriting the folder with an empty frame.
    Rows outside the replaced intervals are never read or touched.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, schedule: Schedule,
                 time_column: str = "data_at"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.schedule = schedule
        self.time_column = time_column

    @staticmethod
    def partition_value(start: datetime) -> str:
        return start.strftime(_PARTITION_FORMAT)

    def partition_expr(self):
        """The folder name of a row's partition, from the value's own fields: formatting it as a
        time would pass through the session zone."""
        start = self.schedule.floor_expr(F.col(self.time_column))
        fields = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
        return F.format_string("%04d%02d%02dT%02d%02d%02d", *[f(start) for f in fields])

    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType(), True)])

    def read(self) -> DataFrame:
        """All stored rows, in the declared schema (partition column dropped)."""
        if not path_exists(self.spark, self.location):
            return self.spark.createDataFrame([], self.schema)
        df = (self.spark.read.schema(self.stored_schema())
              .option("basePath", self.location).parquet(self.location))
        return df.select(*self.schema.fieldNames())

    def read_interval(self, iv: Interval) -> DataFrame:
        """Stored rows with ``data_at`` in ``iv``; partition pruning skips other folders."""
        if not path_exists(self.spark, self.location):
            return self.spark.createDataFrame([], self.schema)
        stored = (self.spark.read.schema(self.stored_schema())
                  .option("basePath", self.location).parquet(self.location))
        if iv.start is not None:
            stored = stored.where(F.col(PARTITION_COLUMN).isin(self._values(*self.cover(iv))))
        return stored.select(*self.schema.fieldNames()).where(iv.contains(self.time_column))

    def cover(self, iv: Interval) -> tuple[int, int]:
        """Indices ``[first, last)`` of the partitions ``iv`` touches."""
        if iv.start is None:
            raise ValueError("a mart interval needs a start")
        origin, step = self.schedule.origin, self.schedule.step
        first = (iv.start - origin) // step
        last = -((origin - iv.end) // step)
        return first, last

    def aligned(self, iv: Interval) -> bool:
        """Whether ``iv`` consists of whole partitions."""
        first, last = self.cover(iv)
        return iv.start == self.schedule.start_of(first) and iv.end == self.schedule.start_of(last)

    def _values(self, first: int, last: int) -> list[str]:
        return [self.partition_value(self.schedule.start_of(k)) for k in range(first, last)]

    def _folder(self, k: int) -> str:
        return f"{self.location}/{PARTITION_COLUMN}={self.partition_value(self.schedule.start_of(k))}"

    def _kept_rows(self, iv: Interval) -> tuple[DataFrame | None, dict[int, int]]:
        """Stored rows outside ``iv`` in the (at most two) partitions it covers
        only in part, checkpointed, since those folders are about to be
        overwritten while the plan would still read them."""
        first, last = self.cover(iv)
        partial = sorted({k for k in (first, last - 1)
                          if not (iv.start <= self.schedule.start_of(k) and self.schedule.start_of(k + 1) <= iv.end)})
        if not partial or not path_exists(self.spark, self.location):
            return None, {}
        stored = (self.spark.read.schema(self.stored_schema())
                  .option("basePath", self.location).parquet(self.location))
        values = [self.partition_value(self.schedule.start_of(k)) for k in partial]
        kept = (stored.where(F.col(PARTITION_COLUMN).isin(values)).select(*self.schema.fieldNames())
                .where(iv.outside(self.time_column)).checkpoint(eager=True))
        index = self.schedule.index_expr(self.time_column).alias("k")
        return kept, {r["k"]: r["count"] for r in kept.groupBy(index).count().collect()}

    def replace(self, fresh: DataFrame, iv: Interval, fresh_counts: dict[int, int] | None = None) -> None:
        """Replace the stored rows of ``iv`` by ``fresh``, clearing them even when ``fresh`` is empty.

        ``fresh_counts`` gives the fresh rows per partition index; they are
        counted when it is omitted. Partitions fully inside ``iv`` are
        overwritten; in a partition ``iv`` covers only in part (an hourly
        reload of a daily partition), the stored rows outside ``iv`` are kept.
        Only partitions that hold rows now and get none need a write of
        their own.
        """
        first, last = self.cover(iv)
        kept, kept_counts = self._kept_rows(iv)
        index = self.schedule.index_expr(self.time_column).alias("k")
        if fresh_counts is None:
            fresh_counts = {r["k"]: r["count"] for r in fresh.groupBy(index).count().collect()}
        stored = {r["k"] for r in self.read_interval(iv).select(index).distinct().collect()}
        empty = self.spark.createDataFrame([], self.schema)
        for k in sorted(stored - {k for k in range(first, last) if fresh_counts.get(k) or kept_counts.get(k)}):
            empty.write.mode("overwrite").parquet(self._folder(k))
        rows = fresh.select(*self.schema.fieldNames())
        if kept is not None:
            rows = rows.unionByName(kept)
        self.overwrite(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace every partition that ``rows`` fall into by them; writing the same rows again changes nothing."""
        rows = rows.select(*self.schema.fieldNames()).withColumn(PARTITION_COLUMN, self.partition_expr())
        # Rebalance on the partition column: adaptive execution then sizes the
        # output, a few files per interval at small scale, and a large
        # interval split into advisory-sized pieces instead of one task.
        rows = rows.hint("rebalance", PARTITION_COLUMN)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).parquet(self.location))
