"""Reading and writing the ad tables over JDBC.

Reads are split into parallel ranges of a numeric column (the dimensions'
``id``), so one executor never pulls a whole table. The range bounds come
from a one-row ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType | None = None,
              partition_column: str | None = "id", num_partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``partition_column``."""
    props = dict(properties or {})

    def source():  # a reader keeps its options, and these two reads need different ones
        return spark.read.format("jdbc").option("url", url).options(**props)

    reader = source()
    if partition_column:
        bounds = (source().option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                         f"FROM {table}").load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
                      .option("numPartitions", num_partitions))
    df = reader.option("dbtable", table).load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               properties: dict | None = None) -> None:
    """Write rows to ``table``; ``mode="overwrite"`` with ``truncate`` keeps the table's DDL."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).options(**(properties or {})))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()
