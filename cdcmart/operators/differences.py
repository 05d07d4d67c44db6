"""Finding the rows in which two large copies of a log differ.

Both copies are reduced to row counts and checksums per hour and part of the
keys. Equal sums prove nothing needs to be read again, so only the hours and
parts whose sums differ are compared row by row. What is shuffled grows with
the hours, and with the rows only where the copies really differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, hour_bucket
from cdcmart.session import staged

#: Parts that the rows of an hour are dealt into by their values.
PARTS = 64


def _signed_rows(log: DataFrame, copy: DataFrame, columns: Sequence[str], time: str) -> DataFrame:
    """The rows of both tables with their hour, part and hash; ``side`` is 1 in the log and -1 in the copy."""
    both = log.select(*columns, F.lit(1).alias("side")).unionByName(copy.select(*columns, F.lit(-1).alias("side")))
    # Hashing skips NULLs, so the hash also covers which values are NULL.
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    hashed = both.withColumn("digest", digest)
    return hashed.withColumn("data_at", hour_bucket(time)).withColumn("part", F.pmod("digest", F.lit(PARTS)))


def range_sums(log: DataFrame, copy: DataFrame, columns: Sequence[str], time: str) -> DataFrame:
    """Per hour and part: rows in the log and in the copy, and whether their checksums agree.

    A checksum adds up 64-bit row hashes in two halves, so repeats count, row
    order doesn't, and different rows agree by chance once in 2^64 parts.
    """
    high = F.sum(F.col("side") * F.shiftright("digest", 32))
    low = F.sum(F.col("side") * F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)))
    return _signed_rows(log, copy, columns, time).groupBy("data_at", "part").agg(
        F.count_if(F.col("side") == 1).alias("log_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"),
        ((high == 0) & (low == 0)).alias("same_sums"))


def _within(bounds, time: str) -> Column:
    """The times from the first to the last hour of ``bounds``, and NULL times if it has them."""
    found = F.lit(False)
    if bounds.first is not None:
        found = Interval(bounds.first, bounds.last + timedelta(hours=1)).contains(time)
    return found | F.col(time).isNull() if bounds.timeless else found


def unmatched_rows(log: DataFrame, copy: DataFrame, columns: Sequence[str], time: str, sums: DataFrame) -> DataFrame:
    """The rows that one table holds more often than the other, by ``range_sums``.

    Returns ``columns``, data_at and surplus: how many of these equal rows have
    no partner, above 0 if the log holds them and below 0 if the copy does.
    NULLs equal each other.
    """
    suspects = sums.where(~F.col("same_sums") | (F.col("log_rows") != F.col("copy_rows"))).select(
        F.col("data_at").alias("suspect_at"), F.col("part").alias("suspect_part"))
    bounds = suspects.agg(F.min("suspect_at").alias("first"), F.max("suspect_at").alias("last"),
                          F.coalesce(F.bool_or(F.col("suspect_at").isNull()), F.lit(False)).alias("timeless")).first()
    rows = _signed_rows(log.where(_within(bounds, time)), copy.where(_within(bounds, time)), columns, time)
    here = F.col("data_at").eqNullSafe(F.col("suspect_at")) & (F.col("part") == F.col("suspect_part"))
    return (rows.join(suspects, here, "left_semi").groupBy(*columns, "data_at")
            .agg(F.sum("side").alias("surplus")).where("surplus <> 0"))


def compare_copies(log: DataFrame, copy: DataFrame, names: tuple[str, str], columns: Sequence[str], time: str,
                   unmatched: str) -> DataFrame:
    """Rows and unmatched rows of a log and its copy per hour.

    Every row without a partner is written as Parquet to the new folder
    ``unmatched``, with table_name, the one of ``names`` that holds it, and
    unmatched, the number of such equal rows. Rows without a time form an hour
    of their own. Empty tables have no hours.
    """
    spark = log.sparkSession
    sums = staged(range_sums(log, copy, columns, time), "range-sums")
    extra = unmatched_rows(log, copy, columns, time, sums)
    extra.select(F.when(F.col("surplus") > 0, names[0]).otherwise(names[1]).alias("table_name"), *columns, "data_at",
                 F.abs("surplus").alias("unmatched")).write.parquet(unmatched)
    found = spark.read.parquet(unmatched)
    none = F.lit(0).cast("long")
    of = {name: F.when(F.col("table_name") == name, F.col("unmatched")).otherwise(none) for name in names}
    parts = sums.select("data_at", "log_rows", "copy_rows", none.alias("log_only"), none.alias("copy_only")).unionByName(
        found.select("data_at", none.alias("log_rows"), none.alias("copy_rows"),
                     of[names[0]].alias("log_only"), of[names[1]].alias("copy_only")))
    return parts.groupBy("data_at").agg(*[F.sum(c).alias(c) for c in ("log_rows", "copy_rows", "log_only", "copy_only")])
