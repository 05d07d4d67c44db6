"""Reading the ad tables with their declared schemas, as batches or streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cdcmart.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan one Parquet table (a file or a folder) with a declared schema."""
    return spark.read.schema(schema).parquet(location)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of appended files.

    A folder is watched for new files. A single file is read through a glob
    on its name with the parent as base path, which the file stream source
    requires.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if location.endswith(".parquet"):
        parent, name = posixpath.split(location.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
    return reader.parquet(location)


class TableSource:
    """Resolves the ad tables by name under one root folder.

    Each table is ``{root}/{name}.parquet`` (a file or a folder of files) and
    is read with the schema declared for it. ``date_partitions`` names, per
    table, a DATE partition column holding the event date (fact logs stored
    as ``dt=YYYY-MM-DD`` folders); reads for a span then prune folders
    outside it. ``places`` gives the locations of tables that lie elsewhere,
    such as those a job has written anew.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str = "{name}.parquet",
                 date_partitions: dict[str, str] | None = None, places: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pattern = pattern
        self.date_partitions = dict(date_partitions or {})
        self.places = dict(places or {})

    def location(self, name: str) -> str:
        return self.places.get(name) or f"{self.root}/{self.pattern.format(name=name)}"

    def moved(self, places: dict[str, str]) -> TableSource:
        """The same tables, but for those that now lie at ``places``."""
        partitions = {name: column for name, column in self.date_partitions.items() if name not in places}
        return TableSource(self.spark, self.root, self.pattern, partitions, {**self.places, **places})

    def schema(self, name: str) -> T.StructType:
        return TABLE_SCHEMAS[name]

    def read(self, name: str, span=None) -> DataFrame:
        """The table in its declared columns; with a ``span`` (an ``Interval``)
        and a date partition column, only the partitions it touches are read."""
        schema = self.schema(name)
        part = self.date_partitions.get(name)
        if part is None:
            return read_table(self.spark, self.location(name), schema)
        full = T.StructType(schema.fields + [T.StructField(part, T.DateType(), True)])
        df = read_table(self.spark, self.location(name), full)
        if span is not None:
            df = df.where(span.date_predicate(part))
        return df.select(*schema.fieldNames())

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_table(self.spark, self.location(name), self.schema(name), max_files_per_trigger)
