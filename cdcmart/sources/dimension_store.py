"""A keyed dimension stored in hash buckets, so that a merge rewrites only the buckets it touches.

Layout under the store's location::

    rows/<write>/bucket=7/*.parquet    rows of one bucket, written by one merge
    versions/b=000000000012/           one small table: which write holds each bucket

A version is complete once its table is, and the latest complete version is the
current one. Buckets that a merge doesn't touch keep their files. Files are never
changed, so readers of an older version are not disturbed, and a merge that
stopped half-way leaves no trace in any version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.operators.merge import STAGED_FLAG, apply_winners
from cdcmart.sources.schemas import Dimension

BUCKET = "bucket"


class DimensionStore:
    """The stored versions of ``dim`` under ``location``.

    ``buckets`` counts for a new store only. Choose clearly more than the keys
    that a usual merge changes, and few enough for files of a useful size.
    """

    def __init__(self, spark: SparkSession, location: str, dim: Dimension, buckets: int = 64):
        self.spark = spark
        self.location = location.rstrip("/")
        self.dim = dim
        self.buckets = buckets
        self._written: list[tuple[int, str, list[int]]] = []
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if self.versions():
            self.buckets = self._table(self.versions()[-1]).first()["buckets"]

    def versions(self) -> list[int]:
        """The complete versions, oldest first."""
        folder = self._path(f"{self.location}/versions")
        if not self._fs.exists(folder):
            return []
        found = [status.getPath() for status in self._fs.listStatus(folder)]
        return sorted(int(p.getName()[2:]) for p in found if self._fs.exists(self._path(p, "_SUCCESS")))

    def _version_folder(self, version: int) -> str:
        return f"{self.location}/versions/b={version:012d}"

    def _table(self, version: int) -> DataFrame:
        return self.spark.read.schema("bucket int, folder string, buckets int").parquet(self._version_folder(version))

    def places(self, version: int | None = None) -> dict[int, str]:
        """The folder of every filled bucket, in a version or (by default) the current one."""
        versions = self.versions()
        if version is None and not versions:
            return {}
        return {r[BUCKET]: r["folder"] for r in self._table(versions[-1] if version is None else version).collect()}

    def read(self, version: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The dimension, or the part of it in the buckets ``only``."""
        places = self.places(version)
        folders = [f"{self.location}/{folder}/{BUCKET}={b}" for b, folder in places.items() if only is None or b in only]
        if not folders:
            return self.spark.createDataFrame([], self.dim.schema)
        return self.spark.read.schema(self.dim.schema).parquet(*folders)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.dim.keys), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def merge(self, winners: DataFrame, version: int, policy: str = "replace", initial: DataFrame | None = None) -> None:
        """Write ``version``: the version before it with one winner per key applied, as in ``apply_winners``.

        The first version starts from the table ``initial`` and writes all
        buckets. A version that is already complete stays as it is, so a merge
        can be repeated. ``winners`` is read several times; give a written table.
        """
        versions = self.versions()
        if version in versions:
            return
        before = max((v for v in versions if v < version), default=None)
        places = {} if before is None else self.places(before)
        if before is None:
            target = self.spark.createDataFrame([], self.dim.schema) if initial is None else initial
        else:
            target = self.read(before, [r[0] for r in winners.select(self._bucket()).distinct().collect()])
        folder = f"rows/{version:012d}-{uuid.uuid4().hex[:12]}"
        merged = apply_winners(target, winners, self.dim, policy).drop(STAGED_FLAG).select("*", self._bucket())
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.location}/{folder}")
        made = [int(s.getPath().getName().partition("=")[2]) for s in self._fs.listStatus(self._path(f"{self.location}/{folder}"))
                if s.isDirectory()]
        places |= dict.fromkeys(made, folder)
        rows = [(b, f, self.buckets) for b, f in sorted(places.items())]
        self.spark.createDataFrame(rows, "bucket int, folder string, buckets int").coalesce(1).write.mode("overwrite").parquet(
            self._version_folder(version))
        self._written.append((version, folder, made))

    def retain(self, count: int) -> None:
        """Remove versions that this object wrote itself, but for the latest ``count`` and the files they use."""
        if count < 1:
            raise ValueError("retain must be at least 1")
        kept = self.versions()[-count:]
        used = {(f, b) for v in kept for b, f in self.places(v).items()}
        remaining = []
        for version, folder, buckets in self._written:
            if version not in kept:
                self._fs.delete(self._path(self._version_folder(version)), True)
            left = [b for b in buckets if (folder, b) in used]
            for b in set(buckets) - set(left):
                self._fs.delete(self._path(f"{self.location}/{folder}/{BUCKET}={b}"), True)
            if left or version in kept:
                remaining.append((version, folder, left))
        self._written = remaining
