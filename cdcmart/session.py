"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. The time columns are NTZ meant as UTC; the
#: zone only matters where a stream casts them for a watermark.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app: str = "cdcmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC, so NTZ values cast for watermarks keep their wall clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that has none gets a private temporary folder, which
    becomes its checkpoint folder. On a cluster the executors could not see
    it, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="cdcmart-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's outputs, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, a table
    that several later steps read is computed once, and Spark knows its size
    when it plans a join with it.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_for_step(df: DataFrame, name: str, reader: SparkSession) -> Iterator[DataFrame]:
    """Like ``staged``, but read back in the session ``reader``, and removed after the ``with`` block that uses it."""
    path = new_run_folder(reader, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield reader.read.schema(df.schema).parquet(path)
    finally:
        made = reader.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(reader.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def conf_defaults(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply those settings of ``conf`` that the session leaves unset, within a ``with`` block."""
    unset = [k for k in conf if spark.conf.get(k, None) is None]
    for k in unset:
        spark.conf.set(k, conf[k])
    try:
        yield
    finally:
        for k in unset:
            spark.conf.unset(k)
