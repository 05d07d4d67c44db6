"""Declaring the ad tables in the session catalog.

Each table becomes a Parquet catalog table with the declared columns and
length limits, so SQL users can query it by name and an insert of an over-long
value fails. The mart is partitioned by its load interval, as the interval
store writes it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cdcmart.sources.schemas import CHAR_LIMITS, MART_AUDIT_SCHEMA, MERGE_AUDIT_SCHEMA, TABLE_SCHEMAS
from cdcmart.sources.sinks import PARTITION_COLUMN, path_exists


def _ddl(schema: T.StructType, limits: dict[str, int]) -> str:
    return ", ".join(f"`{f.name}` " + (f"VARCHAR({limits[f.name]})" if f.name in limits else f.dataType.simpleString())
                     for f in schema.fields)


def table_schemas() -> dict[str, T.StructType]:
    """The declared tables: facts, staging, dimensions, the mart and the three audit logs."""
    out = dict(TABLE_SCHEMAS)
    out["ad_lineitem_scheduler"] = MERGE_AUDIT_SCHEMA
    out["ad_unit_scheduler"] = MERGE_AUDIT_SCHEMA
    out["m1_d_ad_unit_metrics_scheduler"] = MART_AUDIT_SCHEMA
    return out


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create any missing catalog table under ``root``; returns the qualified names.

    A table lies in ``{name}.parquet`` if that exists, as source tables do, else
    in ``{name}``, as the jobs write it. The mart's stored intervals are listed
    in the catalog; call this again once later loads have added some.
    """
    names = []
    for name, schema in table_schemas().items():
        qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
        location = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{location}.parquet"):
            location += ".parquet"
        stored = name == "m1_d_ad_unit_metrics"
        columns = T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType())]) if stored else schema
        part = f" PARTITIONED BY (`{PARTITION_COLUMN}`)" if stored else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(columns, CHAR_LIMITS.get(name, {}))}) "
                  f"USING parquet{part} LOCATION '{location}'")
        if stored and path_exists(spark, location):
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        names.append(qualified)
    return names
