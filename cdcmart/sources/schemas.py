"""Declared schemas of the ad tables, with their character limits.

Schemas are fixed and bound by name, never inferred. String columns carry
their declared ``VARCHAR(n)`` limit in :data:`CHAR_LIMITS`; a cast to a plain
Spark string checks nothing, so the jobs check the limits themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(27, 9)
WIDE_MONEY = T.DecimalType(38, 9)
NTZ = T.TimestampNTZType()


def _fields(*spec: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


FACT_SCHEMA = _fields(
    ("user_id", T.StringType(), True),
    ("lineitem_id", T.LongType(), True),
    ("unit_id", T.LongType(), True),
    ("revenue", MONEY, True),
    ("created_at", NTZ, True),
)

#: A log with the time each row landed, but without its viewer.
ARRIVAL_SCHEMA = _fields(
    ("lineitem_id", T.LongType(), True),
    ("unit_id", T.LongType(), True),
    ("revenue", MONEY, True),
    ("created_at", NTZ, True),
    ("arrived_at", NTZ, True),
)

LINEITEM_SCHEMA = _fields(
    ("id", T.LongType(), False),
    ("revenue_type", T.StringType(), True),
    ("created_at", NTZ, True),
    ("updated_at", NTZ, True),
)

UNIT_SCHEMA = _fields(
    ("id", T.LongType(), False),
    ("unit_type", T.StringType(), True),
    ("created_at", NTZ, True),
    ("updated_at", NTZ, True),
)


def staging_of(schema: T.StructType) -> T.StructType:
    """Staging tables have the dimension's columns, all nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


MART_SCHEMA = _fields(
    ("lineitem_id", T.LongType(), True),
    ("revenue_type", T.StringType(), True),
    ("unit_type", T.StringType(), True),
    ("unit_id", T.LongType(), True),
    ("data_at", NTZ, True),
    ("impression_count", T.LongType(), True),
    ("click_count", T.LongType(), True),
    ("revenue_sum", MONEY, True),
    ("created_at", NTZ, True),
    ("updated_at", NTZ, True),
)

MERGE_AUDIT_SCHEMA = _fields(
    ("staging_count", T.LongType(), True),
    ("query_count", T.LongType(), True),
    ("started_at", NTZ, True),
    ("end_at", NTZ, True),
)

MART_AUDIT_SCHEMA = _fields(
    ("mart_count", T.LongType(), True),
    ("query_count", T.LongType(), True),
    ("started_at", NTZ, True),
    ("end_at", NTZ, True),
)

# Declared VARCHAR limits of the ad tables, in characters (code points).
CHAR_LIMITS: dict[str, dict[str, int]] = {
    "ad_impression": {"user_id": 32},
    "ad_click": {"user_id": 32},
    "ad_lineitem": {"revenue_type": 16},
    "ad_lineitem_staging": {"revenue_type": 16},
    "ad_unit": {"unit_type": 16},
    "ad_unit_staging": {"unit_type": 16},
    "m1_d_ad_unit_metrics": {"revenue_type": 16, "unit_type": 16},
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ad_impression": FACT_SCHEMA,
    "ad_click": FACT_SCHEMA,
    "ad_impression_arrival": ARRIVAL_SCHEMA,
    "ad_click_arrival": ARRIVAL_SCHEMA,
    "ad_lineitem": LINEITEM_SCHEMA,
    "ad_lineitem_staging": staging_of(LINEITEM_SCHEMA),
    "ad_unit": UNIT_SCHEMA,
    "ad_unit_staging": staging_of(UNIT_SCHEMA),
    "m1_d_ad_unit_metrics": MART_SCHEMA,
}


@dataclass(frozen=True)
class Dimension:
    """A keyed type-1 dimension fed by a CDC staging table.

    ``keys`` form the primary key; ``ts`` is the change time that decides
    which load interval a staged row belongs to; ``limits`` are the declared
    character limits checked before a row may be merged.
    """

    name: str
    staging: str
    schema: T.StructType
    keys: tuple[str, ...] = ("id",)
    ts: str = "updated_at"
    limits: tuple[tuple[str, int], ...] = ()

    @property
    def audit_table(self) -> str:
        return f"{self.name}_scheduler"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def tiebreak(self) -> list[str]:
        """Columns that order rows tied on key and change time, in schema order."""
        return [c for c in self.columns if c not in self.keys and c != self.ts]


LINEITEM = Dimension(
    name="ad_lineitem",
    staging="ad_lineitem_staging",
    schema=LINEITEM_SCHEMA,
    limits=(("revenue_type", 16),),
)

UNIT = Dimension(
    name="ad_unit",
    staging="ad_unit_staging",
    schema=UNIT_SCHEMA,
    limits=(("unit_type", 16),),
)

DIMENSIONS = {d.name: d for d in (LINEITEM, UNIT)}
