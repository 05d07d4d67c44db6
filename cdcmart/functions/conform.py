"""Binding a result to a target table's declared schema.

Columns are bound by name, cast to the declared types, and absent ones are
filled with NULL. A value longer than its column's declared limit fails the
job (``raise_error``), since the target table would refuse it; under ANSI
mode an overflowing decimal cast fails likewise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checked_length(col: Column, name: str, limit: int) -> Column:
    """``col`` unchanged, or a job failure when it is longer than ``limit`` code points."""
    message = F.concat(F.lit(f"value too long for {name} (limit {limit}): "), col)
    return F.when(F.char_length(col) > F.lit(limit), F.raise_error(message).cast(T.StringType())).otherwise(col)


def conform(df: DataFrame, schema: T.StructType, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast, NULL-filled and length-checked."""
    limits = limits or {}
    present = set(df.columns)
    out = []
    for f in schema.fields:
        col = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if f.name in limits and f.name in present:
            col = checked_length(col, f.name, limits[f.name])
        out.append(col.alias(f.name))
    return df.select(*out)
