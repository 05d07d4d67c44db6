"""Placing rows on shards through a lookup table.

Every shard ranks the slots of a table of prime size in an order of its own.
The shards take turns, each claiming its next free slot, until the table is
full. A row's key then gives its slot, and the slot its shard. Shards get
almost equal shares, and a change of the shard list moves few other keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table; a prime, and at least a hundred times the number of shards.
SLOTS = 65_537


def filled_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that holds each slot.

    ``slots`` must be prime, so that every step through the table visits all
    of them. A shard's order depends on its name alone.
    """
    if not shards or len(set(shards)) < len(shards) or 100 * len(shards) > slots:
        raise ValueError(f"1 to {slots // 100} different shard names are needed")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot; its size is fixed, whatever the data."""
    numbers = ",".join(map(str, filled_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    held = spark.range(1).select(F.posexplode(F.split(F.lit(numbers), ",")).alias("slot", "number"))
    return held.select("slot", F.get(names, F.col("number").cast("int")).alias("shard"))


def placed(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns slot and shard, which replace any of these names.

    Rows with equal keys share a shard, and so do those without one. Every
    row is kept, and an empty table stays empty. The table of ``slots`` rows
    is broadcast, so nothing is shuffled.
    """
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    keyed = rows.select(*kept, F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write placed rows as one folder per shard, each from a single task."""
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
