"""How dimension values changed over time, from the staged changes.

A type-1 dimension keeps only its current values. The staged changes still
tell which value an id had when: by change time, or by the scheduled run that
merged it. Versions are reduced by aggregation before any window sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcmart.functions.intervals import Interval, Schedule, micros_since_epoch
from cdcmart.operators.dedupe import change_rank, pick_first
from cdcmart.operators.merge import rejected
from cdcmart.operators.ordered import even_parts, last_before
from cdcmart.session import staged
from cdcmart.sources.schemas import Dimension


def value_history(target: DataFrame, staging: DataFrame, dim: Dimension, column: str) -> DataFrame:
    """One row per key and period in which ``column`` kept one value.

    The versions of a key are its dimension row and its valid staged changes
    with a change time, ordered by that time; a dimension row without one comes
    first. Of versions at the same time the smallest value counts, NULL last.
    ``valid_to`` is NULL for the current period. A key with very many changes
    is split along time.
    """
    keys = list(dim.keys)
    changes = staging.where(~rejected(dim) & F.col(dim.ts).isNotNull())
    versions = target.select(*keys, column, dim.ts).unionByName(changes.select(*keys, column, dim.ts))
    versions = staged(versions.groupBy(*keys, dim.ts).agg(F.min(column).alias("category")), f"{dim.name}-versions")
    part = even_parts(versions, micros_since_epoch(dim.ts))
    followed = last_before(versions, keys, part, [dim.ts], F.struct("category"), "before")
    starts = F.col("before").isNull() | ~F.col("before.category").eqNullSafe(F.col("category"))
    periods = staged(followed.where(starts).drop("before"), f"{dim.name}-periods")
    return last_before(periods, keys, part, [dim.ts], F.struct(dim.ts), "after", backward=True).select(
        F.lit(dim.name).alias("table_name"), *keys, "category", F.col(dim.ts).alias("valid_from"), F.col(f"after.{dim.ts}").alias("valid_to"))


def versions_by_run(target: DataFrame, staging: DataFrame, dim: Dimension, schedule: Schedule, count: int) -> DataFrame:
    """The dimension's rows as they stood after each of the first ``count`` runs.

    Each row holds for the runs ``from_run <= run < to_run``, so a key has at
    most one row more than there are runs. The first run also merges all
    earlier changes, and the latest valid change of a run wins.
    """
    keys = list(dim.keys)
    run = schedule.run_index_expr(F.col(dim.ts), 0, count, True)
    changes = staging.where(Interval(None, schedule.start_of(count)).contains(dim.ts) & ~rejected(dim))
    winners = pick_first(changes.withColumn("from_run", run), [*keys, "from_run"],
                         change_rank(dim.ts, dim.tiebreak, "latest"))
    before = target.select(*dim.columns, F.lit(-1).cast("long").alias("from_run"))
    rows = before.unionByName(winners.select(*dim.columns, "from_run"))
    later = F.lead("from_run").over(Window.partitionBy(*keys).orderBy("from_run"))
    return rows.withColumn("to_run", F.coalesce(later, F.lit(count).cast("long")))
