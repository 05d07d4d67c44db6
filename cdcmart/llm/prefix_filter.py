"""Groups of similar sets, found through the rarest elements of each set.

All sets are put into one order of elements, from rare to common. Two sets with
a Jaccard similarity of at least p percent share so many elements that one of
the first few of both, their prefixes, is the same. So only sets with a common
element in their prefixes are compared, and of these only pairs whose sizes and
whose positions of that element leave enough to share.

In a large group of near copies nearly all pairs would be similar. So each set
is first compared with the most central one under each of its elements: the one
that holds the fewest rarer elements, such as the original of edited copies.
After that only sets that these links have not joined are compared, and a set
that belongs with most of a list asks nothing there.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.llm.components import components
from cdcmart.session import staged

#: Size classes within one span of sizes that can be similar.
STEPS = 8


def prefix_length(size: int, percent: int) -> int:
    """How many of the rarest elements a set is listed under."""
    return size - -(-percent * size // 100) + 1


def enough(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar if they share that many elements."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def similar_groups(entries: DataFrame, verified: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(set_id, group) for every set that is similar to another; the group is its smallest set_id.

    ``entries`` has a row for each element in the prefix of a set, but for those
    of a single set: element, set_id, size and place (how many elements of
    the set are rarer). It is read several times, so give a written table.
    ``verified`` takes distinct pairs (a, b) of set ids and returns the similar
    ones. Groups are reached over links between similar sets.
    """

    def size_class(size: Column, steps: int = STEPS) -> Column:
        return F.floor(F.log(size) * (steps / math.log(100 / percent))).cast("int")

    def side(rows: DataFrame, name: str, *more: str | Column) -> DataFrame:
        return rows.select("element", F.col("set_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("size", "place")], *more)

    def possible_pairs(pairs: DataFrame) -> DataFrame:
        left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
        return pairs.where((F.col("a") != F.col("b")) & enough(left, F.col("size_a"), F.col("size_b"), percent)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    depth = F.col("place") / F.col("size")
    level = size_class(F.col("size"), 1)
    central = entries.groupBy("element", level.alias("level")).agg(
        F.min(F.struct(depth.alias("depth"), "set_id", "size", "place")).alias("first")).select("element", "level", "first.*")
    near_levels = F.explode(F.sequence(level - 1, level + 1)).alias("level")
    first = staged(verified(possible_pairs(
        side(entries, "a", near_levels).join(side(central, "b", "level"), ["element", "level"]))), "first-links")

    joined = components(first)
    parted = staged(entries.join(joined, entries.set_id == joined.node, "left").select(
        *entries.columns, F.coalesce("component", "set_id").alias("part")), "parted-entries")
    main = parted.groupBy("element").agg(F.min(F.struct(depth.alias("depth"), "part")).alias("m")).select(
        "element", F.col("m.part").alias("main"))
    size = F.col("size")
    lowest = F.ceil(size * percent / 100)
    highest = F.floor((size - F.col("place")) * (100 + percent) / percent) - size + 1
    asking = parted.join(main, "element").where((F.col("part") != F.col("main")) & (lowest <= highest))
    asked_classes = F.explode(F.sequence(size_class(lowest), size_class(highest))).alias("class")
    pairs = side(asking, "a", F.col("part").alias("part_a"), asked_classes).join(
        side(parted, "b", F.col("part").alias("part_b"), size_class(size).alias("class")), ["element", "class"])
    links = first.unionByName(verified(possible_pairs(pairs.where("part_a != part_b"))))
    return components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
