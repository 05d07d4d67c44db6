"""Mixing overlapping sources to target weights.

Documents are counted by the pattern of sources they belong to. A min-cost flow
sends each pattern's words to the quotas of its sources, where the first use of
a word is cheaper than its repeats, so repetition spreads evenly. The words a
pattern gives then become whole documents: each is taken as often as all can
be, and a seeded selection of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcmart.session import staged

#: Most times that a document is used.
REPEATS = 3
#: Most patterns of sources; their words are planned on the Spark driver.
PATTERNS = 200_000
#: Groups that the documents of a pattern are dealt into, in an order given by the seed.
GROUPS = 4096
#: Part of a pattern's words that may stay open without another round of selection.
TOLERANCE = 0.001


def min_cost_flow(supplies: dict[str, int], members: dict[str, list], quotas: dict, repeats: int = REPEATS) -> dict[str, int]:
    """Words taken from each pattern so that every source gets its quota, as far as possible.

    ``supplies`` has the words of each pattern and ``members`` its sources. The
    words of a pattern can be used ``repeats`` times, at a cost of 1, 2, ... a
    word. Sends flow along cheapest paths until no source can get more.
    """
    edges: list[list] = []  # to, room, cost; the next or previous entry is the way back
    out: dict = {}

    def connect(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, r, c])

    used = {}
    for pattern, size in supplies.items():
        used[pattern] = range(len(edges), len(edges) + 2 * repeats, 2)
        for k in range(repeats):
            connect("start", ("pattern", pattern), size, k + 1)
        for source in members[pattern]:
            connect(("pattern", pattern), ("source", source), sum(supplies.values()) * repeats, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)
    while True:
        cost, via, queue = {"start": 0}, {}, ["start"]
        for node in queue:
            for e in out.get(node, ()):
                to, room, c = edges[e]
                if room > 0 and cost[node] + c < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + c, e
                    queue.append(to)
        if "end" not in via:
            return {pattern: sum(edges[e ^ 1][1] for e in es) for pattern, es in used.items()}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def planned_words(supplies: dict[str, int], members: dict[str, list], quotas: dict, repeats: int = REPEATS) -> dict[str, int]:
    """The flow of ``min_cost_flow``, solved apart for each group of sources that overlap.

    Where a source and a pattern only have each other, the flow is the quota,
    as far as repeats allow, and needs no search.
    """
    within: dict = {}
    for pattern, sources in members.items():
        for source in sources:
            within.setdefault(source, []).append(pattern)
    taken: dict[str, int] = {}
    for first in supplies:
        if first in taken:
            continue
        group, sources = {first: None}, {}
        reached = [first]
        for pattern in reached:
            for source in members[pattern]:
                if source not in sources:
                    sources[source] = quotas[source]
                    new = [p for p in within[source] if p not in group]
                    group.update(dict.fromkeys(new))
                    reached += new
        if len(group) == 1 and len(sources) == 1:
            taken[first] = min(*sources.values(), repeats * supplies[first])
        else:
            taken |= min_cost_flow({p: supplies[p] for p in group}, {p: members[p] for p in group}, sources, repeats)
    return taken


def capped_targets(sizes: dict, weights: dict, repeats: int = REPEATS) -> dict:
    """Each source's part of all words by weight, at most ``repeats`` times its own; the excess goes to the others."""
    capped: set = set()
    total = sum(sizes.values())
    while True:
        rest = total - sum(repeats * sizes[s] for s in capped)
        shared = sum(weights[s] for s in sizes if s not in capped)
        targets = {s: repeats * sizes[s] if s in capped else rest * weights[s] / shared for s in sizes}
        above = {s for s in sizes if s not in capped and targets[s] > repeats * sizes[s]}
        if not above:
            return {s: float(t) for s, t in targets.items()}
        capped |= above


def cycling_weights(sources, cycle=(1, 2, 3)) -> dict:
    """Weights dealt in turn to the sources in code point order, the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _selected(sized: DataFrame, wanted: dict[str, float], slack: dict[str, float], seed: int) -> tuple[DataFrame, Column]:
    """``sized`` with the column extra: whether a document belongs to the selection of its pattern.

    ``wanted`` has the words to select from each pattern. Groups of documents
    are taken in order while they fit; what is then still open is filled from
    later groups with documents that are smaller than it, until no more than
    ``slack`` is open or nothing fits. At last the smallest document above the
    open rest is taken if that ends nearer to what is wanted. What is broadcast
    has a row per pattern, so ``PATTERNS`` bounds it.
    """
    spark = sized.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sized.withColumns({"order": order, "group": F.pmod(order, F.lit(GROUPS))})
    rest = {p: float(words) for p, words in wanted.items() if words > 0}
    steps: dict[str, list] = {p: [] for p in rest}
    after = dict.fromkeys(rest, -1)
    unfinished = list(rest)
    while unfinished:
        open_now = spark.createDataFrame([(p, after[p], rest[p]) for p in unfinished], "p string, after long, words double")
        groups = (dealt.join(F.broadcast(open_now), F.col("pattern") == F.col("p"))
                  .where((F.col("group") > F.col("after")) & (F.col("size") <= F.col("words")) & (F.col("size") > 0))
                  .groupBy("p", "words", "group").agg(F.sum("size").alias("size")))
        running = groups.withColumn("sum", F.sum("size").over(Window.partitionBy("p").orderBy("group")))
        fitting = running.where("sum <= words").groupBy("p").agg(F.max("group").alias("upto"), F.max("sum").alias("sum")).collect()
        for r in fitting:
            steps[r.p].append((after[r.p], r.upto, rest[r.p]))
            after[r.p], rest[r.p] = r.upto, rest[r.p] - r.sum
        unfinished = [r.p for r in fitting if rest[r.p] > slack[r.p]]
    table = spark.createDataFrame([(p, steps[p], rest[p]) for p in rest],
                                  "p string, steps array<struct<after:long,upto:long,words:double>>, rest double")
    chosen = dealt.join(F.broadcast(table), F.col("pattern") == F.col("p"), "left")
    fits = F.coalesce(F.exists("steps", lambda s: (
        F.col("group") > s["after"]) & (F.col("group") <= s["upto"]) & (F.col("size") <= s["words"])), F.lit(False))
    above = ~fits & (F.col("size") > F.col("rest")) & (F.col("size") < 2 * F.col("rest"))
    place = F.struct("size", "order")
    nearest = chosen.where(above).groupBy(F.col("p").alias("short")).agg(F.min(place).alias("last"))
    found = chosen.join(F.broadcast(nearest), F.col("p") == F.col("short"), "left")
    return found, (fits | F.coalesce(above & (place == F.col("last")), F.lit(False))).cast("long")


def mixed(docs: DataFrame, sources: Column, seed: int = 7, weights=cycling_weights) -> DataFrame:
    """How often the mix uses each document.

    ``sources`` is an array column with the sources of a document; null stands
    for an unknown source. ``weights`` maps the sources to their weights.
    Returns doc_id, text_hash, pattern, size (words; 0 for null texts), copies
    and taken (words, with repeats), one row for each row of ``docs``, and the
    source_size and target of the pattern's first source. The same rows and
    seed give the same mix. Documents without words are never taken. There may
    be ``PATTERNS`` patterns at most, else this raises.
    """
    listed = F.array_sort(F.array_distinct(sources), lambda a, b: F.when(a.eqNullSafe(b), 0).when(
        a.isNull(), 1).when(b.isNull(), -1).when(a < b, -1).otherwise(1))
    sized = staged(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.to_json(listed).alias("pattern"), listed.alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    found = sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).limit(PATTERNS + 1).collect()
    if len(found) > PATTERNS:
        raise ValueError(f"the documents have more than {PATTERNS} patterns of sources")
    supplies = {r.pattern: r["size"] for r in found}
    members = {r.pattern: list(r.sources) for r in found}
    sizes: dict = {}
    for pattern, names in members.items():
        for source in names:
            sizes[source] = sizes.get(source, 0) + supplies[pattern]
    targets = capped_targets(sizes, weights(sizes)) if sizes else {}
    taken = planned_words(supplies, members, {s: round(t) for s, t in targets.items()})

    whole = {p: taken[p] // supplies[p] if supplies[p] else 0 for p in taken}
    chosen, extra = _selected(sized, {p: taken[p] - whole[p] * supplies[p] for p in taken},
                              {p: max(1, TOLERANCE * taken[p]) for p in taken}, seed)
    plan = docs.sparkSession.createDataFrame(
        [(p, whole[p], sizes[m[0]], targets[m[0]]) for p, m in members.items() if m],
        "planned string, whole long, source_size long, target double")
    copies = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + extra).otherwise(0)
    return chosen.join(F.broadcast(plan), F.col("pattern") == F.col("planned"), "left").withColumn("copies", copies).select(
        "doc_id", "text_hash", "pattern", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixture(docs: DataFrame, sources: Column, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, with all their columns."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    plan = (mixed(docs, sources, seed).where("copies > 0")
            .groupBy(F.struct("doc_id", "text_hash").alias("mixed_row")).agg(F.max("copies").alias("mixed_copies")))
    whole = docs.select(F.struct("*").alias("doc"), row.alias("mixed_row"))
    found = whole.join(plan, "mixed_row")
    return found.select("doc", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select("doc.*")
