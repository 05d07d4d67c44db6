"""Allowing or blocking pages by rules, and by the path templates that rules teach.

Rules decide on the urls they fit. Their verdicts also label the pages of a
tree of path templates for each host: variable segments become wildcards, and
branches whose labels don't differ statistically are merged. A url without a
rule is blocked if the labelled pages of its template are mostly blocked, or
those of the nearest place above it that has any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.session import staged

#: Different segments at one place of the tree from which on they count as variable.
BRANCHES = 50
#: Standard deviations by which a branch must differ from its siblings to stand alone.
DISTANCE = 2.0


def host_of(url: str) -> Column:
    """What follows the first ://, up to a slash, ? or #, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str]) -> Column:
    """Struct of rule and verdict of the longest rule that fits the columns host and path, else null.

    ``rules`` maps a host with the beginning of a path to allow or block. A
    rule also fits all subdomains of its host.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        same_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(same_host & F.startswith("path", F.lit(slash + path)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, shape and counts) with its template: variable places of the host's tree are wildcards.

    The tree grows level by level, so that segments below a wildcard are counted
    for all of its branches together. A place with ``BRANCHES`` shapes or fewer
    has no variable place below it and is done at once.
    """
    head = F.get("rest", F.lit(0))
    growing = shapes.withColumns({"place": F.array().cast("array<string>"), "rest": F.split("shape", "/")})
    levels = []
    while True:
        large = growing.groupBy("host", "place").agg(F.count("*").alias("n"), F.count_distinct(head).alias("branches")).where(
            F.col("n") > BRANCHES).drop("n")
        name = F.when(F.col("branches") > BRANCHES, "*").otherwise(head)
        level = staged(growing.join(large, ["host", "place"], "left").select(
            *shapes.columns, F.concat("place", F.array(name)).alias("place"),
            F.slice("rest", F.lit(2), F.size("rest")).alias("rest"),
            (F.col("branches").isNull() | (F.size("rest") == 1)).alias("done")), "url-tree-level")
        levels.append(level.where("done").select(*shapes.columns, F.array_join(F.concat("place", "rest"), "/").alias("template")))
        growing = level.where("NOT done").drop("done")
        if growing.isEmpty():
            return reduce(DataFrame.unionAll, levels)


def _merged(templates: DataFrame) -> DataFrame:
    """``templates`` with branch: the siblings' common branch where the labels don't tell a template from them."""
    parent = F.regexp_extract("template", r"(?s)^(.*)/[^/]*$", 1)
    each = templates.groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b")).withColumn("parent", parent)
    pool = each.groupBy("host", "parent").agg((F.sum("b") / F.nullif(F.sum("l"), F.lit(0))).alias("rate"))
    differs = F.abs(F.col("b") - F.col("l") * F.col("rate")) > DISTANCE * F.sqrt(F.col("l") * F.col("rate") * (1 - F.col("rate")))
    branch = F.when((F.col("l") > 0) & differs, F.col("template")).when(F.col("l") == 0, F.col("template")).otherwise(
        F.concat("parent", F.lit("/{like siblings}")))
    return templates.join(each.join(pool, ["host", "parent"]).select("host", "template", branch.alias("branch")), ["host", "template"])


def _inherited(templates: DataFrame) -> DataFrame:
    """(host, template, inherited) for templates without labels: the blocked share at the nearest labelled place, up to the host."""
    parts = F.split("template", "/")
    each = templates.groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
    places = each.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(parts)))).withColumn(
        "place", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    taught = places.groupBy("host", "depth", "place").agg(F.sum("l").alias("n"), ((F.sum("b") + 1) / (F.sum("l") + 2)).alias("share"))
    return places.where("l = 0").select("host", "template", "depth", "place").join(
        taught.where("n > 0"), ["host", "depth", "place"]).groupBy("host", "template").agg(F.max_by("share", "depth").alias("inherited"))


def judged(pages: DataFrame, rules: dict[str, str], at_most: float = 0.8) -> DataFrame:
    """page_id, host, path, rule, verdict, template and blocked_share for every row of ``pages``.

    ``pages`` needs page_id and url. A template is rejected if the share of
    blocked pages among its labelled ones, with one more of each kind added,
    exceeds ``at_most``. One without labels takes the share of the nearest place
    above it that has some; on a host without any it is allowed. Urls that are null or
    have no :// get an empty host and path, and are allowed. Pages are counted
    by host and path before the tree is built, so a large host is no burden.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("fit", fitting_rule(rules))
    shape = F.regexp_replace("path", r"(?<=/)[^/]*[0-9][^/]*", "*")
    urls = staged(urls.select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruled"), shape.alias("shape")), "urls")
    shapes = urls.groupBy("host", "shape").agg(F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    branches = staged(_merged(_templates(shapes)), "url-templates")
    share = branches.groupBy("host", "branch").agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("blocked_share"))
    known = branches.join(share, ["host", "branch"]).join(_inherited(branches), ["host", "template"], "left").select(
        "host", "shape", "template", F.coalesce("inherited", "blocked_share").alias("blocked_share"))
    learned = F.when(F.col("blocked_share") > at_most, "block").otherwise("allow")
    return urls.join(known, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share")
