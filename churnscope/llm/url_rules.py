"""Allow or block web addresses by given rules and by learned path templates.

Addresses that a rule decides serve as labelled examples for those that none
does. Per host, paths form a tree: frequent segments keep their names, variable
ones become ``*``, and sibling branches with like shares of blocked addresses
merge. A template is rejected when nearly all its labelled addresses are
blocked. Few labels count less, and the host's other labels fill in.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.sources.tables import read_table

LEAST_ADDRESSES = 5  # with a segment that keeps its name
LIKE = 2.0  # standard errors by which the shares of merged branches may differ
PRIOR = 5.0  # labelled addresses that the level above counts for
REJECTED = 0.7  # smoothed share of blocked addresses


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.col("path").startswith(rule.path), named).otherwise(found)
    return found


def _labels() -> list[Column]:
    return [F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked")]


def _branches(rows: DataFrame) -> DataFrame:
    """(``host``, ``template``, ``segment``, ``branch``): segments that keep their names, like ones merged.

    A branch is named by its segment; one of several by the first and their
    number, as in ``de#3`` (no path holds a ``#``).
    """
    found = stored(
        rows.where("segment is not null")
        .groupBy("host", "template", "segment")
        .agg(F.count("*").alias("rows"), *_labels())
        .where(F.col("rows") >= LEAST_ADDRESSES),
        "url-segments",
    )
    # Siblings with equal counts always merge, so only distinct counts are put in order, however many names there are.
    counts = ["host", "template", "labelled", "blocked"]
    alike = found.groupBy(*counts).agg(F.min("segment").alias("first"), F.count("*").alias("names"))
    share = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    siblings = Window.partitionBy("host", "template").orderBy(F.col("labelled") > 0, "share", "labelled")
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + 2))
    apart = F.col("share") - F.lag("share").over(siblings) > LIKE * (F.col("error") + F.lag("error").over(siblings))
    # Branches without labels merge among themselves only.
    new = apart | ((F.col("labelled") > 0) != (F.lag("labelled").over(siblings) > 0))
    numbered = (
        alike.withColumn("share", share)
        .withColumn("error", error)
        .withColumn("new", F.coalesce(new, F.lit(False)).cast("int"))
        .withColumn("group", F.sum("new").over(siblings))
    )
    together = Window.partitionBy("host", "template", "group")
    first, names = F.min("first").over(together), F.sum("names").over(together)
    branch = F.when(names == 1, first).otherwise(F.concat_ws("#", first, names.cast("string")))
    return found.join(numbered.select(*counts, branch.alias("branch")), counts).select(
        "host", "template", "segment", "branch"
    )


def _common_runs(rows: DataFrame) -> DataFrame:
    """(``host``, ``template``, ``_run``): the segments that all longer addresses of a place go on with.

    Places with too few addresses for a named segment are left out.
    """
    places = rows.where(F.size("_left") > 0).groupBy("host", "template")
    # What the first and the last in order share, all between them share too.
    ends = places.agg(F.count("*").alias("rows"), F.min("_left").alias("low"), F.max("_left").alias("high"))
    parting = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(parting == 0, F.size("low")).otherwise(parting - 1).cast("int")
    return ends.where(F.col("rows") >= LEAST_ADDRESSES).select("host", "template", F.slice("low", 1, shared).alias("_run"))


def with_template(rows: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``blocked`` (boolean, null without a label).

    Each round takes every place of the tree to its next fork and past it, so
    long addresses without forks need no more rounds than short ones.
    """
    own = rows.columns
    rows = rows.withColumn("template", F.lit("")).withColumn("_left", F.array_remove(F.split("path", "/"), ""))
    while True:
        rows = stored(rows, "url-tree")
        runs = stored(_common_runs(rows), "url-runs")
        if runs.isEmpty():
            break  # no segment from here on can keep its name
        run = F.when(F.size("_left") > 0, F.col("_run"))
        passed = F.coalesce(F.size(run), F.lit(0))
        named = F.when(passed > 0, F.concat(F.lit("/"), F.array_join(run, "/"))).otherwise("")
        rows = rows.join(runs, ["host", "template"], "left").select(
            *own,
            F.concat("template", named).alias("template"),
            F.get("_left", passed).alias("segment"),
            F.slice("_left", passed + 2, F.size("_left")).alias("_left"),
        )
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        rows = rows.join(_branches(rows), ["host", "template", "segment"], "left").select(
            *own, "_left", F.concat("template", step).alias("template")
        )
    return rows.select(*own, F.concat("template", F.repeat(F.lit("/*"), F.size("_left"))).alias("template"))


def with_blocked_share(rows: DataFrame) -> DataFrame:
    """Add ``blocked_share`` of the template, smoothed by that of the host; one half without any label."""
    rows = stored(rows, "url-templates")
    templates = rows.groupBy("host", "template").agg(*_labels())
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("of_host"), F.sum("blocked").alias("in_host"))
    by_host = (F.col("in_host") + PRIOR / 2) / (F.col("of_host") + PRIOR)
    share = (F.col("blocked") + PRIOR * by_host) / (F.col("labelled") + PRIOR)
    shares = templates.join(hosts, "host").select("host", "template", share.alias("blocked_share"))
    return rows.join(shares, ["host", "template"])


def judged_addresses(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``), with its rule or else its template's share."""
    found = with_host_and_path(pages.select("page_id", "url")).withColumn("_rule", matching_rule(rules))
    rows = found.select("page_id", "host", "path", "_rule.rule", (F.col("_rule.verdict") == "block").alias("blocked"))
    blocked = F.coalesce("blocked", F.col("blocked_share") >= REJECTED)
    return with_blocked_share(with_template(rows)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
        "template",
        "blocked_share",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judged_addresses(read_table(spark, tables_dir, "pages"))
