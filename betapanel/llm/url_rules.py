"""Allow and block rules for URLs: a sorted sweep over reversed host names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Host labels from the last to the first, each followed by a NUL: a host's key begins those of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\0"), F.lit("\0"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", spread: int = 64) -> DataFrame:
    """Judge each URL by the longest rule that fits it.

    ``pages`` has page_id and url; ``rules`` has host, path and verdict. A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's. The longest host and path together win; of equally long ones the
    longer host, then the smaller verdict. Returns a row for each page: page_id,
    host, path, rule (host and path, or null) and verdict (``default`` without
    a rule). Rules with a null host or path are ignored.

    Reversed host names turn a rule's hosts into an interval of sorted keys, and
    intervals nest or are apart. So a sweep over rule hosts and the distinct page hosts in one
    order only has to remember the last rule host that it passed: those that
    still hold are among it and the rule hosts that it lies in. Hosts are swept
    by registered name (last two labels) in ``spread`` parts for each last
    label; rules for a last label alone go to all of its parts.
    """
    own = rules.filter("host is not null and path is not null").distinct().withColumn("key", host_key(F.col("host")))
    by_host = own.groupBy("key").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        "verdict", "host", "path")).alias("held"))
    outer = by_host.select(F.col("key").alias("outer"), F.col("held").alias("outer_held"))
    labels = F.split("key", "\0")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "\0"), F.lit("\0")))
    stacks = (by_host.select("key", F.explode(ends).alias("outer")).join(outer, "outer")
              .groupBy("key").agg(F.collect_list(F.struct("outer", "outer_held")).alias("stack")))

    def part(key: Column) -> Column:
        return F.pmod(F.xxhash64(F.get(F.split(key, "\0"), F.lit(1))), F.lit(spread)).cast("int")

    top = F.get(labels, F.lit(0))
    alone = F.size(labels) == 2
    places = F.when(alone, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(part(F.col("key"))))
    opened = stacks.select(top.alias("top"), F.explode(places).alias("part"), "key", F.lit(0).alias("kind"),
                           F.lit(None).cast("string").alias("host"), "stack")

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    asked = (urls.select("host").distinct().withColumn("key", host_key(F.col("host")))
             .select(top.alias("top"), part(F.col("key")).alias("part"), "key", F.lit(1).alias("kind"), "host",
                     F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")))
    sweep = Window.partitionBy("top", "part").orderBy("key", "kind")
    swept = (opened.unionByName(asked).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("kind = 1")
             .select(F.col("host").alias("of"), F.flatten(F.transform(
                 F.filter("stack", lambda x: F.startswith(F.col("key"), x["outer"])), lambda x: x["outer_held"])).alias("held")))
    fitting = F.filter("held", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.reduce(fitting, F.lit(None).cast(_rule_type(by_host)), lambda a, r: F.when(
        a.isNull() | (r["length"] > a["length"]) | ((r["length"] == a["length"]) & (
            (r["host_length"] > a["host_length"]) | ((r["host_length"] == a["host_length"]) & (r["verdict"] < a["verdict"])))),
        r).otherwise(a))
    return (urls.join(swept, F.col("host") == F.col("of"), "left").withColumn("best", best)
            .select("page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def _rule_type(by_host: DataFrame):
    """Type of one rule among those held for a host."""
    return by_host.schema["held"].dataType.elementType
