"""Allow and block rules on hosts and paths, joined to urls by a sorted sweep.

A host written from its last label to its first makes all its subdomains one
interval of keys: ``example.com`` becomes ``com.example.`` and every host
below it starts with that.  Such intervals nest or are apart.  The bounds of
the rules' intervals and the urls are sorted together by key; each bound
carries the stack of rules active from there on, and a url reads the stack of
the last bound before it.  Among the active rules whose path starts the
url's path, the longest wins.

The sort is by ranges of (key, url id), so one host with a large share of all
urls spreads over many partitions; what a partition needs from those before
it is one stack.  Everything is DataFrame operations.

A null url, or one without ``://``, has an empty host and path and meets no
rule.  Urls without a rule are allowed.  Repeated rows each get a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.stored import stored

#: What a url without any rule gets.
DEFAULT_VERDICT = "allow"

A_TO_Z, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, A_TO_Z, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_bounds(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes, as (key, stack).

    A host's interval opens at its key and closes after every key that starts
    with it.  The stack at its opening holds the rules of the host and of all
    hosts above it; at its closing, those of the hosts above it alone.
    """
    own = (
        rules.where("host is not null and host <> '' and path is not null")
        .select(
            F.translate("host", A_TO_Z, LOWER).alias("host"),
            F.struct(
                (F.length("host") + F.length("path")).alias("size"),
                F.col("path"),
                F.concat(F.translate("host", A_TO_Z, LOWER), "path").alias("rule"),
                F.col("verdict"),
            ).alias("entry"),
        )
        .groupBy("host")
        .agg(F.collect_set("entry").alias("entries"))
    )
    labels = F.split("host", r"\.")
    above = own.select(
        "host",
        F.explode(F.sequence(F.lit(1), F.size(labels))).alias("skip"),
        labels.alias("labels"),
    ).select(
        "host",
        (F.col("skip") == 1).alias("itself"),
        F.array_join(F.slice("labels", F.col("skip"), F.size("labels")), ".").alias("upper"),
    )
    stacks = (
        above.join(own.select(F.col("host").alias("upper"), "entries"), "upper")
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list("entries")).alias("inside"),
            F.flatten(F.collect_list(F.when(~F.col("itself"), F.col("entries")))).alias("outside"),
        )
    )
    key = host_key(F.col("host"))
    # "/" follows "." in the order of characters, so it ends the interval
    after = F.concat(F.expr("left(k, length(k) - 1)"), F.lit("/"))
    return stacks.withColumn("k", key).select(
        F.explode(
            F.array(
                F.struct(F.col("k").alias("key"), F.col("inside").alias("stack")),
                F.struct(after.alias("key"), F.col("outside").alias("stack")),
            )
        ).alias("b")
    ).select("b.key", "b.stack")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Each url's host, path, the longest rule that fits it, and its verdict.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``.
    """
    bounds = rule_bounds(rules)
    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    points = urls.withColumn("key", host_key(F.col("host"))).withColumn("is_url", F.lit(1))
    events = points.unionByName(bounds.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    # the ranges are drawn from a sample, so they are fixed before two readers use them
    swept = stored(events.repartitionByRange("key", "is_url", "page_id").withColumn("part", F.spark_partition_id()), "swept-urls")
    order = Window.partitionBy("part").orderBy("key", "is_url")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per partition: the stack that is active where it starts
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        swept.groupBy("part")
        .agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("last_stack"))
        .select("part", F.last("last_stack", ignorenulls=True).over(before).alias("carried"))
    )
    stacked = (
        swept.withColumn("own", F.last("stack", ignorenulls=True).over(running))
        .where("is_url = 1")
        .join(F.broadcast(carried), "part", "left")
        .withColumn("active", F.coalesce("own", "carried"))
    )
    fitting = F.array_max(F.filter("active", lambda r: F.col("path").startswith(r["path"])))
    return stacked.withColumn("best", fitting).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
