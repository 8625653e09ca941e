"""Allow and block rules for urls, by host and path.

A sort-merge range join: with its labels reversed, a host's key begins with the
key of every domain above it, so a rule covers an interval of keys.  Rules and
hosts are sorted together, in ranges; a sweep carries the stack of rules whose
intervals are open, and the longest rule there whose path fits the url decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import Steps
from barline.llm.tables import read_table

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep_events(rules: DataFrame) -> DataFrame:
    """Keys at which the stack of open rules changes, with the stack from there on."""
    host, path = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER), F.coalesce("path", F.lit(""))
    by_host = (rules.select(reversed_host(host).alias("key"), F.struct(
        (F.length(host) + F.length(path)).alias("size"), F.length(host).alias("host_size"),
        F.concat(host, path).alias("rule"), F.col("verdict"), path.alias("path")).alias("entry"))
        .groupBy("key").agg(F.collect_set("entry").alias("entries")))
    labels = F.size(F.split("key", r"\.")) - 1
    above = by_host.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), labels),
        lambda n: F.concat(F.array_join(F.slice(F.split("key", r"\."), F.lit(1), n), "."), F.lit(".")))).alias("top"))
    stacks = (above.join(by_host.select(F.col("key").alias("top"), "entries"), "top").groupBy("key")
              .agg(F.flatten(F.collect_list("entries")).alias("inside"),
                   F.flatten(F.collect_list(F.when(F.col("top") != F.col("key"), F.col("entries")))).alias("outside")))
    # "/" follows "." and stands in no host: the first key behind all that begin with this one.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.explode(F.array(F.struct("key", F.col("inside").alias("stack")),
                                           F.struct(end.alias("key"), F.col("outside").alias("stack")))).alias("e")).select("e.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each page's url, and its verdict.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule fits its host and all
    hosts below it if the url's path starts with the rule's.  The longest rule
    wins; of equally long ones that with the longer host, then ``block``.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (then ``default``), one row per row of ``pages``; its other columns are not
    returned.
    """
    spark = pages.sparkSession
    steps = Steps(spark, "url-rules")
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = urls.select(reversed_host(F.col("host")).alias("key"), "host").distinct()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = steps.write(_sweep_events(rules).withColumn("host", F.lit(None).cast("string"))
                       .unionByName(hosts, allowMissingColumns=True)
                       .repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()), "line")
    # What is open at the end of each range is open at the start of the next; one row a range.
    ends = line.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    opened = ends.select("range", F.last("last", ignorenulls=True).over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("opened"))
    sweep = Window.partitionBy("range").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    covered = steps.write(
        line.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
        .join(F.broadcast(opened), "range").select("host", F.coalesce("open", "opened").alias("stack"))
        .where("size(stack) > 0"), "covered")
    fitting = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return (urls.join(covered, "host", "left").withColumn("best", fitting)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of ``pages`` by the standard rules."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in RULES))))
    return judge_urls(read_table(spark, folder, "pages"), rules)
