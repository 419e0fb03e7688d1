"""URL allow and block rules applied by a sorted sweep over reversed host names.

A host is written with its labels reversed and closed by a dot
(``www.example.com`` is ``com.example.www.``), so a rule for a host and all its
subdomains covers one interval of keys, and two such intervals are nested or
apart.  Rule starts, rule ends and the distinct hosts are sorted together; after
each start or end the innermost rule still open is known, and with it the stack
of the rules around it.  Hosts read the stack from the last event before them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table

# action, host, path
LANGUAGE_SECTION_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def label_prefix(key: Column, labels: int) -> Column:
    """The first ``labels`` labels of a host key, or the whole key if it has fewer."""
    return F.substring_index(key, ".", labels)


def open_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host ``key``: its rules (``own``) and those of the hosts around it (``outer``)."""
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), "path",
                    "action", F.concat("host", "path").alias("rule"))
    own = rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(rule).alias("own"))
    outer_keys = F.expr(r"transform(sequence(1, size(split(key, '\\.')) - 1), n -> substring_index(key, '.', n) || '.')")
    around = own.select("key", F.explode(outer_keys).alias("outer_key")).filter("outer_key != key")
    outer = (around.join(own.select(F.col("key").alias("outer_key"), F.col("own").alias("rules")), "outer_key")
             .groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("outer")))
    none = F.expr("filter(own, r -> false)")
    return own.join(outer, "key", "left").select("key", "own", F.coalesce("outer", none).alias("outer"))


def sweep(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, open``: for each host key inside a rule, every rule open at it.

    Events are swept within groups of hosts that share their last two labels,
    so no task sees all hosts.  Only a rule for a single label (``com``) spans
    several groups; those rules are looked up by that label.
    """
    stacks = open_stacks(rules)
    single = F.substring_index("key", ".", 1) == F.expr("substring(key, 1, length(key) - 1)")
    inner = stacks.filter(~single)
    events = (inner.select("key", F.lit(0).alias("step"), F.concat("own", "outer").alias("open"))
              .union(inner.select(F.concat("key", F.lit("\U0010FFFF")), F.lit(2), "outer"))
              .union(hosts.select("key", F.lit(1), F.expr("null"))))
    order = Window.partitionBy(label_prefix(F.col("key"), 2)).orderBy("key", "step")
    swept = (events.withColumn("open", F.last("open", ignorenulls=True).over(order)).filter("step = 1")
             .withColumn("label", label_prefix(F.col("key"), 1)))
    widest = stacks.filter(single).select(label_prefix(F.col("key"), 1).alias("label"), "own")
    return (swept.join(widest, "label", "left")
            .select("key", F.coalesce("open", "own").alias("open")).filter(F.size("open") > 0))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` (as one struct column ``page``) with ``host, path, rule, verdict`` for each row.

    ``rules`` holds ``action, host, path``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; the longest
    fitting rule decides, else ``default``.  NULL or malformed URLs have an
    empty host and path and get ``default``.  Rows are neither dropped nor
    merged.  All path rules of the hosts around a URL are tried one by one.
    """
    host, path = url_parts(F.col(url_column))
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("key", host_key(F.col("host")))
    stacks = sweep(judged.select("key").distinct(), rules)
    best = F.array_max(F.filter("open", lambda r: F.startswith("path", r["path"])))
    return (judged.join(stacks, "key", "left").withColumn("best", best)
            .select("page", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the language-section rules."""
    rules = spark.createDataFrame(LANGUAGE_SECTION_RULES, "action string, host string, path string")
    judged = judge_urls(corpus_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
