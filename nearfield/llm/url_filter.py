"""URL block lists that also reach a blocked page's aliases.

A rule is a host and a path prefix. It fits the host and its subdomains, and
the longest rule that fits a URL decides it. URLs without a rule take over the
decision of their equivalents: redirects and canonical links connect the
addresses of one page, and distributed connected components find each set of
addresses. If any address of a set is explicitly allowed, the others are
allowed; otherwise, if any is blocked, all are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators.clusters import component_labels
from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SMALL_RULES = 100_000  # a rule list of at most so many rows is broadcast


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A-Z only); empty without ``://`` or for a null URL."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://`` or for a null URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """What identifies a page: host, path and query, without scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), F.when(url_path(url) == "", "/").otherwise(url_path(url)), F.coalesce(query, F.lit("")))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Rules as a table: ``verdict``, ``rule``, and its host and path."""
    table = spark.createDataFrame(list(rules), "verdict string, rule string")
    return table.withColumn("rule_host", F.substring_index("rule", "/", 1)).withColumn(
        "rule_path", F.expr("substring(rule, length(rule_host) + 1)")
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Longest rule that fits each (``host``, ``path``): its text and verdict, for those that have one.

    Each host is expanded to itself and its parent domains, which join the
    rules' hosts; ties between rules of one length go to ``allow``.
    """
    distinct = addresses.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    if rules.count() <= SMALL_RULES:
        rules = F.broadcast(rules)
    fits = distinct.withColumn("rule_host", F.explode(suffixes)).join(rules, "rule_host").where(F.expr("startswith(path, rule_path)"))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("a"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("_r")).select("host", "path", "_r.rule", F.col("_r.verdict").alias("rule_verdict"))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical edges (``source_url``, ``target_url``) that pages declare in their markup.

    Relative targets are resolved against the page's URL. Pages without a URL
    or without such a tag have no edge.
    """
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"))
    tag = pages.where(F.col(url).contains("://")).select(F.col(url).alias("source_url"), F.explode(tags).alias("tag"))
    quoted = r"""\s*=\s*["']?\s*"""
    canonical = F.when(F.col("tag").rlike(rf"(?is)\brel{quoted}canonical\b"), F.regexp_extract("tag", rf"""(?is)\bhref{quoted}([^"'\s>]+)""", 1))
    refresh = F.when(F.col("tag").rlike(rf"(?is)\bhttp-equiv{quoted}refresh\b"), F.regexp_extract("tag", r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    target = F.regexp_replace(F.coalesce(canonical, refresh), "&amp;", "&")
    base = F.regexp_extract("source_url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("source_url", r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    absolute = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("source_url", r"^([^:/?#]*:)", 1), target))
        .when(target.startswith("/"), F.concat(base, target))
        .otherwise(F.concat(base, F.when(folder == "", "/").otherwise(folder), target))
    )
    return tag.where(target != "").select("source_url", absolute.alias("target_url"))


def filter_urls(urls: DataFrame, edges: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``edges`` holds redirects and canonical links (``source_url``,
    ``target_url``); their ends need not be among ``urls``. A URL without a
    rule takes its equivalents' decision, or ``default`` if they have none. A
    null or malformed URL has an empty host and path and gets the default.
    Columns of ``urls`` named like an output are replaced.
    """
    outputs = ("host", "path", "rule", "verdict")
    rows = urls.select(
        *(F.col(f"`{c}`") for c in urls.columns if c not in outputs),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        url_address(F.col(url)).alias("_address"),
    )
    links = durable(edges.select(url_address(F.col("source_url")).alias("a"), url_address(F.col("target_url")).alias("b")).where("a <> b").distinct())
    links = links.where(~F.col("a").startswith("/") & ~F.col("b").startswith("/"))  # an address without a host names no page
    sets = component_labels(links, "a", "b")

    # Decisions of the addresses in the link graph, then one decision for each set of them.
    host_path = F.substring_index("node", "?", 1)
    nodes = sets.withColumn("host", F.substring_index("node", "/", 1)).withColumn("path", host_path.substr(F.length("host") + 1, F.length("node")))
    decided = nodes.join(match_rules(nodes, rules), ["host", "path"])
    per_set = decided.groupBy("root").agg(F.bool_or(F.col("rule_verdict") == "allow").alias("_allowed"))
    inherited = sets.join(per_set, "root").select(
        F.col("node").alias("_address"), F.when(F.col("_allowed"), "allow").otherwise("block").alias("_inherited")
    )
    verdict = F.coalesce("rule_verdict", "_inherited", F.lit(default))
    return (
        rows.join(match_rules(rows, rules), ["host", "path"], "left")
        .join(inherited, "_address", "left")
        .withColumn("verdict", verdict)
        .drop("_address", "_inherited", "rule_verdict")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page URL's host, path, deciding rule and verdict, aliases included."""
    pages = read_table(spark, root, "pages")
    judged = filter_urls(pages.select("page_id", "url"), page_links(pages), rule_table(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")
