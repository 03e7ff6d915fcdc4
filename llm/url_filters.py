"""URL filters: site rules and pattern rules found through an index of literal tokens.

Every rule is filed under the one of its literal tokens that is rarest among
the URLs at hand.  A URL's own tokens fetch the rules filed under them, and
only those run their regular expressions.  Rules without a literal token are
filed under the empty token, which every URL carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.summaries import join_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Patterns of hosts and paths to block: whole tokens in this order, * for any text.
SPAM_PATTERNS = (
    "spam-farm",
    "cheap-pills",
    "online-pharmacy",
    "buy-viagra",
    "free-casino",
    "casino-bonus",
    "online-casino",
    "payday-loans",
    "adult-videos",
    "xxx-videos",
    "free-porn",
    "porn",
    "click-farm",
    "link-farm",
    "malware",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, "[^a-z0-9]+"), lambda t: t != ""))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^A-Za-z0-9/*\s\x80-\x{10FFFF}])", r"\\$1")


def _values(spark: SparkSession, rows: DataFrame | list[tuple[str, ...]], names: list[str]) -> DataFrame:
    if isinstance(rows, DataFrame):
        return rows.select(*names).dropna().distinct()
    quote = lambda v: "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if not rows:
        return spark.range(0).select(*[F.lit("").alias(n) for n in names])
    values = ", ".join("(" + ", ".join(map(quote, r)) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS rules({', '.join(names)})")


def rule_table(spark: SparkSession, sites: DataFrame | list[tuple[str, str, str]], patterns: DataFrame | list[str]) -> DataFrame:
    """Rules with their regular expressions and literal tokens.

    ``sites`` holds (host, path, verdict): a rule fits the host and its
    subdomains where the URL's path starts with the rule's.  ``patterns`` match
    anywhere in host and path, case ignored, and block.  Long lists are better
    given as tables with columns of these names (``pattern`` for patterns), whose
    incomplete rows are left out.
    """
    site = _values(spark, sites, ["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.lit(True).alias("is_site"),
        F.concat(F.lit(r"(?s)^([^/]*\.)?"), _quoted(F.col("host")), F.lit("(?=/|$)"), _quoted(F.col("path"))).alias("regex"),
        # A URL may go on within the last token of a path, so that one is left out; paths keep their case.
        _tokens(F.concat("host", F.lit(" "), F.regexp_replace(F.regexp_extract("path", r"^(.*[^A-Za-z0-9])?", 1), "[A-Za-z0-9]*[A-Z][A-Za-z0-9]*", " "))).alias("tokens"),
    )
    pattern = F.translate("pattern", UPPER, LOWER)
    pattern_rules = _values(spark, patterns if isinstance(patterns, DataFrame) else [(p,) for p in patterns], ["pattern"]).select(
        pattern.alias("rule"),
        F.lit("block").alias("verdict"),
        F.lit(False).alias("is_site"),
        F.concat(F.lit("(?is)(?<![a-z0-9])"), F.replace(_quoted(pattern), F.lit("*"), F.lit(".*")), F.lit("(?![a-z0-9])")).alias("regex"),
        _tokens(F.regexp_replace(pattern, r"[a-z0-9]*\*[a-z0-9]*", " ")).alias("tokens"),
    )
    return site.unionByName(pattern_rules)


def filter_urls(pages: DataFrame, sites: DataFrame | list[tuple[str, str, str]], patterns: DataFrame | list[str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``, by the rules of :func:`rule_table`.

    The longest fitting site rule decides (``rule``); without one, a URL that any
    pattern matches is blocked (``pattern``: the first in text order) and every
    other allowed, null and malformed URLs included.  URLs are judged once each,
    however often they repeat; all rows stay.  Input columns of these names are
    replaced.
    """
    spark = pages.sparkSession
    address = F.concat(host_of(F.col("_url")), path_of(F.col("_url")))
    urls = pages.select(F.coalesce(F.col(url), F.lit("")).alias("_url")).distinct().select("_url", address.alias("_address"))
    fetched = urls.select(
        "_url", "_address", F.explode(F.concat(F.array(F.lit("")), _tokens(F.translate("_address", UPPER, LOWER)))).alias("_token")
    )
    rules = rule_table(spark, sites, patterns)
    wanted = rules.select(F.explode_outer("tokens").alias("_token")).distinct()
    seen = fetched.join(wanted, "_token").groupBy("_token").agg(F.count("*").alias("_n"))
    filed = (
        rules.withColumn("_token", F.explode_outer("tokens"))
        .join(seen, "_token", "left")
        .groupBy("rule", "verdict", "is_site", "regex")
        .agg(F.min_by(F.coalesce("_token", F.lit("")), F.struct(F.coalesce("_n", F.lit(0)), "_token")).alias("_token"))
    )
    hits = fetched.join(filed, "_token").where(F.expr("regexp_like(_address, regex)"))
    best = hits.groupBy("_url").agg(
        F.max(F.when(F.col("is_site"), F.struct(F.length("rule").alias("size"), "rule", "verdict"))).alias("_site"),
        F.min(F.when(~F.col("is_site"), F.col("rule"))).alias("_pattern"),
    )
    own = [c for c in pages.columns if c not in {"host", "path", "rule", "pattern", "verdict"}]
    judged = join_groups(pages.withColumn("_url", F.coalesce(F.col(url), F.lit(""))), best, "_url", "left")
    return judged.select(
        *own,
        host_of(F.col("_url")).alias("host"),
        path_of(F.col("_url")).alias("path"),
        F.col("_site.rule").alias("rule"),
        F.col("_pattern").alias("pattern"),
        F.coalesce("_site.verdict", F.when(F.col("_pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
