"""URL filtering by rules and by an empirical-Bayes reputation of hosts.

Explicit rules decide first.  For other pages the host's share of good pages is
estimated from labelled outcomes and shrunk twice: suffixes towards the whole
table, registered domains towards their suffix, hosts towards their domain.  At
each level a beta prior is centred on the parent's estimate, and its strength
comes from how much the level's groups really differ (method of moments for the
beta-binomial).  A page is blocked only if even the upper posterior bound of its
host's good share is below the threshold, so hosts with little evidence pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars
from curbside.sources.stages import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of more than one label under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_of(url: Column) -> Column:
    """Text after the first :// up to / ? # or the end, A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> Column:
    """Last two labels of a host, three under a longer suffix; an address of digits stays whole."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*long_suffixes), 3).otherwise(2)
    return F.when(host.rlike(r"^[0-9.]+$"), host).when(labels == 3, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls.

    A rule is (host and path, verdict): it fits its host and all subdomains if
    the url's path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # the longest is tried first
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame, parent_mean: str, n: str = "n", good: str = "good") -> DataFrame:
    """Add a, b: the beta posterior of each group's good share around its parent's mean."""
    mean, spread = F.col(parent_mean), F.col(parent_mean) * (1 - F.col(parent_mean))
    excess = F.sum((F.col(good) - F.col(n) * mean) ** 2 - F.col(n) * spread)
    alike = F.coalesce(excess / F.nullif(F.sum(F.col(n) * (F.col(n) - 1) * spread), F.lit(0.0)), F.lit(0.0))
    # At least the weight of one page, so a single outcome never decides alone.
    strength = 1 / F.least(F.greatest(alike, F.lit(0.001)), F.lit(0.5)) - 1
    with_strength = with_scalars(groups, groups.agg(strength.alias("__strength")))
    return with_strength.select(
        *groups.columns,
        (F.col("__strength") * mean + F.col(good)).alias("a"),
        (F.col("__strength") * (1 - mean) + F.col(n) - F.col(good)).alias("b"),
    )


def host_reputation(outcomes: DataFrame, bound_width: float = 1.645) -> DataFrame:
    """(host, domain, suffix, n, good, reputation, upper) from rows of (host, good).

    ``good`` is 1 or 0, or null for pages without a label; hosts without any get
    their domain's estimate.  ``upper`` lies ``bound_width`` posterior standard
    deviations above the mean.  Pages are counted once per host, and that table is
    stored, since every level of the prior reads it.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    domain = registered_domain(F.col("host"))
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("good"))
        .withColumn("domain", domain)
        .withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)"))
        .checkpoint()
    )
    total = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("all_mean"))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    mean = (F.col("a") / (F.col("a") + F.col("b"))).alias
    suffixes = _shrunk(with_scalars(hosts.groupBy("suffix").agg(*sums), total), "all_mean").select("suffix", mean("suffix_mean"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")
    domains = _shrunk(domains, "suffix_mean").select("domain", mean("domain_mean"))
    a, b = F.col("a"), F.col("b")
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return _shrunk(hosts.join(domains, "domain"), "domain_mean").select(
        "host", "domain", "suffix", "n", "good", mean("reputation"), F.least(a / (a + b) + bound_width * deviation, F.lit(1.0)).alias("upper")
    )


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5, bound_width: float = 1.645) -> DataFrame:
    """(page_id, host, path, rule, verdict, reputation, upper) of every page.

    ``pages`` has page_id, url and good (1, 0, or null if unlabelled).  Null urls
    and urls without :// have an empty host and path, and share one reputation.
    Each input row gives one output row.
    """
    split = pages.select("page_id", "good", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = host_reputation(split.select("host", "good"), bound_width).select("host", "reputation", "upper")
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("upper") < threshold, "block").otherwise("allow")
    return split.join(reputation, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, learned).alias("verdict"), "reputation", "upper"
    )
