"""Filtering URLs by rules, and by the reputation of their hosts where no rule fits.

A host's share of failed pages is estimated with empirical Bayes: a host with
few judged pages says little by itself, so its estimate is drawn towards that
of its registered domain, which is drawn towards that of its suffix.  At every
level the prior is a beta distribution around the parent's estimate; how
strongly it pulls follows from how much the groups of that level differ (method
of moments).  A URL is blocked when the share is high with some certainty: when
the lower bound of the posterior exceeds the tolerated share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.llm.tables import keep

#: Under country codes (two letters), domains are registered below these parts too, as in co.uk or com.tr.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "mil", "ne", "net", "or", "org")
#: Numeric addresses, which have no domain.
ADDRESS = r"^(\[.*|[0-9]+(\.[0-9]+){3})$"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (host/path, verdict) that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def registered_domain(host: Column, second_levels: Sequence[str] = SECOND_LEVELS) -> Column:
    """The suffix and one more part; the host itself where it has no more, or is a numeric address.  A port is left out."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    parts = F.substring_index(name, ".", -2)
    deeper = parts.rlike(r"\.[a-z]{2}$") & F.substring_index(parts, ".", 1).isin(*second_levels)
    return F.when(name.rlike(ADDRESS), name).when(deeper, F.substring_index(name, ".", -3)).otherwise(parts)


def _shrunk(groups: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """``groups`` (with n, bad and the key of ``parents``) with the beta posterior (a, b) of each group's share.

    Two sums over all groups settle the prior: they are the only rows that reach the driver."""
    if parents is None:
        total = groups.agg(F.sum("bad"), F.sum("n")).first()
        groups = groups.withColumns({"mean": F.lit(((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)), "known": F.lit((total[1] or 0) + 1.0)})
    else:
        (parent,) = set(parents.columns) & set(groups.columns) - {"n", "bad"}
        total = F.col("a") + F.col("b")
        groups = groups.join(parents.select(parent, (F.col("a") / total).alias("mean"), total.alias("known")), parent)
    n, binomial = F.col("n"), F.col("mean") * (1 - F.col("mean"))
    # How much the groups' counts vary beyond chance, relative to full agreement within groups.
    over, most = groups.agg(F.sum(F.pow(F.col("bad") - n * F.col("mean"), 2) - n * binomial), F.sum(n * (n - 1) * binomial)).first()
    alike = min(0.5, max(1e-4, over / most)) if most else 0.05
    # A prior is never surer than what it was estimated from.
    strength = F.least(F.lit(1 / alike - 1), F.col("known"))
    return groups.select(
        "*",
        (F.col("mean") * strength + F.col("bad")).alias("a"),
        ((1 - F.col("mean")) * strength + n - F.col("bad")).alias("b"),
    ).drop("mean", "known")


def reputations(pages: DataFrame) -> DataFrame:
    """(host, n, bad, share, lower) from pages (host, failed); ``failed`` is null where nobody judged the page.

    ``lower`` is the share less two posterior standard deviations."""
    hosts = pages.groupBy("host").agg(F.count("failed").alias("n"), F.coalesce(F.sum(F.col("failed").cast("long")), F.lit(0)).alias("bad"))
    hosts = keep(hosts.withColumn("domain", registered_domain(F.col("host"))), "hosts")
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = domains.withColumn("suffix", F.when(F.col("domain").rlike(ADDRESS), "").when(F.instr("domain", ".") > 0, F.expr("substr(domain, instr(domain, '.') + 1)")).otherwise(F.col("domain")))
    suffixes = _shrunk(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    domains = _shrunk(domains, suffixes)
    hosts = _shrunk(hosts, domains)
    share, total = F.col("a") / (F.col("a") + F.col("b")), F.col("a") + F.col("b")
    deviation = F.sqrt(share * (1 - share) / (total + 1))
    return hosts.select("host", "n", "bad", share.alias("share"), F.greatest(F.lit(0.0), share - 2 * deviation).alias("lower"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], tolerated: float = 0.1) -> DataFrame:
    """page_id, host, path, rule, verdict, share and lower for every row of ``pages`` (page_id, url, failed).

    A null url, or one without ://, has an empty host and path, and is judged
    with all others of this kind.  Without any judged page everything that no
    rule blocks is allowed.
    """
    parsed = pages.select("page_id", "failed", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    known = reputations(parsed)
    ruled = rule_for(F.col("host"), F.col("path"), rules)
    judged = parsed.join(known, "host", "left").withColumn("ruled", ruled)
    own = F.when(F.col("lower") > tolerated, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", own).alias("verdict"), "share", "lower")
