"""Verdicts on web addresses by written rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled pages. Few hosts have many, so each
estimate starts from that of the registered domain, which starts from that of the public suffix,
which starts from that of all pages. How much weight each start gets is measured: the more the
hosts of a domain differ, the less their domain says about them.

Everything is made of Spark's own functions; pages are joined to one row per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpointed

# Labels that stand between a country code and the registered name, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Pages that a starting estimate counts for, at least and at most.
WEIGHTS = (1.0, 10_000.0)
# Width of the bound in standard deviations: about 19 of 20 hosts lie above it.
DEVIATIONS = 1.645

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column | str) -> Column:
    """The part after ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column | str) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def registered_domain(name: Column | str) -> Column:
    """The name below the public suffix, as in ``example.co.uk``; a numeric address or a single label is its own."""
    name = F.regexp_replace(name, r":\d*$", "")
    second = "|".join(SECOND_LEVEL)
    found = F.regexp_extract(name, rf"([^.]+\.(?:(?:{second})\.[a-z]{{2}}|[^.]+))\.?$", 1)
    return F.when(name.rlike(r"^[\d.]+$|^\[") | (found == ""), name).otherwise(found)


def public_suffix(domain: Column | str) -> Column:
    """What follows the first label of a registered domain; empty for numeric addresses and single labels."""
    domain = F.col(domain) if isinstance(domain, str) else domain
    return F.when(domain.rlike(r"^[\d.]+$|^\["), "").otherwise(F.regexp_extract(domain, r"^[^.]*\.(.*)$", 1))


def _weight(groups: DataFrame) -> float:
    """Pages that ``start`` counts for, by how far the shares of ``groups(bad, pages, start)`` lie from it.

    For a beta-binomial count the squared distance, measured in binomial variances, exceeds the number
    of pages by ``pages * (pages - 1) / (weight + 1)`` on average.
    """
    spread = F.pow(F.col("bad") - F.col("pages") * F.col("start"), 2) / (F.col("start") * (1 - F.col("start")))
    row = groups.where("pages > 0").agg(F.sum(spread - F.col("pages")).alias("excess"),
                                        F.sum(F.col("pages") * (F.col("pages") - 1.0)).alias("pairs")).first()
    low, high = WEIGHTS
    if not row["pairs"] or row["excess"] <= 0:
        return high
    return min(high, max(low, row["pairs"] / row["excess"] - 1))


def host_reputations(labelled: DataFrame) -> DataFrame:
    """One row per host: ``host, pages, bad, share, bound``, from ``labelled(host, bad)``.

    ``bad`` is true, false or null (not labelled). ``share`` is the expected share of bad pages and
    ``bound`` a value that it exceeds in all likelihood. Hosts without labelled pages get what their
    domain, suffix or all pages say.
    """
    hosts = labelled.groupBy("host").agg(F.count("bad").alias("pages"), F.count(F.when(F.col("bad"), 1)).alias("bad"))
    hosts = checkpointed(hosts.withColumn("domain", registered_domain("host")).withColumn("suffix", public_suffix("domain")))
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    start = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)
    above = None
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"])):
        groups = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("start", F.lit(start)) if above is None else groups.join(above, "suffix")
        groups = checkpointed(groups)
        weight = _weight(groups)
        share = (F.col("bad") + weight * F.col("start")) / (F.col("pages") + weight)
        above = broadcast_if_small(groups.select(level, share.alias("start")))
    hosts = checkpointed(hosts.join(above, "domain"))
    weight = _weight(hosts)
    pages = F.col("pages") + weight
    share = (F.col("bad") + weight * F.col("start")) / pages
    deviation = F.sqrt(share * (1 - share) / (pages + 1))
    return hosts.select("host", "pages", "bad", share.alias("share"), F.greatest(F.lit(0.0), share - DEVIATIONS * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], limit: float = 0.5,
               url: str = "url", bad: str = "bad") -> DataFrame:
    """Add one column ``judged`` of ``host, path, rule, verdict, share, bound`` to ``pages``.

    ``rules`` pairs a host and start of a path, such as ``example.net/en/``, with a verdict. A rule holds
    for its host and all hosts below it; the longest that fits decides. Where none fits, a page is
    blocked if its host's share of bad pages exceeds ``limit`` in all likelihood, and allowed otherwise.
    The boolean column ``bad`` holds the known outcomes (null: unknown). A null url, or one without ``://``,
    has an empty host and path. Repeated rows count each.
    """
    known = checkpointed(host_reputations(pages.select(host(url).alias("host"), F.col(bad).alias("bad"))))
    known = broadcast_if_small(known.select(F.col("host").alias("_of"), "share", "bound"))
    fitting = [F.when((F.concat(F.lit("."), host(url)).endswith("." + name.split("/", 1)[0]))
                      & path(url).startswith("/" + name.split("/", 1)[1]),
                      F.struct(F.lit(len(name)).alias("length"), F.lit(name).alias("rule"), F.lit(verdict).alias("verdict")))
               for name, verdict in rules]
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    by_host = F.when(F.col("bound") > limit, "block").otherwise("allow")
    joined = pages.join(known, host(url) == F.col("_of"))
    return joined.select(*[pages[c] for c in pages.columns], F.struct(
        host(url).alias("host"), path(url).alias("path"), best["rule"].alias("rule"),
        F.coalesce(best["verdict"], by_host).alias("verdict"), "share", "bound").alias("judged"))
