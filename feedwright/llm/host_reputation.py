"""URL filtering by rules and by empirical-Bayes host reputation.

Rules decide first. For every other page the reputation of its host does: the share of bad
outcomes among the host's labelled pages, shrunk through beta-binomial priors from host to
registered domain to suffix to the whole web. A host is blocked only when even the lower
posterior bound of its bad share is high, so a host with few or no labels is judged by what
stands above it and stays unless that is bad too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL without one.

    A rule is ``host/path``: it fits its host and all subdomains where the page's path
    starts with the rule's. ``rules`` maps each to ``allow`` or ``block``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decided in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decided)).otherwise(verdict)
    return rule, verdict


def _levels(df: DataFrame) -> DataFrame:
    parts = F.split("host", r"\.")
    return df.withColumns({"domain": F.array_join(F.slice(F.concat(F.array(F.lit(""), F.lit("")), parts), -2, 2), "."),
                           "suffix": F.element_at(parts, -1)})


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Posterior bad share of every host in ``hosts``: ``host``, ``mean``, ``low`` (two standard deviations below) and ``n`` labels.

    ``outcomes`` has one row per labelled page: ``host`` and ``bad`` (0 or 1; NULL rows are
    left out). Each level's prior has the posterior mean of the level above; its strength
    is estimated from how far the groups of the level differ. A host without labels has the
    mean of the nearest level above it that has some, and a bound that allows for how far
    hosts below that level differ. Without any labels, ``mean`` and ``low`` are NULL.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    counts = (_levels(outcomes.filter(F.col("bad").isNotNull() & F.col("host").isNotNull()))
              .groupBy("suffix", "domain", "host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("double")).alias("k")).checkpoint())
    n, k = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0.0))).first()
    # The whole web. One imagined page of each kind keeps the share off 0 and 1.
    web = F.lit((k + 1) / (n + 2))
    tables, spreads = [], []
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        own = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        own = own.join(tables[-1].select(*keys[:-1], F.col("mean").alias("prior")), keys[:-1]) if tables else own.withColumn("prior", web)
        # Method of moments: squared deviations beyond binomial noise give the spread of true shares.
        noise = F.col("prior") * (1 - F.col("prior"))
        excess, scale = own.agg(F.sum(F.pow(F.col("k") - F.col("n") * F.col("prior"), 2) - F.col("n") * noise),
                                F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
        spreads.append(min(max(excess / scale if scale else 0.0, 0.005), 0.8))
        strength = 1 / spreads[-1] - 1
        tables.append(own.select(*keys, "n", ((F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)).alias("mean"),
                                 (F.col("n") + strength).alias("weight")).checkpoint())

    # The variance of a host's share: what is unknown of its level, and the spread of each level below.
    alike, found = 1.0, _levels(hosts.select("host").distinct())
    means, lows = [], []
    bound = lambda mean, weight: F.greatest(mean - 2 * F.sqrt(mean * (1 - mean) * (1 - alike * weight / (weight + 1))), F.lit(0.0))
    for depth in range(len(LEVELS), 0, -1):
        keys, level = list(LEVELS[:depth]), LEVELS[depth - 1]
        found = found.join(tables[depth - 1].select(*keys, F.struct("mean", bound(F.col("mean"), F.col("weight")).alias("low"), "n").alias(f"_{level}")),
                           keys, "left")
        means.append(F.col(f"_{level}.mean"))
        lows.append(F.col(f"_{level}.low"))
        alike *= 1 - spreads[depth - 1]
    if n:
        means.append(web)
        lows.append(bound(web, F.lit(n + 2.0)))
    return found.select("host", F.coalesce(*means).alias("mean"), F.coalesce(*lows).alias("low"), F.coalesce("_host.n", F.lit(0)).alias("n"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], worst: float = 0.3, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_low``.

    A page without a fitting rule is blocked when its host's lower bound exceeds ``worst``,
    and allowed otherwise; so are urls without a host. A host without labels has the bound
    of the nearest level above it that has some.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    known = host_reputation(outcomes, parsed.filter("host != ''")).select("host", F.col("low").alias("bad_low"))
    judged = F.when(F.col("bad_low") > worst, "block").otherwise("allow")
    return (parsed.join(known, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, judged).alias("verdict"), "bad_low"))
