"""Page admission by url rules and by the reputation of hosts.

Rules name hosts and paths to block or allow. Where none fits, the host decides:
its share of bad pages is estimated from labelled pages, shrunk towards that of
its registered domain, which is shrunk towards that of its suffix, and that
towards all pages. How strongly is estimated from the data at each level, from
how much groups differ beyond chance (empirical Bayes with beta-binomial
priors). A host is blocked when its rate of bad pages is credibly above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table
from vigil.storage import materialize

LIMIT = 0.5
DEVIATIONS = 1.645
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule (``verdict`` and ``rule``) for columns ``host`` and ``path``, or null. A rule
    fits its host and all hosts below it if the path starts with the rule's path."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(path)
        fits = F.when(here, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(fits)
    return fits


def _shrunk(groups: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``rate`` and ``weight`` to ``groups`` (``pages`` labelled, ``bad`` of
    them): the estimate that starts from the rate of the group's parent, and how
    many pages it rests on. ``parents`` has ``key`` and ``prior``."""
    totals = groups.where("pages > 0").agg(
        F.sum("bad").alias("k"), F.sum("pages").alias("n"), F.count("*").alias("g"),
        F.sum(F.col("pages") * F.col("pages")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("kk"))
    p, chance = F.col("k") / F.col("n"), F.col("k") / F.col("n") * (1 - F.col("k") / F.col("n"))
    spare = F.col("n") - F.col("nn") / F.col("n") - F.col("g") + 1
    alike = (F.col("kk") - F.col("n") * p * p - chance * (F.col("g") - 1)) / F.nullif(chance * spare, F.lit(0.0))
    alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.0)), F.lit(0.01)), F.lit(0.9))  # correlation of two pages of a group
    strength = totals.select((1 / alike - 1).alias("strength"))
    return (groups.join(parents, key).join(F.broadcast(strength))
            .withColumn("weight", F.col("pages") + F.col("strength"))
            .withColumn("rate", (F.col("bad") + F.col("prior") * F.col("strength")) / F.col("weight")).drop("strength", "prior"))


def host_reputations(hosts: DataFrame) -> DataFrame:
    """``host``, ``rate`` (expected share of bad pages) and ``least_rate`` (its
    lower credible bound) from one row per host with ``pages`` and ``bad``."""
    parts = F.split("host", r"\.")
    domain = F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", F.element_at(parts, -1))
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = sums(hosts, "suffix", "domain")
    suffixes = sums(domains, "suffix").withColumn("all", F.lit(1))
    whole = sums(suffixes, "all").select("all", ((F.col("bad") + 0.5) / (F.col("pages") + 1)).alias("prior"))
    suffixes = _shrunk(suffixes, whole, "all")
    domains = _shrunk(domains, suffixes.select("suffix", F.col("rate").alias("prior")), "suffix")
    hosts = _shrunk(hosts.drop("suffix"), domains.select("domain", F.col("rate").alias("prior")), "domain")
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return hosts.select("host", "rate", (F.col("rate") - DEVIATIONS * spread).alias("least_rate"))


def admit_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, limit: float = LIMIT) -> DataFrame:
    """Judge every page by its url.

    ``pages`` needs ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and
    ``bad`` (boolean) for labelled pages, nulls ignored. Other columns are
    ignored. Returns ``page_id``, ``host``, ``path``, ``rule`` (that decided, or
    null), ``verdict`` (``block`` or ``allow``) and ``bad_rate``, the estimate for
    the host. A url that is null or lacks ``://`` has an empty host, which is
    judged like any other. Without labelled pages, only rules block. An empty
    table gives an empty result."""
    judged = materialize(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), "page_hosts")
    known = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = materialize(
        judged.select("page_id", "host").join(known, "page_id", "left").groupBy("host")
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad")), "hosts")
    reputation = materialize(host_reputations(hosts), "host_reputations")
    return (judged.join(reputation, "host", "left").withColumn("fits", fitting_rule(rules))
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.when(F.col("least_rate") > limit, "block").otherwise("allow")).alias("verdict"),
                    F.col("rate").alias("bad_rate")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``pages``; a labelled page (by its id in ``labels``) is bad if it is of low quality or toxic."""
    labels = read_table(spark, folder, "labels")
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False)))
    outcomes = labels.select(F.col("doc_id").alias("page_id"), F.when(F.coalesce("quality", "toxic").isNotNull(), bad).alias("bad"))
    return admit_pages(read_table(spark, folder, "pages"), outcomes)
