"""URL filtering by explicit rules and by the reputation of hosts.

Hosts have few labelled pages, so their share of good pages is estimated with
empirical Bayes: the rate of a public suffix is drawn towards the overall
rate, that of a registered domain towards its suffix, and that of a host
towards its domain, by beta priors whose weight is fitted to how much rates
really differ at that level.  A host is blocked only when even the upper
bound of its posterior lies below the rate that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from walletyield.llm.common import ascii_lower
from walletyield.llm.statistics import beta_cdf
from walletyield.sinks.parquet import stage

#: (verdict, host, path prefix): a rule fits its host and all subdomains; the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Countries register domains under these labels (``com.cn``, ``gov.uk``); any other suffix is the last label alone.
COUNTRY_LABELS = ("ac", "co", "com", "edu", "gob", "go", "gov", "gouv", "mil", "ne", "net", "nom", "or", "org", "sch")

LEAST_GOOD_RATE = 0.5
CERTAINTY = 0.95


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` that fits; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def with_levels(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add ``suffix`` and ``domain``, the registered domain, to ``hosts`` (host); ports don't count.

    The suffix is the longest of ``suffixes`` (suffix) that the host ends in, such as those of the public suffix list.
    Without the table or a fitting row, a label of COUNTRY_LABELS before a country's two letters belongs to the suffix.
    A host that is nothing but a suffix, or has no dot, is its own domain.
    """
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    from_country = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*COUNTRY_LABELS)
    usual = F.when(from_country, 2).otherwise(1)
    if suffixes is None:
        sized = hosts.withColumn("_long", usual)
    else:
        ending = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, -k, k), "."))
        fits = hosts.select("host", F.explode(ending).alias("suffix")).join(suffixes.select("suffix"), "suffix")
        longest = fits.groupBy("host").agg(F.max(F.size(F.split("suffix", r"\."))).alias("_long"))
        sized = hosts.join(longest, "host", "left").withColumn("_long", F.coalesce("_long", usual))

    def last(n: Column) -> Column:
        n = F.least(n, F.size(labels))
        return F.array_join(F.slice(labels, -n, n), ".")

    return sized.withColumns({"suffix": last(F.col("_long")), "domain": last(F.col("_long") + 1)}).drop("_long")


@F.arrow_udf(DoubleType())
def _surely_below(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """P(rate < LEAST_GOOD_RATE) for rates with the given beta posteriors."""
    for good, bad in batches:
        yield pa.array(beta_cdf(np.full(len(good), LEAST_GOOD_RATE), good.to_numpy(), bad.to_numpy()))


def _with_prior(children: DataFrame, parents: DataFrame, level: str) -> DataFrame:
    """Add ``prior``, the rate of each child's parent without the child, and ``weight``, the pages it counts for.

    ``parents`` has n, good, weight and prior, and both have the column ``level``.  The weight comes from how far the
    children's rates spread beyond chance (method of moments): rates that hardly differ give a heavy prior.
    """
    up = parents.select(level, *[F.col(c).alias(f"up_{c}") for c in ("n", "good", "weight", "prior")])
    rest = F.col("up_good") - F.col("good") + F.col("up_weight") * F.col("up_prior")
    data = children.join(up, level).withColumn("prior", rest / (F.col("up_n") - F.col("n") + F.col("up_weight")))
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = data.groupBy().agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2).alias("seen"),
        F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("most"),
    )
    share = (F.col("seen") - F.col("chance")) / F.nullif(F.col("most") - F.col("chance"), F.lit(0.0))
    share = F.least(F.greatest(F.coalesce(share, F.lit(0.01)), F.lit(0.01)), F.lit(0.5))
    weight = spread.select((1 / share - 1).alias("weight"))
    return data.withColumn("weight", weight.scalar()).drop("up_n", "up_good", "up_weight", "up_prior")


def host_reputation(outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """(host, n, good, rate, below) for each host in ``outcomes`` (host, good); null outcomes don't count.

    ``rate`` is the posterior mean and ``below`` the probability that the host's true rate is under LEAST_GOOD_RATE.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")).where("n > 0")
    hosts = stage(outcomes.sparkSession, with_levels(hosts, suffixes).withColumn("all", F.lit(0)), "host-pages")
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    overall = hosts.groupBy("all").agg(*sums).withColumns({"weight": F.lit(2.0), "prior": F.lit(0.5)})
    suffixes = _with_prior(hosts.groupBy("suffix", "all").agg(*sums), overall, "all")
    domains = _with_prior(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "suffix")
    hosts = _with_prior(hosts, domains, "domain")
    good = F.col("good") + F.col("weight") * F.col("prior")
    bad = F.col("n") - F.col("good") + F.col("weight") * (1 - F.col("prior"))
    return hosts.select("host", "n", "good", (good / (good + bad)).alias("rate"), _surely_below(good, bad).alias("below"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, suffixes: DataFrame | None = None) -> DataFrame:
    """One row for each page of ``pages`` (page_id, url; other columns are ignored).

    Returns page_id, host, path, rule (the longest that fits, else null), verdict (allow or block) and host_rate.
    ``outcomes`` (url, good) are labelled pages.  Without a rule, a page is blocked when its host is below
    LEAST_GOOD_RATE with probability CERTAINTY; hosts without labelled pages are allowed, and so are null urls and
    those without ``://``, whose host and path are empty.  Repeated rows get equal verdicts.  ``suffixes`` (suffix) are
    the suffixes under which domains are registered, see ``with_levels``.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(outcomes.select(host.alias("host"), "good"), suffixes).select("host", "rate", "below")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = F.when((F.col("host") != "") & (F.col("below") >= CERTAINTY), "block").otherwise("allow")
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), F.col("rate").alias("host_rate")
    )
