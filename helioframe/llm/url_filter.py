"""Judge URLs by rules and by where a host stands in the link graph.

Trust flows along links from hosts with an allow rule. Distrust flows against the links from hosts that are blocked as
a whole, so that a host is suspect for what it links to. Both are personalised PageRank scores. Hosts link to the
hosts that their pages point at, and each host is linked both ways with its parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import ascii_lower, read_table, small_side, stored

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DAMPING, ROUNDS, ROUNDS_PER_WRITE = 0.85, 12, 4
DISTRUST_RATIO = 1.0
_LINK = r"""(?i)\shref\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def domains(host: Column) -> Column:
    """The host and all its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules of (host, path, verdict) as rows."""
    return spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct links between different hosts: hyperlinks in the pages, and each domain with its parent."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))
    hyper = pages.select(url_host(F.col("url")).alias("source"), F.explode(F.array_distinct(targets)).alias("target"))
    chain = hosts.select(domains(F.col("host")).alias("chain")).where(F.size("chain") > 1)
    steps = chain.select(F.explode(F.arrays_zip(
        F.slice("chain", F.lit(1), F.size("chain") - 1).alias("low"), F.slice("chain", F.lit(2), F.size("chain")).alias("high")
    )).alias("step"))
    family = steps.select(F.explode(F.array(
        F.struct(F.col("step.low").alias("source"), F.col("step.high").alias("target")),
        F.struct(F.col("step.high").alias("source"), F.col("step.low").alias("target")),
    )).alias("link")).select("link.*")
    links = hyper.select("source", ascii_lower(F.col("target")).alias("target")).unionByName(family)
    return links.where("source != target and source != '' and target != ''").distinct()


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of `seeds(kind, host, seed)`: trust follows the links, distrust goes against them."""
    flows = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker")),
    )).alias("flow")).select("flow.*")
    shares = flows.groupBy("kind", "giver").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    flows = stored(flows.join(shares, ["kind", "giver"]))
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = stored(seeds.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("score")))
    restart = start.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    scores = start
    for k in range(1, rounds + 1):
        moved = flows.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"])
        moved = moved.select("kind", F.col("taker").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if k % ROUNDS_PER_WRITE == 0 or k == rounds:
            scores = stored(scores)
    return scores


def judge_hosts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct host: the rules that fit it, longest first, its trust and distrust, and the verdict they give."""
    hosts = stored(pages.select(url_host(F.col("url")).alias("host")).distinct())
    seeds = rules.where("verdict = 'allow' or rule_path = '/'").select(
        F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind"), F.col("rule_host").alias("host"), F.lit(1.0).alias("seed")
    ).distinct()
    scores = propagate(host_links(pages, hosts), seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score"))).alias("distrust"),
    )
    fitting = hosts.select("host", F.explode(domains(F.col("host"))).alias("rule_host")).join(rules, "rule_host")
    fitting = fitting.groupBy("host").agg(F.reverse(F.array_sort(F.collect_set(F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("size"), F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "verdict"
    )))).alias("rules"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return hosts.join(fitting, "host", "left").join(scores, "host", "left").select(
        "host", "rules", trust.alias("trust"), distrust.alias("distrust"),
        F.when(distrust > trust * DISTRUST_RATIO, "block").otherwise("allow").alias("host_verdict"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per page row: host, path, the longest rule that fits, and its verdict, else the verdict of the link graph.

    A rule fits its host and all subdomains, if the path starts with the rule's path. A null url, or one without
    `://`, has an empty host and path and is allowed. Repeated rows each get a verdict.
    """
    judged = stored(judge_hosts(pages, rules)).withColumnRenamed("host", "judged_host")
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.join(small_side(judged), F.col("host") == F.col("judged_host"), "left")
    fits = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["rule_path"]))
    rows = rows.withColumn("fit", F.when(F.size(fits) > 0, F.element_at(fits, 1)))
    return rows.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "host_verdict").alias("verdict"), "trust", "distrust",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for every stored page."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, RULES))
