"""URL filtering by explicit rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates along links from trusted seeds, as a personalised PageRank (TrustRank; Gyöngyi, Garcia-Molina and
Pedersen, VLDB 2004). Distrust propagates backwards from blocked seeds, since linking to spam makes a host suspect but
being linked to by spam does not (Anti-TrustRank; Krishnan and Raj, AIRWeb 2006).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.functions import ColumnOrName
from lanewise.llm.text import ascii_lower, coalesce_empty

# Words that flag a host as gambling, adult, advertising or spam when delimited by dots or hyphens in the hostname.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)
_STEPS_PER_MATERIALIZATION = 5


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and all its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for propagating reputation and blocking non-seed hosts.

    Propagation runs for ``steps`` iterations with damping factor ``damping``. Seed trust and seed distrust each sum
    to 1. A host is blocked if distrust makes up at least ``block_from`` of its total reputation.
    """

    damping: float = 0.85
    steps: int = 20
    block_from: float = 0.75


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(coalesce_empty(url), "://([^/?#]*)", 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(coalesce_empty(url), "://[^/?#]*([^?#]*)", 1)


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Build host edges from ``src`` to ``dst``, excluding self-links. ``weight`` is the number of linking pages."""
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1), ascii_lower
        )
    )
    links = pages.select(
        url_host("url").alias("src"), F.explode(linked_hosts).alias("dst")
    )
    return (
        links.where("src != '' and src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def select_seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Select seed hosts: blocked if the name has a blocked word, else ``trusted`` if a rule allows the whole host."""
    host = F.col("host")
    is_blocked = host.rlike(
        rf"(?:^|[.-])(?:{'|'.join(map(re.escape, blocked_words)) or '(?!)'})(?:$|[.-])"
    )
    is_allowed = _longest_matching_rule(rules, host, F.lit("/"))["verdict"] == "allow"
    hosts = pages.select(url_host("url").alias("host")).distinct()
    return hosts.where(is_blocked | is_allowed).select(
        "host", (~is_blocked).alias("trusted")
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``blocked`` for each host reachable from the seeds (``host``, ``trusted``).

    Seeds keep their own verdict, and a seed with conflicting labels is blocked. Seeds with nulls are ignored, as are
    links missing an endpoint or a positive weight. Reputation at dangling nodes is not redistributed.
    """
    seeds = (
        seeds.dropna(subset=["host", "trusted"])
        .groupBy("host")
        .agg(F.min("trusted").alias("trusted"))
    )
    seeds = materialize_to_parquet(
        _shares(seeds.withColumn("weight", F.lit(1)), ["trusted"])
    )
    links = materialize_to_parquet(
        links.where("src is not null and dst is not null and weight > 0").select(
            "src", "dst", "weight"
        )
    )
    forward = links.selectExpr(
        "true as trusted", "src as host", "dst as next", "weight"
    )
    edges = materialize_to_parquet(
        _shares(
            forward.union(links.selectExpr("false", "dst", "src", "weight")),
            ["trusted", "host"],
        )
    )

    ranks = restart = seeds.select(
        "trusted", "host", (F.col("share") * (1 - config.damping)).alias("rank")
    )
    for step in range(1, config.steps + 1):
        contributions = skew_join(edges, ranks, ["trusted", "host"]).select(
            "trusted", "next", F.col("rank") * F.col("share") * config.damping
        )
        ranks = (
            restart.union(contributions)
            .groupBy("trusted", "host")
            .agg(F.sum("rank").alias("rank"))
        )
        if step % _STEPS_PER_MATERIALIZATION == 0:
            ranks = materialize_to_parquet(ranks)

    totals = ranks.groupBy("host").agg(
        F.expr("sum(if(trusted, rank, 0)) as trust"),
        F.expr("sum(if(trusted, 0, rank)) as distrust"),
    )
    is_distrusted = (
        F.expr("coalesce(try_divide(distrust, trust + distrust), 0)")
        >= config.block_from
    )
    is_blocked = F.coalesce(~F.col("trusted"), is_distrusted)
    return totals.join(seeds, "host", "left").select(
        "host", "trust", "distrust", is_blocked.alias("blocked")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], reputation: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row.

    The longest matching rule applies, and block rules take precedence in ties. Unmatched URLs fall back to the host's
    reputation, and are allowed if it has none. A URL that is null or has no ``://`` gets an empty host and path.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls_with_rule = urls.withColumn(
        "fitting", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    return skew_join(urls_with_rule, reputation, "host", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        "coalesce(fitting.verdict, if(blocked, 'block', 'allow')) as verdict",
        "coalesce(trust, 0) as trust",
        "coalesce(distrust, 0) as distrust",
    )


def _shares(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = df.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    return (
        skew_join(df, totals, group_cols)
        .withColumn("share", F.expr("weight / total"))
        .drop("weight", "total")
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    best_match = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block")
    ):
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, rule_struct).otherwise(best_match)
    return best_match
