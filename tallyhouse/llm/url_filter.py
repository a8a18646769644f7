"""Allow/block filtering of web pages, with rules propagated across URL aliases. No Python runs on the executors.

URLs connected by redirects or canonical links, transitively and in either direction, are **aliases** of one page.
A page that matches a rule gets that rule's verdict. Any other page is blocked if a rule blocks one of its aliases and
no rule allows any of them. An alias need not have been crawled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case, null_default
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
    resolve,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.reshape import compute_once
from tallyhouse.operators.skew import skew_aware_join, with_group_aggregates
from tallyhouse.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(action, host, path)`` rules. Read long lists from storage instead."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``pages`` (``page_id``, ``url``, ``html``) against ``rules`` (``action``, ``host``, ``path``).

    A rule matches URLs on its host or any subdomain by path prefix. The longest rule wins; ties prefer allow rules,
    then the greatest name. Aliases come from the pages' HTML and from ``redirects``, a crawler's ``url`` and
    ``target`` pairs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the direct match, or null), ``verdict``, ``alias_group`` (the
    minimum normalized URL among the page's aliases) and ``inherited_rule`` (set if an alias's rule gave the verdict).

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. A rule without a
    host or a known action is ignored, and one without a path matches every path. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest URL.
    """
    url = F.col("url")
    pages = stage(
        pages.select(
            "page_id",
            url.cast("string"),
            extract_aliases(F.col("html")).alias("targets"),
        )
    )
    pages = deduplicate_by_id(pages, "page_id", "url")
    links = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = stage(links.withColumn("target", resolve(url, F.col("target")))).dropna()

    linked_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    urls = pages.select("page_id", "url").unionByName(
        linked_urls, allowMissingColumns=True
    )
    evaluated = stage(_apply_rules(urls, rules))
    edges = links.select(
        normalize_url(url).alias("one"), normalize_url(F.col("target")).alias("other")
    )
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "address"
    )
    grouped = skew_aware_join(evaluated, roots, ["address"], "left").withColumn(
        "alias_group", F.coalesce("root", "address")
    )

    precedence = F.when(
        F.col("own").isNotNull(), F.struct("own.allows", "own.length", "own.rule")
    )
    with_inherited = with_group_aggregates(
        stage(grouped), ["alias_group"], {"inherited": F.max(precedence)}
    )
    return with_inherited.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        "host",
        "path",
        "own.rule",
        F.when(F.coalesce("own.allows", "inherited.allows", F.lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        "alias_group",
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("inherited_rule"),
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each URL and add its highest-priority matching rule as ``own``.

    For each domain suffix of the host, the path is truncated to that domain's rule prefix lengths and equi-joined to
    the rules. This avoids a Cartesian product for hosts with many pages and many rules.
    """
    domain = fold_case("host")
    prefix = null_default("path", "")
    name = F.concat(domain, prefix)
    is_allow = F.col("action") == ALLOW
    best_rule = F.max(
        F.struct(
            F.length(name).alias("length"), is_allow.alias("allows"), name.alias("rule")
        )
    )
    valid_rules = rules.filter(F.col("action").isin(ALLOW, BLOCK) & (domain != ""))
    rules = stage(
        valid_rules.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
            best_rule.alias("standing")
        )
    )
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    url = F.col("url")
    parsed = compute_once(
        urls, host=extract_host(url), path=extract_path(url), address=normalize_url(url)
    ).drop("url")
    url_domains = skew_aware_join(
        parsed.withColumn("domain", F.explode(domains)), lengths, ["domain"], "left"
    )
    path_prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    candidates = url_domains.withColumn("prefix", F.explode_outer(path_prefixes)).drop(
        "lengths"
    )
    joined = skew_aware_join(candidates, rules, ["domain", "prefix"], "left")
    return joined.groupBy(parsed.columns).agg(F.max("standing").alias("own"))
