"""Filter pages by URL rules, propagating verdicts to other URLs that lead to the same page.

Redirects and canonical links form an alias graph over normalized addresses. Each connected component is
an alias class, and a rule's verdict on one member propagates to the members that match no rule.
Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from crewmart.llm.documents import join_results
from crewmart.llm.urls import declared_targets, resolve, url_address, url_host, url_path
from crewmart.llm.words import lower_ascii
from crewmart.operators.graphs import connected_components
from crewmart.operators.joins import lookup
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# By convention, a host with one of these prefixes redirects to or from the unprefixed host.
MIRROR_PREFIXES = ("www.", "m.")


def create_url_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    return create_literal_df(
        spark, rules, {"verdict": "string", "host": "string", "path": "string"}
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    mirror_prefixes: Sequence[str] = MIRROR_PREFIXES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matched ``rule``, ``verdict``, ``alias_class`` and ``alias_rule``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    sets the verdict, with ties broken by allow first, then lexicographically. ``rule`` is its host plus path.
    Any verdict other than ``allow`` blocks, a null path is treated as empty and a null host matches nothing.

    A URL that matches no rule inherits from its aliases: an explicit allow takes precedence over a block,
    and the default is allow. ``alias_rule`` is the inherited rule and ``alias_class`` is the smallest
    address among the aliases. Edges come from the pages' canonical links and meta refreshes, from
    ``redirects`` (``source`` and ``target`` URLs) and from ``mirror_prefixes``. They are undirected, may
    form chains and cycles of any length, and need not end at a crawled page.

    A URL that is null or has no ``://`` has an empty host and path, has no aliases and is allowed. Null HTML
    has no links. Rows with the same URL get the same result.
    """
    url = coalesce(col(url_col).cast("string"), lit(""))

    def compute_verdicts() -> DataFrame:
        targets = declared_targets(col(html_col).cast("string"))
        crawled = materialize(
            pages.select(url.alias("source"), targets.alias("references")), "pages"
        )
        references = crawled.select("source", explode("references").alias("reference"))
        links = references.select(
            "source", resolve(col("source"), col("reference")).alias("target")
        )
        links = materialize(
            (
                links
                if redirects is None
                else links.union(redirects.select("source", "target"))
            ),
            "links",
        )
        all_urls = (
            crawled.select("source")
            .union(links.selectExpr("explode(array(source, target))"))
            .toDF("url")
        )
        urls = materialize(_with_rules(all_urls.dropna().distinct(), rules), "urls")
        return _propagate_verdicts(
            urls,
            materialize(_build_alias_edges(links, urls, mirror_prefixes), "edges"),
            rules,
        )

    return join_results(
        pages, url, materialize_result(pages.sparkSession, compute_verdicts, "verdicts")
    )


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its ``address``, best-matching ``rule`` and ``blocks`` flag."""
    normalized_rules = rules.select(
        lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        (~col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
    ).filter("suffix <> ''")
    rule = concat("suffix", "prefix")
    ranked_rule = struct(
        (-length(rule)).alias("rank"), "blocks", rule.alias("rule"), "prefix"
    )
    rules_by_host = normalized_rules.groupBy("suffix").agg(
        collect_set(ranked_rule).alias("rules")
    )
    max_labels = (
        normalized_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )

    url_parts = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -1 - i) for i in range(max_labels)))
    )
    candidates = lookup(
        url_parts.select("url", "path", explode(suffixes).alias("suffix")),
        rules_by_host,
        ["suffix"],
    )
    matching_rules = F.filter(
        "rules", lambda candidate: col("path").startswith(candidate["prefix"])
    )
    best_matches = candidates.groupBy("url").agg(
        F.min(array_min(matching_rules)).alias("winner")
    )
    return best_matches.select(
        "url", url_address(col("url")).alias("address"), "winner.rule", "winner.blocks"
    )


def _build_alias_edges(
    links: DataFrame, urls: DataFrame, mirror_prefixes: Sequence[str]
) -> DataFrame:
    edges = links.select(
        url_address(col("source")).alias("source"),
        url_address(col("target")).alias("target"),
    )
    for prefix in mirror_prefixes:
        unprefixed = substr("address", lit(len(prefix) + 1))
        mirrors = urls.filter(
            col("address").startswith(prefix)
            & substring_index(unprefixed, "/", 1).contains(".")
        )
        edges = edges.union(mirrors.select("address", unprefixed))
    return edges.dropna()


def _propagate_verdicts(
    urls: DataFrame, edges: DataFrame, rules: DataFrame
) -> DataFrame:
    """Resolve each URL's verdict. Normalized addresses are matched too, so a port or username cannot bypass a rule."""
    roots = connected_components(edges).withColumnRenamed("node", "address")
    addresses = urls.select("address").union(edges.select("target")).dropna().distinct()
    address_rules = _with_rules(
        addresses.select(concat(lit("://"), "address").alias("url")), rules
    )
    members = urls.union(
        address_rules.selectExpr("NULL", "substr(url, 4)", "rule", "blocks").filter(
            "rule IS NOT NULL"
        )
    )
    members = members.join(roots, "address", "left").withColumn(
        "alias_class", coalesce("root", "address")
    )
    members = materialize(members.drop("root", "address"), "members")

    # False sorts first, so allow takes precedence over block.
    matches_by_class = members.filter("rule IS NOT NULL").groupBy("alias_class")
    class_verdicts = materialize(
        matches_by_class.agg(F.min(struct("blocks", "rule")).alias("inherited")),
        "classes",
    )
    return (
        members.filter("url IS NOT NULL")
        .join(class_verdicts, "alias_class", "left")
        .select(
            col("url").alias("key"),
            url_host(col("url")).alias("host"),
            url_path(col("url")).alias("path"),
            "rule",
            when(coalesce("blocks", "inherited.blocks"), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
            "alias_class",
            when(col("rule").isNull(), col("inherited.rule")).alias("alias_rule"),
        )
    )
