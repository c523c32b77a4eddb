"""URL allowlist and blocklist filtering that propagates blocks to a page's aliases. Uses only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from tableferry.execution import stage
from tableferry.llm.components import connected_components, map_to_component
from tableferry.llm.joins import join_skewed
from tableferry.llm.urls import extract_alias_urls, url_address, url_host, url_path

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of `(action, host, path)` rules. Read large blocklists from files instead."""
    rows = array(
        *(struct(*map(lit, rule)).cast(f"struct<{RULE_SCHEMA}>") for rule in rules)
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages_df` (`page_id`, `url`, `html`).

    The output columns are `page_id`, `host`, `path`, `rule`, `verdict` and `alias_rule`.

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The longest matching rule
    wins, and allow wins ties. Rules without a host or a known action are ignored; a null path matches every path.

    Addresses transitively connected by canonical links, refresh tags or the crawler's `redirects_df` (`url`, `target`)
    are aliases, whether or not they were crawled. A page with no matching rule inherits the verdict of its aliases,
    with their rule as `alias_rule`: allow if any is explicitly allowed, otherwise block if any is blocked. All other
    pages are allowed. A URL that is null or has no `://` has an empty host and path, and no aliases.
    """
    url = col("url")
    # A bare host always redirects to its root.
    root_address = when(
        url_path(url) == "", regexp_replace(url_address(url), r"\A://[^?]*", "$0/")
    )
    aliases = array_compact(
        array_append(extract_alias_urls(url, col("html")), root_address)
    )
    parsed_df = stage(
        pages_df.select(
            "page_id",
            "url",
            url_address(url).alias("address"),
            aliases.alias("aliases"),
        )
    )

    edges_df = parsed_df.select(
        col("address").alias("a"), explode("aliases").alias("b")
    )
    if redirects_df is not None:
        edges_df = edges_df.union(
            redirects_df.select(url_address(url), url_address(col("target")))
        )
    components_df = connected_components(edges_df)
    nodes_df = components_df.select(
        explode(array("node", "component")).alias("address")
    )
    matched_df = stage(
        _match_best_rules(
            parsed_df.select("address").union(nodes_df).dropna(), rules_df
        )
    )

    members_df = map_to_component(
        nodes_df.distinct().withColumn("class", col("address")), "class", components_df
    )
    members_df = stage(members_df.join(matched_df, "address", "left"))
    # "allow" sorts before "block", so the minimum gives it precedence.
    component_rule = F.min(struct("action", "rule")).alias("inherited")
    component_rules_df = stage(
        members_df.where(isnotnull("rule")).groupBy("class").agg(component_rule)
    )
    unmatched_members_df = join_skewed(
        members_df.where(isnull("rule")), component_rules_df, "class"
    )
    inherited_df = unmatched_members_df.select(
        "address", "inherited.action", col("inherited.rule").alias("alias_rule")
    )

    verdicts_df = matched_df.unionByName(stage(inherited_df), allowMissingColumns=True)
    return join_skewed(
        parsed_df.drop("aliases"), verdicts_df, "address", "left"
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        coalesce("action", lit(ALLOW)).alias("verdict"),
        "alias_rule",
    )


def _match_best_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` for each matching address, joining on every suffix of the host."""
    domain = url_host(concat(lit("://"), "host"))
    valid_rules_df = rules_df.where(col("action").isin(ALLOW, BLOCK) & (domain != ""))
    valid_rules_df = valid_rules_df.select(
        "action", domain.alias("domain"), coalesce("path", lit("")).alias("prefix")
    )
    max_labels = (
        valid_rules_df.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )

    url_parts_df = addresses_df.withColumns(
        {"host": url_host(col("address")), "path": url_path(col("address"))}
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates_df = join_skewed(
        url_parts_df.withColumn("domain", explode(suffixes)), valid_rules_df, "domain"
    )
    rule = concat("domain", "prefix")
    best_rule = F.min(struct(-length(rule), "action", rule.alias("rule")))
    best_matches_df = (
        candidates_df.where(startswith("path", "prefix"))
        .groupBy("address")
        .agg(best_rule.alias("best"))
    )
    return best_matches_df.select("address", "best.action", "best.rule")
