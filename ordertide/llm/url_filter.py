"""URL filtering with allow and block rules that propagate to the aliases of matching pages.

Redirects and canonical links define edges between equivalent URLs. The equivalence classes are the
connected components of that graph and may include URLs that were never fetched. This module uses
only the DataFrame API.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import urls
from ordertide.llm.components import connected_components
from ordertide.operators.joins import lookup_join
from ordertide.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_HEAD = r"(?is)^.*?(?=</head\s*>|<body[\s>]|\z)"
_IGNORED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"
_TAG = r"(?i)<(?:link|meta)\s[^<>]*>"
_REFRESH_TARGET = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate the allow and block rules for every page.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose canonical links and meta refreshes are
    followed. ``redirects`` adds HTTP redirects as ``url`` and ``target``. ``rules`` has ``host``,
    ``path`` and ``verdict``. Other columns are ignored.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule determines the verdict, and allow rules win ties. A page with no matching
    rule is blocked if an alias is blocked and no alias is explicitly allowed; ``alias_rule`` is the
    inherited rule. All other pages are allowed.

    Every row is evaluated, including duplicates and rows with null ids. A URL that is null or has
    no ``://`` has an empty host and path, and no aliases. A null rule path is treated as empty, and
    rules without a host or a valid verdict are ignored. Empty input produces an empty result.
    """
    page_links = pages.select(
        "page_id", "url", _extract_alias_urls(F.col("html")).alias("links")
    )
    page_links = materialize_as_parquet(page_links, "page-links")
    edges = page_links.select("url", F.explode("links").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target").dropna())
    target = urls.resolve_url(F.col("url"), F.col("target")).alias("target")
    edges = materialize_as_parquet(edges.select("url", target), "aliases")

    edge_urls = edges.select(F.explode(F.array("url", "target")).alias("url"))
    all_urls = page_links.select("page_id", "url", F.lit(True).alias("is_page"))
    all_urls = _with_matching_rule(
        all_urls.unionByName(edge_urls, allowMissingColumns=True), rules
    )
    components = connected_components(
        edges.select(*map(urls.address_of, (edges.url, edges.target)))
    )
    all_urls = all_urls.withColumn("node", urls.address_of(F.col("url")))
    all_urls = lookup_join(all_urls, components, ["node"], "left")
    all_urls = materialize_as_parquet(
        all_urls.withColumn("component", F.coalesce("component", "node")), "urls"
    )

    # "allow" sorts before "block", so it takes precedence within a component.
    decision = F.when(F.col("rule").isNotNull(), F.struct("verdict", "rule"))
    component_verdicts = (
        all_urls.groupBy("component")
        .agg(
            F.min(decision).alias("shared"),
            F.bool_or(decision.isNull()).alias("has_heir"),
        )
        .filter("has_heir AND shared IS NOT NULL")
    )
    return lookup_join(
        all_urls.filter("is_page"), component_verdicts, ["component"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "shared.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("shared.rule")).alias("alias_rule"),
    )


def _extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved canonical link and meta refresh targets from a page's HTML head."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1
        )
        return F.regexp_replace(value, """^["']""", "")

    def extract_target(tag: Column) -> Column:
        is_canonical = extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        is_refresh = extract_attribute(tag, "http-equiv").rlike(r"(?i)^refresh$")
        link = F.when(is_canonical, extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return F.trim(F.replace(link, F.lit("&amp;"), F.lit("&")))

    head = F.regexp_extract(F.regexp_replace(html, _IGNORED_MARKUP, ""), _HEAD, 0)
    tags = F.regexp_extract_all(head, F.lit(_TAG), 0)
    return F.filter(F.transform(tags, extract_target), lambda link: link != "")


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's ``host`` and ``path``, and the best matching ``rule`` and its ``verdict``.

    The rules table can be arbitrarily large. URLs are joined to it on host suffixes and path
    prefixes, limited to the lengths that occur in the rules.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        urls.lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()

    url, host = F.col("url"), F.col("host")
    df = df.withColumns(
        {"host": urls.extract_host(url), "path": urls.extract_path(url)}
    )
    domains = F.array(
        *(F.substring_index(host, ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates = df.select(
        "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    candidates = lookup_join(candidates, prefix_lengths, ["domain"])
    candidates = candidates.withColumn("prefix", F.left("path", "length"))
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = (
        lookup_join(candidates, rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup_join(df, best_matches, ["host", "path"], "left")
