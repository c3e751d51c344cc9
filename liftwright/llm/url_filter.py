"""Rule-based URL filtering with verdict propagation across URL aliases.

Rules match individual URLs, so they miss a blocked page that is also served elsewhere. Redirects and canonical
links identify URLs of the same page, and verdicts are propagated within their connected components.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.components import connected_components
from liftwright.llm.joins import skew_aware_join, with_group_aggregates

_VERDICTS = ("allow", "block")
_WRONG_VERDICT = "A rule's verdict is allow or block."

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters and layout-only subdomains, neither of which changes the page a URL refers to.
_TRACKING_PARAM = r"^(?:utm_\w*|fbclid|gclid|ref)(?:=|$)"
_WWW_OR_MOBILE_PREFIX = r"^(?:www|m)\."

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``html`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``url`` and ``alias_class``, the smallest
    normalised URL among the page's aliases. Aliases are connected by canonical links, refresh tags, the ``url``
    and ``target`` of optional ``redirects``, and equality under ``normalise_url``. They need not have been crawled.

    The longest matching rule applies, and allow wins ties. A page with no matching rule is blocked if a rule
    blocks one of its aliases and none explicitly allows one; otherwise it is allowed. ``rules`` is a short
    list, or a DataFrame of any size with the fields of ``UrlRule``. In a DataFrame, a null path defaults to
    ``/`` and a rule without a host matches nothing.

    A null URL or one without ``://`` has an empty host and path, no aliases, and is allowed. Null HTML has no
    links. Each input row produces one output row regardless of ``page_id``. Other input columns are ignored.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select("url", resolve_url(col("url"), col("target")))
        )
    links = checkpoint(links)
    components = connected_components(
        links.select(normalise_url(col("url")), normalise_url(col("target")))
    )

    url = col("url")
    pages_with_rules = with_best_rule(
        pages.select("page_id", "url"), rules, spread="page_id"
    )
    pages_with_rules = checkpoint(
        pages_with_rules.withColumn("node", normalise_url(url))
    )
    endpoints = links.select(
        explode(array("url", "target")).alias("url"),
        xxhash64("url", "target").alias("link"),
    )
    endpoint_rules = with_best_rule(endpoints, rules, spread="link").select(
        normalise_url(url), "rule"
    )
    node_rules = (
        pages_with_rules.select("node", "rule")
        .union(endpoint_rules)
        .filter(col("node").isNotNull())
    )
    # "allow" sorts before "block", so taking the minimum gives an explicit allow precedence.
    nodes = (
        node_rules.groupBy("node")
        .agg(F.min("rule.verdict").alias("verdict"))
        .join(components, "node", "left")
    )
    nodes = nodes.select(
        "node", "verdict", coalesce("component", "node").alias("alias_class")
    )
    alias_classes = with_group_aggregates(
        nodes, "alias_class", "node", F.min("verdict").alias("class_verdict")
    ).drop("verdict")

    return skew_aware_join(
        pages_with_rules,
        checkpoint(alias_classes),
        "node",
        spread="page_id",
        how="left",
    ).select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", "class_verdict", lit("allow")).alias("verdict"),
        "url",
        "alias_class",
    )


def with_best_rule(
    df: DataFrame, rules: Sequence[UrlRule] | DataFrame, spread: str
) -> DataFrame:
    """Add the longest ``rule`` matching each ``url``, or null. The ``spread`` column is used to salt skewed URLs."""
    if not isinstance(rules, DataFrame):
        return df.withColumn("rule", _match_inline_rules(col("url"), rules))
    return skew_aware_join(
        df,
        checkpoint(_match_rules_by_join(df.select("url").distinct(), rules)),
        "url",
        spread,
        "left",
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best ``rule`` for each distinct URL using equi-joins. Unmatched URLs are omitted.

    The first join looks up the rule path lengths for each host suffix, and the second looks up the URL's path
    prefixes of those lengths. The cost per URL therefore does not depend on how many rules its host has.
    """
    if not rules.filter(
        col("verdict").isNull() | ~col("verdict").isin(*_VERDICTS)
    ).isEmpty():
        raise ValueError(_WRONG_VERDICT)
    path = coalesce("path", lit("/")).alias("path")
    join_key = struct(
        translate("host", _UPPER, _UPPER.lower()).alias("host"), path
    ).alias("place")
    verdicts = checkpoint(
        rules.filter(col("host") != "")
        .groupBy(join_key)
        .agg(F.min("verdict").alias("verdict"))
    )
    path_lengths = checkpoint(
        verdicts.groupBy("place.host").agg(
            collect_set(length("place.path")).alias("lengths")
        )
    )

    def count_host_labels(host: Column) -> Column:
        return regexp_count(host, lit(r"\.")) + 1

    max_depth = path_lengths.agg(F.max(count_host_labels(col("host")))).first()[0] or 1
    parsed = urls.withColumns(
        {"host": _extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )
    depths = explode(
        sequence(lit(1), least(count_host_labels(col("host")), lit(max_depth)))
    )
    suffixes = parsed.withColumn("depth", depths).withColumn(
        "host", expr("substring_index(host, '.', -depth)")
    )
    candidates = skew_aware_join(
        suffixes, path_lengths, "host", spread="url"
    ).withColumn("length", explode("lengths"))
    prefixes = candidates.filter(col("length") <= length("path")).select(
        "url", struct("host", left("path", "length").alias("path")).alias("place")
    )
    longest_first = -length(concat("place.host", "place.path"))
    best_rule = F.min(
        struct(longest_first.alias("order"), "verdict", "place.host", "place.path")
    ).dropFields("order")
    return (
        skew_aware_join(prefixes, verdicts, "place", spread="url")
        .groupBy("url")
        .agg(best_rule.alias("rule"))
    )


def _match_inline_rules(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Match against rules inlined in the query plan. Needs no shuffle and suits up to a few thousand rules."""
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError(_WRONG_VERDICT)
    rules = [
        rule._replace(host=rule.host.translate(str.maketrans(_UPPER, _UPPER.lower())))
        for rule in rules
    ]
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    rule_array = array(*[struct(*map(lit, rule)) for rule in sorted_rules])
    rule_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def find_matching_rules(parts: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: parts[0].endswith(concat(lit("."), rule.host))
            & parts[1].startswith(rule.path),
        )

    # Passing the parts through a lambda parses the URL once instead of once per rule.
    url_parts = array(concat(lit("."), _extract_host(url)), _extract_url_part(url, 2))
    return get(transform(array(url_parts), find_matching_rules)[0], 0)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and absolute ``target`` of each page's first canonical link and first refresh tag."""
    html = col("html").cast("string")
    cleaned_pages = pages.filter(html.rlike(f"{_CANONICAL_TAG}|{_REFRESH_TAG}")).select(
        col("url").cast("string").alias("url"),
        regexp_replace(html, _INERT_MARKUP, "").alias("html"),
    )
    targets = [
        regexp_extract(regexp_extract("html", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    raw_links = cleaned_pages.select(
        "url", explode(array(*targets)).alias("target")
    ).filter(col("target") != "")
    target = resolve_url(col("url"), replace("target", lit("&amp;"), lit("&")))
    return raw_links.select("url", target.alias("target"))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    scheme, origin = regexp_extract(base, r"^[^:]*:", 0), regexp_extract(
        base, r"^[^:]*://[^/?#]*", 0
    )
    base_path = _extract_url_part(base, 2)
    base_dir = left(
        base_path, length(base_path) - length(substring_index(base_path, "/", -1))
    )
    reference_path, query_and_fragment = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    merged_path = when(reference_path.startswith("/"), reference_path).otherwise(
        concat(base_dir, reference_path)
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .when((reference == "") | reference.startswith("#"), base)
        .when(reference.startswith("?"), concat(origin, base_path, reference))
        .otherwise(
            concat(origin, _remove_dot_segments(merged_path), query_and_fragment)
        )
    )


def normalise_url(url: Column) -> Column:
    """Normalise URL variants that commonly redirect to each other. Returns null if there is no host.

    Strips the scheme, a leading ``www.`` or ``m.``, a trailing slash, tracking parameters and the fragment.
    """
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
    )
    host_and_path = concat(
        regexp_replace(_extract_host(url), _WWW_OR_MOBILE_PREFIX, ""),
        regexp_replace(_extract_url_part(url, 2), r"/\z", ""),
    )
    return when(
        _extract_host(url) != "",
        concat_ws("?", host_and_path, nullif(array_join(query_params, "&"), lit(""))),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    relative_path = regexp_replace(
        regexp_replace(path, r"(^|/)(\.\.?)\z", "$1$2/"), "^/", ""
    )
    return aggregate(split(relative_path, "/"), lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def _extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())
