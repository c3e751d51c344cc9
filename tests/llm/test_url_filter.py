"""Tests for URL rules and their propagation through redirects and canonical links. All URLs are synthetic."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from liftwright.llm.jobs import URL_RULES
from liftwright.llm.url_filter import UrlRule, classify_pages, resolve_url
from tests.llm.corpus import collect_row_counts, make_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def meta_refresh_html(target: str) -> str:
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/\n://b": ("net", "/es/\n://b", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_dataframe(
        spark, [(None, url, None) for url in expected] * 2, PAGES_SCHEMA
    ).withColumn("verdict", lit(1))
    actual = collect_row_counts(
        classify_pages(pages_df, URL_RULES), "url", "host", "path", "rule", "verdict"
    )
    assert actual == {(url, *fields): 2 for url, fields in expected.items()}


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(
    spark, many_ranges
):
    pages = [
        ("block", "http://a.org/1", meta_refresh_html("//b.org/deep/2")),
        (
            "block",
            "https://www.b.org/deep/2/?utm_source=x#top",
            "x" * 2_000_000 + canonical_link_html("../../3?a=1&amp;b=2"),
        ),
        (
            "block",
            "http://b.org/3?a=1&b=2",
            canonical_link_html("http://uncrawled.net/es/page"),
        ),
        ("block", "http://logged.org/", ""),
        ("allow", "http://b.org/3?a=2", None),
        (
            "allow",
            "http://c.org/",
            f"<!-- {canonical_link_html('http://a.org/1')} --><script>{meta_refresh_html('http://a.org/1')}",
        ),
        ("allow", "http://shop.com/", canonical_link_html("http://hub.org/")),
        ("allow", "http://hub.org/", canonical_link_html("http://shop.net/fr/")),
        ("block", "http://shop.net/fr/", canonical_link_html("http://shop.com/")),
        *[
            ("block", f"http://mirror{i}.org/", canonical_link_html("http://a.org/1"))
            for i in range(60)
        ],
    ]
    redirects_df = make_dataframe(
        spark,
        [("http://logged.org/", "http://a.org/1"), (None, None)],
        "url string, target string",
    )
    rows = [(page_id, url, html) for page_id, (_, url, html) in enumerate(pages)]
    classified_df = classify_pages(
        make_dataframe(spark, rows, PAGES_SCHEMA), URL_RULES, redirects_df
    )
    assert collect_row_counts(classified_df, "verdict", "url") == {
        page[:2]: 1 for page in pages
    }


def test_rules_dataframe_and_rules_list_give_same_result(spark, many_ranges):
    rng = random.Random(0)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host_labels = rng.choices(["a", "B", "ab", "É"], k=rng.randint(1, max_length))
        path_chars = rng.choices("/xé", k=rng.randint(1, max_length))
        return ".".join(host_labels), "/" + "".join(path_chars[1:])

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path(3))
        for _ in range(40)
    ]
    rules += [
        UrlRule("block", "tie.org"),
        UrlRule("allow", "TIE.org"),
        UrlRule("block", "uncrawled.org"),
    ]
    urls = [
        *("http://" + "".join(random_host_and_path(5)) for _ in range(300)),
        None,
        "",
        "http://tie.org/",
        "http://tie.org/",
    ]
    urls.append(f"http://{'x.' * 50_000}uncrawled.org/")
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    pages_df = make_dataframe(
        spark,
        [*rows, (None, "http://mirror.org/", canonical_link_html("//uncrawled.org/"))],
        PAGES_SCHEMA,
    )
    rule_rows = [
        *rules[:-1],
        *rules[:5],
        ("block", "uncrawled.org", None),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    actual = collect_row_counts(
        classify_pages(pages_df, make_dataframe(spark, rule_rows, RULES_SCHEMA))
    )
    assert actual == collect_row_counts(classify_pages(pages_df, rules))
    assert len({row[3] for row in actual}) > 10 and (
        None,
        "mirror.org",
        "/",
        None,
        "block",
    ) in {r[:5] for r in actual}


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y/../x",
        "..",
        "../",
        "../../../g",
        "a/./b/../c",
        "x://h/p",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = make_dataframe(spark, pairs, "base string, link string").withColumn(
        "url", resolve_url(col("base"), col("link"))
    )
    assert collect_row_counts(resolved_df) == {
        (*pair, urljoin(*pair)): 1 for pair in pairs
    }


def test_accepts_empty_inputs_and_rejects_invalid_verdict(spark):
    assert (
        classify_pages(make_dataframe(spark, [], PAGES_SCHEMA), URL_RULES).count() == 0
    )
    assert (
        classify_pages(
            make_dataframe(spark, [(1, "http://a.net/es/", "")], PAGES_SCHEMA), []
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_pages(
            make_dataframe(spark, [], PAGES_SCHEMA), [UrlRule("deny", "com")]
        )


def test_accepts_empty_rules_dataframe_and_rejects_null_verdict(spark):
    pages_df = make_dataframe(spark, [(1, "http://a.net/es/", "")], PAGES_SCHEMA)
    assert (
        classify_pages(pages_df, make_dataframe(spark, [], RULES_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_pages(
            pages_df, make_dataframe(spark, [(None, "com", "/")], RULES_SCHEMA)
        )
