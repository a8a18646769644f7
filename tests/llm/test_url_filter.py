"""All hosts and pages in these tests are synthetic."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import filter_urls, create_rule_table
from tallyhouse.llm.urls import extract_aliases, resolve
from tests.llm.support import (
    LOWER_CASE,
    collect_by_id,
    with_edge_cases,
    read_column_by_key,
)
from tests.support import create_df, get_physical_plan, rows

RULES_SCHEMA = "action string, host string, path string"


def make_pages_df(spark, pages):
    return create_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )


def make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def compute_expected_decision(url, rules=queries.URL_RULES):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(LOWER_CASE)
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    ranked = [
        (len(domain + prefix), action == "allow", domain + prefix)
        for action, domain, prefix in matches
    ]
    _, is_allowed, rule_name = max(ranked, default=(0, True, None))
    return host, path, rule_name, "allow" if is_allowed else "block"


def test_rules_handle_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.net",
        "http://b.net?x=/",
        "http://net/",
        "http://internet/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/x#/de/",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ]
    urls += [
        "http://example.com/de/?u=http://a.org/fr/",
        "http://c.net:80/",
        "x\n://d.net/\ny",
        "http://tie.example/",
    ]
    urls += ["a://É.org/fr/", "http://" + "a." * 20_000 + "net/" + "p" * 100_000]
    rules = [
        *queries.URL_RULES,
        ("block", "tie.example", "/"),
        ("allow", "tie.example", "/"),
    ]
    invalid_rules = [("block", None, "/"), (None, "com", "/"), ("block", "", "")]
    pages_df = with_edge_cases(
        make_pages_df(spark, [(url, None) for url in urls]), "page_id", "url"
    )
    result = filter_urls(pages_df, create_rule_table(spark, rules * 2 + invalid_rules))
    assert [row[1:5] for row in rows(result)] == [
        compute_expected_decision(url, rules) for url in urls
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def test_nested_rules_match_without_broadcast_join(spark, as_if_large):
    rng = random.Random(22)

    def random_host_and_path():
        labels, path_chars = (
            rng.choices(options, k=rng.randrange(4))
            for options in (["a.", "b."], "x/𝒜")
        )
        return "".join([*labels, "example"]), "".join(["/", *path_chars])

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ] + [("block", "b.b.example", "")]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(300)] + [
        "http://b.b.example"
    ]
    result = filter_urls(
        make_pages_df(spark, [(url, None) for url in urls]),
        create_df(spark, RULES_SCHEMA, rules),
    )
    assert [row[1:5] for row in rows(result)] == [
        compute_expected_decision(url, rules) for url in urls
    ]


def test_handles_skewed_host_with_many_pages_and_rules(spark):
    pages_df = make_pages_df(
        spark, [(f"http://forum.example/user/{n}/posts", None) for n in range(100_000)]
    )
    rules_df = create_df(
        spark,
        RULES_SCHEMA,
        [("block", "forum.example", f"/user/{n}/") for n in range(0, 100_000, 2)],
    )
    verdict_counts_df = (
        filter_urls(pages_df, rules_df).groupBy(F.col("page_id") % 2, "verdict").count()
    )
    assert rows(verdict_counts_df) == [(0, "block", 50_000), (1, "allow", 50_000)]


def test_extract_aliases_ignores_comments_and_scripts(spark):
    html = """<LINK HREF='/a?x=1&amp;y=2' REL='alternate canonical'/><link rel=stylesheet href=/s.css>
        <!-- <link rel=canonical href=/comment> --><script>"<link rel=canonical href=/script>"</script>
        <meta content="0; URL='/b'" http-equiv="Refresh"><link rel=canonical href=/c>"""
    aliases_df = create_df(
        spark, "html string", [(html + "<p>text</p>" * 50_000,)]
    ).select(extract_aliases(F.col("html")))
    assert aliases_df.first()[0] == ["/a?x=1&y=2", "/b", "/c"]


def test_url_resolution_matches_urljoin(spark):
    base = "http://a.example/b/c/d?q"
    references = [
        "g",
        "./g/",
        "/g?x=/../y",
        "//o.example/g",
        "?y",
        "..",
        "../../../g",
        "g/./h/../i",
        "ftp://o.example",
    ]
    unresolvable = ["", "#top", "mailto:nobody", None]
    references_df = create_df(
        spark,
        "reference string",
        [(reference,) for reference in references + unresolvable],
    )
    actual = dict(
        references_df.select(
            "reference", resolve(F.lit(base), F.col("reference"))
        ).collect()
    )
    assert actual == {
        reference: urljoin(base, reference) for reference in references
    } | dict.fromkeys(unresolvable)


def test_blocks_propagate_to_aliases_unless_an_alias_is_allowed(spark, as_if_large):
    pages = [
        (
            "https://mirror.example/a",
            make_canonical_link_html("http://uncrawled.net/a"),
        ),
        (
            "http://short.example/1",
            '<meta http-equiv=refresh content="0;url=http://mirror.example/a#top">',
        ),
        ("http://source.net/b", make_canonical_link_html("//target.example/b")),
        ("http://target.example/b", None),
        (
            "http://both.example/",
            make_canonical_link_html("http://blocked.net/c")
            + make_canonical_link_html("http://allowed.org/fr/c"),
        ),
        ("http://blocked.net/c", ""),
        ("http://mirror.example/a?other", make_canonical_link_html("/a?other")),
        ("http://chain.example/0", None),
        (None, make_canonical_link_html("http://uncrawled.net/a")),
    ] + [
        (
            f"http://hub.example/{n}",
            make_canonical_link_html("http://uncrawled.net/hub"),
        )
        for n in range(40)
    ]
    chain = [(f"http://chain.example/{n}", f"{n + 1}") for n in range(12)]
    chain.append(("http://chain.example/12", "http://end.net/"))
    redirects_df = create_df(
        spark,
        "url string, target string",
        [*chain, ("http://chain.example/5", "/0"), (None, None)],
    )
    actual = collect_by_id(
        filter_urls(
            make_pages_df(spark, pages),
            create_rule_table(spark, queries.URL_RULES),
            redirects_df,
        ),
        "page_id",
    )
    inherited = ("block", None, "net/")
    direct = ("block", "net/", None)
    unmatched = ("allow", None, None)
    expected = [
        inherited,
        inherited,
        direct,
        inherited,
        ("allow", None, "org/fr/"),
        direct,
        unmatched,
        inherited,
        unmatched,
    ]
    expected += [inherited] * 40
    assert [
        (row.verdict, row.rule, row.inherited_rule) for _, row in sorted(actual.items())
    ] == expected
    assert actual[0].alias_group == actual[1].alias_group == "mirror.example/a"


def test_handles_empty_pages_or_rules(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        filter_urls(
            make_pages_df(spark, [("http://a.net/", "")]), create_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_match_reference_on_sample_data(spark, sample_dir):
    urls = read_column_by_key(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *compute_expected_decision(url)) for page_id, url in urls.items()
    ]
    assert [row[:5] for row in rows(queries.url_verdicts(spark, sample_dir))] == sorted(
        expected
    )
