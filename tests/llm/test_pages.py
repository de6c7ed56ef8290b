"""Main text and verdicts of web pages made up for these tests."""

from __future__ import annotations

import random
from itertools import product

import pytest

from latencylens.llm.main_text import cut, extract_main_text, main_text
from latencylens.llm.url_trust import judge_urls, page_links

PROSE = "A sentence of the article that is long enough to be prose, with a comma and an end."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>Yes.</article><footer>(c)</footer>", f"Title\n{PROSE}\nYes."),
        (f'<div id="content"><p>{PROSE}</p><div class="ad">Buy &amp; save now</div><p>{PROSE}</p></div>', f"{PROSE}\n{PROSE}"),
        (f'<main><p>{PROSE}</p><section class="comments"><p>{PROSE}</p></section></main>', PROSE),
        (f'<body class="has-sidebar"><div class="sideBar">{PROSE}</div><p>{PROSE}</p>', PROSE),
        (f'<form action="/"><label>Name</label><article><p>{PROSE}</p></article></form>', PROSE),
        (f"<article><p>a&lt;b &eacute;&#233;&nbsp; <b>bo<i>ld</b>\n\tx<br>y<script>var a='<p>no</p>'</script><!-- <p>no</p> --><p>{PROSE}</article>", f"a<b éé bold x y\n{PROSE}"),
        (f'<svg width="9"/><article><p>{PROSE}<math/></p><p>{PROSE}</article>', f"{PROSE}\n{PROSE}"),
        (f"<button>Menu<article><p>{PROSE}</article><button>Top</button>", PROSE),
        (f"<div><object data=a>none</div><article><p>{PROSE}</article></object>", PROSE),
        (f"<article><p>{PROSE} <svg><title/><g/>x</svg><button><div>Copy</div></button>Yes.</article>", f"{PROSE} Yes."),
        (f"<h1>Cake</h1><p>{PROSE}</p><ul><li>2 eggs<li>Flour<li>Milk<li>Salt</ul><p>{PROSE}</p>", f"Cake\n{PROSE}\n2 eggs\nFlour\nMilk\nSalt\n{PROSE}"),
        ("<p>Roses are red<p>Violets are blue", "Roses are red\nViolets are blue"),
        ("<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>", ""),
        ("<p title=\"a > b\"", ""),
        ("<script>never closed", ""),
        ("", ""),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout with-sidebar"><div class="content">{}</div><div class="sidebar">Side</div></div>',
        '<div class="post has-comments">{}</div>',
        '<article class="post has-comments">{}</article>',
        '<article class="post tag-social category-search">{}</article>',
        '<main class="no-sidebar">{}</main>',
        '<article><div class="text form-wide">{}</div></article>',
        '<body><form action="/"><input name=q>{}<label>Name</label></form>',
    ],
)
def test_names_that_describe_a_page_do_not_empty_it(page):
    article = "\n".join(f"{i} {PROSE}" for i in range(5))
    assert main_text(page.format("".join(f"<p>{line}</p>" for line in article.split("\n")))) == article


def test_invalid_bytes_do_not_stop_the_job(spark):
    page = spark.sql(f"select 1L page_id, 'u' url, cast(concat(encode('<article><p>{PROSE} ', 'utf-8'), X'FF') as string) html")
    assert extract_main_text(page).first().text == f"{PROSE} \ufffd"


def test_cut_is_a_minimum(seed=2):
    dice = random.Random(seed)
    for _ in range(60):
        n = dice.randrange(1, 8)
        evidence = [dice.randrange(-6, 7) for _ in range(n)]
        edges = [(dice.randrange(n), dice.randrange(n), dice.randrange(4)) for _ in range(2 * n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(side):
            lost = sum(abs(e) for e, s in zip(evidence, side) if (e > 0) != s and e)
            return lost + sum(c for i, j, c in edges if side[i] != side[j])

        assert cost(cut(evidence, edges)) == min(map(cost, product([False, True], repeat=n)))


def test_long_broken_pages_stay_fast():
    assert main_text("<div><b>" * 50_000 + "</p>" * 50_000) == ""
    assert main_text("<article>" + f"<p>{PROSE}" * 20_000).count("\n") == 19_999
    assert main_text("<object><svg><div>" * 50_000 + "</p></svg>" * 50_000) == ""


def test_pages_as_a_table(spark):
    rows = [(1, "u", f"<article><p>{PROSE}&#xD800;</article>", "x"), (2, None, None, "x"), (2, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(extract_main_text(pages).collect())
    assert found[0].text.startswith(PROSE) and found[0].n_chars == len(found[0].text)
    assert [tuple(r) for r in found[1:]] == [(2, None, "", 0)] * 2
    assert extract_main_text(pages.limit(0)).count() == 0


def test_distrust_reaches_hosts_over_long_chains(spark):
    urls = ["http://bad.com/de/a", *(f"http://h{i}.net/" for i in range(20))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(list(zip(urls[1:], urls)), "from_url string, to_url string")
    assert {r.verdict for r in judge_urls(pages, links).collect()} == {"block"}


def test_rules_and_links_judge_urls(spark):
    urls = [
        "http://WWW.Example.org/es/1?x://y",
        "https://example.org/en/12#top",
        "http://a.org/es/",
        "http://good.com/fr/a",
        "http://bad.com/de/a",
        "http://good.com/en",
        "http://friend.net/1",
        "http://foe.net/1",
        "http://lone.net?q",
        "no address",
        None,
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    html = '<a class=x href="http://friend.net/2">f</a> <A HREF=//good.com/>self</a> <a href="/local">l</a>'
    links = page_links(spark.createDataFrame([("http://good.com/", html), ("http://foe.net", "<a href='http://bad.com/de/a'>")], "url string, html string"))
    assert links.count() == 3
    found = sorted(judge_urls(pages, links).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.org", "/es/", "org/", "allow"),
        ("good.com", "/fr/a", "com/fr/", "allow"),
        ("bad.com", "/de/a", "com/de/", "block"),
        ("good.com", "/en", None, "allow"),
        ("friend.net", "/1", None, "allow"),
        ("foe.net", "/1", None, "block"),
        ("lone.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), links.limit(0)).count() == 0
