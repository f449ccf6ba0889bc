"""URL parts and rules against plain string work, and what the template tree rejects."""

from __future__ import annotations

from starwright.llm.url_templates import judge

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_templates(spark):
    urls = {
        "http://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?q=a://b/c": ("example.com", "", None, "allow"),
        "no scheme/en": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://net/es/#": ("net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "block"),  # by its branch: all other URLs below it are blocked
        "http://a.net/en/7.html": ("a.net", "/en/7.html", None, "allow"),
        "http://a.net/": ("a.net", "/", None, "allow"),
        "http://b.org/es": ("b.org", "/es", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(urls)]
    rows += [(1000 + i, f"http://a.net/es/{i}.html", "x") for i in range(60)] + [(2000 + i, f"http://a.net/en/{i}", "x") for i in range(60)]
    rows += [(3000 + i, f"http://c.org/user{chr(97 + i % 26)}{chr(97 + i // 26)}/home", "x") for i in range(60)] + [(None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in judge(pages, RULES).collect()}
    assert len(found) == len(rows)
    for i, expected in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == expected
    assert {found[1000 + i].verdict for i in range(60)} == {"block"} and {found[2000 + i].verdict for i in range(60)} == {"allow"}
    assert judge(pages.limit(0), RULES).count() == 0


def test_repeats_change_no_verdict(spark):
    below = [(i, f"http://a.net/es/{i}.html", "x") for i in range(60)]
    for repeats in (1, 20, 500):
        pages = spark.createDataFrame(below + [(1000 + i, "http://a.net/es", "x") for i in range(repeats)], "page_id long, url string, host string")
        found = [r.verdict for r in judge(pages, RULES).where("page_id >= 1000").collect()]
        assert found == ["block"] * repeats
