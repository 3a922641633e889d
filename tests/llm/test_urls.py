"""URL rules and vocabulary."""

from __future__ import annotations

import pytest

from coursepulse.llm import urls


@pytest.mark.parametrize("url,rejected", [
    ("https://m.casino-win.example.com/en/1", True), ("https://casinos.example.com/", False),
    ("http://free-bets.example.com/", True), ("http://free.example.com/free", False),
    ("http://a.example/Free/BONUS", True), ("http://sussex.example/xxxl", False),
    (None, False), ("", False)])
def test_vocabulary(url, rejected):
    assert urls.is_rejected(url) is rejected


def test_rules_hosts_and_paths(spark):
    cases = [
        ("http://a.example.org/en/12?q", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("HTTP://EXAMPLE.org/En/1", "example.org", "/En/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://xexample.org/es/", "xexample.org", "/es/", "org/", "allow"),
        ("http://com/de/casino", "com", "/de/casino", "com/de/", "block"),
        ("http://casino.example.com/fr/1", "casino.example.com", "/fr/1", "com/fr/", "allow"),
        ("x://a\nb?c://d/e", "a\nb", "", None, "allow"), ("no scheme", "", "", None, "allow"),
        ("http://spam.example.net/#a", "spam.example.net", "/", None, "block"),
        (None, "", "", None, "allow")]
    df = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)],
                               "page_id long, url string, host string")
    for row in urls.judge_urls(df).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.page_id][1:], row
    assert urls.judge_urls(df.limit(0)).count() == 0
