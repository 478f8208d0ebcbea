"""Rules and learned verdicts for web addresses made up for the tests."""

import pytest

from chipreg.llm.url_filter import Rule, judged_urls

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"))
BAD, GOOD = ("casino", "poker", "jackpot", "slots"), ("garden", "museum", "history", "recipes", "library")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(f"http://{start}{name}{end}.example.com/en/{i}", verdict) for names, verdict in ((BAD, "block"), (GOOD, "allow"))
            for name in names for i, (start, end) in enumerate((("", ""), ("my-", ""), ("", "-online"), ("www.", "24")))]
    return spark.createDataFrame([*rows, (None, "block"), ("http://x.example.com", None)], "url string, verdict string")


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://Museum.Example.NET/en/a?b", "museum.example.net", "/en/a", "example.net/en/", "allow"),
    ("http://museum.example.net/EN/a", "museum.example.net", "/EN/a", "net/", "block"),
    ("https://net/#top", "net", "/", "net/", "block"),
    ("https://museum.example.com/de/", "museum.example.com", "/de/", "example.com/de/", "block"),
    ("https://museum.notexample.com/de/", "museum.notexample.com", "/de/", None, "allow"),
    ("https://garden.planet/x", "garden.planet", "/x", None, "allow"),
    ("https://museum.example.net", "museum.example.net", "", None, "allow"),
    ("https://museum.example.com/a\nb?c#d", "museum.example.com", "/a\nb", None, "allow"),
    ("https://big-casino.example.com/en/9", "big-casino.example.com", "/en/9", None, "block"),
    ("https://old-poker.example.org/en/9", "old-poker.example.org", "/en/9", None, "block"),
    ("https://my-library.example.org/fr/9", "my-library.example.org", "/fr/9", None, "allow"),
    ("ÉCOLE://ÀB.example.com?x://y", "Àb.example.com", "", None, None),
    ("no address", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("http://museum.example.org/" + "garden" * 50_000, "museum.example.org", "/" + "garden" * 50_000, None, None),
])
def test_verdicts(spark, labelled, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")] * 2, "page_id long, url string, score string")
    rows = judged_urls(pages, labelled, RULES).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0].host, rows[0].path, rows[0].rule) == (host, path, rule)
    assert rows[0].verdict == verdict if verdict else rows[0].verdict in ("block", "allow")


def test_without_labels_of_both_kinds_the_known_kind_wins(spark, labelled):
    pages = spark.createDataFrame([(1, "http://a.example.org/")], "page_id long, url string")
    for verdict in ("block", "allow"):
        assert judged_urls(pages, labelled.where(f"verdict = '{verdict}'"), ()).first().verdict == verdict
    assert judged_urls(pages, labelled.limit(0), ()).first().verdict == "allow"
    assert judged_urls(pages.limit(0), labelled, RULES).count() == 0
