import pytest

from tablewright.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter
from tests.llm.corpora import make_random_text
from tests.support import make_df, collect_rows

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "org"),
]
LABELS_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls):
    df = make_df(spark, enumerate(urls), "page_id bigint, url string")
    return df.selectExpr(
        "*", "1 AS host", "1 AS features", "1 AS probability", "1 AS rule", "1 AS key"
    )


def make_labelled_urls(seeds):
    """Generate synthetic (url, is_spam) pairs. Even seeds produce spam, with a keyword in the host or path."""
    templates = [
        "{}-casino.test/{}",
        "{}.test/news/{}",
        "{}.test/buy-pills/{}",
        "library.{}.test/{}",
    ]
    return [
        (
            "https://" + templates[seed % 4].format(*make_random_text(seed, 2).split()),
            seed % 2 == 0,
        )
        for seed in seeds
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/X?q=1#top": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "https://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://É.org#y://net/": ("É.org", "", "org", BLOCK),
        "://net/a\nb": ("net", "/a\nb", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual_df = UrlFilter.fit(
        make_df(spark, [(None, True), ("a://b", None)], LABELS_SCHEMA)
    ).judge(make_pages_df(spark, expected), RULES)
    assert [row[1:5] for row in collect_rows(actual_df)] == list(expected.values())


def test_falls_back_to_classifier_when_no_rule_matches(spark):
    url_filter = UrlFilter.fit(
        make_df(spark, make_labelled_urls(range(120)) * 2, LABELS_SCHEMA), max_urls=100
    )
    urls, is_spam = zip(*make_labelled_urls(range(1_000, 1_200)))
    long_url = f"https://a-casino.example.net/en/{'é' * 100_000}"
    rows = collect_rows(
        url_filter.judge(make_pages_df(spark, [*urls, urls[0], long_url, None]), RULES)
    )
    assert sum(
        (row[4] == BLOCK) == label for row, label in zip(rows, is_spam)
    ) >= 0.97 * len(urls)
    assert rows[-3][1:] == rows[0][1:] and rows[-2][3:5] == ("example.net/en/", ALLOW)
    assert url_filter.judge(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(("label", "verdict"), [(False, ALLOW), (True, BLOCK)])
def test_single_class_training_data_gives_constant_verdict(spark, label, verdict):
    url_filter = UrlFilter.fit(
        make_df(spark, [("a://b/c", label), ("a://d/e", label)], LABELS_SCHEMA)
    )
    assert (
        url_filter.judge(make_pages_df(spark, ["a://f/g"])).first().verdict == verdict
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="maybe"):
        UrlRule("maybe", "net")
