import pytest

from lurelake.llm import queries
from lurelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "url string, verdict string"


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def make_fake_url(seed, verdict):
    name = random_text(seed, 1)
    if verdict == ALLOW:
        return f"https://{name}.example/articles/{seed}/index.html"
    return f"http://win-{name}-casino.example/click?bonus={seed}"


def test_apply_rules_parses_and_matches_host_and_path(spark):
    cases = {
        "https://W.Example.NET/en/1?q=/x#y": (
            "w.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net?x=/en/": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "x://É.org/fr/http://b.net/\n": (
            "É.org",
            "/fr/http://b.net/\n",
            "org/fr/",
            ALLOW,
        ),
        "example.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(make_urls_df(spark, cases), queries.URL_RULES).collect()
    assert {row.url: row[1:] for row in actual} == cases


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "org", "/b/")]
    assert (
        apply_rules(make_urls_df(spark, ["http://a.org/b/"]), rules).first().verdict
        == BLOCK
    )


def test_model_classifies_urls_without_matching_rule(spark):
    training_rows = [
        (make_fake_url(seed, verdict), verdict)
        for seed in range(80)
        for verdict in (ALLOW, BLOCK)
    ]
    training_rows += [
        (None, BLOCK),
        ("", ALLOW),
        ("http://x.example/", None),
        training_rows[0],
    ]
    model = fit_url_model(
        with_conflicting_columns(
            create_local_df(spark, training_rows, EXAMPLES_SCHEMA), "text"
        )
    )
    cases = {
        make_fake_url(seed, verdict): verdict
        for seed in range(500, 530)
        for verdict in (ALLOW, BLOCK)
    }
    cases |= {None: ALLOW, "": ALLOW, make_fake_url(1, BLOCK) * 30_000: BLOCK}
    cases |= {"http://win-casino.example/click?bonus=1": ALLOW}
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [*cases, None]), "host", "verdict", "block_chance"
    )
    actual = classify_urls(
        urls_df, [Rule(ALLOW, "win-casino.example")], model
    ).collect()
    assert {row.url: row.verdict for row in actual} == cases and len(actual) == len(
        cases
    ) + 1
    assert_columns_preserved(actual)


@pytest.mark.parametrize(
    "rows", [[], [("http://a.example/", BLOCK), ("http://b.example/", BLOCK)]]
)
def test_defaults_to_allow_when_training_data_lacks_a_class(spark, rows):
    model = fit_url_model(create_local_df(spark, rows, EXAMPLES_SCHEMA))
    row = classify_urls(make_urls_df(spark, ["http://a.example/"]), [], model).first()
    assert (row.verdict, row.block_chance) == (ALLOW, 0.5)
    assert classify_urls(make_urls_df(spark, []), [], model).collect() == []


def test_query_matches_python_reference(spark, sample_dir, sample):
    def expected_row(page_id, url):
        host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.lower(), slash + path
        matching_rules = [
            rule.host + rule.path
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return page_id, host, path, max(matching_rules, key=len, default=None)

    actual = queries.url_filter(spark, sample_dir).collect()
    rows = sample("pages", "page_id", "url")
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(
        expected_row(*row) for row in rows
    )
    assert {row.verdict for row in actual} == {ALLOW, BLOCK}
