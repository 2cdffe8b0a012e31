"""Tests for URL rules, lexical features and boosted trees. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from demandflow.llm import urls
from demandflow.llm.queries import URL_RULES, url_verdicts
from demandflow.llm.queries_sql import URL_RULE_VERDICTS
from demandflow.llm.url_trees import BoostingSettings, fit_trees
from demandflow.llm.urls import UrlRule, apply_rules, fit_url_model, classify_urls
from tests.llm.support import make_random_words, with_extra_columns
from tests.support import (
    duckdb_over,
    get_executed_plan,
    make_df,
    sort_rows,
    collect_sorted_rows,
)


def make_pages(spark, page_urls):
    return make_df(spark, "page_id long, url string", enumerate(page_urls))


def test_apply_rules_parses_urls_and_selects_longest_match(spark):
    cases = {
        None: ("", "", None, None),
        "": ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?to=a://b/es/": ("example.org", "", None, None),
        "HTTP://WWW.Example.ORG/es/A#b": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/en/12": ("badexample.org", "/en/12", "org/", "allow"),
        "://example.org/en/12\n?x": (
            "example.org",
            "/en/12\n",
            "example.org/en/1",
            "block",
        ),
        "ftp://É.com/de/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
    }
    assert [
        row[2:]
        for row in collect_sorted_rows(apply_rules(make_pages(spark, cases), URL_RULES))
    ] == list(cases.values())


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "org", "/x/")]
    assert collect_sorted_rows(
        apply_rules(make_pages(spark, ["http://a.org/x/"]), rules), "rule", "verdict"
    ) == [("org/x/", "block")]


def test_lexical_features(spark):
    url = "https://a-1.shop.example.net:81/x/22/page.HTML?q=1&r=é#f&g"
    row = urls._extract_lexical_features(
        apply_rules(make_pages(spark, [url]), ()), "page_id"
    ).first()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.n_parameters,
        row.n_hyphens,
    ) == (len(url), 4, 3, 2, 1)
    assert (row.entropy, row.digit_ratio) == pytest.approx((entropy, 6 / len(url)))
    assert (row.top_domain, row.domain, row.extension) == ("net", "example.net", "html")


def test_stump_matches_brute_force_best_split(spark):
    rng = random.Random(3)
    points = [(rng.randrange(6), rng.randrange(6)) for _ in range(300)]
    rows = [(x, y, y, int(rng.random() < 0.1 + 0.6 * (y > 3))) for x, y in points]
    train_df = make_df(spark, "x int, y int, y_again int, label int", rows)
    (tree,) = fit_trees(
        train_df,
        ["x", "y", "y_again"],
        BoostingSettings(n_trees=1, max_depth=1, learning_rate=1),
    ).trees

    p = (sum(row[3] for row in rows) + 1) / (len(rows) + 2)

    def compute_split_stats(column, threshold):
        groups = (
            [row[3] for row in rows if (row[column] > threshold) == is_right]
            for is_right in (False, True)
        )
        return [
            (sum(labels) - p * len(labels), p * (1 - p) * len(labels) + 1)
            for labels in groups
        ]

    splits = [(column, threshold) for column in range(2) for threshold in range(6)]
    column, threshold = max(
        splits,
        key=lambda split: sum(
            grad**2 / hess for grad, hess in compute_split_stats(*split)
        ),
    )
    assert tree.splits == {1: ("xy"[column], threshold)}
    assert [tree.values[2], tree.values[3]] == pytest.approx(
        [grad / hess for grad, hess in compute_split_stats(column, threshold)]
    )


def test_classifies_held_out_urls_without_python_udfs(spark):
    rng, rows = random.Random(1), []
    for name in make_random_words(900, 1):
        tld, n_parameters = rng.choice(["com", "org", "top"]), rng.randrange(5)
        number = rng.choice(["", "", "", str(rng.getrandbits(80))])
        query = "&".join(f"{key}=v" for key in "abcd"[:n_parameters])
        blocked = number or tld == "top" and n_parameters > 1
        rows.append(
            (f"https://{name}.{tld}/p{number}?{query}", "block" if blocked else "allow")
        )
    train_df = make_df(
        spark,
        "url string, verdict string",
        [*rows[:600], (None, "allow"), ("x", None), rows[0]],
    )
    model = fit_url_model(train_df, BoostingSettings(n_trees=3))

    edge_cases = [
        (None, None),
        ("", None),
        ("", None),
        ("http://a.com/" + "long/" * 20_000, None),
    ]
    pages_df = make_df(spark, "url string, truth string", rows[600:] + edge_cases)
    classified_df = classify_urls(
        with_extra_columns(
            pages_df, "host", "entropy", "page", "domain", "block_probability"
        ),
        model,
    )
    assert (
        classified_df.agg(avg((col("verdict") == col("truth")).cast("int"))).first()[0]
        > 0.97
    )
    valid_row_filter = "block_probability BETWEEN 0 AND 1 AND (entropy, page, domain) = ('entropy', 'page', 'domain')"
    assert classified_df.where(valid_row_filter).count() == 304
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_model_with_empty_training_set_allows_all_urls(spark):
    model = fit_url_model(make_df(spark, "url string, verdict string", []))
    assert (
        collect_sorted_rows(
            classify_urls(make_pages(spark, ["http://a.net/", None]), model), "verdict"
        )
        == [("allow",)] * 2
    )
    assert classify_urls(make_pages(spark, []), model).isEmpty()


def test_rule_verdicts_match_duckdb_on_sample_data(spark, data_dir):
    classified_rows = url_verdicts(spark, data_dir).collect()
    assert {row.verdict for row in classified_rows} <= {"allow", "block"}
    rule_verdicts = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    ]
    assert sort_rows(rule_verdicts) == sort_rows(
        duckdb_over(data_dir).sql(URL_RULE_VERDICTS).fetchall()
    )
