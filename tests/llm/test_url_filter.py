"""Tests for rule-based and model-based URL filtering. All sites are synthetic."""

import pytest
from pyspark.sql.functions import avg, expr

from landfall.llm.examples.urls import generate_labelled_urls
from landfall.llm.url_filter import (
    SITE_RULES,
    Rule,
    judge_urls,
    train_url_model,
    classify_page_urls,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import read_table_rows
from tests.raw_data import create_df


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_labelled_urls(spark))


@pytest.fixture
def judge(spark, model):
    def classify(urls, rules=SITE_RULES):
        return judge_urls(
            create_df(spark, "url string", [(url,) for url in urls]), rules, model
        )

    return classify


def test_parses_host_and_path(judge):
    long_path = "/" + "é" * 50_000
    cases = {
        "HTTPS://WWW.Éxample.COM/En/a?b=/c#d": ("www.Éxample.com", "/En/a"),
        "x://user@host:80?to=http://other/": ("user@host:80", ""),
        "a:///b\n/c#": ("", "/b\n/c"),
        "http://a" + long_path: ("a", long_path),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert_rows(
        judge(cases).select("url", "host", "path"),
        [(url, *expected) for url, expected in cases.items()],
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(judge):
    cases = {
        "http://example.com/en/1": ("example.com/en/", "block"),
        "http://a.WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/": ("example.com/en/", "block"),
        "http://casino.example.com/en": ("com/", "allow"),
        "http://net/fr/": ("net/fr/", "block"),
        "http://garden.example.com": (None, "allow"),
        "http://library.example.net/ES/1": (None, "allow"),
        "http://best-poker-slots.example.org/en/1": (None, "block"),
        "http://garden.example.org/cheap-viagra": (None, "block"),
        None: (None, "allow"),
    }
    assert_rows(
        judge(cases).select("url", "rule", "verdict"),
        [(url, *expected) for url, expected in cases.items()],
    )


def test_block_rule_takes_precedence_on_tie(judge):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/en")]
    assert_rows(judge(["http://a.test/en"], rules).select("verdict"), [("block",)])


def test_accuracy_on_held_out_urls(spark, model):
    predictions_df = judge_urls(
        generate_labelled_urls(spark, 1500, seed=99), model=model
    )
    assert (
        predictions_df.agg(avg(expr("int(blocked = (verdict = 'block'))"))).first()[0]
        > 0.97
    )


def test_training_requires_labelled_urls(spark):
    with pytest.raises(ValueError, match="needs labelled addresses"):
        train_url_model(create_df(spark, "url string, blocked boolean", [(None, True)]))


def test_classifies_every_page_in_corpus(spark, odd_dir):
    verdicts = dict(
        collect_sorted_rows(
            classify_page_urls(spark, odd_dir).select("page_id", "verdict")
        )
    )
    assert (
        verdicts.keys()
        == dict(read_table_rows(odd_dir, "pages", "page_id", "url")).keys()
    )
    assert set(verdicts.values()) == {"allow", "block"}
