"""Test URL rule matching and the tree model's accuracy on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random
import string

import pytest

from blocktally.llm.urls import fit_url_model, classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

LABELLED_URLS_SCHEMA = "url string, blocked int"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "Example.com/de/": "block",
    "org/fr/": "allow",
    "x.org": "block",
}


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (url, blocked) pairs; blocked URLs differ only by a random host, many query parameters or a domain suffix."""
    rng, urls = random.Random(seed), []
    for kind in rng.choices(
        ["good", "generated", "tracking", "suffix"], [3, 1, 1, 1], k=count
    ):
        subdomain = (
            "".join(rng.choices(string.hexdigits, k=14))
            if kind == "generated"
            else random_text(rng, 1)
        )
        suffix = "bad" if kind == "suffix" else rng.choice(["one", "two"])
        query = "&".join(
            "k=v"
            for _ in range(
                rng.randint(5, 8) if kind == "tracking" else rng.randint(0, 2)
            )
        )
        path = random_text(rng, rng.randint(1, 4)).replace(" ", "/")
        urls.append(
            (f"https://{subdomain}.{suffix}.test/{path}?{query}", int(kind != "good"))
        )
    return urls


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *make_labelled_urls(1, 3_000),
        (None, 0),
        ("http://unlabelled.test/", None),
    ]
    return fit_url_model(
        with_conflicting_columns(
            create_df(spark, examples, LABELLED_URLS_SCHEMA), "label"
        ),
        max_examples=1_500,
    )


def test_model_is_accurate_on_held_out_urls(shuffled, model):
    predictions = collect_tuples(
        classify_urls(
            create_df(shuffled, make_labelled_urls(2, 1_000), LABELLED_URLS_SCHEMA),
            model,
            {},
        ).select("blocked", "verdict")
    )
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict in predictions) >= 990
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        (
            "HTTP://WWW.Example.NET/en/1?q=/de/#f",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/a://b",
            "example.com",
            "/de/a://b",
            "Example.com/de/",
            "block",
        ),
        ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://x.org#/fr/", "x.org", "", "x.org", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = create_df(spark, [case[:1] for case in cases], "url string")
    assert_same_rows(
        collect_tuples(
            classify_urls(
                urls_df,
                fit_url_model(create_df(spark, [], LABELLED_URLS_SCHEMA)),
                RULES,
            ).drop("block_score")
        ),
        cases,
    )


def test_scores_edge_case_urls(spark, model):
    urls_df = create_df(
        spark,
        [(None,), ("",), ("://",), ("😀",), (f"http://a.test/{'x1/' * 200_000}",)],
        "url string",
    )
    classified_df = classify_urls(
        with_conflicting_columns(urls_df, "features", "probability", "host", "verdict"),
        model,
        RULES,
    ).cache()
    assert_conflicting_columns_preserved(classified_df)
    assert (
        classified_df.filter(
            "block_score BETWEEN 0 AND 1 AND verdict IN ('allow', 'block')"
        ).count()
        == 5
    )
    assert collect_tuples(classify_urls(urls_df.limit(0), model, RULES)) == []


def test_single_class_training_set_predicts_that_class(spark):
    training_df = create_df(spark, [("http://a.test/", 1)], LABELLED_URLS_SCHEMA)
    assert collect_tuples(
        classify_urls(training_df, fit_url_model(training_df), {}).select("verdict")
    ) == [("block",)]
