"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from edgewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    entropy,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    assert_no_python_udfs_or_cartesian,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, table

LABELLED_SCHEMA = "page_id bigint, url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "site.test", "/en/"),
    UrlRule(ALLOW, "www.site.test", "/en/"),
    UrlRule(BLOCK, "www.site.test", "/en/"),
]


def labelled_url(number: int) -> tuple[int, str, bool]:
    """Build a labelled row. Blocked URLs have a hex host, many parameters or the `.invalid` TLD."""
    rng, (name, page) = random.Random(number), generate_words(2, number)
    blocked_url = {
        0: f"http://{rng.getrandbits(48):x}.test/{page}",
        1: f"http://{name}.test/?"
        + "&".join(f"{key}=1" for key in generate_words(5, number)),
        2: f"http://{name}.invalid/{page}",
    }.get(number % 6)
    allowed_url = f"https://{name}.{rng.choice(['test', 'example'])}/{page}{rng.choice(['', '?a=1'])}"
    return number, blocked_url or allowed_url, blocked_url is not None


def test_classifies_held_out_urls_accurately(spark):
    urls = table(spark, LABELLED_SCHEMA, map(labelled_url, range(900)))
    edge_cases = table(
        spark, LABELLED_SCHEMA, [(None, None, False), (1, "http://x.test/", None)]
    )
    model = train_url_model(
        urls.filter("page_id < 600").union(edge_cases), n_trees=8, max_examples=400
    )
    classified = classify_urls(urls.filter("page_id >= 600"), model)
    is_correct = [
        (row.verdict == BLOCK) == labelled_url(row.page_id)[2]
        for row in classified.collect()
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 294
    assert_no_python_udfs_or_cartesian(classified)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, as_at_scale):
    long_path = "/" + "ab" * 100_000
    cases = [
        ("HTTP://A.Site.TEST/en/X?y#z", "a.site.test", "/en/X", "site.test/en/", BLOCK),
        ("x://www.site.test/en/", "www.site.test", "/en/", "www.site.test/en/", ALLOW),
        ("x://mysite.test/en/", "mysite.test", "/en/", "test/", ALLOW),
        ("x://site.test/EN/", "site.test", "/EN/", "test/", ALLOW),
        ("x://test" + long_path, "test", long_path, "test/", ALLOW),
        ("x://site.test?to=y://b.test/", "site.test", "", None, BLOCK),
        ("x://É\n.attest/#/", "É\n.attest", "/", None, BLOCK),
        *[(url, "", "", None, BLOCK) for url in ("site.test/en/", "", None, None)],
    ]
    block_all_model = train_url_model(
        table(spark, LABELLED_SCHEMA, [(1, "x://a/", True)])
    )
    pages = with_conflicting_columns(
        table(spark, LABELLED_SCHEMA, [(None, url) for url, *_ in cases])
    )
    classified = classify_urls(pages, block_all_model, RULES).drop("block_probability")
    assert to_multiset(classified) == to_multiset(
        (None, *expected) for _, *expected in cases
    )


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "a", "aabb", "abcdefgh", "http://é.test/\U0001f9ec\U0001f9ec"]
    df = table(spark, "text string", [(text,) for text in texts])
    expected = {
        text: -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )
        for text in texts
    }
    assert dict(df.select("text", entropy(col("text"))).collect()) == pytest.approx(
        expected
    )


def test_empty_training_set_allows_all_and_empty_input_returns_no_rows(spark):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    model = train_url_model(empty_df)
    assert (
        classify_urls(table(spark, LABELLED_SCHEMA, [labelled_url(0)]), model)
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(empty_df, model, RULES).collect() == []
