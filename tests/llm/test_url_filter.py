"""All URLs in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    lower_ascii,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, data_folder
from vetferry.llm.jobs import URL_RULES, url_verdicts
from vetferry.llm.url_filter import (
    BLOCKLIST_WORDS,
    extract_host,
    classify_urls,
    train_url_model,
    lexical_features,
    extract_path,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING"
LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"


def reference_rule_match(url: str | None) -> tuple:
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        r
        for r in URL_RULES
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_sample_pages_are_classified_by_rules_with_model_fallback(spark):
    urls = dict(sample_rows("pages", "page_id", "url", scale="sf0.1"))
    confusion_matrix = Counter()
    for row in url_verdicts(spark, data_folder("sf0.1")).collect():
        assert (
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        ) == reference_rule_match(urls.pop(row.page_id))
        if row.held_out and not row.rule:
            confusion_matrix[
                row.verdict,
                bool(set(re.split("[.-]", row.host)) & set(BLOCKLIST_WORDS)),
            ] += 1
    assert not urls and confusion_matrix.keys() == {("block", True), ("allow", False)}


def test_rule_matching_handles_edge_case_urls(frame):
    urls = [
        None,
        "",
        "net/",
        "://",
        "://net/",
        "http://net",
        "http://a.net?x=/",
        "http://a.NET/en/",
        "x://internet/",
    ]
    urls += [
        "HTTP://Example.NET/en/a",
        "http://badexample.net/en/",
        "http://example.net/EN/",
        "http://example.net/en",
    ]
    urls += [
        "http://a.example.com/de/#/",
        "http://example.com:80/de/",
        "a://É.org/fr/\n?b://c.net/",
        "x://" + "é.a" * 30_000,
    ]
    rows = [*enumerate(urls), (0, None), (None, "ftp://org/fr/")]
    pages_df = with_clashing_columns(
        frame(rows, PAGES_SCHEMA),
        "host",
        "verdict",
        "site",
        "features",
        "probability",
        "page",
    )
    model = train_url_model(
        pages_df,
        frame(
            [("http://a.org/", False), (None, True), ("http://b.org/", None)],
            LABELLED_SCHEMA,
        ),
    )
    classified_df = classify_urls(pages_df, model, URL_RULES).select(
        "page_id", "site", "host", "path", "rule", "verdict"
    )
    assert row_multiset(classified_df) == row_multiset(
        (
            page_id,
            "theirs",
            *reference_rule_match(url)[:3],
            reference_rule_match(url)[3] or "allow",
        )
        for page_id, url in rows
    )


def test_lexical_features_match_hand_computed_values(frame):
    url, url_col = "http://a-1.example.org/x//y9?p=1&&q#r&s", col("url")
    features = lexical_features(url_col, extract_host(url_col), extract_path(url_col))
    actual = frame([(1, url)], PAGES_SCHEMA).withColumns(features).first().asDict()
    entropy = -sum(
        count / 39 * math.log2(count / 39) for count in Counter(url).values()
    )
    expected = {
        "length": 39,
        "depth": 2,
        "digit_ratio": 3 / 39,
        "entropy": entropy,
        "parameters": 2,
        "host_labels": 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_model_classifies_unseen_hosts_by_lexical_features_or_suffix(
    frame, either_size
):
    rng = random.Random(0)

    def generate_labelled_url() -> tuple[str, bool]:
        name = generate_text(rng, 2).lower().replace(" ", "")[:-1]
        path = "/".join(generate_text(rng, rng.randint(1, 3)).split())
        random_name = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=16)
        )
        blocked_urls = [
            f"http://{random_name}.com/{path}",
            f"http://{name}.zzz/{path}",
            f"http://{name}.com/{path}?a=1&b=2&c=3&d=4&e",
        ]
        allowed_url = f"http://{name}.{rng.choice(['com', 'org'])}/{path}{rng.choice(['', '?page=2'])}"
        return (
            (rng.choice(blocked_urls), True)
            if rng.random() < 0.3
            else (allowed_url, False)
        )

    train_df, test_df = (
        frame([generate_labelled_url() for _ in range(count)], LABELLED_SCHEMA)
        for count in (1000, 300)
    )
    classified_df = classify_urls(
        test_df,
        train_url_model(train_df.union(test_df), train_df, sample_urls=800, trees=6),
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        >= 0.98
    )


def test_only_rules_block_urls_without_training_labels(frame):
    model = train_url_model(frame([], PAGES_SCHEMA), frame([], LABELLED_SCHEMA))
    assert classify_urls(frame([], PAGES_SCHEMA), model).isEmpty()
    classified_df = classify_urls(
        frame([(1, "x://a.net/"), (2, "x://casino.org/")], PAGES_SCHEMA),
        model,
        URL_RULES,
    )
    assert row_multiset(classified_df.select("page_id", "verdict")) == row_multiset(
        [(1, "block"), (2, "allow")]
    )
