"""Tests for URL policy rules and mined association rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from tests.llm import corpus
from tests.support import assert_rows, get_executed_plan
from tillflow.llm import queries
from tillflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    PolicyRule,
    classify_urls,
    mine_url_rules,
)

# Each case is (URL, host, path, matching policy rule, verdict).
URL_VERDICT_CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?/es/", "example.org", "", None, ALLOW),
    ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", BLOCK),
    ("http://É.com/fr/#/de/", "É.com", "/fr/", "com/fr/", ALLOW),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
    (f"://net/{'9' * 50_000}", "net", f"/{'9' * 50_000}", None, ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def brute_force_rules(examples, min_examples, min_confidence):
    """Return (tokens, verdict, confidence, support) for each rule not subsumed by a shorter one."""
    counts = Counter(
        (itemset, label)
        for tokens, verdict in examples
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(sorted(tokens), size)
        for label in (verdict, None)
    )
    confidence_by_rule = {
        (tokens, verdict): count / counts[tokens, None]
        for (tokens, verdict), count in counts.items()
        if verdict
        and count >= min_examples
        and count / counts[tokens, None] >= min_confidence
    }
    return [
        (tokens, verdict, confidence, counts[tokens, verdict] / len(examples))
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]


def make_labelled_urls(spark, paths):
    rows = [(":///" + "/".join(words), verdict) for words, verdict in paths]
    return spark.createDataFrame(
        corpus.table(rows, url=pa.string(), verdict=pa.string())
    )


def test_mined_rules_match_brute_force_and_block_token_combination(spark):
    rng = random.Random(0)
    rows = [("http://win.example/free", None)]
    examples = []
    for i in range(400):
        host = rng.choice(["win", "news", "shop"])
        path = rng.choice(["free", "docs", "blog"])
        verdict = (
            BLOCK if (host, path) == ("win", "free") or rng.random() < 0.05 else ALLOW
        )
        rows.append((f"http://{host}.example/{path}/{i}", verdict))
        examples.append(([f"host:{host}", "host:example", f"path:{path}"], verdict))
    labelled_df = spark.createDataFrame(
        corpus.table(rows, url=pa.string(), verdict=pa.string())
    )
    rules_df = mine_url_rules(labelled_df)
    assert_rows(rules_df, brute_force_rules(examples, 10, 0.8))

    urls = [
        "://m.WIN.test/get-free",
        "://win.test/docs",
        "://news.test/free",
        "://win.ok/free",
    ]
    pages = corpus.table(
        [*enumerate(urls), (0, urls[0])], page_id=pa.int64(), url=pa.string()
    )
    result_df = classify_urls(
        spark.createDataFrame(pages), rules_df, [PolicyRule(ALLOW, "ok", "/")]
    )
    expected = [(0, BLOCK), (0, BLOCK), (1, ALLOW), (2, ALLOW), (3, ALLOW)]
    assert_rows(result_df.select("page_id", "verdict"), expected)
    assert not any(
        op in get_executed_plan(result_df) for op in ("Python", "Arrow", "NestedLoop")
    )


def test_frequent_long_url_avoids_combinatorial_explosion(spark):
    url = "://host/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled_df = spark.createDataFrame(
        pa.table({"url": [url] * 20, "verdict": [BLOCK] * 20})
    )
    tokens = ["host:host", *(f"path:{word}" for word in url.split("/")[3:])]
    assert_rows(
        mine_url_rules(labelled_df), [((token,), BLOCK, 1.0, 1.0) for token in tokens]
    )


def test_long_url_rules_match_brute_force(spark):
    rng, paths = random.Random(1), []
    for _ in range(150):
        words = [*"abcdef", *rng.sample("ghijk", 4)]
        words += [
            word for group in ("uv", "xy") if rng.random() < 0.5 for word in group
        ]
        is_blocked = ("u" in words) == ("x" in words) or rng.random() < 0.1
        paths.append((words, BLOCK if is_blocked else ALLOW))
    examples = [
        ([f"path:{word}" for word in words], verdict) for words, verdict in paths
    ]
    expected = brute_force_rules(examples, 10, 0.8)
    assert (("path:v", "path:y"), BLOCK, 1.0) in [rule[:3] for rule in expected]
    assert_rows(mine_url_rules(make_labelled_urls(spark, paths)), expected)


def test_rule_confidence_includes_long_urls(spark):
    paths = [(["promo"], BLOCK)] * 20 + [([*"abcdefghijkl", "promo"], ALLOW)] * 80
    expected = [((f"path:{word}",), ALLOW, 1.0, 0.8) for word in "abcdefghijkl"]
    expected.append((("path:promo",), ALLOW, 0.8, 0.8))
    assert_rows(mine_url_rules(make_labelled_urls(spark, paths)), expected)


def test_rules_with_full_confidence_are_not_extended(spark):
    words = [a + b for a in "abcdefgh" for b in "abcde"]
    paths = [(subset, BLOCK) for subset in combinations(words, 39)] + [([], ALLOW)] * 10
    expected = [((f"path:{word}",), BLOCK, 1.0, 39 / 50) for word in words]
    assert_rows(mine_url_rules(make_labelled_urls(spark, paths)), expected)


def test_report_applies_longest_matching_policy_rule(spark, tmp_path, empty_corpus):
    urls = [
        (page_id or None, case[0]) for page_id, case in enumerate(URL_VERDICT_CASES)
    ]
    labels = [(1, 0, None), (1, None, None), (None, 1, 0), (12, 1, 0)]
    result_df = queries.url_verdicts(
        spark, corpus.write_corpus(tmp_path, labels=labels, urls=urls)
    )
    expected = [
        (page_id or None, *case[1:]) for page_id, case in enumerate(URL_VERDICT_CASES)
    ]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert queries.url_verdicts(spark, empty_corpus).isEmpty()
