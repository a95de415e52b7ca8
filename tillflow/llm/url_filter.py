"""Allow or block URLs using an explicit policy and association rules mined from labeled examples.

Rules are mined from conditional pattern bases as in FP-growth, one length at a time, so patterns
that can only produce redundant rules are pruned early. Spark's built-in FP-growth would enumerate
every subset of a frequent long URL. All steps are DataFrame operations; no Python runs on executors.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.joins import null_safe_left_join, broadcast_if_small, count_by
from tillflow.operators.layout import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_PATTERN_KEYS = ["verdict", "items"]


class PolicyRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the sorted, distinct alphabetic tokens of host, path and query, e.g. ``host:shop``."""

    def extract_tokens(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(
        extract_tokens("host", 1), extract_tokens("path", 2), extract_tokens("query", 3)
    )
    return F.sort_array(F.array_distinct(tokens))


def mine_url_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine ``tokens`` -> ``verdict`` rules from all tokens of all (``url``, ``verdict``) rows.

    A rule must meet the minimum ``support``, both as a fraction and as a count, and ``confidence``.
    It is pruned if dropping one token leaves a rule with equal or higher confidence. Rows without a
    verdict are ignored, and duplicate rows count separately. Empty input produces no rules.
    """
    with filesystem.scratch_folder(examples.sparkSession, "url-rules") as scratch_dir:
        baskets = (
            examples.where(F.col("verdict").isin(ALLOW, BLOCK))
            .groupBy(F.col("verdict").alias("label"), url_tokens("url").alias("tokens"))
            .agg(F.count("*").alias("copies"))
        )
        baskets = _assign_basket_ids(baskets, scratch_dir)
        n_examples = baskets.agg(F.sum("copies")).first()[0] or 1
        min_count = max(min_examples, min_support * n_examples) - 1e-6
        levels = _grow(
            _build_initial_pattern_bases(baskets, min_count, scratch_dir),
            min_count,
            scratch_dir,
        )
        confidence = F.col("confidence")
        is_confident = (confidence >= min_confidence) & (confidence > F.col("to_beat"))
        rules = [
            _expand_patterns_to_rules(patterns.where(is_confident), length, n_examples)
            for length, patterns in enumerate(levels, 1)
        ]
        return materialize(reduce(DataFrame.union, rules))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    policy: Sequence[PolicyRule] = (),
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Return the ``verdict`` for each row's ``url``, with its ``page_id``, ``host`` and ``path``.

    The longest matching policy ``rule`` takes precedence, with ties broken by policy order. Next is
    the highest-``confidence`` ``mined_rule`` whose tokens all occur in the URL; ties go to higher
    support, then to blocking. Null and unmatched URLs get ``default_verdict``.
    """
    urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_tokens("url").alias("url_tokens"),
    )
    best_rules = _match_best_rules(urls.select("url_tokens").distinct(), mined_rules)
    policy_match = _match_policy_rule(policy, F.col("host"), F.col("path"))
    return null_safe_left_join(urls, best_rules, ["url_tokens"]).select(
        "page_id",
        "host",
        "path",
        policy_match["rule"].alias("rule"),
        F.coalesce(
            policy_match["verdict"], "best.verdict", F.lit(default_verdict)
        ).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
        F.col("best.confidence"),
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_REGEX, group)


def _assign_basket_ids(baskets: DataFrame, scratch_dir: str) -> DataFrame:
    return materialize(
        baskets.withColumn("basket", F.monotonically_increasing_id()), scratch_dir
    )


def _sum_hits_and_misses() -> list[Column]:
    return [F.sum("hits").alias("hits"), F.sum("misses").alias("misses")]


def _build_initial_pattern_bases(
    baskets: DataFrame, min_count: float, scratch_dir: str
) -> DataFrame:
    """Return each basket's frequent items, as ``hits`` for its verdict and ``misses`` for the other.

    Tokens that always co-occur are merged into one space-separated item. They are detected by a
    128-bit fingerprint of the baskets that contain them.
    """
    basket_tokens = baskets.select(
        "basket", "label", "copies", F.explode("tokens").alias("token")
    )
    fingerprint_columns = [
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    ]
    frequent_items = (
        basket_tokens.groupBy("token")
        .agg(F.sum("copies").alias("uses"), *fingerprint_columns)
        .where(F.col("uses") >= min_count)
        .groupBy("uses", "high", "low")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .select(
            F.col("tokens")[0].alias("token"), F.array_join("tokens", " ").alias("item")
        )
    )
    hits = F.when(F.col("label") == F.col("verdict"), F.col("copies")).otherwise(0)
    return (
        basket_tokens.join(
            broadcast_if_small(materialize(frequent_items, scratch_dir)), "token"
        )
        .groupBy("basket", "label", "copies")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .withColumn("verdict", F.explode(F.array(F.lit(ALLOW), F.lit(BLOCK))))
        .withColumn("items", F.array().cast("array<string>"))
        .withColumns({"hits": hits, "misses": F.col("copies") - hits})
    )


def _grow(bases: DataFrame, min_count: float, scratch_dir: str) -> Iterator[DataFrame]:
    """Yield frequent patterns by increasing length, with the confidence to exceed as ``to_beat``.

    A row of ``bases`` represents the examples that contain ``items`` and can be extended by ``rest``.
    If an item does not reduce a pattern's misses, every rule containing the pattern is at least as
    confident without that item. Such patterns are not extended, nor are patterns with no misses.
    """
    extendable = None
    for length in count(1):
        bases = _assign_basket_ids(
            bases.groupBy(*_PATTERN_KEYS, "rest").agg(*_sum_hits_and_misses()),
            scratch_dir,
        )
        candidates = bases.withColumn("item", F.explode("rest")).withColumns(
            {"stem": F.col("items"), "items": F.array_append("items", F.col("item"))}
        )
        patterns = (
            candidates.groupBy(*_PATTERN_KEYS)
            .agg(*_sum_hits_and_misses())
            .where(F.col("hits") >= min_count)
        )
        patterns = patterns.withColumn("confidence", F.expr("hits / (hits + misses)"))
        patterns = materialize(
            _prune_redundant_patterns(patterns, extendable, length), scratch_dir
        )
        yield patterns
        extendable = patterns.where("misses > 0")
        if extendable.count() <= length:
            return
        bases = (
            candidates.join(
                broadcast_if_small(extendable.select(*_PATTERN_KEYS)),
                _PATTERN_KEYS,
                "left_semi",
            )
            .groupBy("basket", "verdict", "stem", "hits", "misses")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .select("*", F.posexplode("rest").alias("place", "item"))
            .withColumn("items", F.array_append("stem", F.col("item")))
            .withColumn("rest", F.slice("rest", F.col("place") + 2, F.size("rest")))
            .where(F.size("rest") > 0)
        )


def _prune_redundant_patterns(
    patterns: DataFrame, extendable: DataFrame | None, length: int
) -> DataFrame:
    """Keep patterns where dropping any one item gives an ``extendable`` pattern with more misses."""
    if extendable is None:
        return patterns.withColumn("to_beat", F.lit(0.0))
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    parent_patterns = extendable.select(*_PATTERN_KEYS, "misses", "confidence")
    parent_patterns = parent_patterns.toDF(
        "verdict", "shorter", "let_through", "to_beat"
    )
    return (
        patterns.withColumn("shorter", F.explode(subsets))
        .join(broadcast_if_small(parent_patterns), ["verdict", "shorter"])
        .where("misses < let_through")
        .groupBy(*patterns.columns)
        .agg(F.count("*").alias("useful_items"), F.max("to_beat").alias("to_beat"))
        .where(F.col("useful_items") == length)
    )


def _expand_patterns_to_rules(
    patterns: DataFrame, length: int, n_examples: int
) -> DataFrame:
    """Expand each pattern into a rule for every combination of one token per item."""
    token_columns = [f"token_{index}" for index in range(length)]
    for index, column in enumerate(token_columns):
        patterns = patterns.withColumn(
            column, F.explode(F.split(F.col("items")[index], " "))
        )
    return patterns.select(
        F.sort_array(F.array(*token_columns)).alias("tokens"),
        "verdict",
        "confidence",
        (F.col("hits") / n_examples).alias("support"),
    )


def _match_best_rules(token_sets: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Find the best rule per token set, using an inverted index on each rule's rarest token."""
    rule_tokens = mined_rules.withColumn("token", F.explode("tokens"))
    inverted_index = (
        null_safe_left_join(
            rule_tokens, count_by(rule_tokens, ["token"], "rules"), ["token"]
        )
        .groupBy("confidence", "support", "verdict", "tokens")
        .agg(F.min(F.struct("rules", "token"))["token"].alias("token"))
    )
    return (
        token_sets.withColumn("token", F.explode("url_tokens"))
        .join(broadcast_if_small(materialize(inverted_index)), "token")
        .where(F.size(F.array_except("tokens", "url_tokens")) == 0)
        .groupBy("url_tokens")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
    )


def _match_policy_rule(
    policy: Sequence[PolicyRule], host: Column, path: Column
) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(policy, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return matched_rule
