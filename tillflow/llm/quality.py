"""An interpretable quality classifier built from a few weighted rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.rule_ensemble import RuleEnsemble
from tillflow.llm.text_statistics import STATISTICS, text_statistics
from tillflow.operators.layout import repartition_small_scan

MIN_QUALITY_SCORE = 0.3


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a binary ``quality`` classifier on a hash sample of up to ``max_rows`` labelled rows.

    Labels are joined on ``doc_id``; those that are null, not 0 or 1, or unmatched are ignored.
    Duplicate labels count once, and conflicting labels both count. Without labels, every text
    scores 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_rows
    )
    texts = repartition_small_scan(docs.select("doc_id", "text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    training_rows = texts.select(
        "doc_id", "quality", text_statistics(texts).alias("statistics")
    )
    training_rows = training_rows.orderBy(
        F.xxhash64("doc_id"), "quality", "statistics"
    ).limit(max_rows)
    table = training_rows.toArrow().flatten()
    features = {name: table[f"statistics.{name}"].to_numpy() for name in STATISTICS}
    return RuleEnsemble.fit(features, table["quality"].to_numpy())


def compute_quality_scores(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, text ``statistics`` and quality ``score`` from 0 to 1.

    The score depends only on the text. Null text is treated as empty.
    """
    docs = repartition_small_scan(docs.select("doc_id", "text"))
    doc_stats = docs.select("doc_id", text_statistics(docs).alias("statistics"))
    return doc_stats.withColumn("score", rules.probability(F.col("statistics")))


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, preserving all columns.

    See `compute_quality_scores` for how documents are scored.
    """
    docs = repartition_small_scan(docs)
    doc_stats = docs.select(
        F.struct("*").alias("row"), text_statistics(docs).alias("statistics")
    )
    return doc_stats.where(rules.probability(F.col("statistics")) >= min_score).select(
        "row.*"
    )
