"""Reports that run each operator over its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm.byte_dedup import remove_repeated_bytes
from tillflow.llm.decontamination import contamination
from tillflow.llm.documents import ROW_KEY, total_span_length
from tillflow.llm.language_model import EncodedCorpus
from tillflow.llm.near_duplicates import cluster_near_duplicates
from tillflow.llm.packing import tokenize_and_chunk, pack_chunks
from tillflow.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_rules,
    compute_quality_scores,
)
from tillflow.llm.rule_ensemble import RuleEnsemble
from tillflow.llm.secret_scan import LITERAL, PATTERNS, find_secrets
from tillflow.llm.sentence_dedup import remove_repeated_sentences
from tillflow.llm.subwords import default_tokenizer
from tillflow.llm.tables import read_corpus_table
from tillflow.llm.unigrams import unigram_scores
from tillflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    PolicyRule,
    classify_urls,
    mine_url_rules,
    url_path,
)
from tillflow.llm.vector_search import VectorIndex
from tillflow.operators.joins import null_safe_left_join
from tillflow.operators.layout import materialize

URL_POLICY = (
    PolicyRule(ALLOW, "org", "/"),
    PolicyRule(BLOCK, "example.org", "/es/"),
    PolicyRule(BLOCK, "example.org", "/en/1"),
    PolicyRule(ALLOW, "com", "/fr/"),
    PolicyRule(BLOCK, "com", "/de/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every twentieth embedding.

    Components are first quantized (scaled by 64 and floored) so that scores are exact integers.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < 2**53, F.floor(scaled)).otherwise(scaled)

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    neighbors = VectorIndex.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), k=20
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: words covered and items matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as ``kind:start:end``, plus counts and a hash of regex hits."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("spans", lambda span: span.kind != LITERAL)
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings; report removal stats and a hash of each remaining text.

    ``n_repeated_words`` counts words in repeated passages of over 50 words, removed or not.
    """
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), passage_words=51
    )
    return deduplicated.select(
        *_removal_stats_columns(),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_span_length("passages").alias("n_repeated_words"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the unigram baseline and the attention model.

    Both models are trained on six of seven folds; the remaining fold is flagged ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    baseline = unigram_scores(docs, docs.where(~is_held_out))
    with filesystem.scratch_folder(spark, "subwords") as scratch_dir:
        corpus = EncodedCorpus.encode(docs, default_tokenizer(), scratch_dir)
        scores = materialize(corpus.score(corpus.where(~is_held_out).train()))
    scores = scores.drop("doc_id").dropDuplicates(ROW_KEY)
    return null_safe_left_join(baseline, scores, ROW_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = cluster_near_duplicates(docs, shingle_words=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and prediction. One fold of five is ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_quality_scores(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence runs and report each document's removal stats and remaining text."""
    deduplicated = remove_repeated_sentences(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(*_removal_stats_columns(), "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document chunk in 4096-token training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_POLICY`, falling back to the mined rules.

    Rules are mined from pages whose path ends in the ID of a labelled document. Such a page is
    labelled as blocked if its document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(?:/|\.\w+)?\z", 1).try_cast(
        "long"
    )
    should_block = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    verdict = F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict")
    verdicts = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(verdict)
    )
    doc_urls = pages.select("url", doc_id.alias("doc_id")).dropna()
    return classify_urls(
        pages,
        mine_url_rules(null_safe_left_join(doc_urls, verdicts, ["doc_id"])),
        URL_POLICY,
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on the labels in ``data_dir``, holding out one fold of five for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_rules(docs, labels.where(~_in_fold(0, of=5)))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token IDs with a checksum."""
    chunks = tokenize_and_chunk(docs, default_tokenizer())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``. False for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _removal_stats_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
