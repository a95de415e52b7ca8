"""Word counts, tokenization and line profiling for free text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.strings import format_tuple, words
from tillflow.operators.frequent_words import find_frequent_words
from tillflow.operators.joins import count_by
from tillflow.operators.layout import repartition_small_scan
from tillflow.sources.files import read_lines, write_lines
from tillflow.sources.tables import read_table

# Default search keyword for the text reports.
KEYWORD = "banane"


def count_words(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word in ``line_text``, preserving case and punctuation."""
    tokens = lines.select(F.explode(words(F.col("line_text"))).alias("word"))
    return count_by(tokens, ["word"], "occurrences")


def save_word_counts(
    spark: SparkSession, pattern: str, folder: str, single_file: bool = True
) -> DataFrame:
    """Count words in the files matching ``pattern`` and write ``(word,occurrences)`` lines.

    Counting always runs in parallel. With ``single_file`` the output is written by one task;
    disable it if the vocabulary is too large for that. Returns the counts read back from disk.
    """
    counts = count_words(read_lines(spark, pattern))
    line = format_tuple(F.col("word"), F.col("occurrences"))
    write_lines(counts.select(line), folder, single_file=single_file)
    line_regex = r"(?s)\A\((.*),([0-9]+)\)\z"
    return read_lines(spark, folder).select(
        F.regexp_extract("line_text", line_regex, 1).alias("word"),
        F.regexp_extract("line_text", line_regex, 2)
        .cast("bigint")
        .alias("occurrences"),
    )


def profile_lines(lines: DataFrame, keyword: str) -> DataFrame:
    """Return each line's lower/upper case text, length, first word, and empty and keyword flags."""
    line = F.col("line_text")
    lower_text = F.col("lower_text")
    return lines.withColumn("lower_text", F.lower(line)).select(
        "file_name",
        lower_text,
        F.upper(lower_text).alias("upper_text"),
        F.length(line).alias("char_count"),
        (line == "").alias("is_empty"),
        line.contains(keyword).alias("has_keyword"),
        F.get(words(lower_text), 0).alias("first_word"),
    )


def count_keyword_matches(lines: DataFrame, keyword: str) -> DataFrame:
    """Count occurrences and distinct files for each word that contains the keyword."""
    return (
        lines.where(F.col("line_text").contains(keyword))
        .select("file_name", F.explode(words(F.col("line_text"))).alias("word"))
        .where(F.col("word").contains(keyword))
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word, with its 1-based line number and position."""
    lines = documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_at", "line")
    )
    tokens = lines.select(
        "*", F.posexplode(words(F.col("line"))).alias("word_at", "word")
    )
    return tokens.select(
        "doc_id",
        (F.col("line_at") + 1).alias("line_no"),
        (F.col("word_at") + 1).alias("word_no"),
        "word",
        F.lit(1).alias("weight"),
    )


def keyword_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the ``notes`` folder that contain the default keyword."""
    notes = read_table(spark, data_dir, "file_lines").where(F.col("folder") == "notes")
    return count_keyword_matches(notes, KEYWORD)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into one row per word."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_documents(repartition_small_scan(documents))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of the words that make up at least 0.1% of all document tokens."""
    documents = read_table(spark, data_dir, "documents")
    return find_frequent_words(documents, "text", support=0.001, error=0.0002)
