"""Builders for small test corpora. All texts, labels, addresses and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key_id key_hash row start end spans score statistics count rank block node digest term phrase "
    "segment piece length size number offset sequence_id host path rule verdict tokens first vector"
).split()
_SYLLABLES = [
    "ba",
    "co",
    "dé",
    "fi",
    "gu",
    "ka",
    "lo",
    "mñ",
    "ne",
    "pi",
    "ru",
    "so",
    "tß",
    "ve",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, different for each seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=n_words)
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in separators]
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate all-caps, repetitive or symbol-heavy text, depending on the seed."""
    words = generate_prose(seed, 40 + seed % 50).split()
    return (
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
        "### ".join(words),
    )[seed % 3]


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text) rows with exact and near duplicates, repeated spans, nulls and blanks."""
    original = generate_prose(1, 150)
    passage = generate_prose(2, 90)
    return [
        *(
            (doc_id, generate_prose(100 + doc_id, 30 + 9 * doc_id))
            for doc_id in range(12)
        ),
        (20, original),
        (20, original),
        (19, original.upper()),
        (21, replace_random_words(original, 1, 1)),
        (22, replace_random_words(original, 2, 30)),
        (None, original),
        (None, generate_prose(3, 60)),
        (23, f"{generate_prose(4, 50)} {passage} {generate_prose(5, 20)}"),
        (23, f"{passage}\n{generate_prose(6, 400)}"),
        (24, f"{generate_prose(7, 70)}\t{generate_prose(7, 70)}"),
        (25, None),
        (None, None),
        (26, ""),
        (27, " \t\r\n\x0b\x0c"),
        (28, "Two words"),
        (29, "two\nWORDS "),
        (30, "two\u00a0words"),
        (31, "a" * 1000),
        (32, "\x00 \x01 😀 İ Σ <|endoftext|> it's " * 30),
        (-(2**63), generate_prose(8, 25_000)),
        (2**63 - 1, generate_prose(9, 40)),
    ]


def table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    """Build an Arrow table with the given columns, followed by `CONFLICTING_COLUMNS`."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    extra = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(
        columns | {name: extra[name] for name in extra if name not in columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        table(rows, doc_id=pa.int64(), text=pa.string())
    ).repartition(3)


def write_corpus(
    output_dir: Path, docs=(), labels=(), benchmark_items=(), vectors=(), urls=()
) -> str:
    """Write the given rows as Parquet corpus tables and return the directory path."""
    long_type, string_type = pa.int64(), pa.string()
    doc_rows = [(doc_id, text, text and len(text) or 0) for doc_id, text in docs]
    tables = {
        "documents": table(
            doc_rows, doc_id=long_type, text=string_type, n_chars=long_type
        ),
        "labels": table(labels, doc_id=long_type, quality=pa.int32(), toxic=pa.int32()),
        "benchmark": table(benchmark_items, item_id=long_type, text=string_type),
        "embeddings": table(
            vectors, vec_id=long_type, embedding=pa.list_(pa.float32())
        ),
        "pages": table(urls, page_id=long_type, url=string_type),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
