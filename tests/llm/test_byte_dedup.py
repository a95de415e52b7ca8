"""Tests for suffix array levels and byte-level substring deduplication."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from tests.support import assert_rows
from tillflow.llm import queries
from tillflow.llm.byte_dedup import remove_repeated_bytes
from tillflow.llm.suffix_levels import SuffixLevels


@settings(deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"\0" * 9, b"\0", b"\xff", b"ab ", b"a" * 17]), min_size=40
    ),
    depth=st.integers(1, 30),
    batches=st.integers(1, 11),
)
def test_suffix_levels_flag_all_repeats_and_merge_in_powers_of_two(
    parts, depth, batches
):
    data = b"".join(parts)
    substrings = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    index = SuffixLevels(np.frombuffer(data, np.uint8), depth)
    for batch in np.array_split(np.arange(len(substrings)), batches):
        index.add(batch)
    counts = Counter(substrings)
    assert index.repeated.tolist() == [
        counts[substring] > 1 for substring in substrings
    ]
    assert sum(2**exponent for exponent in index.levels) == batches
    levels = [
        [substrings[start] for start in level.starts] for level in index.levels.values()
    ]
    assert all(level == sorted(level) for level in levels)
    assert sorted(sum(levels, [])) == sorted(counts)


def test_edge_case_documents_match_brute_force(spark):
    shared = corpus.generate_prose(60, 200).encode("ascii", "ignore").decode()
    boundary_docs = [
        (40, f"<{shared[:400]}>"),
        (41, shared[:400]),
        (42, shared[500:899]),
    ]
    docs = [
        *corpus.make_edge_case_documents(),
        *boundary_docs,
        (43, shared[500:899]),
        (44, "b" * 400),
    ]
    expected = brute_force.repeated_bytes(docs, 400)
    assert [row[2] for row in expected[-5:]] == [[(1, 401)], [(0, 400)], [], [], []]
    assert_rows(remove_repeated_bytes(corpus.documents(spark, docs)), expected)


def test_dedup_stays_exact_when_a_shared_passage_causes_skew(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("xyé", k=40))

    passage = corpus.generate_prose(61, 30)
    docs = [
        (doc_id, generate_noise() + passage[: rng.randint(20, 34)] + generate_noise())
        for doc_id in range(150)
    ]
    result_df = remove_repeated_bytes(
        corpus.documents(spark, docs), 32, 2000, most_rivals=8
    )
    assert_rows(result_df, brute_force.repeated_bytes(docs, 32))


def test_repeated_word_spans_match_brute_force_on_edge_cases_and_skew(spark):
    rng = random.Random(0)

    def generate_noise():
        return " ".join(rng.choices(["x", "X", "é"], k=12))

    passage = corpus.generate_prose(62, 7)
    skewed_docs = [
        (100 + i, f"{generate_noise()} {passage}\n{generate_noise()}")
        for i in range(150)
    ]
    docs = [
        *corpus.make_edge_case_documents(),
        *skewed_docs,
        (40, "ha " * 12),
        (41, "ho " * 13),
        (42, "a b " * 99),
    ]
    dedup_rows = brute_force.repeated_bytes(docs, 400)
    word_spans = brute_force.find_repeated_word_spans(docs, 12)
    result_df = remove_repeated_bytes(
        corpus.documents(spark, docs), most_rivals=8, passage_words=12
    )
    assert_rows(
        result_df, [(*row, spans) for row, spans in zip(dedup_rows, word_spans)]
    )


def test_report_counts_passages_too_short_to_remove(spark, tmp_path):
    at_threshold = [f"a{i}" for i in range(51)]
    below_threshold = [f"b{i}" for i in range(50)]
    texts = [
        f"x {' '.join(at_threshold)} y",
        "\n".join(at_threshold),
        " ".join(below_threshold),
        f"z {' '.join(below_threshold)}",
    ]
    report_df = queries.repeated_bytes(
        spark, corpus.write_corpus(tmp_path, list(enumerate(texts)))
    )
    result_df = report_df.select("doc_id", "n_removed", "n_repeated_words")
    assert_rows(result_df, [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)])


def test_report_matches_brute_force(spark, small_corpus, empty_corpus):
    docs = corpus.stored_rows(small_corpus, "documents", "doc_id", "text")
    counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force.find_repeated_word_spans(docs, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
            count,
        )
        for (doc_id, size, spans, remaining), count in zip(
            brute_force.repeated_bytes(docs, 400), counts
        )
    ]
    assert_rows(queries.repeated_bytes(spark, small_corpus), expected)
    assert queries.repeated_bytes(spark, empty_corpus).isEmpty()
