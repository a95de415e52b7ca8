"""Tests for sentence-level deduplication."""

from tests.llm import brute_force, corpus
from tests.support import assert_rows, collect_rows
from tillflow.llm import queries, sentence_dedup
from tillflow.llm.sentence_dedup import RunLength, remove_repeated_sentences
from tillflow.operators.joins import count_by


def phrase(prefix, num_words):
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def assert_deduplicated_texts(spark, cases):
    docs_df = corpus.documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [(doc_id, deduped) for doc_id, (_, deduped) in enumerate(cases)]
    assert_rows(remove_repeated_sentences(docs_df).select("doc_id", "text"), expected)


def test_keeps_only_first_occurrence_of_sentence_run(spark):
    run = 'Oné a. Two b! "Three c?" '
    cases = [
        (5, f"Mine. {run}End five.", "Mine. End five."),
        (1, f"{run}Then. {run}", f"{run}Then. "),
        (1, f"{run}Then. {run}", f"{run}Then. "),
        (None, f"  {run}", "  "),
        (6, 'ONé  a.\ntwo\tb! "three c?"\n\nEnd six', "End six"),
        (7, "Oné a. Two b! Other c.", "Oné a. Two b! Other c."),
        (8, "Yes. No. Yes.", "Yes. No. Yes."),
        (9, "Yes. No. Yes.", "Yes. No. Yes."),
        (10, "1 2 3 4 5 6 7 8 9\nten", "1 2 3 4 5 6 7 8 9\nten"),
        (11, "1 2 3 4 5 6 7 8 9\neleven", "eleven"),
        (12, None, ""),
        (13, "", ""),
    ]
    docs_df = corpus.documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    result_df = remove_repeated_sentences(
        docs_df, RunLength(3, least_words=5, ample_words=9)
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, deduped) for doc_id, _, deduped in cases],
    )


def test_min_word_count_applies_to_entire_duplicate_passage(spark):
    before = phrase("a", 24).split()
    after = phrase("b", 24).split()
    run = "One two. Three four. Five six. "

    def make_text(unique_word, left_overlap, right_overlap, middle=run):
        prefix = [unique_word, *before[24 - left_overlap :]]
        suffix = [*after[:right_overlap], unique_word]
        return f"{' '.join(prefix)}. {middle}{' '.join(suffix)}."

    unchanged = [("stock", 0, 0), ("first", 24, 24), ("again", 0, 0), ("short", 9, 9)]
    duplicates = [("whole", 24, 24), ("both", 9, 10), ("left", 19, 0), ("right", 0, 19)]
    cases = [(make_text(*case), make_text(*case)) for case in unchanged]
    assert_deduplicated_texts(
        spark,
        cases
        + [(make_text(*case), make_text(*case, middle="")) for case in duplicates],
    )


def test_exact_duplicate_document_becomes_empty(spark):
    texts = [f"{phrase('a', 32)}. {phrase('b', 12)}. {phrase('c', 12)}."]
    texts += [corpus.generate_prose(seed, 30 + 7 * seed) for seed in range(30)]
    assert_deduplicated_texts(
        spark, [(text, text) for text in texts] + [(text, "") for text in texts]
    )


def test_large_corpus_is_shuffled_in_multiple_passes_with_same_result(
    spark, monkeypatch
):
    docs_df = corpus.documents(spark, corpus.make_edge_case_documents())
    shuffle_counts = []

    def count_by_spy(runs_df, *args):
        shuffle_counts.append(runs_df.count())
        return count_by(runs_df, *args)

    monkeypatch.setattr(sentence_dedup, "count_by", count_by_spy)
    single_pass_rows = collect_rows(remove_repeated_sentences(docs_df))
    monkeypatch.setattr(sentence_dedup, "_BYTES_WORTH_A_PASS", 1)
    assert_rows(remove_repeated_sentences(docs_df), single_pass_rows)
    total, *per_pass_counts = shuffle_counts
    assert sum(per_pass_counts) == total
    assert max(per_pass_counts) < 0.3 * total


def test_report_matches_brute_force(spark, tmp_path, sample_dir, empty_corpus):
    rows = [
        *corpus.stored_rows(sample_dir, "documents", "text"),
        *corpus.make_edge_case_documents(),
    ]
    docs = [(doc_id, row[-1]) for doc_id, row in enumerate(rows)]
    deduped = brute_force.deduplicate_sentences(docs, 3, 25, 30)
    removed_bytes = {
        i: len((text or "").encode()) - len(deduped[i].encode()) for i, text in docs
    }
    result_df = queries.repeated_sentences(spark, corpus.write_corpus(tmp_path, docs))
    expected = [
        (doc_id, removed_bytes[doc_id], text) for doc_id, text in deduped.items()
    ]
    assert_rows(result_df.select("doc_id", "n_removed", "text"), expected)
    assert queries.repeated_sentences(spark, empty_corpus).isEmpty()
