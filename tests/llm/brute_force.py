"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_true_runs(mask) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each maximal run of true values."""
    runs, position = [], 0
    for is_set, group in groupby(mask):
        length = len(list(group))
        if is_set:
            runs.append((position, position + length))
        position += length
    return runs


def top_k(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return the top k (query id, rank, vector id, score) per query, given (id, vector) rows."""
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([vector for _, vector in vectors])
    result = []
    for query_id, query in queries:
        ranked = sorted(zip((-(matrix @ query)).tolist(), ids.tolist()))
        neighbors = [(i, -score) for score, i in ranked if i != query_id][:k]
        result += [(query_id, rank, *hit) for rank, hit in enumerate(neighbors, 1)]
    return result


def find_phrase_matches(
    text: str | None, phrase: str, slop: int
) -> list[tuple[int, int]]:
    doc_terms = terms(text)
    phrase_terms = terms(phrase)
    matches = []
    for start in (
        pos for pos, term in enumerate(doc_terms) if [term] == phrase_terms[:1]
    ):
        n_matched = 0
        for pos in range(start, min(len(doc_terms), start + len(phrase_terms) + slop)):
            n_matched += doc_terms[pos] == phrase_terms[n_matched]
            if n_matched == len(phrase_terms):
                matches.append((start, pos + 1))
                break
    return matches


def compute_contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return (id, word count, matched word count, item ids, contaminated) per (id, text) row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_terms = terms(text)
        for start in range(
            max(1, len(item_terms) - ngram_size + 1) if item_terms else 0
        ):
            item_ids_by_ngram[tuple(item_terms[start : start + ngram_size])].add(
                item_id
            )
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    result = []
    for doc_id, text in docs:
        doc_terms = terms(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(doc_terms) - size + 1):
                if (
                    ngram := tuple(doc_terms[start : start + size])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            doc_terms
        )
        result.append(
            (
                doc_id,
                len(doc_terms),
                len(matched_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return result


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def repeated_bytes(docs: list[tuple], length: int) -> list[tuple]:
    """Return (id, byte count, removed spans, remaining bytes) per (id, text) row."""
    texts = [(text or "").encode() for _, text in docs]
    hashes = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in texts
    ]
    counts = Counter(value for row in hashes for value in row)
    result = []
    for (doc_id, _), data, row in zip(docs, texts, hashes):
        mask = np.zeros(len(data), bool)
        for start, end in find_true_runs(counts[value] > 1 for value in row):
            mask[start : end - 1 + length] = True
        remaining = np.frombuffer(data, np.uint8)[~mask].tobytes()
        result.append((doc_id, len(data), find_true_runs(mask.tolist()), remaining))
    return result


def find_repeated_word_spans(docs: list[tuple], length: int) -> list[list[tuple]]:
    """Return the word spans covered by repeated n-grams for each (id, text) row."""
    texts = [(text or "").encode().split() for _, text in docs]
    ngrams = [
        [tuple(row[i : i + length]) for i in range(len(row) - length + 1)]
        for row in texts
    ]
    counts = Counter(ngram for row in ngrams for ngram in row)
    result = []
    for text, row in zip(texts, ngrams):
        mask = np.zeros(len(text), bool)
        for start, end in find_true_runs(counts[ngram] > 1 for ngram in row):
            mask[start : end - 1 + length] = True
        result.append(find_true_runs(mask.tolist()))
    return result


def compute_unigram_scores(docs: list[tuple], train_docs: list[tuple]) -> list[tuple]:
    """Return (id, tokens, in-vocabulary tokens, training tokens, score) per (id, text) row."""
    counts = Counter(token for _, text in train_docs for token in [*words(text), None])
    total, result = counts.total(), []
    for doc_id, text in docs:
        frequencies = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        result.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), total, score)
        )
    return result


def cluster_by_jaccard(
    docs: list[tuple], shingle_size: int, similarity: float
) -> list[tuple]:
    """Return (id, shingle count, lowest id in the cluster) per (id, text) row."""
    shingles = [
        {
            hash(tuple(tokens[i : i + shingle_size]))
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in (words(text) for _, text in docs)
    ]
    threshold = Fraction(str(similarity))
    clusters = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if min(len(shingles[a]), len(shingles[b])) + 1 < similarity * max(
            len(shingles[a]), len(shingles[b])
        ):
            continue
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and n_shared >= threshold * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    ids = [doc_id for doc_id, _ in docs]
    cluster_ids = [
        min({ids[row] for row in rows} - {None}, default=None) for rows in clusters
    ]
    return list(zip(ids, map(len, shingles), cluster_ids))


def deduplicate_sentences(
    docs: list[tuple], min_sentences: int, min_words: int, long_span_words: int
) -> dict:
    """Return the deduplicated text by id, given (id, text) rows with unique ids."""
    first_seen, result = {}, {}
    for doc_id, text in sorted(docs):
        leading_space, sentences = re.match(r"(?a)\s*", text or "")[0], [""]
        for word, space in re.findall(r"(?a)(\S+)(\s*)", text or ""):
            sentences[-1] += word + space
            if "\n" in space or re.search(r"""[.!?]["')\]]?$""", word):
                sentences.append("")
        sentences, removed = [sentence for sentence in sentences if sentence], set()
        tokens, offsets = words(text), [
            0,
            *accumulate(len(words(sentence)) for sentence in sentences),
        ]
        index_by_offset = {pos: index for index, pos in enumerate(offsets)}
        spans = {
            (span_start, span_start + min_words)
            for span_start in range(len(tokens) - min_words + 1)
            if sum(
                pos in index_by_offset
                for pos in range(span_start, span_start + min_words + 1)
            )
            > min_sentences
        }
        for start in range(len(offsets)):
            for ends in (range(start + 1, len(offsets)), reversed(range(start))):
                for end in ends:
                    n_words = abs(offsets[end] - offsets[start])
                    if n_words >= min_words and (
                        abs(end - start) >= min_sentences or n_words >= long_span_words
                    ):
                        spans.add(tuple(sorted((offsets[start], offsets[end]))))
                        break
        for span_start, span_end in sorted(spans):
            boundaries = [
                index_by_offset[pos]
                for pos in range(span_start, span_end + 1)
                if pos in index_by_offset
            ]
            location = (doc_id, boundaries[0])
            if (
                first_seen.setdefault("".join(tokens[span_start:span_end]), location)
                != location
            ):
                removed.update(boundaries[:-1])
        result[doc_id] = leading_space + "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
    return result
