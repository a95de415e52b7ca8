"""DuckDB equivalents of the reports in `queries` that can be fully expressed in SQL."""

_LOWER_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_SQL = rf"coalesce(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
_WORDS_SQL = (
    rf"coalesce(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+'), [])"
)

NEAREST_NEIGHBORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TERMS_SQL} AS w FROM documents
), windows AS (
    SELECT DISTINCT item_id, least(len(w), 13) AS n,
           unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(2, len(w) - 11))])
               AS phrase
    FROM (SELECT item_id, {_TERMS_SQL} AS w FROM benchmark) WHERE len(w) > 0
), stretches AS (
    SELECT row_no, i, n, string_agg(word, ' ') OVER (
        PARTITION BY row_no, n ORDER BY i ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS phrase
    FROM (SELECT row_no, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
         (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT row_no, item_id, unnest(range(i, i + n)) AS place
          FROM stretches JOIN windows USING (n, phrase))
    GROUP BY row_no
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT row_no, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
    QUALIFY i <= greatest(1, n - 3)
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reach(row_no, other) AS (
    SELECT row_no, row_no FROM texts
    UNION SELECT row_no, b FROM reach JOIN links ON other = a
)
SELECT own.doc_id, coalesce(n, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM reach JOIN texts own USING (row_no) LEFT JOIN sizes USING (row_no)
JOIN texts reached ON reached.row_no = other
GROUP BY reach.row_no, own.doc_id, n
"""
