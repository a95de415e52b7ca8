"""The text reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

KEYWORD_TOKEN_COUNTS = """
SELECT word, count(*) AS occurrences, count(DISTINCT file_name) AS file_count
FROM (
    SELECT file_name, unnest(string_split(line_text, ' ')) AS word
    FROM file_lines WHERE folder = 'notes'
)
WHERE contains(word, 'banane')
GROUP BY word
"""

DOCUMENT_TOKENS = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)
)
SELECT doc_id, line_no::INTEGER AS line_no, generate_subscripts(pieces, 1)::INTEGER AS word_no,
       unnest(pieces) AS word, 1 AS weight
FROM (SELECT doc_id, line_no, {sql.words("line")} AS pieces FROM lines)
"""

EXACT_WORD_COUNTS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \n]+')) AS word FROM documents)
GROUP BY word
"""
