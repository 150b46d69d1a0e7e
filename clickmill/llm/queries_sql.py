"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes ``doc_id`` is a primary key."""

DOCUMENTS_WITHOUT_REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), filled AS (
    SELECT * FROM (SELECT doc_id, line_no, trim(line, E' \t\r\f' || chr(11)) AS line FROM lines) WHERE line <> ''
), windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER down AS last_no,
           [line, lead(line, 1) OVER down, lead(line, 2) OVER down] AS content
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(line_no, last_no)) AS line_no, true AS goes FROM later
), marked AS (
    SELECT *, lag(goes) OVER (PARTITION BY doc_id ORDER BY line_no) AS previous_goes
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
)
SELECT doc_id, count(line_no) AS n_lines, count(goes) AS n_removed,
       count(goes) FILTER (previous_goes IS NULL) AS n_spans,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), left(min(text), 0)) AS kept_text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
