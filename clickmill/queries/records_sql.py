"""DuckDB reference SQL for the ``records`` queries that can be expressed in SQL."""

from clickmill.queries.inputs_sql import WHITESPACE

STORABLE_PREDICTIONS = """
SELECT prediction_id, run_id, shard, label, score::DOUBLE AS score, coalesce(class_probs, []) AS class_probs
FROM eval_predictions WHERE class_probs IS NULL OR list_count(class_probs) = len(class_probs)"""

REJECTED_PAIRS = f"""
SELECT line_id, source_file, CASE
    WHEN line IS NULL OR regexp_full_match(line, '{WHITESPACE}*') THEN 'blank'
    WHEN len(string_split(line, ',')) <> 2 THEN 'not_two_fields'
    WHEN try_cast(regexp_extract(line, '^{WHITESPACE}*([+-]?[0-9]+){WHITESPACE}*,', 1) AS BIGINT) IS NULL THEN 'bad_integer'
    END AS reason
FROM text_lines WHERE folder = 'pairs' AND reason IS NOT NULL"""
