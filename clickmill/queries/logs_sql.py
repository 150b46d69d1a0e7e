"""DuckDB reference SQL for the ``logs`` queries."""

from clickmill.queries.inputs_sql import (
    CELLS,
    RAW_LISTS,
    SAMPLES,
    WIDE_COLUMNS,
    list_columns,
    single_columns,
)

PARSED_SAMPLES = f"WITH {RAW_LISTS} SELECT line_id, split, label, {WIDE_COLUMNS} FROM raw_lists GROUP BY ALL"

FIRST_SAMPLES = f"""
SELECT (row_number() OVER (ORDER BY line_id) - 1)::INT AS row_no, * FROM ({PARSED_SAMPLES}) QUALIFY row_no < 20"""

SMALL_GROUP = f"""
WITH {RAW_LISTS}
SELECT line_id, label,
       {single_columns("f1 f2 f3 f8 f10 f12 f13 f68 f69 f77 f151 f152 f163 f166".split())},
       {list_columns("f65 f66 f67 f71 f72 f73 f74 f75 f76 f158 f159".split())}
FROM raw_lists GROUP BY ALL"""

REJECTED_LINES = f"""
WITH {SAMPLES}
SELECT line_id, split, source_file, reason, if(reason = 'bad_token', bad_word, NULL) AS bad_token
FROM lines WHERE reason IS NOT NULL"""

UNPACKED_TOKENS = f"""
WITH {SAMPLES} SELECT line_id, token_no, slot, 'f' || slot AS feature, raw_value FROM tokens WHERE slot >= 0"""

SLOT_USAGE = f"""
WITH {SAMPLES}
SELECT tokens.slot, kind IS NOT NULL AS configured, count(*) AS n_tokens, count(DISTINCT line_id) AS n_samples,
       CASE kind WHEN 'multi' THEN n_tokens WHEN 'single' THEN n_samples ELSE 0 END AS n_kept
FROM tokens LEFT JOIN feature_slots USING (slot) GROUP BY tokens.slot, kind"""

LIST_ELEMENTS = f"WITH {CELLS} SELECT line_id, feature, position, raw_value FROM cells WHERE kind = 'multi'"

SPLIT_COUNTS = f"""
WITH {SAMPLES}
SELECT split, count(DISTINCT source_file) AS n_files, count(*) AS n_lines,
       count(*) - count(reason) AS n_samples, count(reason) AS n_rejected
FROM lines GROUP BY split"""

FILE_CLICK_RATES = f"""
WITH {SAMPLES}
SELECT lines.source_file, count(label) AS n_samples, count(*) FILTER (label = 1) AS n_clicks,
       n_clicks / nullif(n_samples, 0) AS click_rate
FROM lines LEFT JOIN samples USING (line_id) GROUP BY lines.source_file"""

_LENGTHS = f"""{CELLS},
lengths AS (
    SELECT feature, maxlen, n FROM feature_slots
    LEFT JOIN (SELECT line_id, feature, count(*) FILTER (is_given) AS n FROM cells GROUP BY ALL) USING (feature)
    WHERE kind = 'multi')"""

LIST_LENGTH_REPORT = f"""
WITH {_LENGTHS}
SELECT feature, maxlen, count(*) FILTER (n = 0) AS n_absent, count(*) FILTER (n > 0 AND n < maxlen) AS n_short,
       count(*) FILTER (n = maxlen) AS n_full, count(*) FILTER (n > maxlen) AS n_over,
       coalesce(max(n), 0)::INT AS longest, sum(greatest(maxlen - n, 0))::BIGINT AS unfilled_cells
FROM lengths GROUP BY ALL"""

LIST_LENGTH_PERCENTILES = f"""
WITH {_LENGTHS},
sorted AS (
    SELECT feature, unnest([50, 90, 99]) AS "percent", count(*) FILTER (n > 0) AS n_lists,
           list(n ORDER BY n) FILTER (n > 0) AS all_lengths
    FROM lengths GROUP BY feature)
SELECT feature, "percent", n_lists, all_lengths[("percent" * n_lists + 99) // 100]::INT AS list_length FROM sorted"""
