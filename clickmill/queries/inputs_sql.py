"""DuckDB common table expressions (CTEs) shared by the other ``_sql`` modules."""

from clickmill.features import STANDARD_SPEC

WHITESPACE = r"[ \t\r\n\x0b\f]"
NON_WHITESPACE = r"[^ \t\r\n\x0b\f]"

# lines: every log line with its rejection reason, if any. samples, tokens: the valid lines and their tokens.
SAMPLES = rf"""
fields AS (
    SELECT *, regexp_replace(split_part(line, '|', 1), '{WHITESPACE}+$', '') AS head,
           regexp_extract_all(split_part(line, '|', 2), '{NON_WHITESPACE}+') AS words,
           [word FOR word IN words IF NOT regexp_full_match(word, '[+-]?[0-9]+')][1] AS bad_word
    FROM sample_logs),
lines AS (
    SELECT *, CASE WHEN line IS NULL OR regexp_full_match(line, '{WHITESPACE}*') THEN 'blank'
                   WHEN NOT contains(line, '|') THEN 'no_pipe'
                   WHEN NOT regexp_matches(head, '[0-9]$') THEN 'bad_label'
                   WHEN bad_word IS NOT NULL THEN 'bad_token' END AS reason
    FROM fields),
samples AS (SELECT *, try_cast(right(head, 1) AS BIGINT) AS label FROM lines WHERE reason IS NULL),
words AS (SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS token_no FROM samples),
tokens AS (
    SELECT line_id, token_no::INT AS token_no, try_cast(word AS BIGINT) AS token,
           if(token >= 0, token // (1::BIGINT << 54), -1)::INT AS slot,
           (token % (1::BIGINT << 54))::VARCHAR AS raw_value
    FROM words)"""

# cells: one row per sample, feature and position. Missing features default to '0'.
CELLS = f"""{SAMPLES},
given AS (
    SELECT line_id, feature, raw_value,
           if(kind = 'single', 0, row_number() OVER (PARTITION BY line_id, feature ORDER BY token_no) - 1) AS position
    FROM tokens JOIN feature_slots USING (slot)
    QUALIFY kind = 'multi' OR token_no = max(token_no) OVER (PARTITION BY line_id, feature)),
cells AS (
    SELECT line_id, split, logged_at, label, feature, slot, kind, maxlen, in_model,
           coalesce(position, 0)::INT AS position, coalesce(raw_value, '0') AS raw_value,
           given.raw_value IS NOT NULL AS is_given
    FROM (SELECT line_id, split, logged_at, label, unnest((SELECT list(feature) FROM feature_slots)) AS feature
          FROM samples)
    JOIN feature_slots USING (feature) LEFT JOIN given USING (line_id, feature)),
vocabulary AS (
    SELECT feature, kind, raw_value, row_number() OVER (PARTITION BY feature ORDER BY raw_value) - 1 AS value_id
    FROM (SELECT feature, kind, raw_value FROM cells UNION SELECT feature, kind, '0' FROM feature_slots))"""

# raw_lists: one list of raw values per sample and feature.
RAW_LISTS = f"""{CELLS},
raw_lists AS (
    SELECT line_id, split, label, feature, slot, kind, list(raw_value ORDER BY position) AS items
    FROM cells GROUP BY ALL)"""


def encoding_ctes(vocabulary: str) -> str:
    """Build the CTEs ``ids`` (``cells`` with vocabulary ids) and ``id_lists`` (padded ids per sample and feature)."""
    return f"""{CELLS},
ids AS (SELECT cells.*, coalesce(value_id, 0) AS value_id FROM cells LEFT JOIN {vocabulary} USING (feature, raw_value)),
id_lists AS (
    SELECT line_id, split, label, feature, slot, kind,
           list_resize(list(value_id ORDER BY position), greatest(count(*), max(maxlen)), 0) AS items
    FROM ids GROUP BY ALL)"""


def single_columns(names: list[str]) -> str:
    return ", ".join(
        f"any_value(items[1]) FILTER (feature = '{name}') AS {name}" for name in names
    )


def list_columns(names: list[str]) -> str:
    return ", ".join(
        f"any_value(items) FILTER (feature = '{name}') AS {name}" for name in names
    )


LIST_COLUMNS = list_columns(STANDARD_SPEC.multis.names)
WIDE_COLUMNS = (
    f"list(items[1] ORDER BY slot) FILTER (kind = 'single') AS singles, {LIST_COLUMNS}"
)

# Per-row cross-entropy, and the score's bucket among the 200 thresholds.
_CLIPPED = "least(greatest(score::DOUBLE, 1e-7), 1 - 1e-7)"
CROSS_ENTROPY = f"-ln(if(label = 1, {_CLIPPED}, 1 - {_CLIPPED}))"
BUCKET = "greatest(1, ceil(199 * score::DOUBLE))"


def mean_rank_subquery(relation: str, partition_by: str, order: str = BUCKET) -> str:
    """Build a subquery that adds each row's mean rank within its partition, as required by ``AUC``."""
    window = f"(PARTITION BY {partition_by} ORDER BY {order})"
    return f"(SELECT *, (rank() OVER {window} + count(*) OVER {window}) / 2 AS mean_rank FROM {relation})"


POSITIVES = "count(*) FILTER (label = 1)"
NEGATIVES = "count(*) FILTER (label = 0)"
AUC = f"(avg(mean_rank) FILTER (label = 1) - ({POSITIVES} + 1) / 2) / nullif({NEGATIVES}, 0)"
