"""DuckDB SQL equivalents of the ``vocabularies`` queries."""

from clickmill.features import STANDARD_SPEC
from clickmill.queries.inputs_sql import (
    CELLS,
    LIST_COLUMNS,
    encoding_ctes,
    single_columns,
)

VALUE_COUNTS = f"""
WITH {CELLS} SELECT feature, raw_value, count(*) AS n_occurrences FROM cells WHERE raw_value <> '0' GROUP BY ALL"""

SINGLE_VOCABULARY = f"WITH {CELLS} SELECT feature, raw_value, value_id FROM vocabulary WHERE kind = 'single'"

MULTI_VOCABULARY = f"WITH {CELLS} SELECT feature, raw_value, value_id FROM vocabulary WHERE kind = 'multi'"

STORED_SIZES = """
SELECT feature, kind, count(value_id) AS n_entries, coalesce(max(value_id), 0) AS max_id
FROM feature_slots LEFT JOIN stored_vocabulary USING (feature) GROUP BY ALL"""

STORED_BY_KIND = "SELECT feature, raw_value, value_id, kind FROM stored_vocabulary JOIN feature_slots USING (feature)"

COVERAGE = f"""
WITH {CELLS},
marked AS (
    SELECT *, raw_value <> '0' AND value_id IS NULL AS unseen
    FROM cells LEFT JOIN stored_vocabulary USING (feature, raw_value))
SELECT split, feature, count(*) FILTER (raw_value <> '0') AS n_values, count(*) FILTER (unseen) AS n_unseen,
       count(DISTINCT raw_value) FILTER (unseen) AS n_unseen_distinct,
       count(DISTINCT line_id) FILTER (unseen) AS n_samples_hit
FROM marked GROUP BY ALL"""

EXTENDED_VOCABULARY = f"""
WITH {CELLS},
largest AS (SELECT feature, max(value_id) AS max_id FROM stored_vocabulary GROUP BY feature)
SELECT *, false AS is_new FROM stored_vocabulary
UNION ALL
SELECT feature, raw_value, coalesce(max_id, 0) + row_number() OVER (PARTITION BY feature ORDER BY raw_value), true
FROM vocabulary ANTI JOIN stored_vocabulary USING (feature, raw_value) LEFT JOIN largest USING (feature)
WHERE raw_value <> '0'"""

MANIFEST = f"""
WITH {CELLS}
SELECT feature, kind, max(value_id) AS max_id, if(kind = 'multi', maxlen, NULL) AS maxlen,
       (SELECT count(*) FROM samples WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM samples WHERE split = 'valid') AS valid_rows
FROM vocabulary JOIN feature_slots USING (feature, kind) GROUP BY feature, kind, feature_slots.maxlen"""

ENCODED_SINGLES = f"""
WITH {encoding_ctes("stored_vocabulary")}
SELECT line_id, label, {single_columns(STANDARD_SPEC.singles.names)} FROM id_lists GROUP BY ALL"""

ENCODED_LISTS = f"WITH {encoding_ctes('stored_vocabulary')} SELECT line_id, {LIST_COLUMNS} FROM id_lists GROUP BY ALL"

SPARSE_VECTORS = f"""
WITH {encoding_ctes("stored_vocabulary")},
sizes AS (
    SELECT feature, kind, slot, coalesce(max(value_id), 0) + 1 AS size
    FROM feature_slots LEFT JOIN stored_vocabulary USING (feature) WHERE in_model GROUP BY ALL),
layout AS (
    SELECT feature, sum(size) OVER (ORDER BY kind DESC, slot) - size AS start, sum(size) OVER () AS total FROM sizes),
filled AS (
    SELECT line_id, label, total, (start + value_id)::BIGINT AS place,
           count(*) / sum(count(*)) OVER (PARTITION BY line_id, feature) AS amount
    FROM ids JOIN layout USING (feature) WHERE kind = 'single' OR value_id <> 0
    GROUP BY line_id, label, feature, start, total, value_id)
SELECT line_id, label, total::BIGINT AS n_positions,
       list(place ORDER BY place) AS indices, list(amount ORDER BY place) AS amounts
FROM filled GROUP BY ALL"""
