"""DuckDB reference SQL for the final results of the ``streams`` queries that can be expressed in SQL."""

from clickmill.queries.inputs_sql import SAMPLES, WIDE_COLUMNS, encoding_ctes
from clickmill.queries.scores_sql import RESPONSE_CTES

ENCODED_SAMPLES = f"""
WITH {encoding_ctes("stored_vocabulary")} SELECT line_id, split, label, {WIDE_COLUMNS} FROM id_lists GROUP BY ALL"""

HOURLY_CLICK_RATES = f"""
WITH {SAMPLES}
SELECT lines.split, date_trunc('hour', lines.logged_at) AS hour_start, count(*) AS n_lines, count(label) AS n_samples,
       count(*) FILTER (label = 1) AS n_clicks, n_clicks / nullif(n_samples, 0) AS click_rate
FROM lines LEFT JOIN samples USING (line_id) GROUP BY 1, 2"""

RESPONSES = f"WITH {RESPONSE_CTES} SELECT request_id, received_at, coalesce(reason, 'ok') AS status, predictions FROM answers"
