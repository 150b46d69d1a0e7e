"""DuckDB reference SQL for the ``scores`` queries that can be expressed in SQL."""

from clickmill.queries.inputs_sql import AUC, encoding_ctes, mean_rank_subquery

_WEIGHT_COLUMNS = {
    "weight": "weight",
    "e0": "vec[1]",
    "e1": "vec[2]",
    "e2": "vec[3]",
    "e3": "vec[4]",
}
_MEANS = ", ".join(
    f"coalesce(avg(coalesce({expr}::DOUBLE, 0)) FILTER (counts), 0) AS {name}"
    for name, expr in _WEIGHT_COLUMNS.items()
)

_POOLED = f"""{encoding_ctes("stored_vocabulary")},
pooled AS (
    SELECT line_id, feature, kind, max(value_id) AS value_id, (count(*) FILTER (counts))::INT AS n_ids, {_MEANS}
    FROM (SELECT *, kind = 'single' OR value_id <> 0 AS counts FROM ids WHERE in_model)
    LEFT JOIN embedding_weights USING (feature, value_id) GROUP BY line_id, feature, kind)"""

SINGLE_EMBEDDINGS = (
    f"WITH {_POOLED} SELECT * EXCLUDE (kind, n_ids) FROM pooled WHERE kind = 'single'"
)

POOLED_EMBEDDINGS = (
    f"WITH {_POOLED} SELECT * EXCLUDE (kind, value_id) FROM pooled WHERE kind = 'multi'"
)

FM_SCORES = f"""
WITH {_POOLED},
terms AS (
    SELECT line_id, sum(weight) AS linear_term,
           ({" + ".join(f"sum(e{d}) ** 2 - sum(e{d} ** 2)" for d in range(4))}) / 2 AS pair_term
    FROM pooled GROUP BY line_id)
SELECT *, 1 / (1 + exp(-linear_term - pair_term - (
    SELECT cells[1]::DOUBLE FROM dense_weights WHERE (model_name, model_version, tensor_name) = ('deepfm', 1, 'bias')
))) AS probability
FROM terms"""

LATEST_TENSORS = """
WITH newest AS (SELECT model_name, max(model_version) AS model_version FROM dense_weights GROUP BY model_name),
per_id AS (
    SELECT 'weight/' || feature AS tensor_name, weight AS cell FROM embedding_weights
    UNION ALL SELECT 'vec/' || feature, unnest(vec) FROM embedding_weights),
all_cells AS (
    SELECT model_name, tensor_name, unnest(cells)::DOUBLE AS cell
    FROM dense_weights SEMI JOIN newest USING (model_name, model_version)
    UNION ALL SELECT unnest(['deepfm', 'xdeepfm', 'autoint']), tensor_name, cell FROM per_id)
SELECT model_name, tensor_name, model_version, count(*) AS n_cells, min(cell) AS min_cell, max(cell) AS max_cell,
       sum(cell * cell) AS square_sum
FROM all_cells JOIN newest USING (model_name) GROUP BY ALL"""

_POINT_MODELS = """
point_models AS (
    SELECT model_version,
           any_value(cells::DOUBLE[]) FILTER (tensor_name = 'hidden_kernel') AS kernel,
           any_value(cells::DOUBLE[]) FILTER (tensor_name = 'hidden_bias') AS shift,
           any_value(cells::DOUBLE[]) FILTER (tensor_name = 'out_kernel') AS weights,
           any_value(cells[1]::DOUBLE) FILTER (tensor_name = 'bias') AS bias
    FROM dense_weights WHERE model_name = 'points' GROUP BY model_version)"""

# Predicted probability for point x, using the weights in one row of point_models.
_PROBABILITY = """1 / (1 + exp(-bias - list_sum([
    weights[j] * greatest(x[1] * kernel[j] + x[2] * kernel[len(shift) + j] + shift[j], 0)
    FOR j IN range(1, len(shift) + 1)])))"""

POINT_MODEL_QUALITY = f"""
WITH {_POINT_MODELS},
usable AS (
    SELECT [2 * cell::DOUBLE FOR cell IN features] AS x, label,
           unnest((SELECT list(model_version) FROM point_models)) AS model_version
    FROM labelled_points
    WHERE len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2]) AND label IN (0, 1)),
scored AS (
    SELECT model_version, len(shift)::INT AS hidden_units, label, {_PROBABILITY} AS score
    FROM point_models LEFT JOIN usable USING (model_version))
SELECT model_version, hidden_units, count(label) AS n_points, avg((score - label) ** 2 / 2) AS huber_loss, {AUC} AS auc
FROM {mean_rank_subquery("scored", "model_version")} GROUP BY ALL"""

# answers: every request with either its rejection reason or its predictions from the latest point model.
RESPONSE_CTES = f"""{_POINT_MODELS},
bodies AS (SELECT DISTINCT request_id, received_at, if(json_valid(body), body, 'null') AS doc FROM predict_requests),
members AS (
    SELECT *, nullif(doc -> 'signature_name', 'null') AS signature, nullif(doc -> 'instances', 'null') AS instances,
           nullif(doc -> 'inputs', 'null') AS inputs, json_extract(coalesce(instances, inputs), '$[*]') AS points
    FROM bodies),
checked AS (
    SELECT *, CASE
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(signature) <> 'VARCHAR' OR (signature ->> '$') <> 'serving_default' THEN 'bad_signature'
        WHEN instances IS NULL AND inputs IS NULL THEN 'no_input'
        WHEN instances IS NOT NULL AND inputs IS NOT NULL THEN 'both_inputs'
        WHEN NOT coalesce(list_bool_and([
            json_array_length(point) = 2 AND list_bool_and([
                json_type(cell) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(try_cast(cell AS DOUBLE))
                FOR cell IN json_extract(point, '$[*]')])
            FOR point IN points]), false) THEN 'bad_shape' END AS reason,
        (SELECT max(model_version) FROM point_models) AS model_version
    FROM members),
answers AS (
    SELECT request_id, received_at, reason, model_version,
           [{_PROBABILITY} FOR x IN [point::DOUBLE[] FOR point IN if(reason IS NULL, points, NULL)]] AS predictions
    FROM checked JOIN point_models USING (model_version))"""

SCORED_INSTANCES = f"""
WITH {RESPONSE_CTES}
SELECT request_id, (generate_subscripts(predictions, 1) - 1)::INT AS instance_no, model_version,
       unnest(predictions) AS probability
FROM answers"""

REJECTED_REQUESTS = f"WITH {RESPONSE_CTES} SELECT request_id, received_at, reason FROM answers WHERE reason IS NOT NULL"
