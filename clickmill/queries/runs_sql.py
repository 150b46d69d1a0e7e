"""DuckDB reference SQL for the ``runs`` queries."""

from clickmill.queries.inputs_sql import (
    AUC,
    CROSS_ENTROPY,
    NEGATIVES,
    POSITIVES,
    mean_rank_subquery,
)

BINARY_PREDICTIONS = (
    "(SELECT * FROM eval_predictions WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"
)

LATEST_ENTRIES = """
latest AS (
    SELECT * FROM run_history
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, metric ORDER BY logged_at DESC, entry_id DESC) = 1)"""

_AUC_COLUMNS = (
    f"run_id, {POSITIVES} AS n_positive, {NEGATIVES} AS n_negative, {AUC} AS auc"
)

THRESHOLDED_AUC = f"SELECT {_AUC_COLUMNS} FROM {mean_rank_subquery(BINARY_PREDICTIONS, 'run_id')} GROUP BY run_id"

EXACT_AUC = f"SELECT {_AUC_COLUMNS} FROM {mean_rank_subquery(BINARY_PREDICTIONS, 'run_id', order='score')} GROUP BY run_id"

ROC_POINTS = f"""
WITH tested AS (
    SELECT *, score::DOUBLE > CASE threshold_no WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE threshold_no / 199 END
              AS is_above
    FROM (SELECT run_id, label, score, unnest(range(200))::INT AS threshold_no FROM {BINARY_PREDICTIONS}))
SELECT run_id, threshold_no,
       count(*) FILTER (is_above AND label = 1) AS true_pos, count(*) FILTER (is_above AND label = 0) AS false_pos,
       {POSITIVES} - true_pos AS false_neg, {NEGATIVES} - false_pos AS true_neg,
       true_pos / nullif({POSITIVES}, 0) AS tpr, false_pos / nullif({NEGATIVES}, 0) AS fpr
FROM tested GROUP BY run_id, threshold_no"""

LOG_LOSS = f"SELECT run_id, count(*) AS n_rows, avg({CROSS_ENTROPY}) AS log_loss FROM {BINARY_PREDICTIONS} GROUP BY run_id"

HUBER_LOSS = """
SELECT run_id, count(*) AS n_rows, count(*) FILTER (e > 1) AS n_linear,
       avg(if(e <= 1, e * e / 2, e - 0.5)) AS huber_loss
FROM (SELECT run_id, abs(score::DOUBLE - label) AS e FROM eval_predictions) WHERE isfinite(e) GROUP BY run_id"""

MULTICLASS_METRICS = """
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (list_position(class_probs, list_max(class_probs)) = label + 1) AS n_correct,
       avg(-ln(least(greatest(class_probs[label + 1]::DOUBLE, 1e-7), 1 - 1e-7))) AS log_loss,
       n_correct / n_rows AS accuracy
FROM eval_predictions
WHERE label BETWEEN 0 AND 9 AND len(class_probs) = 10 AND len([p FOR p IN class_probs IF p BETWEEN 0 AND 1]) = 10
GROUP BY run_id"""

RUN_METRICS = f"""
SELECT run_id, count(*) AS n_rows, avg({CROSS_ENTROPY}) AS log_loss, {AUC} AS auc
FROM {mean_rank_subquery(BINARY_PREDICTIONS, "run_id")} GROUP BY run_id"""

SHARD_AVERAGES = f"""
WITH shards AS (
    SELECT run_id, shard, avg({CROSS_ENTROPY}) AS loss, {AUC} AS auc
    FROM {mean_rank_subquery(BINARY_PREDICTIONS, "run_id, shard")} GROUP BY ALL)
SELECT run_id, count(*)::INT AS n_shards, avg(loss) AS shard_loss, avg(shards.auc) AS shard_auc,
       runs.log_loss AS global_loss, runs.auc AS global_auc
FROM shards JOIN ({RUN_METRICS}) AS runs USING (run_id) GROUP BY ALL"""

BEST_EPOCHS = f"""
WITH RECURSIVE {LATEST_ENTRIES},
series AS (
    SELECT run_id, epoch, metric_value, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS n
    FROM latest WHERE metric = 'val_auc' AND metric_value IS NOT NULL),
walk (run_id, n_epochs, last_epoch, best_epoch, best_auc, waited) AS (
    SELECT DISTINCT run_id, 0, NULL::INT, NULL::INT, NULL::DOUBLE, 0 FROM series
    UNION ALL
    SELECT run_id, n_epochs + 1, epoch, if(improves, epoch, best_epoch), if(improves, metric_value, best_auc),
           if(improves, 0, waited + 1)
    FROM (SELECT *, NOT isnan(metric_value) AND metric_value - 0.001 > coalesce(best_auc, '-inf') AS improves
          FROM walk JOIN series USING (run_id) WHERE n = n_epochs + 1 AND waited < 5))
SELECT run_id, best_epoch, best_auc, if(waited = 5, last_epoch, NULL) AS stopped_epoch, n_epochs
FROM walk QUALIFY n_epochs = max(n_epochs) OVER (PARTITION BY run_id)"""

BEST_TRIALS = f"""
WITH {LATEST_ENTRIES},
entries AS (
    SELECT *, if(json_valid(settings), settings, 'null') AS doc FROM latest
    WHERE metric = 'val_auc' AND study_id IS NOT NULL AND NOT isnan(metric_value))
SELECT study_id, count(DISTINCT run_id) OVER (PARTITION BY study_id) AS n_trials,
       run_id, epoch, metric_value AS val_auc,
       if(json_type(doc, 'lr') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(doc ->> 'lr' AS DOUBLE), NULL) AS lr,
       if(json_type(doc, 'optimizer') = 'VARCHAR', doc ->> 'optimizer', NULL) AS optimizer
FROM entries QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY metric_value DESC, run_id, epoch) = 1"""
