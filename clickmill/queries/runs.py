"""Evaluating past training runs from their predictions and logged metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import history, metrics
from clickmill.sources.tables import read_table

_RUN_KEY = ["run_id"]


def _read_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_binary_predictions(
        read_table(spark, data_dir, "eval_predictions")
    )


def auc_thresholded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC using 200 thresholds, matching the metric the trainers report."""
    return metrics.binary_metrics(
        _read_binary_predictions(spark, data_dir), _RUN_KEY
    ).drop("n_rows", "loss")


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact AUC over all distinct scores."""
    return metrics.exact_auc(_read_binary_predictions(spark, data_dir), _RUN_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and ROC point at each of the 200 thresholds."""
    return metrics.roc_curve(_read_binary_predictions(spark, data_dir), _RUN_KEY)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean binary cross-entropy."""
    return metrics.log_loss(_read_binary_predictions(spark, data_dir), _RUN_KEY)


def huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean Huber loss."""
    return metrics.huber_loss(read_table(spark, data_dir, "eval_predictions"), _RUN_KEY)


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and accuracy for each ten-class run."""
    return metrics.multiclass_metrics(
        read_table(spark, data_dir, "eval_predictions"), _RUN_KEY
    )


def metric_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics averaged across workers, alongside its global metrics."""
    return metrics.shard_averages(_read_binary_predictions(spark, data_dir), _RUN_KEY)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stopping epoch and best epoch under early stopping on validation AUC."""
    return history.best_epochs(
        read_table(spark, data_dir, "run_history")
    ).withColumnRenamed("best_value", "best_auc")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each hyperparameter tuning study."""
    return history.best_trials(read_table(spark, data_dir, "run_history"))
