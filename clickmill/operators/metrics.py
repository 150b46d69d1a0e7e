"""Evaluation metrics for predictions, grouped by the ``by`` columns.

Binary predictions have a ``label`` and a ``score``. Every metric starts from counts and sums that are
partially aggregated before the shuffle, so skewed groups do not become a bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    forall,
    lit,
    sequence,
    size,
    spark_partition_id,
    try_divide,
    when,
)

from clickmill.functions import numeric as N
from clickmill.functions.arrays import argmax

# The trainers report ROC AUC using this many evenly spaced thresholds.
N_THRESHOLDS = 200

LossFunction = Callable[[Column, Column], Column]


def filter_binary_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the rows with label 0 or 1 and a score in [0, 1]."""
    return predictions_df.where("label IN (0, 1) AND score BETWEEN 0 AND 1")


def _class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
    ]


def _merge_score_buckets(
    buckets_df: DataFrame, by: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Merge the ordered score buckets of each group into one.

    ``wins`` counts a bucket's concordant (positive, negative) pairs, with ties counting as half.
    The merged count is the sum over all buckets, plus each positive paired with every negative in a lower bucket.
    """
    negatives_below = F.sum("n_negative").over(
        Window.partitionBy(*by).orderBy(order_col)
    ) - col("n_negative")
    wins_df = buckets_df.withColumn(
        "wins", col("wins") + col("n_positive") * negatives_below.cast("double")
    )
    return wins_df.groupBy(*by).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_positive", "n_negative", "wins", *sum_cols)
        )
    )


def _with_tied_pair_wins(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("wins", expr("double(n_positive) * n_negative / 2"))


def _auc() -> Column:
    return expr("try_divide(wins, double(n_positive) * n_negative) AS auc")


def bucket_counts(
    predictions_df: DataFrame,
    by: Sequence[str],
    loss_fn: LossFunction = N.binary_cross_entropy,
) -> DataFrame:
    """Aggregate class counts and loss into at most 199 score buckets per group. Supports streaming input."""
    bucket = expr(f"greatest(1, int(ceil({N_THRESHOLDS - 1} * double(score))))").alias(
        "bucket"
    )
    loss_sum = F.sum(loss_fn(col("label"), col("score"))).alias("loss_sum")
    return predictions_df.groupBy(*by, bucket).agg(*_class_counts(), loss_sum)


def metrics_from_buckets(buckets_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``n_rows``, mean ``loss`` and ``auc`` from ``bucket_counts`` output."""
    n_rows = col("n_positive") + col("n_negative")
    return _merge_score_buckets(
        _with_tied_pair_wins(buckets_df), by, "bucket", "loss_sum"
    ).select(
        *by,
        "n_positive",
        "n_negative",
        n_rows.alias("n_rows"),
        try_divide("loss_sum", n_rows).alias("loss"),
        _auc(),
    )


def binary_metrics(
    predictions_df: DataFrame,
    by: Sequence[str],
    loss_fn: LossFunction = N.binary_cross_entropy,
) -> DataFrame:
    """Compute class counts, mean ``loss`` and the 200-threshold ``auc``, which is null if a class is absent."""
    return metrics_from_buckets(bucket_counts(predictions_df, by, loss_fn), by)


def exact_auc(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and the exact ``auc`` over all distinct scores.

    Scores are range-partitioned, then merged within each partition and finally across partitions,
    so no single task has to sort a whole group.
    """
    score_counts_df = predictions_df.groupBy(*by, "score").agg(*_class_counts())
    partitioned_df = score_counts_df.repartitionByRange(*by, "score").withColumn(
        "_slice", spark_partition_id()
    )
    partition_totals_df = _merge_score_buckets(
        _with_tied_pair_wins(partitioned_df), [*by, "_slice"], "score"
    )
    return _merge_score_buckets(partition_totals_df, by, "_slice").select(
        *by, "n_positive", "n_negative", _auc()
    )


def roc_curve(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, ``tpr`` and ``fpr`` at each of the 200 thresholds.

    A score above the threshold is a positive prediction.
    """
    buckets_df = (
        bucket_counts(predictions_df, by)
        .groupBy(*by)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(bucket, struct(n_positive, n_negative)))) AS _buckets"
            ),
            F.sum("n_positive").alias("_positives"),
            F.sum("n_negative").alias("_negatives"),
        )
    )
    # Scores in bucket b exceed only thresholds 0..b-1.
    thresholds_df = buckets_df.withColumn(
        "threshold_no", explode(sequence(lit(0), lit(N_THRESHOLDS - 1)))
    )
    counts_df = thresholds_df.withColumn(
        "_passed", expr("try_element_at(_buckets, threshold_no)")
    ).drop("_buckets")
    cumulative_window = Window.partitionBy(*by).orderBy("threshold_no")
    cumulative_df = counts_df.withColumns(
        {
            "false_neg": F.sum(coalesce("_passed.n_positive", lit(0))).over(
                cumulative_window
            ),
            "true_neg": F.sum(coalesce("_passed.n_negative", lit(0))).over(
                cumulative_window
            ),
        }
    )
    true_pos = col("_positives") - col("false_neg")
    false_pos = col("_negatives") - col("true_neg")
    return cumulative_df.select(
        *by,
        "threshold_no",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        "false_neg",
        "true_neg",
        try_divide(true_pos, "_positives").alias("tpr"),
        try_divide(false_pos, "_negatives").alias("fpr"),
    )


def log_loss(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the mean binary cross-entropy."""
    loss = N.binary_cross_entropy(col("label"), col("score"))
    return predictions_df.groupBy(*by).agg(
        count("*").alias("n_rows"), avg(loss).alias("log_loss")
    )


def huber_loss(
    predictions_df: DataFrame, by: Sequence[str], delta: float = 1.0
) -> DataFrame:
    """Compute the mean Huber loss over rows with a label and a finite score, and count those in its linear region."""
    label, score = col("label"), col("score")
    return (
        predictions_df.where(label.isNotNull() & N.is_finite(score))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(N.absolute_error(label, score) > delta).alias("n_linear"),
            avg(N.huber(label, score, delta)).alias("huber_loss"),
        )
    )


def multiclass_metrics(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int = 10
) -> DataFrame:
    """Compute cross-entropy and accuracy.

    Only rows with a valid ``label`` and one probability per class in ``class_probs`` are included.
    """
    label = col("label")
    probs = col("class_probs")
    is_valid = (
        label.between(0, n_classes - 1)
        & (size(probs) == n_classes)
        & forall(probs, lambda p: p.between(0, 1))
    )
    totals_df = (
        predictions_df.where(is_valid)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(argmax(probs) == label).alias("n_correct"),
            avg(N.cross_entropy(label, probs)).alias("log_loss"),
        )
    )
    return totals_df.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def shard_averages(
    predictions_df: DataFrame, by: Sequence[str], shard_col: str = "shard"
) -> DataFrame:
    """Compute global loss and AUC alongside the unweighted means across shards that distributed trainers report."""
    shard_buckets_df = bucket_counts(predictions_df, [*by, shard_col])
    is_global = col("_is_global")
    rollup_df = (
        shard_buckets_df.withColumn("_is_global", explode(lit([False, True])))
        .groupBy(
            *by, is_global, when(~is_global, col(shard_col)).alias(shard_col), "bucket"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "loss_sum")
            )
        )
    )
    return (
        metrics_from_buckets(rollup_df, [*by, "_is_global", shard_col])
        .groupBy(*by)
        .agg(
            count_if(~is_global).cast("int").alias("n_shards"),
            avg(when(~is_global, col("loss"))).alias("shard_loss"),
            avg(when(~is_global, col("auc"))).alias("shard_auc"),
            F.max(when(is_global, col("loss"))).alias("global_loss"),
            F.max(when(is_global, col("auc"))).alias("global_auc"),
        )
    )
