"""Incremental training of a saved click model on new logs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.features import SPLITS, FeatureSpec
from clickmill.operators.blocks import (
    Samples,
    as_dataframe,
    separate_into_blocks,
    where_in,
)
from clickmill.operators.embeddings import fill_missing_weights, to_embedding_table
from clickmill.operators.encoding import encode
from clickmill.operators.scoring import ClickModel, Scorer
from clickmill.operators.vocabulary import build_new_entries
from clickmill.runtime import run_concurrently
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources.model_store import ModelStore, SavedModel
from clickmill.sources.run_log import RunLog
from clickmill.sources.tables import replace_table
from clickmill.training.click import ClickSettings, ClickTrainer


def refresh(
    lines: DataFrame,
    store: ModelStore,
    model_name: str,
    settings: ClickSettings = ClickSettings(keep_best_epoch=True),
    spec: FeatureSpec | None = None,
    version: int | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Fine-tune a saved model version (the latest by default) on log lines and save it as the next version.

    The vocabulary is extended with new values from both splits, for the model's features and those in
    ``spec``; existing ids are preserved. The saved architecture overrides the one in ``settings``. Earlier
    versions are never modified, and the new version becomes visible only once it is fully written.

    Malformed lines are written to ``quarantine`` in the run's log folder, and the returned table to ``scores``.
    That table contains the ``old_probability`` and ``new_probability`` of each sample with label 0 or 1.
    """
    spark = store.spark
    saved_model = store.load(model_name, version)
    old_model = saved_model.as_click_model()
    if old_model.vocabulary is None:
        raise ValueError(
            f"model {model_name!r} has no vocabulary and cannot learn from raw logs"
        )
    settings = replace(
        settings, architecture=old_model.network.architecture(old_model.embedding_size)
    )
    merged_spec = FeatureSpec(
        {feature.slot: feature for feature in (*(spec or ()), *old_model.spec)}.values()
    )
    log = RunLog.start(
        spark,
        store.root,
        model_name,
        settings.as_dict() | {"continues": saved_model.version},
    )
    with scratch_scope(spark, "refresh"):
        samples, malformed = separate_into_blocks(lines)
        new_entries, _ = run_concurrently(
            spark,
            lambda: materialize(
                build_new_entries(samples.rows, old_model.vocabulary, merged_spec)
            ),
            partial(replace_table, malformed, f"{log.folder}/quarantine"),
        )
        labelled = where_in(
            samples.select("line_id", "split", "label", "tokens"), "label", [0, 1]
        )
        extended_model = replace(
            old_model, vocabulary=old_model.vocabulary.unionByName(new_entries)
        )
        new_model = _fit_next_version(
            extended_model, labelled, store, settings, log, checkpoint_folder
        )
        return replace_table(
            _score_with_both_models(labelled, old_model, new_model),
            f"{log.folder}/scores",
        )


def _fit_next_version(
    model: ClickModel,
    samples: Samples,
    store: ModelStore,
    settings: ClickSettings,
    log: RunLog,
    checkpoint_folder: str | None,
) -> ClickModel:
    encoded = materialize(encode(samples, model.vocabulary, model.spec))
    train_df, valid_df = (encoded.where(col("split") == split) for split in SPLITS)
    with ClickTrainer(
        train_df, valid_df, model.spec, ["line_id"], block_rows=settings.block_rows
    ) as trainer:
        network, weights = trainer.fit(
            settings, log.record, checkpoint_folder, start=model
        )
        embeddings = to_embedding_table(
            fill_missing_weights(weights, model.vocabulary, model.spec)
        )
        fitted_model = SavedModel.of_click_model(
            replace(model, network=network, embeddings=embeddings)
        )
        return store.save_and_reload(fitted_model).as_click_model()


def _score_with_both_models(
    samples: Samples, old: ClickModel, new: ClickModel
) -> DataFrame:
    """Score each sample with both models in a single pass to avoid a join."""
    old_scorer, new_scorer = run_concurrently(
        as_dataframe(samples).sparkSession, old.value_scorer, new.value_scorer
    )
    return Scorer.side_by_side(
        samples, {"old_probability": old_scorer, "new_probability": new_scorer}
    )
