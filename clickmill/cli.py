"""The jobs on the command line. Cluster, checkpoint and object-store settings come from Spark's configuration."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from clickmill.features import STANDARD_SPEC, TRAIN, VALID, FeatureSpec
from clickmill.models.click import TERMS, Architecture
from clickmill.models.optimizers import OPTIMIZERS
from clickmill.plans import (
    click_model,
    click_refresh,
    conversions,
    image_classifier,
    point_classifier,
    serving,
)
from clickmill.plans.point_classifier import BATCH_SIZE, Trial
from clickmill.plans.training_set import (
    SHARDS,
    RawLogs,
    TrainingSet,
    build_training_set,
    list_split_files,
)
from clickmill.runtime import build_session
from clickmill.sources import manifest, tfrecord
from clickmill.sources.model_store import ModelStore
from clickmill.sources.storage import Storage
from clickmill.sources.tables import replace_table
from clickmill.sources.text import read_logs
from clickmill.training.click import ClickSettings

_CLICK_OPTIONS = (
    "lr",
    "epochs",
    "batch_size",
    "l2_linear",
    "l2_embedding",
    "l2_dnn",
    "l2_cin",
    "dropout",
    "seed",
)


def _spec(spark: SparkSession, args: Namespace) -> FeatureSpec:
    return (
        FeatureSpec.from_table(spark.read.parquet(args.features))
        if args.features
        else STANDARD_SPEC
    )


def _build_optimizer_settings(args: Namespace) -> ClickSettings:
    return ClickSettings(
        lr_steps=tuple(args.lr_steps),
        **{name: getattr(args, name) for name in _CLICK_OPTIONS},
    )


def _build_click_settings(args: Namespace) -> ClickSettings:
    architecture = Architecture(
        args.model,
        args.embedding_size,
        tuple(args.hidden_units),
        batch_norm=args.batch_norm,
    )
    return replace(
        _build_optimizer_settings(args),
        architecture=architecture,
        keep_best_epoch=args.keep_best_epoch,
    )


def _rate_step(text: str) -> tuple[int, float]:
    epoch, rate = text.split(":")
    return int(epoch), float(rate)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn raw click logs into record shards, vocabularies and a manifest."""
    logs = RawLogs(args.raw_train, args.raw_valid, args.numbered)
    output = TrainingSet(args.train, args.valid, args.metadata)
    build_training_set(
        spark,
        logs,
        output,
        _spec(spark, args),
        args.train_shards,
        args.valid_shards,
        args.strict,
    )


def train_clicks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a click model on record files."""
    paths = args.train, args.valid, args.manifests, args.models
    prepared = TrainingSet.under(args.manifests.removesuffix(f"/{manifest.FILE_NAME}"))
    beside_manifest = (
        prepared.vocabulary if Storage.of(spark).exists(prepared.vocabulary) else None
    )
    fit = (
        _spec(spark, args),
        _build_click_settings(args),
        args.vocabulary or beside_manifest,
    )
    return click_model.train_on_records(
        spark, *paths, *fit, checkpoint_folder=args.checkpoints
    )


def logs_to_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from raw click logs to a saved click model."""
    logs = RawLogs(args.raw_train, args.raw_valid, args.numbered)
    shards = (args.train_shards, args.valid_shards)
    return click_model.logs_to_model(
        spark,
        logs,
        args.models,
        _spec(spark, args),
        _build_click_settings(args),
        *shards,
    )


def refresh_clicks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the newest version of a click model further on raw click logs, and save its best epoch as the next."""
    lines = read_logs(
        spark, {TRAIN: args.raw_train, VALID: args.raw_valid}, args.numbered
    )
    store = ModelStore(spark, args.models)
    settings = replace(_build_optimizer_settings(args), keep_best_epoch=True)
    return click_refresh.refresh(
        lines, store, args.model, settings, checkpoint_folder=args.checkpoints
    )


def score_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score raw click logs with the newest version of a click model."""
    lines = read_logs(spark, {"new": args.logs}, args.numbered).drop("split")
    quarantine = args.quarantine or f"{args.target.rstrip('/')}-quarantine"
    Storage.of(spark).require_separate([args.target, quarantine], kept=[args.logs])
    return serving.score_with_saved_model(
        lines, args.models, args.target, quarantine, args.model
    )


def evaluate_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the newest version of a click model on record files: log loss and AUC for each folder."""
    files = tfrecord.list_files(spark, args.records).withColumn(
        "folder", regexp_replace("file_path", "/[^/]*$", "")
    )
    model = ModelStore(spark, args.models).load(args.model).as_click_model()
    return serving.evaluate_on_records(files, model, ["folder"], args.target)


def train_points(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one trial of the point classifier on a Parquet table of labelled points."""
    trial = Trial(args.optimizer, args.lr, args.hidden_units)
    return point_classifier.train(
        spark.read.parquet(args.points), args.models, trial, batch_size=args.batch_size
    )


def train_images(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the image classifier on a Parquet table of images, or resume a fit that stopped."""
    return image_classifier.train(
        spark.read.parquet(args.images), args.checkpoints, args.models
    )


def answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a Parquet table of prediction requests with the newest point model."""
    return serving.answer_requests(
        spark.read.parquet(args.requests), args.models, args.responses, args.quarantine
    )


def text_to_records(spark: SparkSession, args: Namespace) -> None:
    """Convert lines of the form "integer,text" to record files."""
    conversions.text_to_tfrecord(
        spark, args.source, args.target, args.quarantine, strict=args.strict
    )


def copy_csv(spark: SparkSession, args: Namespace) -> None:
    """Copy headerless CSV, spread over a number of files."""
    conversions.copy_csv(spark, args.source, args.target, args.columns, args.files)


def reshard(spark: SparkSession, args: Namespace) -> None:
    """Rewrite record files as even shards."""
    conversions.reshard(
        list_split_files(spark, args.train, args.valid), args.target, args.shards
    )


def check_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify record files, write a table with the status of each, and count them by status."""
    statuses = replace_table(
        tfrecord.check_files(tfrecord.list_every_file(spark, args.records)), args.target
    )
    return statuses.groupBy("status").count()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Callable, paths: str, **options: dict) -> None:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        for name in paths.split():
            own.add_argument(name)
        for name, details in options.items():
            own.add_argument(f"--{name.replace('_', '-')}", **details)

    def default(value: int | float | str, **details: object) -> dict:
        return {
            "type": type(value),
            "default": value,
            "help": "default: %(default)s",
            **details,
        }

    features = {
        "help": "Parquet table of slot, kind, maxlen and in_model; default: the standard layout"
    }
    numbered = {
        "action": "store_true",
        "help": "every line begins with its id and a tab",
    }
    strict = {
        "action": "store_true",
        "help": "fail on a malformed line instead of setting it aside",
    }
    model = default(Architecture.name, choices=TERMS)
    steps = {
        **{name: default(getattr(ClickSettings, name)) for name in _CLICK_OPTIONS},
        "lr_steps": {
            "type": _rate_step,
            "nargs": "+",
            "default": (),
            "help": "EPOCH:RATE from which a rate applies",
        },
    }
    fitting = {
        "features": features,
        "model": model,
        "embedding_size": default(Architecture.embedding_size),
        "hidden_units": default(0, nargs="+", default=Architecture.hidden_units),
        "batch_norm": {"action": "store_true", "help": "normalise the deep layers"},
        "keep_best_epoch": {
            "action": "store_true",
            "help": "save the epoch with the highest validation AUC",
        },
        **steps,
    }
    shards = {"train_shards": default(SHARDS), "valid_shards": default(SHARDS)}
    trial = {
        "lr": default(Trial.lr),
        "hidden_units": default(Trial.hidden_units),
        "batch_size": default(BATCH_SIZE),
    }
    vocabulary = {
        "help": "saved with the model so that it can score raw logs; default: the one beside the manifest"
    }
    checkpoints = {
        "help": "folder for the state after each epoch, from which a stopped fit goes on"
    }
    quarantine = {"help": "table for the malformed lines; default: TARGET-quarantine"}

    raw_logs = "raw_train raw_valid"
    command(
        prepare,
        f"{raw_logs} train valid metadata",
        features=features,
        numbered=numbered,
        strict=strict,
        **shards,
    )
    command(
        train_clicks,
        "train valid manifests models",
        vocabulary=vocabulary,
        checkpoints=checkpoints,
        **fitting,
    )
    command(logs_to_model, f"{raw_logs} models", numbered=numbered, **fitting, **shards)
    command(
        refresh_clicks,
        f"{raw_logs} models",
        numbered=numbered,
        model=model,
        checkpoints=checkpoints,
        **steps,
    )
    command(
        score_logs,
        "logs models target",
        numbered=numbered,
        model=model,
        quarantine=quarantine,
    )
    command(evaluate_records, "records models target", model=model)
    command(
        train_points,
        "points models",
        optimizer=default(Trial.optimizer, choices=OPTIMIZERS),
        **trial,
    )
    command(train_images, "images checkpoints models")
    command(answer_requests, "requests models responses quarantine")
    command(text_to_records, "source target quarantine", strict=strict)
    command(
        copy_csv,
        "source target",
        columns={"type": int, "help": "default: as in the first line"},
        files=default(4),
    )
    command(reshard, "train valid target", shards=default(SHARDS))
    command(check_records, "records target")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show()
