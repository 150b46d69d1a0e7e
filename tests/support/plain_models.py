"""Per-sample reference implementations of the click models, independent of the library's model code."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np

from clickmill.features import SINGLE, STANDARD_SPEC
from clickmill.queries.inputs_sql import encoding_ctes
from tests.support.compare import run_sql, read_table_rows


@cache
def saved_tensors(
    data_dir: str, model_name: str, version: int = 1
) -> dict[str, np.ndarray]:
    return {
        row["tensor_name"]: np.reshape(row["cells"], row["shape"])
        for row in read_table_rows(data_dir, "dense_weights")
        if (row["model_name"], row["model_version"]) == (model_name, version)
    }


@cache
def saved_rows(data_dir: str) -> dict[tuple[str, int], np.ndarray]:
    rows = read_table_rows(data_dir, "embedding_weights")
    return {
        (row["feature"], row["value_id"]): np.array([row["weight"], *row["vec"]])
        for row in rows
    }


@cache
def encoded_samples(data_dir: str) -> dict[tuple[int, str, int], dict[str, list[int]]]:
    """Return each sample's feature IDs from the stored vocabulary, keyed by (line_id, split, label)."""
    samples = defaultdict(dict)
    for row in run_sql(
        data_dir, f"WITH {encoding_ctes('stored_vocabulary')} SELECT * FROM id_lists"
    ).to_pylist():
        samples[row["line_id"], row["split"], row["label"]][row["feature"]] = row[
            "items"
        ]
    return samples


def get_embedding_keys(ids: dict[str, list[int]]) -> list[list[tuple[str, int]]]:
    """Return the keys of the embeddings to mean-pool for each model feature."""
    return [
        [(f.name, i) for i in ids[f.name] if i != 0 or f.kind == SINGLE]
        for f in STANDARD_SPEC.in_model
    ]


def pooled(ids: dict[str, list[int]], embeddings: dict) -> np.ndarray:
    return np.array(
        [
            sum((embeddings.get(key, 0) / len(keys) for key in keys), np.zeros(5))
            for keys in get_embedding_keys(ids)
        ]
    )


def _dnn_logit(tensors: dict, vectors: np.ndarray) -> float:
    hidden = vectors.ravel()
    for k in (1, 2, 3):
        hidden = np.maximum(
            hidden @ tensors[f"dnn{k}_kernel"] + tensors[f"dnn{k}_bias"], 0
        )
    return hidden @ tensors["dnn_out"]


def _fm_logit(tensors: dict, vectors: np.ndarray) -> float:
    return np.triu(vectors @ vectors.T, 1).sum()


def _cin_logit(tensors: dict, vectors: np.ndarray) -> float:
    hidden, outputs = vectors, []
    for k in range(1, 6):
        interactions = vectors[:, None, :] * hidden[None, :, :]
        weighted_sums = np.tensordot(
            tensors[f"cin{k}_kernel"], interactions, axes=([0, 1], [0, 1])
        )
        feature_maps = np.maximum(weighted_sums + tensors[f"cin{k}_bias"][:, None], 0)
        hidden = feature_maps[:32]
        outputs.extend((feature_maps if k == 5 else feature_maps[32:]).sum(axis=1))
    return np.dot(outputs, tensors["cin_out"])


def _attention_logit(tensors: dict, vectors: np.ndarray) -> float:
    for k in (1, 2, 3):
        query, key, value = (
            vectors @ tensors[f"att{k}_{projection}"]
            for projection in ("query", "key", "value")
        )
        residual = vectors @ tensors[f"att{k}_residual"]
        heads = []
        for head in (slice(0, 8), slice(8, 16)):
            weights = np.exp(query[:, head] @ key[:, head].T)
            heads.append(weights @ value[:, head] / weights.sum(axis=1, keepdims=True))
        vectors = np.maximum(np.hstack(heads) + residual, 0)
    return vectors.ravel() @ tensors["att_out"]


def probability(data_dir: str, model_name: str, ids: dict[str, list[int]]) -> float:
    tensors = saved_tensors(data_dir, model_name)
    inputs = pooled(ids, saved_rows(data_dir))
    interaction_fn = {
        "deepfm": _fm_logit,
        "xdeepfm": _cin_logit,
        "autoint": _attention_logit,
    }[model_name]
    logit = (
        tensors["bias"][0]
        + inputs[:, 0].sum()
        + interaction_fn(tensors, inputs[:, 1:])
        + _dnn_logit(tensors, inputs[:, 1:])
    )
    return float(1 / (1 + np.exp(-logit)))


def auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def thresholded_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    return auc(labels, np.maximum(1, np.ceil(199 * np.array(scores))))


def log_loss(labels: Sequence[int], scores: Sequence[float]) -> float:
    clipped = np.clip(scores, 1e-7, 1 - 1e-7)
    return float(-np.log(np.where(np.array(labels) == 1, clipped, 1 - clipped)).mean())


def _deepfm_gradients(
    tensors: dict, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple:
    vectors = inputs[:, :, 1:]
    hidden = [vectors.reshape(len(inputs), -1)]
    for k in (1, 2, 3):
        hidden.append(
            np.maximum(
                hidden[-1] @ tensors[f"dnn{k}_kernel"] + tensors[f"dnn{k}_bias"], 0
            )
        )
    fm_logits = np.array([_fm_logit(tensors, sample) for sample in vectors])
    scores = 1 / (
        1
        + np.exp(
            -(
                tensors["bias"]
                + inputs[:, :, 0].sum(axis=1)
                + fm_logits
                + hidden[3] @ tensors["dnn_out"]
            )
        )
    )
    d_logit = (scores - labels) * sample_weights
    gradients = {"bias": d_logit.sum(), "dnn_out": hidden[3].T @ d_logit}
    d_hidden = np.outer(d_logit, tensors["dnn_out"])
    for k in (3, 2, 1):
        d_preactivation = np.where(hidden[k] > 0, d_hidden, 0)
        gradients |= {
            f"dnn{k}_kernel": hidden[k - 1].T @ d_preactivation,
            f"dnn{k}_bias": d_preactivation.sum(axis=0),
        }
        d_hidden = d_preactivation @ tensors[f"dnn{k}_kernel"].T
    other_vectors_sum = vectors.sum(axis=1, keepdims=True) - vectors
    d_inputs = d_logit[:, None, None] * np.concatenate(
        [np.ones_like(inputs[:, :, :1]), other_vectors_sum], axis=2
    )
    d_inputs[:, :, 1:] += d_hidden.reshape(vectors.shape)
    return scores, gradients, d_inputs


def resume_deepfm_training(data_dir: str, steps: int = 5) -> list[tuple]:
    """Resume training with full-batch Adam and return (step, train loss, validation loss, L2 penalty) from step 0."""
    samples = {
        key: ids for key, ids in encoded_samples(data_dir).items() if key[2] in (0, 1)
    }
    labels = np.array([key[2] for key in samples])
    is_train = np.array([key[1] == "train" for key in samples])
    embedding_keys = list(saved_rows(data_dir))
    weights = saved_tensors(data_dir, "deepfm") | saved_rows(data_dir)
    first_moment = defaultdict(float)
    second_moment = defaultdict(float)
    history = []
    for step in range(1, steps + 2):
        inputs = np.array([pooled(ids, weights) for ids in samples.values()])
        scores, gradients, d_inputs = _deepfm_gradients(
            weights, inputs, labels, is_train / is_train.sum()
        )
        losses = [
            log_loss(labels[mask], scores[mask]) if mask.any() else None
            for mask in (is_train, ~is_train)
        ]
        history.append(
            (
                step - 1,
                *losses,
                float(
                    1e-5 * sum(weights[key] @ weights[key] for key in embedding_keys)
                ),
            )
        )
        gradients |= {key: 2e-5 * weights[key] for key in embedding_keys}
        for ids, d_sample in zip(samples.values(), d_inputs):
            for keys, d_feature in zip(get_embedding_keys(ids), d_sample):
                for key in filter(weights.__contains__, keys):
                    gradients[key] += d_feature / len(keys)
        for key, gradient in gradients.items():
            first_moment[key], second_moment[key] = (
                0.9 * first_moment[key] + 0.1 * gradient,
                0.999 * second_moment[key] + 0.001 * gradient**2,
            )
            lr = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights[key] = weights[key] - lr * first_moment[key] / (
                np.sqrt(second_moment[key]) + 1e-7
            )
    return history
