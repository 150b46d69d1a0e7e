"""Check each network's analytical gradients against finite differences of its loss."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickmill.features import FeatureSpec
from clickmill.models import images, points
from clickmill.models.bags import EmbeddingBags, WeightRows
from clickmill.models.click import TERMS, Architecture, Dropout
from clickmill.models.tensors import get_shapes, unflatten
from tests.support.odd_rows import token


def assert_gradients_match_numerical(loss_fn, tensors, gradients):
    """Assert that each tensor's gradient matches a central finite difference along a random direction."""
    rng = np.random.default_rng(1)
    for name, tensor in tensors.items():
        step = 1e-7 * rng.normal(size=tensor.shape)
        loss_delta = loss_fn(tensors | {name: tensor + step}) - loss_fn(
            tensors | {name: tensor - step}
        )
        assert loss_delta != 0 and (gradients[name] * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-4
        ), name


@pytest.mark.parametrize("name", TERMS)
def test_click_model_gradients(name):
    rng = np.random.default_rng(0)
    spec = FeatureSpec.of(single=[1, 2], multi={51: 2, 52: 2})
    architecture = Architecture(
        name,
        embedding_size=3,
        hidden_units=(6, 5),
        cin_layers=(6, 5, 3),
        attention_size=2,
    )
    network = architecture.new_network(len(spec), seed=0)
    known_tokens = np.array(
        [token(slot, value) for slot in spec.slots for value in range(4)]
    )
    embeddings = WeightRows(
        known_tokens, np.vstack([rng.normal(size=(len(known_tokens), 4)), np.zeros(4)])
    )
    all_tokens = [token(slot, value) for slot in spec.slots for value in range(5)]
    samples = [rng.choice(all_tokens, size=n % 9) for n in range(400)]
    bags = EmbeddingBags.of(pa.array(samples), spec, embeddings)
    labels = rng.integers(2, size=len(samples))
    network = network.with_tensors(
        {key: tensor + 0.05 for key, tensor in network.tensors.items()}
    )

    def loss(tensors):
        logits = network.with_tensors(tensors).forward(
            bags.pool(np.vstack([tensors["rows"], np.zeros(4)]))
        )[0]["logit"]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    result = network.gradients(bags, embeddings.cells, labels)
    embedding_gradients = np.zeros((len(known_tokens), 4))
    embedding_gradients[result.rows] = result.cells
    gradients = unflatten(result.dense, get_shapes(network.tensors)) | {
        "rows": embedding_gradients
    }
    assert_gradients_match_numerical(
        loss, network.tensors | {"rows": embeddings.cells[:-1]}, gradients
    )


@pytest.mark.parametrize("name", ["deepfm", "autoint"])
def test_batch_norm_uses_full_batch_statistics(name):
    rng = np.random.default_rng(0)
    spec = FeatureSpec.of(single=[1, 2], multi={51: 2})
    network = Architecture(name, hidden_units=(6, 5), batch_norm=True).new_network(
        len(spec), seed=0
    )
    known_tokens = np.array(
        [token(slot, value) for slot in spec.slots for value in range(4)]
    )
    embeddings = WeightRows.of(known_tokens, rng.normal(size=(len(known_tokens), 5)))
    bags = EmbeddingBags.of(
        pa.array(list(rng.choice(known_tokens, (100, 4)))), spec, embeddings
    )
    labels = rng.integers(2, size=100)

    def loss(tensors):
        embedding_weights = WeightRows.of(known_tokens, tensors["rows"]).cells
        scores = (
            network.with_tensors(network.tensors | tensors)
            .gradients(bags, embedding_weights, labels)
            .probabilities
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    result = network.gradients(bags, embeddings.cells, labels)
    embedding_gradients = np.zeros((len(known_tokens), 5))
    embedding_gradients[result.rows] = result.cells
    gradients = unflatten(result.dense, get_shapes(network.tensors)) | {
        "rows": embedding_gradients
    }
    trainable_tensors = {
        key: tensor
        for key, tensor in network.tensors.items()
        if key not in result.moments
    }
    assert_gradients_match_numerical(
        loss, trainable_tensors | {"rows": embeddings.cells[:-1]}, gradients
    )
    preactivations = (
        bags.pool(embeddings.cells)[:, :, 1:].reshape(100, -1)
        @ network.tensors["dnn1_kernel"]
    )
    np.testing.assert_allclose(
        result.moments["dnn1_variance"], preactivations.var(axis=0)
    )
    assert not any(gradients[key].any() for key in result.moments)


@pytest.mark.parametrize("name", TERMS)
def test_inferred_architecture_reproduces_tensor_shapes(name):
    network = Architecture(
        name, 3, (6, 5), (6, 4), 2, 3, 5, batch_norm=True
    ).new_network(4, seed=0)
    assert get_shapes(
        network.architecture(3).new_network(4, seed=0).tensors
    ) == get_shapes(network.tensors)


def test_dnn_gradients_with_dropout():
    network = Architecture(hidden_units=(6, 5)).new_network(3, seed=0)
    tensors = {name: tensor + 0.05 for name, tensor in network.tensors.items()}
    pooled = np.random.default_rng(0).normal(size=(20, 3, 5))

    def forward(params):
        return replace(
            network, tensors=params, dropout=Dropout(0.3, np.random.default_rng(5))
        ).forward(pooled)

    assert_gradients_match_numerical(
        lambda params: forward(params)[0]["logit"].sum(),
        tensors,
        forward(tensors)[1](np.ones(20))[0],
    )


def test_point_classifier_gradients():
    rng = np.random.default_rng(0)
    inputs = 3 * rng.normal(size=(30, 2))
    labels = rng.integers(2, size=30)
    initial_tensors = points.new_tensors(np.ones(2), hidden_units=3, seed=0)

    def loss(tensors):
        hidden = np.maximum(
            inputs @ tensors["hidden_kernel"] + tensors["hidden_bias"], 0
        )
        return np.sum(
            (
                1 / (1 + np.exp(-hidden @ tensors["out_kernel"] - tensors["bias"]))
                - labels
            )
            ** 2
            / 2
        )

    assert_gradients_match_numerical(
        loss, initial_tensors, points.gradients(initial_tensors, inputs, labels)
    )


def test_image_classifier_gradients():
    rng = np.random.default_rng(0)
    inputs = rng.random((5, 784))
    labels = rng.integers(10, size=5)
    initial_tensors = images.init_tensors(784, 10, seed=0)

    def loss(tensors):
        return -np.log(
            images.class_probabilities(tensors, inputs)[np.arange(5), labels]
        ).sum()

    assert_gradients_match_numerical(
        loss, initial_tensors, images.gradients(initial_tensors, inputs, labels)
    )
