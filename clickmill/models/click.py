"""Click prediction models. Each logit sums a bias, the linear weights and model-specific terms over the embeddings.

FM follows Rendle (2010), DeepFM Guo et al. (2017), xDeepFM Lian et al. (2018) and AutoInt Song
et al. (2019). Each term takes embeddings of shape (samples, features, dimensions). It returns its output and a
backward function that takes the output gradient, stores the parameter gradients and returns the embedding gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count, pairwise, takewhile
from typing import NamedTuple

import numpy as np

from clickmill.models import normalisation
from clickmill.models.bags import EmbeddingBags
from clickmill.models.tensors import (
    Tensors,
    flatten,
    glorot,
    relu,
    get_shapes,
    sigmoid,
    balanced_slices,
    unflatten,
)

Backward = Callable[[np.ndarray, Tensors], np.ndarray]

_ATTENTION_PROJECTIONS = ("query", "key", "value", "residual")
# Scores up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_SAFE_EXPONENT = 30
# At inference, CIN kernels are applied in tiles of this many input maps and rows to fit in the CPU cache.
_MAPS_PER_BAND = 16
_ROWS_PER_TILE = 96


@dataclass(frozen=True)
class Architecture:
    """The model type and its layer sizes. Sizes for terms the model does not use are ignored.

    ``batch_norm`` normalises each deep layer before its ReLU.
    """

    name: str = "deepfm"
    embedding_size: int = 4
    hidden_units: tuple[int, ...] = (256, 256, 256)
    cin_layers: tuple[int, ...] = (64, 64, 64, 64, 64)
    attention_layers: int = 3
    attention_heads: int = 2
    attention_size: int = 8
    batch_norm: bool = False

    def __post_init__(self) -> None:
        if self.name not in TERMS:
            raise ValueError(
                f"the model must be one of {list(TERMS)}, not {self.name!r}"
            )

    def new_network(self, n_features: int, seed: int) -> ClickNetwork:
        rng = np.random.default_rng(seed)
        terms = TERMS[self.name]
        tensors = {"bias": np.zeros(1)}
        if "deep" in terms:
            widths = (n_features * self.embedding_size, *self.hidden_units)
            for k, (n_in, n_out) in enumerate(pairwise(widths), 1):
                tensors |= {
                    f"dnn{k}_kernel": glorot(rng, n_in, n_out),
                    f"dnn{k}_bias": np.zeros(n_out),
                }
                if self.batch_norm:
                    tensors |= normalisation.init_tensors(f"dnn{k}", n_out)
            tensors["dnn_out"] = glorot(rng, widths[-1])
        if "cin" in terms:
            hidden_sizes = [n_maps // 2 for n_maps in self.cin_layers[:-1]]
            for k, (n_in, n_maps) in enumerate(
                zip([n_features, *hidden_sizes], self.cin_layers), 1
            ):
                kernel = glorot(rng, n_features, n_in, n_maps)
                tensors |= {f"cin{k}_kernel": kernel, f"cin{k}_bias": np.zeros(n_maps)}
            tensors["cin_out"] = glorot(rng, sum(self.cin_layers) - sum(hidden_sizes))
        if "attention" in terms:
            widths = (
                self.embedding_size,
                *[self.attention_heads * self.attention_size] * self.attention_layers,
            )
            for k, (n_in, n_out) in enumerate(pairwise(widths), 1):
                tensors |= {
                    f"att{k}_{projection}": glorot(rng, n_in, n_out)
                    for projection in _ATTENTION_PROJECTIONS
                }
            tensors["att_out"] = glorot(rng, n_features * widths[-1])
        return ClickNetwork(self.name, tensors, self.attention_heads)


class Gradients(NamedTuple):
    """A batch's probabilities and mean log loss gradients for the flattened dense tensors and the embedding rows used.

    ``moments`` holds the batch mean and variance for each batch norm layer.
    """

    probabilities: np.ndarray
    dense: np.ndarray
    rows: np.ndarray
    cells: np.ndarray
    moments: Tensors


class Dropout(NamedTuple):
    """Inverted dropout for training: zero each unit with probability ``share`` and scale up the rest."""

    share: float = 0.0
    random: np.random.Generator | None = None

    def __call__(self, activations: np.ndarray) -> np.ndarray:
        return (
            activations
            * (self.random.random(activations.shape) >= self.share)
            / (1 - self.share)
            if self.share
            else activations
        )


class KernelBand(NamedTuple):
    """A slice of a CIN ``kernel`` that pairs a range of ``features`` with a range of the layer's input ``maps``."""

    features: slice
    maps: slice
    kernel: np.ndarray


@dataclass(frozen=True)
class ClickNetwork:
    """The dense part of a click model. The number of layers is inferred from its tensors.

    ``scores_only`` enables inference mode, in which tensors must not be modified and gradients are not supported.
    """

    name: str
    tensors: Tensors
    attention_heads: int = Architecture.attention_heads
    dropout: Dropout = Dropout()
    scores_only: bool = False

    def with_tensors(self, tensors: Tensors) -> ClickNetwork:
        return replace(self, tensors=tensors)

    def with_vector(self, flat_params: np.ndarray) -> ClickNetwork:
        """Return a network whose tensors are views into a flat parameter vector."""
        return self.with_tensors(unflatten(flat_params, get_shapes(self.tensors)))

    def _passes(self, n_samples: int) -> list[slice]:
        """Split a batch into micro-batches whose intermediate arrays fit in the CPU cache."""
        return balanced_slices(
            n_samples, min(_ROWS_PER_PASS[term] for term in TERMS[self.name])
        )

    def layers(self, name_template: str) -> list[int]:
        return list(
            takewhile(lambda k: name_template.format(k) in self.tensors, count(1))
        )

    @cached_property
    def cin_bands(self) -> dict[int, list[KernelBand]]:
        """Each CIN layer's kernel, split into bands for inference."""
        return {
            k: _split_kernel(self.tensors[f"cin{k}_kernel"], is_first=k == 1)
            for k in self.layers("cin{}_kernel")
        }

    def architecture(self, embedding_size: int) -> Architecture:
        """Infer the architecture from the tensor shapes."""

        def get_widths(name_template: str) -> tuple[int, ...]:
            return tuple(
                self.tensors[name_template.format(k)].shape[-1]
                for k in self.layers(name_template)
            )

        attention_widths = get_widths("att{}_query")
        return Architecture(
            self.name,
            embedding_size,
            hidden_units=get_widths("dnn{}_kernel"),
            cin_layers=get_widths("cin{}_kernel"),
            attention_layers=len(attention_widths),
            attention_heads=self.attention_heads,
            attention_size=max(attention_widths, default=0) // self.attention_heads,
            batch_norm=bool(self.layers("dnn{}_scale")),
        )

    def forward(
        self, pooled: np.ndarray, without: Sequence[str] = ()
    ) -> tuple[Tensors, Callable[[np.ndarray], tuple[Tensors, np.ndarray]]]:
        """Return each term and the total ``logit``, plus a function mapping its gradient to parameter and input gradients."""
        vectors = np.ascontiguousarray(pooled[:, :, 1:])
        results = {
            term: _TERM_FUNCTIONS[term](self, vectors)
            for term in TERMS[self.name]
            if term not in without
        }
        values = {"linear": pooled[:, :, 0].sum(axis=1)} | {
            term: value for term, (value, _) in results.items()
        }

        def backward(d_logit: np.ndarray) -> tuple[Tensors, np.ndarray]:
            gradients = {"bias": d_logit.sum(keepdims=True)}
            d_pooled = np.empty_like(pooled)
            d_pooled[:, :, 0] = d_logit[:, None]
            d_pooled[:, :, 1:] = sum(
                term_backward(d_logit, gradients)
                for _, term_backward in results.values()
            )
            return gradients, d_pooled

        return values | {"logit": self.tensors["bias"] + sum(values.values())}, backward

    def terms(self, bags: EmbeddingBags, weights: np.ndarray) -> Tensors:
        """Run ``forward`` in micro-batches and concatenate the outputs for each term."""
        outputs = [
            self.forward(bags[micro_batch].pool(weights))[0]
            for micro_batch in self._passes(len(bags))
        ]
        return {
            term: np.concatenate([output[term] for output in outputs])
            for term in outputs[0]
        }

    def gradients(
        self, bags: EmbeddingBags, weights: np.ndarray, labels: np.ndarray
    ) -> Gradients:
        pooled = bags.pool(weights)
        labels = labels.astype(weights.dtype)
        moments = {}
        probabilities, d_pooled, dense_grads = (
            np.empty(len(bags), weights.dtype),
            np.empty_like(pooled),
            None,
        )
        # Batch norm needs statistics over the whole batch, so those layers cannot run in micro-batches.
        full_batch_terms = ["deep"] if self.layers("dnn{}_scale") else []
        deep_logit, deep_backward = (
            _deep_forward(self, pooled[:, :, 1:], moments)
            if full_batch_terms
            else (np.zeros_like(labels), None)
        )
        for micro_batch in self._passes(len(bags)):
            values, backward = self.forward(
                pooled[micro_batch], without=full_batch_terms
            )
            probabilities[micro_batch] = sigmoid(
                values["logit"] + deep_logit[micro_batch]
            )
            grads, d_pooled[micro_batch] = backward(
                (probabilities[micro_batch] - labels[micro_batch]) / len(bags)
            )
            dense_grads = (
                grads
                if dense_grads is None
                else {
                    name: np.add(dense_grads[name], grads[name], out=grads[name])
                    for name in grads
                }
            )
        if full_batch_terms:
            d_pooled[:, :, 1:] += deep_backward(
                (probabilities - labels) / len(bags), dense_grads
            )
        return Gradients(
            probabilities, flatten(dense_grads), *bags.unpool(d_pooled), moments
        )


def _fm_forward(
    network: ClickNetwork, vectors: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Sum the dot products of all feature pairs, using the square of the sum minus the sum of squares."""
    total = np.einsum("nfd->nd", vectors)
    value = (
        np.einsum("nd,nd->n", total, total) - np.einsum("nfd,nfd->n", vectors, vectors)
    ) / 2
    return value, lambda d_value, _: d_value[:, None, None] * (
        total[:, None, :] - vectors
    )


def _deep_forward(
    network: ClickNetwork, vectors: np.ndarray, moments: Tensors | None = None
) -> tuple[np.ndarray, Backward]:
    """Apply a ReLU MLP to the concatenated embeddings. Given ``moments``, batch norm uses batch statistics and stores them there."""
    tensors = network.tensors
    layers = network.layers("dnn{}_kernel")
    activations = [vectors.reshape(len(vectors), -1)]
    norm_backward = {}
    for k in layers:
        projected = activations[-1] @ tensors[f"dnn{k}_kernel"]
        normalised, norm_backward[k] = normalisation.normalise(
            projected, tensors, f"dnn{k}", moments
        )
        activations.append(network.dropout(relu(normalised + tensors[f"dnn{k}_bias"])))

    def backward(d_value: np.ndarray, gradients: Tensors) -> np.ndarray:
        gradients["dnn_out"] = d_value @ activations[-1]
        d_hidden = d_value[:, None] * tensors["dnn_out"]
        for k in reversed(layers):
            d_hidden *= activations[k] > 0
            d_hidden /= 1 - network.dropout.share
            gradients[f"dnn{k}_bias"] = d_hidden.sum(axis=0)
            d_hidden = norm_backward[k](d_hidden, gradients)
            gradients[f"dnn{k}_kernel"] = activations[k - 1].T @ d_hidden
            d_hidden = d_hidden @ tensors[f"dnn{k}_kernel"].T
        return d_hidden.reshape(vectors.shape)

    return activations[-1] @ tensors["dnn_out"], backward


def _compute_interactions(
    base: np.ndarray, hidden: np.ndarray, kernel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's weighted sums over all (feature, input map) pairs, and the features projected by the kernel."""
    projected = (base @ kernel.reshape(len(kernel), -1)).reshape(
        len(base), *kernel.shape[1:]
    )
    return (hidden[:, None, :] @ projected)[:, 0], projected


def _split_kernel(kernel: np.ndarray, is_first: bool) -> list[KernelBand]:
    """Split a kernel into bands along its input map axis.

    The first layer's input maps are the features themselves, so pairs (i, j) and (j, i) have the same
    product. Both weights are summed into the earlier band, and the later band omits that feature.
    """
    bands = []
    for maps in balanced_slices(kernel.shape[1], _MAPS_PER_BAND):
        features = slice(maps.start if is_first else 0, None)
        band_kernel = kernel[features, maps].copy()
        if is_first:
            band_kernel[maps.stop - maps.start :] += kernel[
                maps, maps.stop :
            ].transpose(1, 0, 2)
        bands.append(KernelBand(features, maps, band_kernel))
    return bands


def _compute_banded_interactions(
    base: np.ndarray, hidden: np.ndarray, bands: list[KernelBand], n_maps: int
) -> np.ndarray:
    sums = np.zeros((len(base), n_maps), base.dtype)
    for band in bands:
        for rows in balanced_slices(len(base), _ROWS_PER_TILE):
            sums[rows] += _compute_interactions(
                base[rows, band.features], hidden[rows, band.maps], band.kernel
            )[0]
    return sums


def _cin_forward(
    network: ClickNetwork, vectors: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Apply the compressed interaction network (CIN). Half of a layer's maps feed the next layer and half are output.

    Each (sample, dimension) pair is a row. Applying the kernel to the features first turns a layer
    into one large matrix product and avoids the outer product of its two inputs. Only the backward
    pass needs the full matrix product at once, so inference computes and accumulates it in tiles.
    """
    tensors = network.tensors
    layers = network.layers("cin{}_kernel")
    n_samples, n_features, n_dimensions = vectors.shape
    base = hidden = vectors.transpose(0, 2, 1).reshape(-1, n_features)
    layer_cache, outputs = [], []
    for k in layers:
        kernel = tensors[f"cin{k}_kernel"]
        if network.scores_only:
            sums, projected = (
                _compute_banded_interactions(
                    base, hidden, network.cin_bands[k], kernel.shape[2]
                ),
                None,
            )
        else:
            sums, projected = _compute_interactions(base, hidden, kernel)
        maps = relu(sums + tensors[f"cin{k}_bias"])
        layer_cache.append((k, hidden, projected, maps))
        hidden, output = np.split(
            maps, [0 if k == layers[-1] else maps.shape[1] // 2], axis=1
        )
        outputs.append(output)
    summed = (
        np.concatenate(outputs, axis=1).reshape(n_samples, n_dimensions, -1).sum(axis=1)
    )

    def backward(d_value: np.ndarray, gradients: Tensors) -> np.ndarray:
        gradients["cin_out"] = d_value @ summed
        d_summed = d_value.repeat(n_dimensions)[:, None] * tensors["cin_out"]
        d_outputs = np.split(
            d_summed, np.cumsum([output.shape[1] for output in outputs])[:-1], axis=1
        )
        d_base = np.zeros_like(base)
        d_hidden = d_summed[:, :0]
        for (k, layer_input, projected, maps), d_output in zip(
            reversed(layer_cache), reversed(d_outputs)
        ):
            kernel = tensors[f"cin{k}_kernel"]
            d_maps = np.concatenate([d_hidden, d_output], axis=1) * (maps > 0)
            d_projected = np.einsum("rj,rm->rjm", layer_input, d_maps).reshape(
                len(base), -1
            )
            gradients[f"cin{k}_kernel"] = (base.T @ d_projected).reshape(kernel.shape)
            gradients[f"cin{k}_bias"] = d_maps.sum(axis=0)
            d_base += d_projected @ kernel.reshape(n_features, -1).T
            d_hidden = (projected @ d_maps[:, :, None])[:, :, 0]
        return (
            (d_base + d_hidden)
            .reshape(n_samples, n_dimensions, n_features)
            .transpose(0, 2, 1)
        )

    return summed @ tensors["cin_out"], backward


def _softmax_attention(
    query: np.ndarray, key: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the softmax attention output and a backward function for the query, key and value gradients.

    The feature x feature weights are by far the largest array. Appending a column of ones to the values
    lets the matrix products also compute the softmax denominators, so that array is never normalised itself.
    """
    weights = query @ np.ascontiguousarray(key.mT)
    if max(weights.max(), -weights.min()) > _SAFE_EXPONENT:
        weights -= weights.max(axis=-1, keepdims=True)
    np.exp(weights, out=weights)
    augmented_value = np.concatenate([value, np.ones_like(value[..., :1])], axis=-1)
    sums = weights @ augmented_value
    output = sums[..., :-1] / sums[..., -1:]

    def backward(d_output: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_denominator = -np.einsum("...d,...d->...", d_output, output)[..., None]
        d_sums = np.concatenate([d_output, d_denominator], axis=-1) / sums[..., -1:]
        d_scores = d_sums @ np.ascontiguousarray(augmented_value.mT)
        d_scores *= weights
        return d_scores @ key, d_scores.mT @ query, (weights.mT @ d_sums)[..., :-1]

    return output, backward


def _attention_forward(
    network: ClickNetwork, vectors: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Apply unscaled multi-head self-attention layers over the features, each with a residual connection."""
    tensors, layer_cache = network.tensors, []
    n_samples, n_features, _ = vectors.shape

    def split_heads(merged: np.ndarray) -> np.ndarray:
        return merged.reshape(
            n_samples, n_features, network.attention_heads, -1
        ).transpose(0, 2, 1, 3)

    def merge_heads(heads: np.ndarray) -> np.ndarray:
        return heads.transpose(0, 2, 1, 3).reshape(n_samples * n_features, -1)

    hidden = vectors.reshape(n_samples * n_features, -1)
    for k in network.layers("att{}_query"):
        *qkv, residual = (
            hidden @ tensors[f"att{k}_{projection}"]
            for projection in _ATTENTION_PROJECTIONS
        )
        heads, heads_backward = _softmax_attention(*map(split_heads, qkv))
        layer_input, hidden = hidden, relu(merge_heads(heads) + residual)
        layer_cache.append((k, layer_input, heads_backward, hidden))
    flattened = hidden.reshape(n_samples, -1)

    def backward(d_value: np.ndarray, gradients: Tensors) -> np.ndarray:
        gradients["att_out"] = d_value @ flattened
        d_hidden = (d_value[:, None] * tensors["att_out"]).reshape(hidden.shape)
        for k, layer_input, heads_backward, output in reversed(layer_cache):
            d_output = d_hidden * (output > 0)
            d_projections = [
                *map(merge_heads, heads_backward(split_heads(d_output))),
                d_output,
            ]
            gradients |= {
                f"att{k}_{projection}": layer_input.T @ d
                for projection, d in zip(_ATTENTION_PROJECTIONS, d_projections)
            }
            d_hidden = sum(
                d @ tensors[f"att{k}_{projection}"].T
                for projection, d in zip(_ATTENTION_PROJECTIONS, d_projections)
            )
        return d_hidden.reshape(vectors.shape)

    return flattened @ tensors["att_out"], backward


TERMS = {
    "fm": ("pair",),
    "deepfm": ("pair", "deep"),
    "xdeepfm": ("cin", "deep"),
    "autoint": ("attention", "deep"),
}

_TERM_FUNCTIONS = {
    "pair": _fm_forward,
    "deep": _deep_forward,
    "cin": _cin_forward,
    "attention": _attention_forward,
}
_ROWS_PER_PASS = {"pair": 1024, "deep": 1024, "cin": 160, "attention": 24}
