"""Data-parallel training of the embedding network.

The loss only couples rows within a batch, so in each epoch every shard runs Adam over its own batches. The shards'
weights and moments are then averaged, weighted by row count (federated averaging, McMahan et al. 2017). Every row is
used in every epoch, and the schedule is the same for any dataset size. An epoch's loss is evaluated with its averaged
weights on fixed batches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from ringfence.functions.network import (
    flatten_layers,
    compute_loss_and_gradient,
    network_loss,
    unflatten_layers,
)
from ringfence.model import Layer, Scaler
from ringfence.operators.shards import Shards, sharded
from ringfence.settings import EncoderSettings
from ringfence.sources.snapshots import SnapshotStore

# Adam's decay rates and guard against division by zero (Kingma and Ba 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7


@dataclass(frozen=True, eq=False)
class FittedEncoder:
    """The weights of the best epoch, and the training loss of every epoch that was run."""

    layers: tuple[Layer, ...]
    best_loss: float
    losses: tuple[float, ...]


class _OptimiserState(NamedTuple):
    weights: np.ndarray
    gradient_mean: np.ndarray
    gradient_square: np.ndarray


class _TrainingState(NamedTuple):
    """The state needed to resume training after ``passes`` over the data. The first pass records no loss."""

    passes: int
    optimiser: np.ndarray
    losses: np.ndarray
    best_epoch: int
    best_weights: np.ndarray

    def is_finished(self, settings: EncoderSettings) -> bool:
        epochs_since_best = len(self.losses) - 1 - self.best_epoch
        return len(self.losses) >= settings.max_epochs or epochs_since_best >= max(
            settings.patience, 1
        )


def labelled_shards(rows: DataFrame) -> AbstractContextManager[Shards]:
    """Shard the rows as ``tag`` followed by the unscaled ``features``, for :func:`train_on_shards`."""
    return sharded(rows, concat(array(col("tag").cast("double")), "features"))


def train_encoder(
    rows: DataFrame,
    scaler: Scaler,
    settings: EncoderSettings = EncoderSettings(),
    progress_folder: str | None = None,
) -> FittedEncoder:
    """Train a new network on materialized rows with ``row_id``, ``tag`` and unscaled ``features``."""
    with labelled_shards(rows) as shards:
        return train_on_shards(shards, scaler, settings, progress_folder)


def train_on_shards(
    shards: Shards,
    scaler: Scaler,
    settings: EncoderSettings,
    progress_folder: str | None = None,
) -> FittedEncoder:
    """Train with early stopping and keep the best epoch's weights.

    Min-max scaled inputs share a large positive offset, which makes the initial embeddings nearly identical and
    the loss flat enough to trigger early stopping immediately. The network is therefore trained on centred
    inputs, and the shift is then absorbed into the first layer's bias.

    If ``progress_folder`` is set, the weights, Adam's moments and the losses are checkpointed after every epoch. A fit
    with the same rows and settings resumes from the checkpoint and gives the same result as an uninterrupted run; any
    other fit starts from scratch.
    """
    if shards.n_rows == 0:
        raise ValueError("there are no rows to train the network on")
    widths = (len(scaler.lo), *settings.layer_sizes)
    sums, sketch = shards.total(_column_sums).reshape(2, -1)
    feature_means = sums[1:] / shards.n_rows
    centring_scaler = Scaler(feature_means, feature_means + scaler.span)

    folder = (
        progress_folder
        and f"{progress_folder}/fit={_training_fingerprint(shards, sketch, scaler, settings)}"
    )
    with SnapshotStore(shards.packed.sparkSession, folder) as snapshots:
        weights = _initial_weights(widths, settings.seed)
        progress = _TrainingState(
            0, np.outer([1, 0, 0], weights), np.empty(0), 0, weights
        )
        progress = progress._replace(**snapshots.newest() or {})
        while not progress.is_finished(settings):
            progress = _next_pass(progress, shards, centring_scaler, widths, settings)
            snapshots.save(progress.passes, progress._asdict())

    first_layer, *other_layers = unflatten_layers(progress.best_weights, widths)
    adjusted_layer = Layer(
        first_layer.weights,
        first_layer.bias - first_layer.weights @ scaler.apply(feature_means),
    )
    losses = tuple(progress.losses.tolist())
    return FittedEncoder(
        (adjusted_layer, *other_layers), losses[progress.best_epoch], losses
    )


def _column_sums(matrix: np.ndarray, shard: int) -> np.ndarray:
    """Return plain and randomly row-weighted column sums; the latter detect changed values and reordered rows."""
    return np.concatenate(
        [
            matrix.sum(axis=0),
            np.random.default_rng(shard).standard_normal(len(matrix)) @ matrix,
        ]
    )


def _training_fingerprint(
    shards: Shards, sketch: np.ndarray, scaler: Scaler, settings: EncoderSettings
) -> str:
    """Hash the inputs that determine a fit. Casting to float32 masks rounding differences in recomputed means."""
    values = np.concatenate([sketch, scaler.span]).astype(np.float32).tolist()
    return hashlib.sha256(
        repr((shards.count, shards.n_rows, values, settings)).encode()
    ).hexdigest()[:32]


def _next_pass(
    progress: _TrainingState,
    shards: Shards,
    scaler: Scaler,
    widths: Sequence[int],
    settings: EncoderSettings,
) -> _TrainingState:
    """Run one pass that evaluates the previous epoch's weights and trains the next epoch."""
    state = _OptimiserState(*progress.optimiser)
    passes = int(progress.passes)
    averaged = (
        shards.total(partial(_train_shard, state, passes, scaler, widths, settings))
        / shards.n_rows
    )
    loss = averaged[0]
    progress = progress._replace(
        passes=passes + 1, optimiser=averaged[1:].reshape(len(state), -1)
    )
    if passes == 0:
        return progress
    if not math.isfinite(loss):
        raise ArithmeticError(f"the training loss of epoch {passes} is {loss}")
    if (
        passes == 1
        or loss < progress.losses[progress.best_epoch] - settings.min_improvement
    ):
        progress = progress._replace(best_epoch=passes - 1, best_weights=state.weights)
    return progress._replace(losses=np.append(progress.losses, loss))


def _initial_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases as a flat vector."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_inputs, n_outputs in zip(widths, widths[1:]):
        bound = math.sqrt(6 / (n_inputs + n_outputs))
        layers.append(
            Layer(
                rng.uniform(-bound, bound, (n_outputs, n_inputs)), np.zeros(n_outputs)
            )
        )
    return flatten_layers(layers)


def _train_shard(
    state: _OptimiserState,
    epoch: int,
    scaler: Scaler,
    widths: Sequence[int],
    settings: EncoderSettings,
    matrix: np.ndarray,
    shard: int,
) -> np.ndarray:
    """Return the loss of ``state`` and the state after one more epoch, both weighted by the shard's row count."""
    tags = matrix[:, 0]
    n_batches = math.ceil(len(matrix) / settings.batch_size)

    def scale_inputs(batch: np.ndarray) -> np.ndarray:
        # Single precision is enough for gradients; the weights they update stay in double precision.
        return scaler.apply(matrix[batch, 1:]).astype(np.float32)

    layers = unflatten_layers(state.weights.astype(np.float32), widths)
    total_loss = sum(
        network_loss(scale_inputs(batch), tags[batch], layers, settings.temperature)
        * len(batch)
        for batch in np.array_split(np.arange(len(matrix)), n_batches)
    )

    shuffled_indices = np.random.default_rng([settings.seed, epoch, shard]).permutation(
        len(matrix)
    )
    learning_rate = settings.learning_rate * settings.learning_rate_decay**epoch
    for step, batch in enumerate(
        np.array_split(shuffled_indices, n_batches), start=epoch * n_batches + 1
    ):
        layers = unflatten_layers(state.weights.astype(np.float32), widths)
        _, gradient = compute_loss_and_gradient(
            scale_inputs(batch), tags[batch], layers, settings.temperature
        )
        state = _adam_step(state, flatten_layers(gradient), step, learning_rate)
    return np.concatenate([[total_loss], len(matrix) * np.concatenate(state)])


def _adam_step(
    state: _OptimiserState, gradient: np.ndarray, step: int, learning_rate: float
) -> _OptimiserState:
    mean = _MEAN_DECAY * state.gradient_mean + (1 - _MEAN_DECAY) * gradient
    mean_square = (
        _SQUARE_DECAY * state.gradient_square + (1 - _SQUARE_DECAY) * gradient**2
    )
    step_size = (
        learning_rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
    )
    return _OptimiserState(
        state.weights - step_size * mean / (np.sqrt(mean_square) + _EPSILON),
        mean,
        mean_square,
    )
