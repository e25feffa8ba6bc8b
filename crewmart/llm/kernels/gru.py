"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network predicts *units*: small integer ids, where 0 marks the end of a document. Sequences are processed
in batches. Arrays are laid out as (step, feature, batch), so that each gate of a step is one contiguous block.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from crewmart.llm.kernels.arrays import lengths_to_offsets, lengths_to_row_indices

END = 0

# Number of units per window, summed over all sequences in the batch.
WINDOW_UNITS = 8192

# The batch size is reduced for short streams to avoid running fewer updates than this.
MIN_UPDATES = 64


@dataclass(frozen=True)
class Gru:
    """A GRU with a flat parameter vector. Class ``k`` covers the units from ``class_bounds[k]`` to the next bound."""

    width: int
    class_bounds: np.ndarray
    parameters: np.ndarray

    @classmethod
    def initial(cls, unit_weights: np.ndarray, width: int, classes: int) -> "Gru":
        """Initialize a network that predicts units in proportion to their weights, regardless of context.

        Classes get equal shares of the square roots of the weights, so frequent units fall into small classes.
        """
        cum_mass = np.cumsum(np.sqrt(unit_weights))
        bounds = np.unique(
            [
                *np.searchsorted(cum_mass, np.arange(classes) * cum_mass[-1] / classes),
                len(cum_mass),
            ]
        )
        num_params = sum(
            math.prod(shape) for shape in _parameter_shapes(width, bounds).values()
        )
        network = cls(width, bounds, np.zeros(num_params, np.float32))
        layers = network.layers(network.parameters)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.from_input[:] = rng.normal(0, width**-0.5, layers.from_input.shape)
        layers.from_state[:] = rng.normal(0, 0.1, layers.from_state.shape)
        # Initialize the update gate biases for memory timescales of 2 to 20 steps.
        layers.gate_bias[:width, 0] = np.linspace(0, 3, width)
        class_weights = np.add.reduceat(unit_weights, bounds[:-1])
        layers.class_bias[:, 0] = np.log(class_weights / class_weights.sum())
        layers.unit_bias[:, 0] = np.log(
            unit_weights / np.repeat(class_weights, np.diff(bounds))
        )
        return network

    def layers(self, vector: np.ndarray) -> SimpleNamespace:
        """Split a flat parameter or gradient vector into named views."""
        shapes = _parameter_shapes(self.width, self.class_bounds)
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}
        )

    def log_likelihoods(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document. Each is one sequence ending with ``END``.

        The hidden state carries over between windows, and finished documents are dropped from the batch.
        """
        totals = np.zeros(len(lengths))
        inputs = np.roll(units, 1)
        starts = lengths_to_offsets(lengths)[:-1]
        doc_ids, offset = np.arange(len(lengths)), 0
        state = np.zeros((self.width, len(doc_ids)), self.parameters.dtype)
        layers = self.layers(self.parameters)
        while len(doc_ids):
            steps = np.arange(
                offset,
                min(offset + max(1, WINDOW_UNITS // len(doc_ids)), lengths.max()),
            )[:, None]
            mask = steps < lengths[doc_ids]
            positions = (starts[doc_ids] + steps) * mask
            states = self._recur(layers, inputs[positions], state).after
            totals[doc_ids] += (
                self._predict(layers, states, units[positions]) * mask
            ).sum(axis=0, dtype=np.float64)
            offset += len(steps)
            active = lengths[doc_ids] > offset
            doc_ids = doc_ids[active]
            state = states[-1][:, active]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean negative log-likelihood, and the final hidden state.

        Backpropagation is truncated at the start of the window: ``state`` is treated as a constant.
        """
        flat_gradient = np.zeros_like(self.parameters)
        layers = self.layers(self.parameters)
        gradient = self.layers(flat_gradient)
        activations = self._recur(layers, inputs, state)
        state_grads = np.empty_like(activations.after)
        self._predict(layers, activations.after, targets, gradient, state_grads)
        self._backpropagate(layers, activations, inputs, state_grads, gradient)
        return flat_gradient / targets.size, activations.after[-1]

    def _recur(
        self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass over one window, resetting the hidden state at the start of each document."""
        width = self.width
        embedded = layers.embeddings.take(inputs, axis=0)
        gates = layers.from_input @ embedded.transpose(0, 2, 1)
        gates += layers.gate_bias
        recurrent_projs = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, carry_mask in enumerate((inputs != END).astype(state.dtype)):
            prev_state = np.multiply(state, carry_mask, out=prev_states[step])
            recurrent_proj = np.matmul(
                layers.from_state, prev_state, out=recurrent_projs[step]
            )
            update_reset = gates[step, : 2 * width]
            candidate = gates[step, 2 * width :]
            update_reset += recurrent_proj[: 2 * width]
            _sigmoid_in_place(update_reset)
            candidate += update_reset[width:] * recurrent_proj[2 * width :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                update_reset[:width] * (prev_state - candidate),
                out=next_states[step],
            )
        return SimpleNamespace(
            embedded=embedded,
            gates=gates,
            echoes=recurrent_projs,
            before=prev_states,
            after=next_states,
        )

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: SimpleNamespace | None = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return ``ln P(class | state) + ln P(unit | class, state)`` for each target.

        During training, also write the output layer gradients to ``gradient`` and fill in ``state_grads``.
        """
        class_sizes = np.diff(self.class_bounds)
        classes = lengths_to_row_indices(class_sizes).astype(np.int16)[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        units = targets.ravel()[order]
        hidden = states.transpose(0, 2, 1).reshape(-1, self.width).take(order, axis=0)
        hidden_grads = np.zeros_like(hidden) if gradient else None
        log_probs = np.zeros(len(units), states.dtype)

        def apply_softmax(
            layer_name: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weights = getattr(layers, f"{layer_name}_weights")[outputs]
            logits = weights @ hidden[rows].T
            logits += getattr(layers, f"{layer_name}_bias")[outputs]
            logits -= logits.max(axis=0)
            label_indices = (labels, np.arange(len(labels)))
            log_probs[rows] += logits[label_indices]
            scores = np.exp(logits, out=logits)
            total = scores.sum(axis=0)
            log_probs[rows] -= np.log(total)
            if gradient:
                scores *= 1 / total
                scores[label_indices] -= 1
                getattr(gradient, f"{layer_name}_weights")[outputs] = (
                    scores @ hidden[rows]
                )
                getattr(gradient, f"{layer_name}_bias")[outputs, 0] = scores.sum(axis=1)
                hidden_grads[rows] += scores.T @ weights

        apply_softmax("class", slice(None), slice(None), classes)
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(class_sizes))
        ).tolist()
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(class_offsets)
        ):
            if stop > start and high - low > 1:
                apply_softmax(
                    "unit",
                    slice(low, high),
                    slice(start, stop),
                    units[start:stop] - low,
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradient:
            state_grads[:] = (
                hidden_grads.take(inverse_order, axis=0)
                .reshape(*targets.shape, -1)
                .transpose(0, 2, 1)
            )
        return log_probs[inverse_order].reshape(targets.shape)

    def _backpropagate(
        self,
        layers: SimpleNamespace,
        activations: SimpleNamespace,
        inputs: np.ndarray,
        state_grads: np.ndarray,
        gradient: SimpleNamespace,
    ) -> None:
        """Backpropagate the hidden state gradients through time to the recurrent layer and the embeddings."""
        gate_shape = (3, *state_grads.shape[1:])
        input_grads, recurrent_grads = np.empty((2, *gate_shape), state_grads.dtype)
        stacked_input, stacked_recurrent = (
            part.reshape(3 * self.width, -1) for part in (input_grads, recurrent_grads)
        )
        embedding_grads = np.empty((self.width, *inputs.shape), state_grads.dtype)
        carry_grad = np.zeros_like(state_grads[0])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = activations.gates[step].reshape(gate_shape)
            total_grad = state_grads[step] + carry_grad
            skip_grad = total_grad * update
            candidate_grad = total_grad - skip_grad
            np.multiply(candidate_grad, 1 - candidate * candidate, out=input_grads[2])
            np.multiply(input_grads[2], reset, out=recurrent_grads[2])
            np.multiply(
                candidate_grad * update,
                activations.before[step] - candidate,
                out=input_grads[0],
            )
            np.multiply(
                recurrent_grads[2] * (1 - reset),
                activations.echoes[step].reshape(gate_shape)[2],
                out=input_grads[1],
            )
            recurrent_grads[:2] = input_grads[:2]
            gradient.from_input += stacked_input @ activations.embedded[step]
            gradient.from_state += stacked_recurrent @ activations.before[step].T
            gradient.gate_bias += stacked_input.sum(axis=1, keepdims=True)
            embedding_grads[:, step] = layers.from_input.T @ stacked_input
            carry_grad = (skip_grad + layers.from_state.T @ stacked_recurrent) * (
                inputs[step] != END
            ).astype(state_grads.dtype)
        units = inputs.ravel().astype(np.intp)
        for feature, feature_grads in enumerate(embedding_grads):
            gradient.embeddings[:, feature] = np.bincount(
                units, feature_grads.ravel(), len(gradient.embeddings)
            )


class Trainer:
    """Trains a copy of a network with Adam (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-6

    def __init__(self, network: Gru, learning_rate: float, window: int):
        self.network = Gru(
            network.width, network.class_bounds, network.parameters.copy()
        )
        self.learning_rate = learning_rate
        self.window = window
        self.mean, self.square = np.zeros((2, len(network.parameters)), np.float32)
        self.updates = self.units_seen = 0

    def learn(self, units: np.ndarray) -> None:
        """Train on every unit of a stream of complete documents. The last sequence is padded by wrapping around."""
        batch_size = max(1, min(WINDOW_UNITS, len(units) // MIN_UPDATES) // self.window)
        shape = (batch_size, math.ceil(len(units) / batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(units, 1), units)
        )
        state = np.zeros((self.network.width, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            window = slice(start, start + self.window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient)
        self.units_seen += len(units)

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self.mean += (1 - self.MEAN_DECAY) * (gradient - self.mean)
        self.square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self.square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self.updates) / (
            1 - self.MEAN_DECAY**self.updates
        )
        self.network.parameters[:] -= (
            self.learning_rate
            * bias_correction
            * self.mean
            / (np.sqrt(self.square) + self.EPSILON)
        )


def _parameter_shapes(
    width: int, class_bounds: np.ndarray
) -> dict[str, tuple[int, int]]:
    num_units = int(class_bounds[-1])
    num_classes = len(class_bounds) - 1
    return {
        "embeddings": (num_units, width),
        "from_input": (3 * width, width),
        "from_state": (3 * width, width),
        "gate_bias": (3 * width, 1),
        "class_weights": (num_classes, width),
        "class_bias": (num_classes, 1),
        "unit_weights": (num_units, width),
        "unit_bias": (num_units, 1),
    }


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
