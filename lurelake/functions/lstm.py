"""NumPy LSTM network that each forecasting task trains on its time series.

Two LSTM layers (Hochreiter and Schmidhuber, 1997), dropout after each, and one linear output,
trained on mean squared error with Adam (Kingma and Ba, 2015). Arrays have shape (time, unit,
sample), which keeps each gate contiguous within a time step.
"""

from __future__ import annotations

import numpy as np

LAYER_UNITS = (64, 32)
DROPOUT = 0.2
BATCH_SIZE = 16

# Adam hyperparameters: learning rate, moment decay rates, and epsilon to avoid division by zero.
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-7

_PREDICTION_BATCH = 128


class _LstmLayer:
    """A single LSTM layer with gates stacked in the order output, input, forget, candidate.

    ``weights`` multiplies the concatenated previous hidden state, input and constant 1 (for the
    bias). Buffers are reused, so returned arrays are only valid until the next pass.
    """

    def __init__(
        self, input_size: int, units: int, rng: np.random.Generator, dtype: type
    ):
        recurrent_weights = np.linalg.qr(rng.standard_normal((4 * units, units)))[0]
        input_weights = _glorot_uniform(rng, 4 * units, input_size)
        bias = np.repeat([0, 0, 1, 0], units)[:, None]
        self.units = units
        self.weights = np.hstack([recurrent_weights, input_weights, bias]).astype(dtype)
        self._arrays: dict[tuple, np.ndarray] = {}

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        steps, _, batch_size = inputs.shape
        units = self.units
        self.feed = concat_inputs = self._array(
            "feed", steps + 1, self.weights.shape[1], batch_size
        )
        self.gates = self._array("gates", steps, 4, units, batch_size)
        self.cells = cells = self._array("cells", steps + 1, units, batch_size)
        self.squashed = tanh_cells = self._array("squashed", steps, units, batch_size)
        concat_inputs[:-1, units:-1], concat_inputs[:, -1] = inputs, 1
        # Use one exp for all gates: sigmoid is 1 / (1 + exp(-x)), tanh is 2 / (1 + exp(-2x)) - 1.
        gate_scale = (
            np.repeat([1, 1, 1, 2], units)[:, None]
            .repeat(batch_size, 1)
            .astype(concat_inputs.dtype)
        )
        weights = self.weights * -gate_scale[:, :1]
        one = concat_inputs.dtype.type(1)
        with np.errstate(over="ignore"):
            for step, stacked_gates in enumerate(
                self.gates.reshape(steps, -1, batch_size)
            ):
                np.exp(weights.dot(concat_inputs[step]), out=stacked_gates)
                stacked_gates += one
                np.divide(gate_scale, stacked_gates, out=stacked_gates)
                gates, cell = self.gates[step], cells[step + 1]
                candidate = np.subtract(gates[3], one, out=gates[3])
                np.add(gates[1] * candidate, gates[2] * cells[step], out=cell)
                np.multiply(
                    gates[0],
                    np.tanh(cell, out=tanh_cells[step]),
                    out=concat_inputs[step + 1, :units],
                )
        return concat_inputs[1:, :units]

    def backward(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through the last forward pass and return the input and weight gradients."""
        steps, units, batch_size = grad_output.shape
        output_gate, input_gate, forget_gate, candidate = self.gates.swapaxes(0, 1)
        dh_dc = output_gate - self.feed[1:, :units] * self.squashed
        grad_gates = np.subtract(
            1, self.gates, out=self._array("slopes", *self.gates.shape)
        )
        grad_gates *= self.gates
        grad_gates[:, 0] *= self.squashed
        grad_gates[:, 1] *= candidate
        grad_gates[:, 2] *= self.cells[:-1]
        np.multiply(input_gate, 1 - np.square(candidate), out=grad_gates[:, 3])
        grad_stacked = grad_gates.reshape(steps, -1, batch_size)
        weights_t = np.ascontiguousarray(self.weights[:, :-1].T)
        grad_concat = self._array("to_feed", steps + 1, len(weights_t), batch_size)
        grad_cell = np.zeros((units, batch_size), grad_gates.dtype)
        for step in reversed(range(steps)):
            grad_output_gate = grad_gates[step, 0]
            grad_cell_gates = grad_gates[step, 1:]
            grad_hidden = grad_output[step] + grad_concat[step + 1, :units]
            grad_cell += grad_hidden * dh_dc[step]
            grad_output_gate *= grad_hidden
            grad_cell_gates *= grad_cell
            weights_t.dot(grad_stacked[step], out=grad_concat[step])
            grad_cell *= forget_gate[step]
        grad_weights = (
            self._by_unit("to_gates", grad_stacked)
            @ self._by_unit("fed", self.feed[:-1]).T
        )
        return grad_concat[:-1, units:], grad_weights

    def _by_unit(self, name: str, values: np.ndarray) -> np.ndarray:
        """Rearrange (time, unit, sample) values into shape (unit, time * sample)."""
        swapped = values.swapaxes(0, 1)
        buffer = self._array(name, *swapped.shape)
        buffer[:] = swapped
        return buffer.reshape(len(buffer), -1)

    def _array(self, name: str, *shape: int) -> np.ndarray:
        """Return a cached buffer, initially zeroed. Reallocating would cost as much as the math."""
        if (name, shape) not in self._arrays:
            self._arrays[name, shape] = np.zeros(shape, self.weights.dtype)
        return self._arrays[name, shape]


class LstmNetwork:
    """Predicts the next scaled volume from prior values. Training is deterministic given a seed."""

    def __init__(self, seed: int, dtype: type = np.float32):
        self.random = np.random.default_rng(seed)
        self.dtype = dtype
        sizes = zip((1, *LAYER_UNITS), LAYER_UNITS)
        self.layers = [
            _LstmLayer(input_size, units, self.random, dtype)
            for input_size, units in sizes
        ]
        self.head = _glorot_uniform(self.random, 1, LAYER_UNITS[-1])[0].astype(dtype)
        self.offset = np.zeros(1, dtype)
        self.parameters = [
            *(layer.weights for layer in self.layers),
            self.head,
            self.offset,
        ]

    def predict(self, sequences: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``sequences``."""
        starts = range(0, len(sequences), _PREDICTION_BATCH)
        batches = (sequences[start : start + _PREDICTION_BATCH] for start in starts)
        outputs = [
            self.head @ self._encode(batch, dropout=0)[0][-1] for batch in batches
        ]
        return (np.hstack(outputs) + self.offset).astype(np.float64)

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray, dropout: float = DROPOUT
    ) -> list[np.ndarray]:
        """Return the gradient of the mean squared error with respect to each of ``parameters``."""
        states, masks = self._encode(sequences, dropout)
        residuals = self.head @ states[-1] + self.offset - labels
        grad_predictions = (2 / len(labels) * residuals).astype(self.dtype)
        gradients = [states[-1] @ grad_predictions, grad_predictions.sum(keepdims=True)]
        grad_output = np.zeros((sequences.shape[1], *states[-1].shape), self.dtype)
        grad_output[-1] = np.outer(self.head, grad_predictions)
        for layer, mask in zip(reversed(self.layers), reversed(masks)):
            grad_output, grad_weights = layer.backward(grad_output * mask)
            gradients.insert(0, grad_weights)
        return gradients

    def fit(
        self, sequences: np.ndarray, labels: np.ndarray, epochs: int
    ) -> LstmNetwork:
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        split_indices = range(BATCH_SIZE, len(labels), BATCH_SIZE)
        permutations = (self.random.permutation(len(labels)) for _ in range(epochs))
        batches = (
            batch
            for indices in permutations
            for batch in np.split(indices, split_indices)
        )
        for step, batch in enumerate(batches, start=1):
            step_size = (
                LEARNING_RATE * (1 - ADAM_BETA2**step) ** 0.5 / (1 - ADAM_BETA1**step)
            )
            gradients = self.gradients(sequences[batch], labels[batch])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                self.parameters, gradients, moments
            ):
                exp_avg += (1 - ADAM_BETA1) * (gradient - exp_avg)
                exp_avg_sq += (1 - ADAM_BETA2) * (np.square(gradient) - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + EPSILON)
        # A spike in the last few batches biases every prediction high, and a long run of low values
        # biases them low. Correct this by setting the output bias to its least-squares solution.
        self.offset += (labels - self.predict(sequences)).mean()
        return self

    def _encode(self, sequences: np.ndarray, dropout: float) -> tuple[np.ndarray, list]:
        """Return the top layer's final hidden state and each layer's dropout mask."""
        states, masks = sequences.T[:, None, :], []
        for layer in self.layers:
            states = layer.forward(states)
            if layer is self.layers[-1]:
                states = states[-1:]
            keep_mask = (
                self.random.random(states.shape, self.dtype) >= dropout
                if dropout
                else True
            )
            masks.append(keep_mask * self.dtype(1 / (1 - dropout)))
            states = states * masks[-1]
        return states, masks


def _glorot_uniform(rng: np.random.Generator, fan_out: int, fan_in: int) -> np.ndarray:
    limit = np.sqrt(6 / (fan_out + fan_in))
    return rng.uniform(-limit, limit, (fan_out, fan_in))
