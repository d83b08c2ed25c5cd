"""A bidirectional LSTM in NumPy for batches of variable-length sequences.

Sequences are packed without padding. They are sorted by descending length, so the sequences active
at any time step form a prefix of the batch. Both directions are computed together at each step.
"""

from collections.abc import MutableMapping

import numpy as np

from wellbook.llm import arrays
from wellbook.llm.logistic import sigmoid

Parameters = MutableMapping[str, np.ndarray]


def init_lstm_parameters(
    inputs: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise the input, forget, output and candidate gate weights for both directions."""
    bias = np.zeros((2, 1, 4 * hidden_size))
    bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "input": rng.normal(0, inputs**-0.5, (2, inputs, 4 * hidden_size)),
        "recurrent": rng.normal(
            0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "gate_bias": bias,
    }


class LstmPass:
    """One forward pass. ``outputs`` concatenates each element's forward and backward states."""

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = order[arrays.concat_ranges(0, batch_sizes)]
        time_steps = arrays.lengths_to_segment_ids(batch_sizes)
        offsets = arrays.lengths_to_offsets(lengths)
        step_offsets = arrays.lengths_to_offsets(batch_sizes).tolist()
        self._rows = np.stack(
            [
                offsets[sequence_ids] + time_steps,
                offsets[sequence_ids + 1] - 1 - time_steps,
            ]
        )
        self._steps = [
            slice(start, stop) for start, stop in zip(step_offsets, step_offsets[1:])
        ]
        self._parameters, self._inputs = parameters, inputs[self._rows]

        hidden_size = parameters["recurrent"].shape[1]
        self._gates = self._inputs @ parameters["input"] + parameters["gate_bias"]
        self._states, self._cells = np.zeros(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )
        for t, step in enumerate(self._steps):
            gates = self._gates[:, step]
            gates += self._before(self._states, t) @ parameters["recurrent"]
            gates[..., :-hidden_size] = sigmoid(gates[..., :-hidden_size])
            gates[..., -hidden_size:] = np.tanh(gates[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            self._cells[:, step] = (
                forget_gate * self._before(self._cells, t) + input_gate * candidate
            )
            self._states[:, step] = output_gate * np.tanh(self._cells[:, step])
        self.outputs = np.hstack(self._in_input_order(self._states))

    def backward(self, d_outputs: np.ndarray) -> tuple[np.ndarray, Parameters]:
        """Backpropagate the output gradient and return the input and parameter gradients."""
        d_states = np.stack(
            [
                d_direction[rows]
                for d_direction, rows in zip(np.hsplit(d_outputs, 2), self._rows)
            ]
        )
        d_cells = np.zeros_like(d_states)
        d_gates = np.zeros_like(self._gates)
        recurrent = self._parameters["recurrent"]
        d_recurrent = np.zeros_like(recurrent)
        for t, step in reversed(list(enumerate(self._steps))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            tanh_cell = np.tanh(self._cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_gradients = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * self._before(self._cells, t) * forget_gate * (1 - forget_gate),
                d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[:, step] = d_step = np.concatenate(gate_gradients, axis=-1)
            d_recurrent += self._before(self._states, t).swapaxes(1, 2) @ d_step
            self._before(d_states, t)[:] += d_step @ recurrent.swapaxes(1, 2)
            self._before(d_cells, t)[:] += d_cell * forget_gate
        d_inputs = d_gates @ self._parameters["input"].swapaxes(1, 2)
        return self._in_input_order(d_inputs).sum(axis=0), {
            "input": self._inputs.swapaxes(1, 2) @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
        }

    def _before(self, values: np.ndarray, t: int) -> np.ndarray:
        """Return a view of the previous step's values for the sequences active at step ``t``."""
        step = self._steps[t]
        if t == 0:
            return np.zeros_like(values[:, step])
        return values[:, self._steps[t - 1]][:, : step.stop - step.start]

    def _in_input_order(self, values: np.ndarray) -> np.ndarray:
        ordered = np.empty_like(values)
        ordered[[[0], [1]], self._rows] = values
        return ordered


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters, self._steps = parameters, 0
        self._moments = {
            k: np.zeros((2, *v.shape), v.dtype) for k, v in parameters.items()
        }

    def step(self, gradients: Parameters, rate: float) -> None:
        """Apply one bias-corrected update with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
