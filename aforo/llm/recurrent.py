"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Windows are the columns of a ``[time, window]`` array of byte values, padded with ``PADDING``.
Both directions are computed together along an axis of length 2; the second runs in reverse.
"""

from dataclasses import dataclass

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_SATURATION_LIMIT = 40.0


@dataclass(frozen=True)
class ByteNetwork:
    inputs: np.ndarray  # [gate, direction and symbol, unit]: per-gate byte embeddings
    recurrent: np.ndarray  # [gate, direction, unit, unit]
    outputs: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label, 1]

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteNetwork":
        inputs = rng.normal(0, 0.3, (3, 2, PADDING + 1, hidden_size))
        # Vary the update gate bias so that units start with different memory timescales.
        # Padding saturates the gate, leaving the hidden state unchanged.
        inputs[_UPDATE] += np.linspace(-1, 3, hidden_size)
        inputs[_UPDATE, :, PADDING] = _SATURATION_LIMIT
        weights = (
            inputs.reshape(3, -1, hidden_size),
            rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)),
            rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size)),
            np.zeros((num_labels, 1)),
        )
        return cls(*(weight.astype(dtype) for weight in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape ``[time, label, window]``, zero at padding.

        This inlines ``_advance`` using in-place operations. The weights are halved up front, so
        tanh plus 1 gives twice the sigmoid activation of the update and reset gates.
        """
        seq_len, batch_size = windows.shape
        state = self._first_state(batch_size)
        inputs = self.inputs.copy()
        recurrent = self.recurrent / 2
        inputs[:_CANDIDATE] /= 2
        gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        sigmoid_gates, (update, reset, candidate) = gates[:_CANDIDATE], gates
        logits = np.empty((seq_len, 2, len(self.bias), batch_size), state.dtype)
        for symbols, step_logits in zip(_bidirectional_indices(windows), logits):
            inputs.take(symbols, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent, out=hidden_proj)
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            reset *= hidden_proj[_CANDIDATE]
            candidate += reset
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= update
            state *= 0.5
            state += candidate
            np.matmul(self.outputs, state.swapaxes(1, 2), out=step_logits)
        return self._probabilities(logits, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

        ``labels`` has one label per window, which applies to all of its bytes.
        """
        symbols = _bidirectional_indices(windows)
        history = [(self._first_state(windows.shape[1]), None, None)]
        for step_symbols in symbols:
            history.append(self._advance(history[-1][0], step_symbols))
        states = np.stack([state for state, _, _ in history])

        valid_mask = windows != PADDING
        grad_logits = self._probabilities(
            self.outputs @ states[1:].swapaxes(2, 3), windows
        )
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= int(valid_mask.sum())
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_direction_logits.swapaxes(2, 3) @ self.outputs

        grad_inputs = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            _, (update, reset, candidate), hidden_proj = history[step + 1]
            grad_state += grad_from_output[step]
            grad_gates = grad_inputs[step]
            grad_gates[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[step].swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        grad_outputs = (grad_direction_logits @ states[1:]).sum(axis=0)
        grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
        return (
            self._sum_by_symbol(grad_inputs, symbols),
            grad_recurrent,
            grad_outputs,
            grad_bias,
        )

    def _first_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)

    def _advance(
        self, state: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, the gate activations and the candidate's hidden projection."""
        gates = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[_UPDATE]
        next_state += candidate
        return next_state, gates, hidden_proj[_CANDIDATE]

    def _probabilities(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        scores = logits[:, 0] + logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _sum_by_symbol(self, grads: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        _, rows, units = self.inputs.shape
        indices = (
            symbols[..., None].astype(np.intp) * units + np.arange(units)
        ).ravel()
        sums = [
            np.bincount(indices, grads[:, gate].ravel(), rows * units)
            for gate in range(3)
        ]
        return np.reshape(sums, self.inputs.shape).astype(self.inputs.dtype)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` for each step and direction: ``[time, 2, window]``."""
    forward = np.ascontiguousarray(windows)
    return np.stack([forward, forward[::-1] + PADDING + 1], axis=1)
