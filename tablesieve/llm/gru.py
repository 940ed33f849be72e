"""A bidirectional GRU for byte-level sequence labelling, trained with backpropagation through time.

Input bytes have shape (time, batch), so each NumPy call advances many sequences by one time step.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It saturates the update gate, leaving the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights or their gradients. Each byte's row in ``inputs`` fuses its embedding, projection and bias.

    Shapes: ``inputs`` (direction, gate, byte, unit), ``recurrent`` (direction, gate, unit, unit),
    ``outputs`` (direction, label, unit) and ``bias`` (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_labels: int, units: int, rng: np.random.Generator) -> "Network":
        inputs = rng.normal(0, 0.3, (2, 3, 256, units))
        # Spread the update gate biases so initial memory timescales range from a byte or two to a few words.
        inputs[:, _UPDATE] += np.linspace(-2, 3, units)
        inputs[:, _UPDATE, PAD] = 100
        recurrent, outputs = (
            rng.normal(0, units**-0.5, (2, *shape, units))
            for shape in ((3, units), (n_labels,))
        )
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(self, byte_ids: np.ndarray, context: int = 0) -> np.ndarray:
        """Return label probabilities of shape (time, label, batch), excluding ``context`` steps at each end."""
        length = len(byte_ids) - 2 * context
        logits = np.tile(self.bias, (length, 1, byte_ids.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for t, step in enumerate(
                self._run(direction, byte_ids[order][: context + length]), -context
            ):
                if t >= 0:
                    logits[order][t] += self.outputs[direction] @ step.state.T
        return _softmax(logits)

    def gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean cross-entropy of non-padding bytes against their sequence's label, and its gradients."""
        caches = [
            list(self._run(direction, byte_ids[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [
            np.stack([step.state for step in cache])[order]
            for cache, order in zip(caches, _DIRECTIONS, strict=True)
        ]
        grad_logits = _softmax(
            self.bias
            + sum(
                w @ h.swapaxes(1, 2) for w, h in zip(self.outputs, states, strict=True)
            )
        )
        batch_idx = np.arange(len(labels))
        loss_weights = ((byte_ids != PAD) / np.count_nonzero(byte_ids != PAD)).astype(
            grad_logits.dtype
        )
        loss = -float(
            (np.log(grad_logits[:, labels, batch_idx] + 1e-30) * loss_weights).sum()
        )
        grad_logits[:, labels, batch_idx] -= 1
        grad_logits *= loss_weights[:, None]

        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            upstream_grads = grad_logits.swapaxes(1, 2) @ self.outputs[direction]
            cell_grads = self._backpropagate(
                direction, byte_ids[order], caches[direction], upstream_grads[order]
            )
            direction_grads.append(
                (*cell_grads, (grad_logits @ states[direction]).sum(axis=0))
            )
        return loss, Network(
            *map(np.stack, zip(*direction_grads, strict=True)),
            grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _run(self, direction: int, byte_ids: np.ndarray) -> Iterator[_StepCache]:
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, with the inner factor of 1/2 folded into the weights.
        gate_scale = np.array([0.5, 0.5, 1], self.inputs.dtype)[:, None, None]
        inputs = self.inputs[direction] * gate_scale
        recurrent = self.recurrent[direction] * gate_scale
        state = np.zeros((byte_ids.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_bytes in byte_ids:
            gates = inputs.take(step_bytes, axis=1, mode="clip")
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield _StepCache(gates, hidden_proj[_CANDIDATE], state)

    def _backpropagate(
        self,
        direction: int,
        byte_ids: np.ndarray,
        cache: list[_StepCache],
        upstream_grads: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of ``inputs`` and ``recurrent`` for one direction."""
        prev_states = np.stack(
            [np.zeros_like(cache[0].state), *(step.state for step in cache[:-1])]
        )
        grad_inputs, grad_hidden_proj = np.empty(
            (2, 3, *prev_states.shape), prev_states.dtype
        )
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].swapaxes(1, 2)
        )
        grad_state = np.zeros_like(prev_states[0])
        for t in reversed(range(len(cache))):
            (update, reset, candidate), hidden_proj, _ = cache[t]
            grad_state = grad_state + upstream_grads[t]
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = (
                grad_state * (prev_states[t] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_inputs[:, t] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj[:, t] = grad_update, grad_reset, grad_candidate * reset
            grad_state = grad_state * update + (
                grad_hidden_proj[:, t] @ recurrent_transposed
            ).sum(axis=0)

        units = prev_states.shape[-1]
        flat_idx = (
            byte_ids.reshape(-1, 1).astype(np.int64) * units + np.arange(units)
        ).ravel()
        grad_by_byte = np.stack(
            [
                np.bincount(flat_idx, grad_gate.ravel(), 256 * units)
                for grad_gate in grad_inputs
            ]
        )
        return grad_by_byte.reshape(3, 256, units), prev_states.reshape(
            -1, units
        ).T @ grad_hidden_proj.reshape(3, -1, units)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train ``network`` in place with Adam, consuming one batch of bytes and labels per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches, strict=False), 1):
        for weights, gradient, m, v in zip(
            network,
            network.gradients(*batch)[1],
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
