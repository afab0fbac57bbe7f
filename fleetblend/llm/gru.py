"""A bidirectional GRU (Cho et al., 2014) with attention pooling, including its backward pass.

Windows are processed in batches. ``inputs`` has shape (step, feature, window) and ``mask`` has shape
(step, window). Steps where ``mask`` is false leave the hidden state unchanged and get zero attention weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Time step order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class GruNetwork(NamedTuple):
    """Parameters or their gradients. The first three are per direction and stack update gate, reset gate, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> GruNetwork:
        """Initialize random weights, with update gates biased open so that individual words have a strong effect."""
        gate_bias = np.zeros((2, 3 * n_hidden, 1))
        gate_bias[:, :n_hidden] = 1
        parameters = (
            rng.normal(0, 0.5, (2, 3 * n_hidden, n_inputs)),
            rng.normal(0, 0.3 / n_hidden**0.5, (2, 3 * n_hidden, n_hidden)),
            gate_bias,
            np.zeros(2 * n_hidden),
            np.zeros(2 * n_hidden),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the logit for each window."""
        return (
            self.readout @ self._pool(self._states(inputs, mask), mask)[1] + self.bias
        )

    def gradient(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[GruNetwork, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the parameters and the inputs."""
        caches = ([], [])
        states = self._states(inputs, mask, caches)
        weights, pooled = self._pool(states, mask)
        d_logits = (sigmoid(self.readout @ pooled + self.bias) - labels) / len(labels)
        d_pooled = np.outer(self.readout, d_logits)
        d_scores = weights * ((states - pooled) * d_pooled).sum(axis=1)
        d_states = (
            weights[:, None] * d_pooled + d_scores[:, None] * self.attention[:, None]
        )

        grads = GruNetwork(*map(np.zeros_like, self))
        d_inputs = np.zeros_like(inputs)
        grads.attention[:] = np.einsum("thw,tw->h", states, d_scores)
        grads.readout[:], grads.bias[:] = pooled @ d_logits, d_logits.sum()
        for direction, (order, d_outputs) in enumerate(
            zip(_DIRECTIONS, np.split(d_states, 2, axis=1))
        ):
            d_inputs[order] += self._unwind(
                direction, caches[direction], d_outputs[order], grads
            )
        return grads, d_inputs

    def _states(
        self,
        inputs: np.ndarray,
        mask: np.ndarray,
        caches: tuple[list, list] | None = None,
    ) -> np.ndarray:
        n_hidden = self.from_state.shape[-1]
        states = np.empty((len(inputs), 2 * n_hidden, inputs.shape[-1]), inputs.dtype)
        for direction, (order, outputs) in enumerate(
            zip(_DIRECTIONS, np.split(states, 2, axis=1))
        ):
            state = np.zeros_like(outputs[0])
            for step in range(len(inputs))[order]:
                input_proj = (
                    self.from_input[direction] @ inputs[step]
                    + self.gate_bias[direction]
                )
                hidden_proj = self.from_state[direction] @ state
                gates = sigmoid(
                    input_proj[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden]
                )
                update = gates[:n_hidden] * mask[step]
                reset = gates[n_hidden:]
                candidate = np.tanh(
                    input_proj[2 * n_hidden :] + reset * hidden_proj[2 * n_hidden :]
                )
                if caches:
                    caches[direction].append(
                        (
                            inputs[step],
                            state,
                            hidden_proj[2 * n_hidden :],
                            update,
                            reset,
                            candidate,
                        )
                    )
                outputs[step] = state = state + update * (candidate - state)
        return states

    def _pool(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.where(mask, self.attention @ states, -np.inf)
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("thw,tw->hw", states, weights)

    def _unwind(
        self, direction: int, cache: list, d_outputs: np.ndarray, grads: GruNetwork
    ) -> np.ndarray:
        """Backpropagate through time for one direction, accumulating into ``grads``. Return the input gradients."""
        d_inputs, d_recurrent = [], 0
        for (x, prev_state, hidden_proj, update, reset, candidate), d_output in zip(
            cache[::-1], d_outputs[::-1]
        ):
            d_state = d_recurrent + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.vstack([d_update, d_reset, d_candidate])
            d_hidden_proj = np.vstack([d_update, d_reset, d_candidate * reset])
            grads.from_input[direction] += d_input_proj @ x.T
            grads.from_state[direction] += d_hidden_proj @ prev_state.T
            grads.gate_bias[direction] += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs.append(self.from_input[direction].T @ d_input_proj)
            d_recurrent = (
                d_state * (1 - update) + self.from_state[direction].T @ d_hidden_proj
            )
        return np.array(d_inputs[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5
