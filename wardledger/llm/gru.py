"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Equal-length sequences are processed as a batch. Internal arrays keep the batch on the last axis so that
each gate is a contiguous block, and both directions are stacked and computed together.
"""

from dataclasses import dataclass, field

import numpy as np

from wardledger.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Gate rows are ordered: update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_dim, input_dim),
        "recurrent": (2, 3 * hidden_dim, hidden_dim),
        "attention": (2 * hidden_dim,),
        "output": (2 * hidden_dim,),
    }
    weights = {
        name: rng.normal(0, 0.5 * shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` of shape (steps, batch, features), with the output in ``logits``.

    ``mask`` has shape (steps, batch) and is false for padding. The activations that `gradients` needs
    are cached only when ``for_training`` is set.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        seq_len, batch_size, _ = inputs.shape
        hidden_dim = weights["recurrent"].shape[-1]
        self._weights, self._tape = weights, []
        state = np.zeros((2, hidden_dim, batch_size), inputs.dtype)
        self._states = np.empty((seq_len, 2 * hidden_dim, batch_size), inputs.dtype)
        for step in range(seq_len):
            x_t = inputs[[step, -1 - step]]
            x_proj = weights["input"] @ x_t.transpose(0, 2, 1)
            x_proj += weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-hidden_dim] + h_proj[:, :-hidden_dim])
            update = gates[:, :hidden_dim]
            reset = gates[:, hidden_dim:]
            cand_proj = h_proj[:, -hidden_dim:]
            candidate = np.tanh(x_proj[:, -hidden_dim:] + reset * cand_proj)
            if for_training:
                self._tape.append((x_t, state, update, reset, cand_proj, candidate))
            state = state + update * (candidate - state)
            self._states[step, :hidden_dim], self._states[-1 - step, hidden_dim:] = (
                state
            )

        scores = np.where(mask, weights["attention"] @ self._states, -1e9)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_dim = self._weights["recurrent"].shape[-1]
        d_step_logits = d_logits * self._attention
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output"] += (self._states @ d_step_logits[:, :, None]).sum(axis=(0, 2))
        grads["attention"] += (self._states @ d_scores[:, :, None]).sum(axis=(0, 2))
        grads["output_bias"] += d_logits.sum()

        d_inputs = np.zeros(
            (len(self._tape), *self._tape[0][0].shape[1:]), self._states.dtype
        )
        d_state = 0
        for step, (x_t, state, update, reset, cand_proj, candidate) in reversed(
            list(enumerate(self._tape))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_dim], d_states[-1 - step, hidden_dim:]]
            )
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * cand_proj * reset * (1 - reset)
            d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            grads["input"] += d_x_proj @ x_t
            grads["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_h_proj @ state.transpose(0, 2, 1)
            d_forward, d_backward = d_x_proj.transpose(0, 2, 1) @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"].transpose(0, 2, 1) @ d_h_proj
            )
        return grads, d_inputs


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one update, using a separate learning rate for each weight array."""
        self.steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
            self.moments[name] = exp_avg, exp_avg_sq
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self.steps)) + 1e-4
            self.weights[name] -= (
                learning_rates[name] / (1 - 0.9**self.steps) * exp_avg / denom
            )
