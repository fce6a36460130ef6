"""A small bidirectional GRU with attention pooling, in numpy.

It reads windows of feature vectors, shape (windows, steps, features), with a mask of
the steps that hold a word, and gives each window the probability of class 1.
"""

from __future__ import annotations

import numpy as np

# Windows scored together; few enough for the processor's cache.
CHUNK = 512


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentiveGru:
    def __init__(self, features: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        # For each direction input, recurrent and bias weights of the update gate, the
        # reset gate and the candidate; then the attention and the output layer.
        self.params = {
            f"{kind}{way}": value
            for way in "fb"
            for kind, value in (
                ("w", weights(features, 3 * hidden)),
                ("u", weights(hidden, 3 * hidden)),
                ("c", np.zeros(3 * hidden, np.float32)),
            )
        } | {
            "attend": weights(2 * hidden, 2 * hidden),
            "focus": weights(2 * hidden, 1),
            "out": weights(2 * hidden, 1),
            "bias": np.zeros(1, np.float32),
        }

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, tape: list | None) -> np.ndarray:
        """States after each step, read forwards ("f") or backwards ("b")."""
        p, n = self.params, self.hidden
        inputs = x @ p["w" + way] + p["c" + way]
        states = np.empty((*x.shape[:2], n), np.float32)
        state = np.zeros((len(x), n), np.float32)
        steps = range(x.shape[1])
        for t in steps if way == "f" else reversed(steps):
            recurrent = state @ p["u" + way]
            gates = sigmoid(inputs[:, t, : 2 * n] + recurrent[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(inputs[:, t, 2 * n :] + reset * recurrent[:, 2 * n :])
            # A step without a word leaves the state as it is.
            keep = np.where(mask[:, t, None], keep, 1)
            if tape is not None:
                tape.append((t, state, keep, reset, candidate, recurrent[:, 2 * n :]))
            state = candidate + keep * (state - candidate)
            states[:, t] = state
        return states

    def _forward(self, x: np.ndarray, mask: np.ndarray, tapes: dict | None = None) -> tuple:
        p = self.params
        ways = [self._run(x, mask, way, None if tapes is None else tapes[way]) for way in "fb"]
        states = np.concatenate(ways, axis=2)
        looks = np.tanh(states @ p["attend"])
        weight = np.where(mask, (looks @ p["focus"])[..., 0], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, states)
        return states, looks, weight, pooled, sigmoid(pooled @ p["out"] + p["bias"])[:, 0]

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        parts = range(0, len(x), CHUNK)
        return np.concatenate(
            [np.zeros(0, np.float32)]
            + [self._forward(x[i : i + CHUNK], mask[i : i + CHUNK])[-1] for i in parts]
        )

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy."""
        p, n = self.params, self.hidden
        tapes: dict = {"f": [], "b": []}
        states, looks, weight, pooled, scores = self._forward(x, mask, tapes)
        error = ((scores - labels) / len(labels)).astype(np.float32)[:, None]
        found = {"out": pooled.T @ error, "bias": error.sum(axis=0)}
        d_pooled = error @ p["out"].T
        d_weight = np.einsum("bh,bth->bt", d_pooled, states)
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        d_looks = d_focus[..., None] * p["focus"][:, 0] * (1 - looks**2)
        found["focus"] = np.einsum("bth,bt->h", looks, d_focus)[:, None]
        found["attend"] = np.einsum("bth,btk->hk", states, d_looks)
        d_states = weight[..., None] * d_pooled[:, None] + d_looks @ p["attend"].T
        for way, part in (("f", d_states[..., :n]), ("b", d_states[..., n:])):
            found |= self._back(x, way, tapes[way], part)
        return found

    def _back(self, x: np.ndarray, way: str, tape: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.params, self.hidden
        d_inputs = np.zeros((*x.shape[:2], 3 * n), np.float32)
        d_u = np.zeros_like(p["u" + way])
        d_state = np.zeros((len(x), n), np.float32)
        for t, before, keep, reset, candidate, recurrent in reversed(tape):
            d_state = d_state + d_states[:, t]
            d_candidate = d_state * (1 - keep) * (1 - candidate**2)
            d_keep = d_state * (before - candidate) * keep * (1 - keep)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_inputs[:, t] = np.concatenate([d_keep, d_reset, d_candidate], axis=1)
            d_recurrent = np.concatenate([d_keep, d_reset, d_candidate * reset], axis=1)
            d_u += before.T @ d_recurrent
            d_state = d_state * keep + d_recurrent @ p["u" + way].T
        return {
            "w" + way: np.einsum("btf,btk->fk", x, d_inputs),
            "u" + way: d_u,
            "c" + way: d_inputs.sum(axis=(0, 1)),
        }

    def fit(
        self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, epochs: int, rate: float, seed: int
    ) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                for name, slope in self.gradients(x[rows], mask[rows], labels[rows]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope**2
                    size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                    self.params[name] = self.params[name] - np.float32(rate) * (
                        mean[name] / (1 - 0.9**step) / size
                    )
