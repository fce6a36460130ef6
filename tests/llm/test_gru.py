"""The recurrent network's gradients against differences of its loss."""

from __future__ import annotations

import numpy as np

from hackney.llm.gru import AttentiveGru


def test_gradients_match_the_slope_of_the_loss():
    rng = np.random.default_rng(4)
    network = AttentiveGru(features=3, hidden=4, seed=1)
    network.params = {name: value.astype(np.float64) for name, value in network.params.items()}
    x = rng.standard_normal((6, 5, 3))
    # Windows of one to five words.
    mask = np.arange(5) < np.array([1, 2, 3, 4, 5, 5])[:, None]
    labels = np.array([0, 1, 0, 1, 1, 0], float)

    def loss() -> float:
        scores = network._forward(x, mask)[-1]
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    found = network.gradients(x, mask, labels)
    assert found.keys() == network.params.keys()
    # States are kept in single precision, which bounds how exact a difference is.
    step = 1e-2
    for name, value in network.params.items():
        slopes = np.zeros_like(value)
        for at in np.ndindex(value.shape):
            kept = value[at]
            value[at] = kept + step
            above = loss()
            value[at] = kept - step
            slopes[at] = (above - loss()) / (2 * step)
            value[at] = kept
        np.testing.assert_allclose(found[name].reshape(value.shape), slopes, atol=2e-4, err_msg=name)
