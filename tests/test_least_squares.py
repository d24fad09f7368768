from types import SimpleNamespace
from unittest.mock import patch

import numpy as np

from cinelake.operators.least_squares import ALSHalfStep


def test_solves_dual_system_when_fewer_ratings_than_factors():
    features = np.random.default_rng(0).normal(size=(2, 100))
    ratings = np.array([1.0, -2])
    block = SimpleNamespace(
        entries=SimpleNamespace(columns=np.arange(2), means=ratings),
        own={"profile": np.zeros((1, 2))}.get,
        other={"profile": np.zeros((2, 2)), "features": features}.get,
    )
    with patch("numpy.linalg.solve", wraps=np.linalg.solve) as solve:
        (actual,) = ALSHalfStep(0, 100, 0.2).fit(
            block, np.array([0]), np.array([[0, 1]])
        )
    assert solve.call_args.args[0].shape == (1, 2, 2)
    expected = np.linalg.solve(
        features.T @ features + 0.4 * np.eye(100), features.T @ ratings
    )
    np.testing.assert_allclose(actual[2:], expected, atol=1e-12)
