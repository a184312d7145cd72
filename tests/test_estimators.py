"""The fits against plain loops and against series whose true parameters are known."""

import os
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import random_walk
from tickerloom.estimators import unit_root


@pytest.fixture(autouse=True)
def quiet_trial_steps():
    """Steps that a fit tries and rejects may overflow. Tasks do not warn of that either."""
    with np.errstate(all="ignore"):
        yield


def simulate_arma(seed: int, count: int, ar: float, ma: float = 0) -> np.ndarray:
    shocks = np.random.default_rng(seed).standard_normal(count)
    series = np.zeros(count)
    for t in range(1, count):
        series[t] = ar * series[t - 1] + shocks[t] + ma * shocks[t - 1]
    return series


def sample_prices(ticker: str) -> np.ndarray:
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.1/stock_prices.parquet"
    prices = (
        pq.read_table(path, filters=[("ticker", "=", ticker)])
        .sort_by("date")["adj_close"]
        .drop_null()
    )
    return np.array([float(price) for price in prices.to_pylist() if price > 0])


def simulate_garch_prices(
    seed: int, count: int, omega: float, alpha: float, beta: float
) -> np.ndarray:
    returns, variance = [], omega / (1 - alpha - beta)
    for shock in np.random.default_rng(seed).standard_normal(count):
        returns.append(shock * variance**0.5)
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    return 100 * np.cumprod(1 + np.array(returns) / 100)


def reference_garch(returns: np.ndarray, mu, omega, alpha, beta):
    """The log-likelihood and the next variance; the parameters may be arrays."""
    total = 0
    variance = omega + (alpha + beta) * returns.var()
    for value in returns:
        total = (
            total - (np.log(2 * np.pi * variance) + (value - mu) ** 2 / variance) / 2
        )
        variance = omega + alpha * (value - mu) ** 2 + beta * variance
    return total, variance


@pytest.mark.parametrize(
    "prices",
    [
        random_walk(6, 252),
        50 + simulate_arma(7, 252, 0.5),
        99 + np.cumsum(simulate_arma(8, 252, 0, 0.8)),
    ],
)
def test_dickey_fuller_matches_separate_regressions(prices):
    changes = np.diff(prices)

    def regress(lags: int, skipped: int):
        design = np.array(
            [[1, prices[t], *changes[t - lags : t]] for t in range(skipped, 251)]
        )
        slopes, (squares,), *_ = np.linalg.lstsq(design, changes[skipped:])
        spread = (
            squares / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return len(design) * np.log(squares) + 2 * lags, slopes[1] / spread**0.5

    lags = min(range(17), key=lambda k: regress(k, 16)[0])
    test = unit_root.dickey_fuller(prices[None])

    assert (test["lags"][0], test["adf_stat"][0]) == pytest.approx(
        (lags, regress(lags, lags)[1])
    )


def test_dickey_fuller_has_the_right_size_and_power():
    walks = unit_root.dickey_fuller(
        np.cumsum(np.random.default_rng(9).standard_normal((8000, 252)), axis=1)
    )
    reverting = unit_root.dickey_fuller(
        np.array([simulate_arma(seed, 252, 0.7) for seed in range(50)])
    )

    levels = [0.05, 0.5, 0.9]
    assert [(walks["p_value"] < level).mean() for level in levels] == pytest.approx(
        levels, abs=0.025
    )
    assert (reverting["p_value"] < 0.05).mean() > 0.95


def simulate_three_regimes(
    seed: int, spells: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    states = np.repeat(rng.permutation(spells) % 3, 30)
    means = np.array([[-1.0, 0.5, 0], [0, -1, 1], [1, 0.5, -0.5]])
    return states, means[states] + 0.7 * rng.standard_normal((len(states), 3))
