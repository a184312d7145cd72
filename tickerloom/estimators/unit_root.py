"""The augmented Dickey-Fuller test with a constant (Said and Dickey 1984)."""

import math
from statistics import NormalDist

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval

from tickerloom.estimators.arima import first_order_forecast

SIGNIFICANCE = 0.05

# MacKinnon (1994) approximation (constant, no trend): the normal quantile of the p-value is a polynomial in the
# test statistic, with separate coefficients below and above SWITCH. Valid from LOWEST to HIGHEST.
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
SWITCH, LOWEST, HIGHEST = -1.61, -18.83, 2.74


def _qr_r_factor(prices: np.ndarray, lags: int) -> np.ndarray:
    """Return the QR factor R of the unit-norm columns [constant, lagged price, lagged differences, difference]."""
    diffs = sliding_window_view(np.diff(prices), lags + 1, axis=1)[:, :, ::-1]
    lagged_prices = (prices[:, lags:-1] - prices[:, -1:])[:, :, None]
    columns = np.concatenate(
        [np.ones_like(lagged_prices), lagged_prices, diffs[:, :, 1:], diffs[:, :, :1]],
        axis=2,
    )
    norms = np.linalg.norm(columns, axis=1, keepdims=True)
    return np.linalg.qr(columns / np.where(norms > 0, norms, 1), mode="r")


def dickey_fuller(prices: np.ndarray) -> dict[str, np.ndarray]:
    """Return the AIC-selected lag order, ADF statistic and p-value per row, or NaN for a degenerate regression."""
    num_diffs = prices.shape[1] - 1
    max_lags = math.ceil(12 * (prices.shape[1] / 100) ** 0.25)
    r_factor = _qr_r_factor(prices, max_lags)
    is_full_rank = np.abs(np.diagonal(r_factor, axis1=1, axis2=2)).min(1) > 1e-9

    # The models are nested, so one decomposition gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_factor[:, ::-1, -1] ** 2, axis=1)[:, ::-1][:, 2:]
    aic = (num_diffs - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    best_lags = np.where(is_full_rank, aic.argmin(1), np.nan)

    statistic = np.full(len(prices), np.nan)
    for lags in np.unique(best_lags[is_full_rank]).astype(int):
        refit_r = _qr_r_factor(prices[best_lags == lags], lags)
        weights = np.linalg.inv(refit_r[:, :-1, :-1])[:, 1]
        residual_std = np.abs(refit_r[:, -1, -1]) / math.sqrt(num_diffs - 2 * lags - 2)
        statistic[best_lags == lags] = (weights * refit_r[:, :-1, -1]).sum(1) / (
            residual_std * np.linalg.norm(weights, axis=1)
        )

    clipped = np.clip(statistic, LOWEST, HIGHEST)
    quantiles = np.where(
        clipped <= SWITCH,
        polyval(clipped, SMALL_P_COEFFICIENTS),
        polyval(clipped, LARGE_P_COEFFICIENTS),
    )
    return {
        "lags": best_lags,
        "adf_stat": statistic,
        "p_value": np.array([NormalDist().cdf(z) for z in quantiles]),
    }


def forecast_with_unit_root_test(
    prices: np.ndarray, horizon: int
) -> dict[str, np.ndarray]:
    """Forecast each row with ARIMA(1, d, 0), differencing unless the ADF test indicates stationarity."""
    is_stationary = dickey_fuller(prices)["p_value"] < SIGNIFICANCE
    return {"forecast": first_order_forecast(prices, ~is_stationary, horizon)}
