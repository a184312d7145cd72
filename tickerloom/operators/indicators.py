"""Technical indicators over ``series.prepare_price_bars``, implemented as built-in window expressions.

An indicator is a list of steps. Each step maps column names to SQL expressions and may reference
columns from earlier steps. ``with_indicators`` merges several indicators step by step, so they share
window passes and reuse the single shuffle from ``prepare_price_bars``.

Windows end at the current bar and return null until they are full. Rolling sums are differences of
two cumulative sums, because Spark rescans a sliding frame for every row. This keeps the cost
independent of the window length.
"""

import math
from collections import ChainMap
from collections.abc import Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame

from tickerloom.functions.numeric import EPSILON, SESSIONS_PER_YEAR, TICKS_PER_UNIT
from tickerloom.schemas import PRICE

Indicator = list[dict[str, str]]

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
CUMULATIVE_WINDOW = f"{TICKER_WINDOW} ROWS UNBOUNDED PRECEDING"

TREND_LENGTHS = (10, 20, 50, 200)
RETURN_LAGS = (5, 10, 21)
VOLATILITY_LENGTHS = (10, 21, 63)


def combine_indicators(*indicators: Indicator) -> Indicator:
    """Merge indicators into one whose n-th step combines the n-th step of each input."""
    return [dict(ChainMap(*steps)) for steps in zip_longest(*indicators, fillvalue={})]


def defer_indicators(*indicators: Indicator) -> Indicator:
    """Combine indicators and delay them by one step relative to those they are computed with."""
    return [{}, *combine_indicators(*indicators)]


def with_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add the indicator columns, including intermediates. Spark prunes any that are unused."""
    for step in combine_indicators(*indicators):
        redefined = [name for name in bars.columns if name in step]
        passthrough = f"* EXCEPT ({', '.join(redefined)})" if redefined else "*"
        bars = bars.selectExpr(
            passthrough, *(f"{expr} AS {name}" for name, expr in step.items())
        )
    return bars


def _lag(expr: str, offset: int = 1) -> str:
    return f"lag({expr}, {offset}) OVER ({TICKER_WINDOW})"


def _rolling_sums(name: str, terms: Sequence[str], lengths: Sequence[int]) -> Indicator:
    """Define ``<name>_N``, the sum of all ``terms`` over the last N bars, allowing partial windows."""
    totals = {
        f"{name}_total{index}": f"sum({term}) OVER ({CUMULATIVE_WINDOW})"
        for index, term in enumerate(terms)
    }
    sums = {
        f"{name}_{n}": " + ".join(
            f"({t} - lag({t}, {n}, 0) OVER ({TICKER_WINDOW}))" for t in totals
        )
        for n in lengths
    }
    return [totals, sums]


def _split_double(expr: str, *scales: float) -> list[str]:
    """Split a double into additive terms: multiples of decreasing powers of two, plus a remainder.

    Cumulative sums of these multiples are exact, so an outlier does not reduce precision in later windows.
    """
    rounded = ["0", *(f"rint({expr} / {scale}D) * {scale}D" for scale in scales), expr]
    return [f"{finer} - {coarser}" for coarser, finer in pairwise(rounded)]


def moving_averages(*lengths: int) -> Indicator:
    """Define ``sma_N`` and a comparable ``price``. Equal means produce identical doubles."""
    means = {
        f"sma_{n}": f"if(bar >= {n}, (sum_{n} div {n} + sum_{n} % {n} / {n}) / {TICKS_PER_UNIT}, NULL)"
        for n in lengths
    }
    return [
        *_rolling_sums("sum", ["ticks"], lengths),
        {"price": f"ticks / {TICKS_PER_UNIT}", **means},
    ]


def trend(lengths: tuple[int, ...] = TREND_LENGTHS) -> Indicator:
    """Define SMAs, the price's relative distance from each, and flags set to 1 when an SMA exceeds the next longer."""
    distances = {f"ratio_sma{n}": f"price / (sma_{n} + {EPSILON}) - 1" for n in lengths}
    cross_flags = {
        f"sma_{a}_{b}_cross": f"if(sma_{a} > sma_{b}, 1, 0)"
        for a, b in pairwise(lengths)
    }
    return [*moving_averages(*lengths), distances | cross_flags]


def returns(*lags: int) -> Indicator:
    """Define ``returns_Kd``, the simple return over K bars."""
    return [
        {f"ticks_{k}_ago": _lag("ticks", k) for k in lags},
        {f"returns_{k}d": f"(ticks - ticks_{k}_ago) / ticks_{k}_ago" for k in lags},
    ]


def volatility(*lengths: int) -> Indicator:
    """Define ``volatility_Nd``, the annualised sample standard deviation of N daily returns.

    ``vol_ratio`` is the volatility of the shortest window divided by that of the longest.
    """
    ret = "coalesce(returns_1d, 0)"

    def annualised_volatility(n: int) -> str:
        sum_sq_dev = (
            f"(squared_returns_{n} - summed_returns_{n} * summed_returns_{n} / {n})"
        )
        clamped_sum_sq_dev = (
            f"if({sum_sq_dev} > 1e-14 * squared_returns_{n}, {sum_sq_dev}, 0)"
        )
        return f"if(bar > {n}, sqrt({clamped_sum_sq_dev} / {n - 1} * {SESSIONS_PER_YEAR}), NULL)"

    return [
        *combine_indicators(
            _rolling_sums("summed_returns", _split_double(ret, 2**15, 2**-25), lengths),
            _rolling_sums(
                "squared_returns",
                _split_double(f"{ret} * {ret}", 2**55, 2**15, 2**-25),
                lengths,
            ),
        ),
        {f"volatility_{n}d": annualised_volatility(n) for n in lengths},
        {
            "vol_ratio": f"volatility_{min(lengths)}d / (volatility_{max(lengths)}d + {EPSILON})"
        },
    ]


def volume_ratio(length: int = 20) -> Indicator:
    """Define ``volume_ratio``, volume divided by its moving average; null if the window has a null volume."""
    totals, sums = _rolling_sums(
        "volume", _split_double("coalesce(volume, 0)", 2**30), [length]
    )
    ratio = f"volume / (volume_{length} / {length} + {EPSILON})"
    return [
        totals
        | {
            "has_volumes": f"bar - max(if(volume IS NULL, bar, 0)) OVER ({CUMULATIVE_WINDOW}) >= {length}"
        },
        sums,
        {"volume_ratio": f"if(has_volumes, {ratio}, NULL)"},
    ]


def rsi(length: int = 14, min_periods: int = 7) -> Indicator:
    """Define ``rsi`` from simple averages of gains and losses, and ``rsi_early``, which allows a partial window.

    ``gains`` and ``losses`` are exact sums in ticks. ``strength``, the ratio of the averages, is
    monotonic with RSI and still distinguishes values when RSI is near 100.
    """
    min_periods = min(min_periods, length)

    def mean_expr(prefix: str) -> str:
        return f"if(bar >= {min_periods}, {prefix}_{length} / (least(bar, {length}) * {TICKS_PER_UNIT}), NULL)"

    def rsi_expr(strength_col: str, first_bar: int) -> str:
        return f"if(bar >= {first_bar}, 100 - 100 / (1 + {strength_col}), NULL)"

    return [
        *combine_indicators(
            _rolling_sums("gains", ["greatest(change, 0)"], [length]),
            _rolling_sums("losses", ["greatest(-change, 0)"], [length]),
        ),
        {
            "gains": f"gains_{length}",
            "losses": f"losses_{length}",
            "avg_gain": mean_expr("gains"),
            "avg_loss": mean_expr("losses"),
            "strength": f"{mean_expr('gains')} / ({mean_expr('losses')} + {EPSILON})",
        },
        {"strength_prev": _lag("strength")},
        {
            "rsi_early": rsi_expr("strength", min_periods),
            "rsi": rsi_expr("strength", length),
            "rsi_prev": rsi_expr("strength_prev", length + 1),
        },
    ]


def bollinger_bands(
    length: int = 20, num_std: float = 2, width_lag: int = 5
) -> Indicator:
    """Define Bollinger Bands using the sample (``bb_*``) and population (``pop_*``) standard deviation.

    Variance is computed from exact sums, so constant windows have zero width and equal windows have equal widths.
    """
    sma_col = f"sma_{length}"
    sum_col = f"sum_{length}"
    variance_numerator = f"double({length} * squares_{length} - cast({sum_col} AS decimal(18, 0)) * {sum_col})"
    stddev = f"sqrt({variance_numerator} / {length * (length - 1)}) / {TICKS_PER_UNIT}"
    half_band = [
        *_rolling_sums("squares", ["cast(ticks AS decimal(15, 0)) * ticks"], [length]),
        {"half_band": f"if(bar >= {length}, {num_std} * {stddev}, NULL)"},
    ]
    price_minus_sma = f"({length} * ticks - {sum_col}) / {length * TICKS_PER_UNIT}"
    population_factor = f"sqrt({length - 1} / {length})"
    width = f"2 * half_band / ({sma_col} + {EPSILON})"
    return [
        *combine_indicators(moving_averages(length), half_band),
        {
            "bb_middle": sma_col,
            "bb_upper": f"{sma_col} + half_band",
            "bb_lower": f"{sma_col} - half_band",
            "pop_upper": f"{sma_col} + half_band * {population_factor}",
            "pop_lower": f"{sma_col} - half_band * {population_factor}",
            "bb_pct": f"({price_minus_sma} + half_band) / (2 * half_band + {EPSILON})",
            "bb_width": width,
            "bb_width_prev": _lag(width, width_lag),
        },
    ]


def _decay_factor(span: int, num_bars: str | int = 1) -> str:
    """Return SQL for the fraction of its EMA weight that an input retains after ``num_bars`` bars."""
    return f"exp(({num_bars}) * {math.log((span - 1) / (span + 1))}D)"


def _decayed_sum(name: str, source: str, span: int) -> Indicator:
    """Define column ``name`` by the recurrence y = decay * (previous y + ``source``), starting from 0.

    Dividing by decay^position turns the recurrence into a cumulative sum. That factor would overflow
    on a long series, so the sum restarts in blocks, each carrying over the previous block's final value.
    An input decays by 25 to 250 orders of magnitude per block: within a double's range but beyond its
    precision, so one block of carry is enough. Similar spans get the same block size and share a sort.
    """
    max_block_size = 250 / math.log10((span + 1) / (span - 1))
    block_size = 2 * 10 ** math.floor(math.log10(max_block_size / 2))
    weight = _decay_factor(span, f"(bar - 1) % {block_size}")
    block_window = f"PARTITION BY ticker, (bar - 1) div {block_size} ORDER BY date ROWS UNBOUNDED PRECEDING"
    preceding_window = (
        f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prev_block_sum = f"last(if(bar % {block_size} = 0, {name}_scaled, NULL), true) OVER ({preceding_window})"
    return [
        {f"{name}_scaled": f"sum(({source}) / {weight}) OVER ({block_window})"},
        {
            f"{name}_carry": f"coalesce({prev_block_sum}, 0) * {_decay_factor(span, block_size)}"
        },
        {name: f"({name}_scaled + {name}_carry) * {weight} * {_decay_factor(span)}"},
    ]


def _ema_gaps(*spans: int) -> Indicator:
    """Define ``gap_N``, the price minus its recursive EMA(N).

    It is computed as a decayed sum of price changes, so precision does not depend on the price level
    and a constant series gives exactly 0.
    """
    return combine_indicators(
        *(
            _decayed_sum(f"gap_{span}", f"coalesce(change, 0) / {TICKS_PER_UNIT}", span)
            for span in spans
        )
    )


def ema(*spans: int) -> Indicator:
    """Define ``ema_N``, seeded with the first price and using the smoothing factor 2 / (N + 1)."""
    return [
        *_ema_gaps(*spans),
        {f"ema_{span}": f"ticks / {TICKS_PER_UNIT} - gap_{span}" for span in spans},
    ]


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define the fast and slow ``ema``, the MACD line, the signal line and the histogram."""

    def smoothed_gap(span: int) -> str:
        """Return EMA(signal) of gap_span using partial fractions, avoiding a second pass. The spans must differ."""
        return f"{span - 1} / {span - signal} * (gap_{span} - gap_{signal})"

    steps = combine_indicators(ema(fast, slow), _ema_gaps(signal))
    macd_line = f"gap_{slow} - gap_{fast}"
    if signal in (fast, slow):
        steps = [*steps, *_decayed_sum("line_sum", macd_line, signal)]
        signal_line = f"line_sum * 2 / {signal - 1}"
    else:
        signal_line = f"{smoothed_gap(slow)} - {smoothed_gap(fast)}"
    histogram = f"({macd_line}) - ({signal_line})"
    columns = {
        "macd_line": macd_line,
        "macd_signal": signal_line,
        "macd_hist": histogram,
    }
    return [*steps, columns | {"macd_hist_prev": _lag(histogram)}]


def adjusted_macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define ``ema_N_adj`` and ``macd_hist_adj`` using adjusted EMAs (weighted means of all inputs to date).

    The recursive EMA leaves a weight of decay^bar on the first input; the adjusted EMA spreads it over all inputs.
    """

    def adjusted_gap(span: int) -> str:
        return f"(gap_{span} - {_decay_factor(span, 'bar')} * total_change) / (1 - {_decay_factor(span, 'bar')})"

    total_change = {
        "total_change": f"(ticks - first(ticks) OVER ({CUMULATIVE_WINDOW})) / {TICKS_PER_UNIT}"
    }
    signal_line = (
        f"line_sum_adj * 2 / {signal - 1} / (1 - {_decay_factor(signal, 'bar')})"
    )
    return [
        *combine_indicators(_ema_gaps(fast, slow), defer_indicators([total_change])),
        {
            **{
                f"ema_{span}_adj": f"ticks / {TICKS_PER_UNIT} - {adjusted_gap(span)}"
                for span in (fast, slow)
            },
            "macd_line_adj": f"{adjusted_gap(slow)} - {adjusted_gap(fast)}",
        },
        *_decayed_sum("line_sum_adj", "macd_line_adj", signal),
        {"macd_hist_adj": f"macd_line_adj - {signal_line}"},
    ]


def range_position(length: int = SESSIONS_PER_YEAR, stride: int = 21) -> Indicator:
    """Define the price's distance from its 52-week high and low, and its position in the daily range.

    Rolling min and max cannot be derived from cumulative sums, so the long window is assembled from
    short sliding frames spaced ``stride`` bars apart.
    """
    stride = min(stride, length)
    offsets = [*range(stride, length - stride, stride), length - stride]

    def rolling_extreme(func: str, column: str) -> str:
        return f"if(bar >= {length}, {func}({column}, {', '.join(_lag(column, n) for n in offsets)}), NULL)"

    short_window = f"{TICKER_WINDOW} ROWS {stride - 1} PRECEDING"
    bounds = ("high", "low")
    return [
        {
            "short_high": f"max(ticks) OVER ({short_window})",
            "short_low": f"min(ticks) OVER ({short_window})",
        },
        {
            "high_ticks": rolling_extreme("greatest", "short_high"),
            "low_ticks": rolling_extreme("least", "short_low"),
        },
        {
            **{
                f"{bound}_52w": f"cast({bound}_ticks * {1 / TICKS_PER_UNIT} AS {PRICE.simpleString()})"
                for bound in bounds
            },
            **{
                f"dist_from_{bound}": f"(ticks - {bound}_ticks) / {bound}_ticks"
                for bound in bounds
            },
            "high_low_ratio": f"double(adj_close - low) / (double(high - low) + {EPSILON})",
        },
    ]


def streaks() -> Indicator:
    """Define ``direction``, the sign of the last change, and ``streak``, the signed length of the current run.

    A run starts after the most recent bar that did not move in the same direction.
    """
    return [
        {
            "direction": "int(sign(change))",
            "up_run": f"bar - max(if(change > 0, 0, bar)) OVER ({CUMULATIVE_WINDOW})",
            "down_run": f"bar - max(if(change < 0, 0, bar)) OVER ({CUMULATIVE_WINDOW})",
        },
        {"streak": "direction * (up_run + down_run)"},
    ]


def forward_labels(horizon: int = 63, threshold: float = 0.05) -> Indicator:
    """Define the forward return over ``horizon`` bars, with event and direction labels.

    ``target_direction`` is 1 for up, 0 for down and -1 for a move within ``threshold``. These columns
    look ahead and are null where future data is not yet available.
    """
    return [
        {
            f"future_{column}": f"lead({column}, {horizon}) OVER ({TICKER_WINDOW})"
            for column in ("date", "ticks")
        },
        {"future_return": "(future_ticks - ticks) / ticks"},
        {
            "target_event": f"int(abs(future_return) > {threshold}D)",
            "target_direction": f"if(abs(future_return) <= {threshold}D, -1, int(future_return > 0))",
        },
    ]
