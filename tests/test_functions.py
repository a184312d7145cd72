import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tickerloom.functions import formatting
from tickerloom.functions.dates import add_weekdays, from_utc_stamp, utc_day, utc_stamp
from tickerloom.functions.distributions import chi_squared_tail, normal_cdf
from tickerloom.functions.numeric import finite, money_ratio, rounded_quotient
from tickerloom.schemas import RATIO


def decimal_array(*amounts) -> pa.Array:
    return pa.array(
        [None if amount is None else Decimal(amount) for amount in amounts],
        pa.decimal128(20, 2),
    )


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function, given one list of values per input column."""

    def evaluate(column_fn, *inputs):
        df = spark.createDataFrame(
            pa.table({f"input{index}": column for index, column in enumerate(inputs)})
        )
        return df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()

    return evaluate


def test_utc_day_matches_python_for_supported_formats(apply):
    rng = random.Random(1)
    timestamps = [
        datetime(2023, 12, 25) + timedelta(seconds=rng.randrange(80 * 86400))
        for _ in range(300)
    ]
    texts = [
        f"{ts}{rng.choice('+-')}{rng.randrange(15):02}:{rng.choice([0, 30, 45]):02}"
        for ts in timestamps
    ]
    texts += [text[:length] for text in texts[:50] for length in (10, 19)]
    parsed = map(datetime.fromisoformat, texts)

    assert apply(utc_day, texts) == [
        (ts.astimezone(UTC) if ts.tzinfo else ts).date() for ts in parsed
    ]


def test_utc_day_is_null_for_invalid_or_unsupported_input(apply):
    texts = [
        None,
        "",
        "n/a",
        "2025-02-29",
        "0000-01-01",
        "2025-1-02",
        " 2025-01-02",
        "2025-01-02\n",
        "２０２５-01-02",
    ]
    texts += [
        "2025-01-02T00:00:00",
        "2025-01-02 24:00:00",
        "2025-01-02 00:00:60",
        "2025-01-02 00:00:00Z",
    ]

    assert apply(utc_day, texts) == [None] * len(texts)


def test_add_weekdays_skips_weekends_from_any_day(apply):
    cases = [
        (date(2026, 2, 16) + timedelta(day), offset)
        for day in range(7)
        for offset in (1, 2, 4, 5, 6, 63)
    ]
    start_dates, offsets = zip(*cases)

    assert (
        apply(add_weekdays, start_dates, offsets)
        == np.busday_offset(start_dates, offsets, roll="backward").tolist()
    )


def test_run_timestamps_use_utc_and_round_trip(apply):
    timestamp = datetime(2026, 2, 23, 22, 0, 1, 250, tzinfo=UTC)

    assert apply(utc_stamp, [timestamp]) == ["20260223T220001.000250Z"]
    assert apply(lambda column: from_utc_stamp(utc_stamp(column)), [timestamp]) == [
        timestamp
    ]


def test_finite_converts_nan_and_infinities_to_null(apply):
    assert apply(finite, [1.5, float("nan"), float("inf"), -float("inf"), None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_rounded_quotient_matches_exact_fractions(apply):
    rng = random.Random(2)
    pairs = [
        (
            rng.randint(-(10**9), 10**9),
            rng.choice([-20_000, 40_000, rng.randint(1000, 10**9)]),
        )
        for _ in range(300)
    ]
    # The second quotient is just below the rounding midpoint, so double rounding would round it up.
    pairs += [(4 * 10**15, 8 * 10**19), (4 * 10**15, 8 * 10**19 + 1)]

    def round_half_up(quotient: Fraction) -> Decimal:
        return Decimal(
            int(quotient * 10**4 + Fraction(1 if quotient > 0 else -1, 2))
        ).scaleb(-4)

    numerators, denominators = (
        decimal_array(*(Decimal(cents).scaleb(-2) for cents in operands))
        for operands in zip(*pairs)
    )
    results = apply(
        lambda a, b: rounded_quotient(a, b, RATIO), numerators, denominators
    )

    assert results == [round_half_up(Fraction(*pair)) for pair in pairs]
    assert results[-2:] == [Decimal("0.0001"), 0]


def test_rounded_quotient_is_null_when_undefined_or_out_of_range(apply):
    numerators = decimal_array(1, None, 1, 10**6, 10**18 - 1)
    denominators = decimal_array(0, 1, None, 1, "0.01")

    assert (
        apply(lambda a, b: rounded_quotient(a, b, RATIO), numerators, denominators)
        == [None] * 5
    )


def test_money_ratio_returns_same_double_for_equivalent_fractions(apply):
    assert (
        apply(
            money_ratio,
            decimal_array("0.10", "0.70", 1),
            decimal_array("0.30", "2.10", 3),
        )
        == [1 / 3] * 3
    )


def test_compact_amount_formatting(apply):
    amounts = decimal_array(
        None, 0, "999.49", "999.50", 1000, 999_999, -1_250_000, 10**9, 1234 * 10**12
    )
    formatted = apply(
        lambda amount: formatting.format_nullable(formatting.compact(amount)), amounts
    )

    assert formatted == [
        "N/A",
        "0",
        "999",
        "1000",
        "1.0K",
        "1000.0K",
        "-1.3M",
        "1.0B",
        "1234.0T",
    ]


def test_percent_change_uses_sign_of_unrounded_value(apply):
    new = decimal_array(100, "99.99", "100.05", -50, 5, None)
    old = decimal_array(100, 100, 100, -100, 0, 1)

    assert apply(formatting.exact_change, new, old) == [
        "+0.0%",
        "-0.0%",
        "+0.1%",
        "+50.0%",
        None,
        None,
    ]


def test_dollar_and_signed_score_formatting(apply):
    assert apply(formatting.dollars, [Decimal("1234.5000"), Decimal("0.1250")]) == [
        "$1,234.50",
        "$0.13",
    ]
    assert apply(
        lambda score: formatting.format_signed(score, 2), [0.0, -0.0, -2.25]
    ) == ["+0.00", "+0.00", "-2.25"]


def test_distributions_match_reference_values(apply):
    points = np.linspace(-9, 9, 73).tolist()

    assert apply(normal_cdf, points) == pytest.approx(
        [NormalDist().cdf(z) for z in points], abs=1e-7
    )
    tail_probabilities = apply(
        lambda statistic: chi_squared_tail(statistic, 10),
        [0.0, 3.940, 18.307, 23.209, None],
    )
    assert tail_probabilities == pytest.approx([1, 0.95, 0.05, 0.01, None], abs=1e-4)
