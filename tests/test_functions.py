"""Test column expressions against exact Python reference implementations."""

from __future__ import annotations

import hashlib
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import parse_datetime
from trovemark.functions import money, parsing, text, times

MONEY = pa.decimal128(18, 9)


@pytest.fixture
def apply(spark):
    """Evaluate an expression over columns given as lists or arrays, preserving row order."""

    def evaluate(expression, *columns) -> list:
        df = spark.createDataFrame(
            pa.table({f"c{i}": column for i, column in enumerate(columns)})
        )
        return df.select(expression(*map(F.col, df.columns))).toArrow()[0].to_pylist()

    return evaluate


def round_half_up(value: Fraction, scale: int, precision: int) -> Decimal | None:
    """Round half away from zero, returning ``None`` if the result overflows ``precision``."""
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(f"{'-' * (value < 0)}{unscaled}e-{scale}")
        if unscaled < 10**precision
        else None
    )


def random_integers(seed: int, max_digits: int, count: int = 3000) -> list[int]:
    """Generate signed integers of varying length, biased towards rounding ties (e.g. 1500)."""
    rng = Random(seed)

    def random_integer() -> int:
        digits = rng.randint(1, max_digits)
        step = 5 * 10 ** rng.randrange(digits) if rng.random() < 0.5 else 1
        return rng.choice([1, 1, -1]) * rng.randrange(0, 10**digits, step)

    return [random_integer() for _ in range(count)]


def random_amounts(seed: int, max_digits: int = 18) -> list[Decimal]:
    return [Decimal(f"{unscaled}e-9") for unscaled in random_integers(seed, max_digits)]


def test_to_money_rounds_half_up_and_returns_null_on_overflow(apply):
    raw = [
        1.0000000005,
        -1.0000000005,
        4e-10,
        999999999.9,
        1e9,
        math.nan,
        math.inf,
        None,
    ]
    rounded = ["1.000000001", "-1.000000001", "0", "999999999.9"]
    assert apply(money.to_money, raw) == [
        *map(Decimal, rounded),
        None,
        None,
        None,
        None,
    ]


def test_amount_is_usable_iff_positive_after_cast(apply):
    boundaries = [
        math.nextafter(x, target) for x in (5e-10, 1e9) for target in (0, x, math.inf)
    ]
    raw = [*boundaries, 0.0, -1.0, math.nan, math.inf]
    staged = apply(money.to_money, raw)
    assert apply(money.is_usable, raw) == [
        value is not None and value > 0 for value in staged
    ]


def test_convert_preserves_nine_decimal_places(apply):
    prices = random_amounts(1)
    rates = random_amounts(2)
    expected = [
        round_half_up(Fraction(p) * Fraction(r), 9, 27) for p, r in zip(prices, rates)
    ]
    assert (
        apply(money.convert, pa.array(prices, MONEY), pa.array(rates, MONEY))
        == expected
    )


def test_value_is_rounded_once_for_any_64_bit_quantity(apply):
    prices = [*random_amounts(3, 27), Decimal("1e-9"), Decimal("0.004")]
    quantities = [*random_integers(4, 18), -(2**63), 3]
    expected = [
        round_half_up(Fraction(price) * n, 2, 18)
        for price, n in zip(prices, quantities)
    ]
    assert (
        apply(money.value_of, pa.array(prices, pa.decimal128(27, 9)), quantities)
        == expected
    )


def test_ratio_avoids_double_rounding(apply):
    numerators = [*random_amounts(5, 27), Decimal("0.499999999"), Decimal(1)]
    denominators = [*random_amounts(6), Decimal("999999998.000000001"), Decimal(0)]
    expected = [
        round_half_up(Fraction(n) / Fraction(d), 9, 28) if d else None
        for n, d in zip(numerators, denominators)
    ]
    assert (
        apply(
            money.ratio,
            pa.array(numerators, pa.decimal128(28, 9)),
            pa.array(denominators, MONEY),
        )
        == expected
    )


@pytest.mark.parametrize(
    "reader, accepted, refused",
    [
        (
            parsing.parse_number,
            {"12.5": 12.5, "-0.5e2": -50.0, "0": 0.0},
            [
                "12,50",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                " 1",
                "1\n",
                "+1",
                "01",
                ".5",
                "",
            ],
        ),
        (
            parsing.parse_whole_number,
            {"3": 3, "3.0": 3, "3e2": 300, "-0": 0, str(2**63 - 1): 2**63 - 1},
            ["3.5", str(2**63), "1e-30", "1e19", "03", "+3", " 3", "three"],
        ),
        (
            parsing.parse_money,
            {
                "1.0000000005": Decimal("1.000000001"),
                "1e3": Decimal(1000),
                "+.5": Decimal("0.5"),
            },
            ["1e9", "1,5", "NaN", ""],
        ),
        (
            parsing.parse_dollars,
            {"$2,071.40": 2071.4, " -$3 ": -3.0},
            ["--", "$", "$1e3", "$4 USD", "$.5", "9" * 400],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-2-1", "2025-02-01T00", "0000-01-01", ""],
        ),
        (
            parsing.parse_time,
            {
                "2025-03-30T02:30:00": parse_datetime("2025-03-30 02:30"),
                "2025-03-30T02:30:00.5Z": parse_datetime("2025-03-30 02:30:00.5"),
                "2025-03-30T02:30:00.000001+00:00": parse_datetime(
                    "2025-03-30 02:30:00.000001"
                ),
                "2025-03-30T02:30:00+05:30": parse_datetime("2025-03-29 21:00"),
                "2025-03-30T23:30:00-23:00": parse_datetime("2025-03-31 22:30"),
            },
            [
                "2025-03-30",
                "2025-03-30 02:30:00",
                "2025-03-30T24:00:00",
                "2025-03-30T02:30:60",
                "2025-04-31T02:30:00",
                "2025-03-30T02:30:00.1234567",
                "2025-03-30T02:30:00+0530",
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parser_accepts_only_well_formed_input(apply, reader, accepted, refused):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert dict(zip(expected, apply(reader, list(expected)))) == expected


def test_capitalise_words_splits_only_on_spaces(apply):
    expected = {
        "SUPPLY crate": "Supply Crate",
        " żółty  ÉCUSSON ": " Żółty  Écusson ",
        "sniper-RIFLE a/b": "Sniper-rifle A/b",
        "(rARE) 3D": "(rare) 3d",
        "": "",
        None: None,
    }
    assert apply(text.capitalise_words, list(expected)) == list(expected.values())


def test_fold_name_normalises_only_case_and_spaces(apply):
    assert apply(text.fold_name, ["  ŻÓŁW   Axe ", "a\tb", " "]) == [
        "żółw axe",
        "a\tb",
        "",
    ]


def test_percent_encoding_matches_the_standard_library(apply):
    names = [
        "".join(map(chr, range(1, 256))),
        "✦ Żółw + 100% (a/b)~*",
        "%7E%2F",
        "🐢",
        "",
    ]
    assert apply(text.percent_encode, names) == list(map(quote, names))


def test_base64_decoding_requires_valid_utf8(apply):
    assert apply(text.decode_base64_text, ["xbzDs8WCdw==", "//4=", "***"]) == [
        "żółw",
        None,
        None,
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(apply):
    keys = apply(lambda *_: text.surrogate_key("c0", "c1"), ["ż", "", None], [1, 1, 1])
    assert keys[0] == hashlib.md5("ż-1".encode()).hexdigest()
    assert len(set(keys)) == 3


def test_time_arithmetic_ignores_daylight_saving(apply):
    start = [parse_datetime("2025-03-30 00:30")]
    end = [parse_datetime("2025-03-30 23:59:59.5")]
    assert apply(times.seconds_between, start, end) == [Decimal("84599.5")]
    assert apply(lambda _: times.truncate_to_week("c0"), end) == [date(2025, 3, 24)]
