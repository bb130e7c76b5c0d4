"""Exact decimal arithmetic for prices, rates and values.

Unit amounts have nine decimal places and reported values have two. Ties round away from zero, and
overflow returns null. Spark reduces the scale of any decimal result that would need more than 38
digits, so each helper narrows its operand types to avoid precision loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,9)"
WIDE_MONEY = "decimal(27,9)"
CENTS = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Range of doubles that cast to a positive MONEY: from half its smallest unit to its overflow limit.
_MIN_POSITIVE_AMOUNT = 5e-10
_AMOUNT_LIMIT = 1e9


def to_money(amount: Column) -> Column:
    """Cast ``amount`` to nine decimal places; null if it is NaN, infinite or a billion or more."""
    return amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Cast ``amount`` to two decimal places."""
    return amount.try_cast(CENTS)


def money_sort_key(raw_amount: Column) -> Column:
    """Return a sort key that orders raw amounts like MONEY, so only selected rows need a cast."""
    return F.when(F.abs(raw_amount) < _AMOUNT_LIMIT, raw_amount)


def is_usable(raw_amount: Column) -> Column:
    """Check that a raw price or rate is positive as MONEY. Supports Parquet predicate pushdown."""
    return (raw_amount >= _MIN_POSITIVE_AMOUNT) & (raw_amount < _AMOUNT_LIMIT)


def convert(amount: Column, rate: Column) -> Column:
    """Convert a unit amount to another currency, with nine decimal places."""
    return (amount * rate).cast(WIDE_MONEY)


def value_of(unit_amount: Column, quantity: Column) -> Column:
    """Multiply a unit amount by a 64-bit quantity, rounding once to cents.

    The product overflows unless one factor is below a billion, so that factor's type is narrowed.
    """
    small_quantity_value = unit_amount * quantity.try_cast("decimal(9,0)")
    large_quantity_value = unit_amount.try_cast(MONEY) * quantity.cast("decimal(19,0)")
    return F.coalesce(to_cents(small_quantity_value), to_cents(large_quantity_value))


def ratio(amount: Column, base: Column) -> Column:
    """Return ``amount / base`` rounded once to nine decimal places, or null if ``base`` is 0.

    Plain decimal division would round at the tenth place first. Computing the integer part and
    ten fractional digits with exact divisions avoids double rounding.
    """
    divisor = F.when(base != 0, base)
    remainder = amount % divisor
    integer_part = ((amount - remainder) / divisor).try_cast("decimal(26,0)")
    fractional_digits = F.call_function(
        "div", remainder * F.expr("10000000000BD"), divisor
    )
    return (integer_part + fractional_digits * F.expr("0.0000000001BD")).try_cast(
        "decimal(28,9)"
    )


def total(value: Column | str) -> Column:
    """Sum values to two decimal places, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)
