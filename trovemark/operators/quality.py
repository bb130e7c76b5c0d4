"""Declarative uniqueness and not-null tests on a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityError(Exception):
    """Raised when data fails a quality check that the caller chose to enforce."""


def _run_test_pass(
    df: DataFrame, unique: str | None, not_null: Sequence[str]
) -> DataFrame:
    """Test at most one column for duplicates and any number for nulls in a single scan."""

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name))

    group_counts = df.groupBy([unique] if unique else []).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(F.col(name).isNull()).alias(f"_null_{name}") for name in not_null),
    )
    failures = {(name, "not_null"): sum_or_zero(f"_null_{name}") for name in not_null}
    if unique:
        failures[unique, "unique"] = F.count_if(
            F.col(unique).isNotNull() & (F.col("_rows") > 1)
        )
    results = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(test).alias("test_name"),
            sum_or_zero("_rows").alias("rows_tested"),
            count.alias("failures"),
        )
        for (column, test), count in failures.items()
    ]
    return group_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def run_tests(
    df: DataFrame, model: str, unique: Sequence[str] = (), not_null: Sequence[str] = ()
) -> DataFrame:
    """Run the tests and return one result row per test, even for an empty table.

    A ``not_null`` test counts one failure per null, a ``unique`` test one per duplicated non-null
    value. The not-null tests share the scan of the first unique column.
    """
    first, *rest = unique or [None]
    passes = [
        _run_test_pass(df, first, not_null),
        *(_run_test_pass(df, name, ()) for name in rest),
    ]
    return reduce(DataFrame.union, passes).select(
        F.lit(model).alias("model"), "*", (F.col("failures") == 0).alias("passed")
    )


def require_passed(report: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed tests, if any, in a report from ``run_tests``."""
    failed = [
        f"{test.model}.{test.column_name} {test.test_name}: {test.failures}"
        for test in report.filter(~F.col("passed")).collect()
    ]
    if failed:
        raise QualityError("failed tests: " + "; ".join(sorted(failed)))
