"""Internal rate of return (IRR) as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ITERATIONS = 64
_TOLERANCE = 1e-15


def daily_growth(cash_flows: Column, value: Column) -> Column:
    """Solve ``sum(cost * g ** age) == value`` over ``cash_flows`` for the daily growth factor ``g``.

    Costs, ages and the value must be positive. The log of the sum is convex and increasing in
    ``log g``, so Newton's method converges from above without overshooting. The initial guess makes
    the largest single term equal the value, which keeps every term finite for any gain or loss.
    """

    def make_pair(first: Column, second: Column) -> Column:
        return F.array(first, second)

    def newton_step(state: Column, _: Column) -> Column:
        log_growth, last_step = state[0], state[1]

        def accumulate_flow(acc: Column, flow: Column) -> Column:
            share = F.exp(F.ln(flow.cost / value) + flow.age * log_growth)
            return make_pair(acc[0] + share, acc[1] + flow.age * share)

        def update_estimate(acc: Column) -> Column:
            step = F.ln(acc[0]) * acc[0] / acc[1]
            return make_pair(log_growth - step, step)

        next_state = F.aggregate(
            cash_flows,
            make_pair(F.lit(0.0), F.lit(0.0)),
            accumulate_flow,
            update_estimate,
        )
        return F.when(last_step > _TOLERANCE, next_state).otherwise(state)

    initial_guess = F.array_min(
        F.transform(cash_flows, lambda flow: F.ln(value / flow.cost) / flow.age)
    )
    iterations = F.sequence(F.lit(1), F.lit(_MAX_ITERATIONS))
    return F.aggregate(
        iterations,
        make_pair(initial_guess, F.lit(1.0)),
        newton_step,
        lambda state: F.exp(state[0]),
    )
