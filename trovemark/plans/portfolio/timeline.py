"""Point-in-time portfolio valuation, using only the data available on each day.

Holdings are joined to prices as intervals split by month. They are exploded into daily rows only
after the last shuffle, just before being aggregated or written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.money import TOTAL, convert, total, value_of
from trovemark.operators.calendar import forward_fill_months
from trovemark.operators.joins import lookup, join_calendar
from trovemark.plans.history.holdings import holding_intervals, snapshot_days
from trovemark.plans.prices.market import INDEX_BASE
from trovemark.plans.prices.rates import valuation_rates_on
from trovemark.plans.prices.series import daily_last_prices
from trovemark.runtime import materialise, output_folder
from trovemark.sources.sinks import read_table_or_empty, write_partitions
from trovemark.sources.tables import ASSETS_HISTORY, HISTORIES, Histories

DAILY_VALUATIONS = "asset_daily_valuation"


def priced_intervals(
    histories: Histories, days: DataFrame, since: date | None = None
) -> DataFrame:
    """Return holding intervals with ``prices``, an array of the item's as-of price for each day.

    ``days`` contains the snapshot days, none of which may be earlier than ``since``.
    """
    intervals = materialise(holding_intervals(histories.assets, days))
    prices = daily_last_prices(histories.prices, since)
    num_days = F.datediff("last_day", "first_day") + 1
    return (
        lookup(
            intervals,
            forward_fill_months(intervals, prices, ["item_id"], "price_usd"),
            ["item_id", "month"],
        )
        .withColumn("prices", F.slice("by_day", F.dayofmonth("first_day"), num_days))
        .drop("by_day")
    )


def valuation_calendar(histories: Histories, days: DataFrame) -> DataFrame:
    """Return each ``valuation_day`` with its ``rate`` and the previous snapshot day and rate."""
    day_window = Window.orderBy("day")
    return valuation_rates_on(days, histories.rates).select(
        F.col("day").alias("valuation_day"),
        "rate",
        F.lag("day").over(day_window).alias("day_before"),
        F.lag("rate").over(day_window).alias("rate_before"),
    )


def _explode_days(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode priced intervals into daily rows. ``day_no`` is the zero-based offset in each."""
    days = intervals.select("*", F.posexplode("prices").alias("day_no", "price_usd"))
    dated = days.withColumn("valuation_day", F.date_add("first_day", "day_no"))
    return join_calendar(dated, calendar, "valuation_day")


def daily_valuations(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Value each asset at the end of each day it was held, using the fact table's logic."""
    price_pln = F.col("price_pln")
    quantity = F.col("quantity")
    cost = F.col("buy_price")
    return (
        _explode_days(intervals, calendar)
        .withColumn("price_pln", convert(F.col("price_usd"), F.col("rate")))
        .select(
            "valuation_day",
            "asset_id",
            "item_id",
            "quantity",
            cost.alias("buy_price_pln"),
            F.col("price_usd").alias("current_price_usd"),
            F.col("rate").alias("usd_pln_rate"),
            value_of(price_pln, quantity).alias("current_value_pln"),
            value_of(price_pln - cost, quantity).alias("pnl_total_pln"),
        )
    )


def _daily_change(value_col: str) -> Column:
    """Return the change in ``value_col`` since the previous row. Assumes one row per day."""
    return (
        F.col(value_col) - F.lag(value_col).over(Window.orderBy("valuation_day"))
    ).cast(TOTAL)


def daily_totals(valuations: DataFrame) -> DataFrame:
    """Aggregate portfolio value and P&L per day, with the daily change and running peak."""
    running_peak = F.max("value_pln").over(Window.orderBy("valuation_day"))
    return (
        valuations.groupBy("valuation_day")
        .agg(
            F.count("*").alias("assets"),
            F.count("current_value_pln").alias("valued_assets"),
            total("current_value_pln").alias("value_pln"),
            total("pnl_total_pln").alias("pnl_pln"),
        )
        .withColumns(
            {"change_pln": _daily_change("value_pln"), "peak_value_pln": running_peak}
        )
    )


def _revalue_prior_holdings(histories: Histories) -> DataFrame:
    """Return daily valuations with the previous snapshot day's holdings revalued.

    An asset is ``carried`` if it has a value and the same item on both days. Its previous quantity
    is valued at the previous price and rate (``opening``), the new price and previous rate
    (``repriced``), and the new price and rate (``reconverted``).
    """
    asset_window = Window.partitionBy("asset_id").orderBy("first_day")
    end_state = F.struct(
        "last_day", "item_id", "quantity", F.element_at("prices", -1).alias("price")
    )
    days = snapshot_days(histories.assets)
    intervals = priced_intervals(histories, days).withColumn(
        "before", F.lag(end_state).over(asset_window)
    )

    prev = F.col("before")
    is_same_interval = F.col("day_no") > 0
    is_contiguous = (prev.last_day == F.col("day_before")) & (
        prev.item_id == F.col("item_id")
    )

    def get_previous(
        same_interval_value: Column, prev_interval_value: Column
    ) -> Column:
        return F.when(is_same_interval, same_interval_value).when(
            is_contiguous, prev_interval_value
        )

    def compute_value(price_col: str, rate_col: str, quantity_col: str) -> Column:
        return value_of(convert(F.col(price_col), F.col(rate_col)), F.col(quantity_col))

    is_carried = F.col("carried")
    return (
        _explode_days(intervals, valuation_calendar(histories, days))
        .withColumns(
            {
                "price_before": get_previous(
                    F.get("prices", F.col("day_no") - 1), prev.price
                ),
                "quantity_before": get_previous(F.col("quantity"), prev.quantity),
                "current_value_pln": compute_value("price_usd", "rate", "quantity"),
            }
        )
        .withColumn(
            "opening", compute_value("price_before", "rate_before", "quantity_before")
        )
        .withColumn(
            "carried", F.isnotnull("opening") & F.isnotnull("current_value_pln")
        )
        .withColumns(
            {
                "repriced": F.when(
                    is_carried,
                    compute_value("price_usd", "rate_before", "quantity_before"),
                ),
                "reconverted": F.when(
                    is_carried, compute_value("price_usd", "rate", "quantity_before")
                ),
            }
        )
    )


def attribute_changes(histories: Histories) -> DataFrame:
    """Split each day's change in value into price, exchange rate and holdings effects.

    The holdings effect is the residual after subtracting the price and rate effects.
    """
    explained_change = F.col("price_effect_pln") + F.col("rate_effect_pln")
    return (
        _revalue_prior_holdings(histories)
        .groupBy("valuation_day")
        .agg(
            F.count_if("carried").alias("carried_assets"),
            total("current_value_pln").alias("value_pln"),
            total(F.col("repriced") - F.col("opening")).alias("price_effect_pln"),
            total(F.col("reconverted") - F.col("repriced")).alias("rate_effect_pln"),
        )
        .withColumn("change_pln", _daily_change("value_pln"))
        .filter(F.col("change_pln").isNotNull())
        .select(
            "valuation_day",
            "carried_assets",
            "change_pln",
            "price_effect_pln",
            "rate_effect_pln",
            (F.col("change_pln") - explained_change)
            .cast(TOTAL)
            .alias("holdings_effect_pln"),
        )
    )


def chained_returns(histories: Histories) -> DataFrame:
    """Compute a time-weighted return index, which is unaffected by purchases and sales.

    The daily factor is the current value of the previous day's holdings divided by their previous
    value. Only holdings with a positive value on both days are included; if there are none, the
    index is unchanged.
    """
    is_eligible = (F.col("opening") > 0) & (F.col("reconverted") > 0)
    factor = F.try_divide(
        F.col("closing_pln").cast("double"), F.col("opening_pln").cast("double")
    )
    cumulative_growth = F.exp(
        F.sum(F.ln("daily_factor")).over(Window.orderBy("valuation_day"))
    )
    return (
        _revalue_prior_holdings(histories)
        .groupBy("valuation_day")
        .agg(
            total(F.when(is_eligible, F.col("opening"))).alias("opening_pln"),
            total(F.when(is_eligible, F.col("reconverted"))).alias("closing_pln"),
        )
        .withColumn("daily_factor", F.coalesce(factor, F.lit(1.0)))
        .withColumn("index_level", INDEX_BASE * cumulative_growth)
    )


def asset_daily_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the daily valuations partitioned by day and return the full table.

    If ``first_day`` or ``last_day`` is set, only partitions in that range are computed and
    overwritten.
    """
    folder = output_folder(spark, data_dir, output_dir)
    assets = ASSETS_HISTORY.read_days(spark, data_dir, first_day, last_day)
    other_histories = (
        table.read_days(spark, data_dir, None, last_day) for table in HISTORIES[1:]
    )
    histories = Histories(assets, *other_histories)
    days = snapshot_days(assets)
    intervals = priced_intervals(histories, days, first_day).repartitionByRange(
        "month", "asset_id"
    )
    valuations = daily_valuations(intervals, valuation_calendar(histories, days))
    write_partitions(valuations, folder, DAILY_VALUATIONS, "valuation_day")
    return read_table_or_empty(valuations, folder, DAILY_VALUATIONS)


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's daily value and unrealised P&L."""
    histories = Histories.read(spark, data_dir)
    days = snapshot_days(histories.assets)
    intervals = priced_intervals(histories, days)
    calendar = valuation_calendar(histories, days)
    return daily_totals(daily_valuations(intervals, calendar))


def value_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's change in value to prices, the exchange rate and holdings."""
    return attribute_changes(Histories.read(spark, data_dir))


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily portfolio performance index for comparison with the category indices."""
    return chained_returns(Histories.read(spark, data_dir))
