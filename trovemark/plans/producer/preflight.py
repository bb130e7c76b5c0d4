"""Preflight data quality checks that report how the next run would handle bad inventory entries.

The owner can only fix an entry in the inventory, but its errors surface three stages downstream,
as quarantined records or incorrect profit. These checks report them at the source, before the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.parsing import parse_date
from trovemark.plans.marts.latest import HOME_CURRENCY
from trovemark.plans.producer.inventory import DEFAULTS
from trovemark.sources.tables import INVENTORY


def _finding_struct(field: str, effect: str, condition: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field_name"),
        F.when(condition, effect).alias("effect"),
        F.col(field).cast("string").alias("found"),
    )


def entry_findings(inventory: DataFrame) -> DataFrame:
    """Return one finding per entry, field and effect, with the value in ``found``. No shuffle.

    An entry is ``unpublished`` if ``item_id`` is null, and ``rejected`` by the consumer if
    ``asset_id`` is empty or ``buy_date`` is invalid. A value may be ``defaulted``, ``truncated``
    to an integer, ``unconverted`` (treated as PLN) or ``not_positive`` (still used in valuation).
    """
    buy_date = F.col("buy_date")
    quantity = F.col("quantity")
    findings = F.array(
        _finding_struct("item_id", "unpublished", F.col("item_id").isNull()),
        _finding_struct("asset_id", "rejected", F.col("asset_id") == ""),
        _finding_struct(
            "buy_date", "rejected", buy_date.isNotNull() & parse_date(buy_date).isNull()
        ),
        *(
            _finding_struct(name, "defaulted", F.col(name).isNull())
            for name in DEFAULTS
        ),
        _finding_struct("quantity", "truncated", quantity % 1 != 0),
        _finding_struct(
            "buy_currency",
            "unconverted",
            F.upper(F.trim("buy_currency")) != HOME_CURRENCY,
        ),
        _finding_struct("buy_price", "not_positive", F.col("buy_price") <= 0),
        _finding_struct("quantity", "not_positive", quantity < 1),
    )
    return inventory.select("asset_id", "item_id", F.inline(findings)).dropna(
        subset="effect"
    )


def inventory_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory entries that the next run would skip, reject, alter or value incorrectly."""
    return entry_findings(INVENTORY.read(spark, data_dir))
