"""Data catalogue that profiles every column of the sources, views and marts in a build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, TimestampNTZType

from trovemark.plans.marts.build import write_marts
from trovemark.plans.marts.dimension import DIM_ASSETS
from trovemark.plans.marts.fact import FCT_PORTFOLIO
from trovemark.plans.marts.latest import newest_prices, newest_rates
from trovemark.plans.marts.staging import stage_assets, stage_prices, stage_rates
from trovemark.runtime import output_folder
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import (
    ASSETS_HISTORY,
    EXCHANGE_RATES,
    PRICES_HISTORY,
    Histories,
)

CATALOGUE = "model_catalog"

# 2 ** 14 buckets per HyperLogLog sketch, for a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def _profile_column(field: StructField, position: int, materialisation: str) -> Column:
    value = F.col(field.name)
    numeric_value = F.lit(None).cast("double")
    date_value = F.lit(None).cast("date")
    if isinstance(field.dataType, NumericType):
        numeric_value = F.when(
            F.abs(value.cast("double")) < float("inf"), value.cast("double")
        )
    if isinstance(field.dataType, DateType | TimestampNTZType):
        date_value = value.cast("date")
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(materialisation).alias("stored_as"),
        F.lit(position).alias("column_no"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(date_value).alias("first_day"),
        F.max(date_value).alias("last_day"),
        F.hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def profile_columns(model_name: str, materialisation: str, df: DataFrame) -> DataFrame:
    """Profile a model in a single pass, one row per column. Only distinct counts are approximate."""
    profiles = [
        _profile_column(field, position, materialisation)
        for position, field in enumerate(df.schema, 1)
    ]
    aggregated = df.agg(F.array(*profiles).alias("profiles"))
    return aggregated.select(F.lit(model_name).alias("model"), F.inline("profiles"))


def model_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts and write each model column's type, null count, range and cardinality."""
    folder = output_folder(spark, data_dir, output_dir)
    histories = Histories.read(spark, data_dir)
    dimension, fact = write_marts(histories, folder)
    models = [
        (ASSETS_HISTORY.name, "source", histories.assets),
        (PRICES_HISTORY.name, "source", histories.prices),
        (EXCHANGE_RATES.name, "source", histories.rates),
        ("stg_assets", "view", stage_assets(histories.assets)),
        ("stg_prices", "view", stage_prices(histories.prices)),
        ("stg_exchange_rates", "view", stage_rates(histories.rates)),
        ("latest_prices", "view", newest_prices(histories.prices)),
        ("latest_exchange_rates", "view", newest_rates(histories.rates)),
        (DIM_ASSETS, "table", dimension),
        (FCT_PORTFOLIO, "table", fact),
    ]
    profiles = (profile_columns(*model) for model in models)
    return replace_table(reduce(DataFrame.union, profiles), folder, CATALOGUE)
