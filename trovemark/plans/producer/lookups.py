"""Parse prices and exchange rates from stored API responses, including retries and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trovemark.functions.parsing import parse_dollars, parse_number
from trovemark.operators.documents import with_json_object
from trovemark.plans.marts.latest import MARKET_CURRENCY
from trovemark.sources.tables import FX_RESPONSES, INVENTORY, PRICE_RESPONSES

_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429


def parse_prices(responses: DataFrame) -> DataFrame:
    """Parse each response body, adding a ``readable`` flag and the extracted ``price_usd``."""
    body = F.col("_body")
    succeeded = (F.col("status_code") == _HTTP_OK) & (F.to_json(body.success) == "true")
    is_string = F.schema_of_variant(body.lowest_price) == "STRING"
    return (
        with_json_object(
            responses, "_body", F.col("body"), "success variant, lowest_price variant"
        )
        .withColumn(
            "_shown", F.when(succeeded & is_string, body.lowest_price.cast("string"))
        )
        .withColumns(
            {"readable": body.isNotNull(), "price_usd": parse_dollars(F.col("_shown"))}
        )
        .drop("_body", "_shown")
    )


def price_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per run, asset and item, with the price from the first successful attempt."""
    candidate = F.when(
        F.col("price_usd").isNotNull(), F.struct("attempt", "response_id", "price_usd")
    )
    return (
        parse_prices(responses)
        .select("run_ts", "asset_id", "item_id", "attempt", "response_id", "price_usd")
        .distinct()
        .groupBy("run_ts", "asset_id", "item_id")
        .agg(F.min(candidate).alias("first"), F.count("*").alias("responses"))
        .select(
            "run_ts",
            "asset_id",
            "item_id",
            "first.price_usd",
            F.col("first.attempt").alias("winning_attempt"),
            "responses",
        )
    )


def rate_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per run and currency, with the rate from the first successful attempt.

    Within an attempt, the current day's rate takes precedence over the last published rate.
    """
    mid_rate = F.get_json_object(F.get("_body.rates", 0), "$.mid")
    order_cols = [
        "attempt",
        (F.col("endpoint") != "today").alias("is_later"),
        "response_id",
    ]
    candidate = F.when(
        F.col("rate").isNotNull(), F.struct(*order_cols, "rate", "endpoint")
    )
    return (
        with_json_object(responses, "_body", F.col("body"), "rates array<string>")
        .withColumn(
            "rate", F.when(F.col("status_code") == _HTTP_OK, parse_number(mid_rate))
        )
        .groupBy("run_ts", "currency")
        .agg(F.min(candidate).alias("first"))
        .select(
            "run_ts",
            "currency",
            "first.rate",
            F.col("first.attempt").alias("winning_attempt"),
            (F.col("first.endpoint") == "last").alias("used_fallback"),
        )
    )


def run_summaries(price_responses: DataFrame, fx_responses: DataFrame) -> DataFrame:
    """Return each run's event counts and exchange rate, derived from its lookup responses."""
    rates = (
        rate_outcomes(fx_responses)
        .filter(F.col("currency") == MARKET_CURRENCY)
        .select("run_ts", F.col("rate").alias("exchange_rate_usd_pln"))
    )
    return (
        parse_prices(price_responses)
        .groupBy("run_ts", "asset_id", "item_id")
        .agg(F.bool_or(F.col("price_usd").isNotNull()).alias("priced"))
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("inventory_events_sent"),
            F.count_if("priced").alias("price_events_sent"),
            F.count_if(~F.col("priced")).alias("prices_skipped"),
        )
        .join(rates, "run_ts", "left")
    )


def request_health(responses: DataFrame) -> DataFrame:
    """Aggregate request counts and latency by run, attempt and outcome."""
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status == _HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status != _HTTP_OK, "http_error")
        .when(~F.col("readable"), "malformed")
        .when(F.col("price_usd").isNotNull(), "priced")
        .otherwise("no_price")
    )
    run_total = F.sum("responses").over(Window.partitionBy("run_ts"))
    return (
        parse_prices(responses)
        .withColumn("outcome", outcome)
        .select("response_id", "run_ts", "attempt", "outcome", "item_id", "elapsed_ms")
        .distinct()
        .groupBy("run_ts", "attempt", "outcome")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("item_id").alias("distinct_items"),
            F.sum("elapsed_ms").alias("total_ms"),
            F.max("elapsed_ms").alias("slowest_ms"),
        )
        .withColumn("run_share", F.col("responses") / run_total)
    )


def failed_items(responses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return inventory items that got no price in the latest run that requested them.

    An item is ``worth_retrying`` if that run only got timeouts, HTTP errors or malformed bodies.
    A valid response without a price more likely means that the item name is wrong.
    """
    has_price = F.col("priced")
    last_run = F.col("last")
    is_valid_response = F.col("status_code").eqNullSafe(_HTTP_OK) & F.col("readable")
    asset_counts = inventory.groupBy("item_id").agg(F.count("*").alias("assets"))
    return (
        parse_prices(responses)
        .groupBy("item_id", "run_ts")
        .agg(
            (F.count("price_usd") > 0).alias("priced"),
            F.bool_or(is_valid_response).alias("answered"),
        )
        .groupBy("item_id")
        .agg(
            F.max(F.struct("run_ts", "priced", "answered")).alias("last"),
            F.max(F.when(has_price, F.col("run_ts"))).alias("last_priced_at"),
            F.count_if(~has_price).alias("failed_runs"),
        )
        .filter(~last_run.priced)
        .join(asset_counts, "item_id")
        .select(
            "item_id",
            "assets",
            last_run.run_ts.alias("last_tried_at"),
            "last_priced_at",
            "failed_runs",
            (~last_run.answered).alias("worth_retrying"),
        )
    )


def price_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one USD price per stored price lookup."""
    return price_outcomes(PRICE_RESPONSES.read_to_parse(spark, data_dir))


def fx_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one exchange rate per run and currency."""
    return rate_outcomes(FX_RESPONSES.read(spark, data_dir))


def producer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory and price event counts and the exchange rate for each stored run."""
    price_responses = PRICE_RESPONSES.read_to_parse(spark, data_dir)
    return run_summaries(price_responses, FX_RESPONSES.read(spark, data_dir))


def price_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price request outcomes by run and attempt."""
    return request_health(PRICE_RESPONSES.read_to_parse(spark, data_dir))


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory items whose latest lookup found no price, flagging the retryable ones."""
    responses = PRICE_RESPONSES.read_to_parse(spark, data_dir)
    return failed_items(responses, INVENTORY.read(spark, data_dir))
