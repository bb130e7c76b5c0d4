"""Tests for inventory upserts, service lookups and run publishing."""

from __future__ import annotations

import io
import json
import urllib.error
from decimal import Decimal

import pytest

from tests.definitions import run_reference_query
from tests.support import assert_same_rows, parse_datetime, read_output_table, tuples
from trovemark.plans.daily_cycle import daily_cycle
from trovemark.plans.producer.inventory import inventory_upsert
from trovemark.plans.producer.live import producer_live_lookups
from trovemark.plans.producer.lookups import fx_lookup_outcomes, price_lookup_outcomes
from trovemark.plans.producer.publish import producer_daily_run
from trovemark.sources import services
from trovemark.sources.services import ServiceClient

EARLIER = parse_datetime("2025-05-09 07:00")
RUN = parse_datetime("2025-05-10 07:00:01.5")
RATE_BODY = '{"rates":[{"mid":3.97}]}'
LANDED_RESPONSES = {
    "price_responses": [
        (1, EARLIER, "a", "Axe", 1, 200, '{"success":true,"lowest_price":"$9"}', 5),
        (2, RUN, "a", "Axe", 1, 200, '{"success":true,"lowest_price":"$1,234.50"}', 5),
        (3, RUN, "b", "Axe", 1, 200, '{"success":true,"lowest_price":"$1,234.50"}', 5),
        (4, RUN, "c", "Axe", 1, 200, '{"success":false,"lowest_price":"$7"}', 5),
    ],
    "fx_responses": [
        (1, RUN, "USD", "today", 1, 404, "no rate yet", 5),
        (2, RUN, "USD", "last", 1, 200, RATE_BODY, 5),
    ],
}
INVENTORY = [
    *({"asset_id": name, "item_id": "Axe"} for name in "abc"),
    {"asset_id": "unnamed"},
]


def test_latest_put_replaces_whole_row_and_invalid_puts_are_reported(
    spark, tables, out, tmp_path
):
    # The truncated JSON document is synthetic test data.
    puts = [
        (1, RUN, '{"asset_id":{"S":"a"},"quantity":{"N":"2"},"buy_price":{"S":"5"}}'),
        (2, EARLIER, '{"asset_id":{"S":"a"},"quantity":{"N":"9"}}'),
        (3, RUN, '{"asset_id":{"S":""}}'),
        (4, RUN, '{"asset_id":{"S":"b"},"quan'),
    ]
    input_dir = tables(inventory=INVENTORY[:2], inventory_puts=puts)
    updated_df = inventory_upsert(spark, input_dir, out)
    assert tuples(
        updated_df, "asset_id", "item_id", "buy_price", "quantity", "outcome"
    ) == [
        ("a", None, None, Decimal(2), "replaced"),
        ("b", "Axe", None, None, "kept"),
    ]
    rejected_df = read_output_table(spark, out, "rejected_puts")
    assert tuples(rejected_df, "put_id", "reason") == [
        (3, "missing_asset_id"),
        (4, "malformed"),
    ]
    rerun_df = inventory_upsert(spark, out, str(tmp_path / "again"), puts_dir=input_dir)
    assert_same_rows(rerun_df.drop("outcome"), updated_df.drop("outcome"))


def test_run_publishes_keyed_json_idempotently(spark, tables, out):
    input_dir = tables(inventory=INVENTORY, **LANDED_RESPONSES)
    producer_daily_run(spark, input_dir, out)
    producer_daily_run(spark, input_dir, out)

    records = tuples(
        read_output_table(spark, out, "events"), "topic", "msg_key", "payload"
    )
    ts_field = {"timestamp": "2025-05-10T07:00:01.500000+00:00"}
    asset = {"item_id": "Axe", "buy_date": None, "buy_price": 0, "buy_currency": "PLN"}
    asset |= {
        "quantity": 1,
        "category": "Skin",
        "purchase_channel": "Unknown",
        **ts_field,
    }
    rate = {
        "from_currency": "USD",
        "to_currency": "PLN",
        "rate": 3.97,
        "source": "NBP",
        **ts_field,
    }
    assert [(topic, key, json.loads(payload)) for topic, key, payload in records] == [
        *(
            ("db-inventory-events", "Axe", {"asset_id": name, **asset})
            for name in "abc"
        ),
        ("exchange-rate-events", "USD_PLN", rate),
        *[
            (
                "market-price-events",
                "Axe",
                {"item_id": "Axe", "price_usd": 1234.5, **ts_field},
            )
        ]
        * 2,
    ]
    assert tuples(read_output_table(spark, out, "run_summary").drop("batch")) == [
        (RUN, 3, 2, 3.97)
    ]
    assert tuples(read_output_table(spark, out, "unnamed_assets"), "asset_id") == [
        ("unnamed",)
    ]


def test_earlier_run_uses_only_its_own_lookups(spark, tables):
    events_df = producer_daily_run(
        spark, tables(inventory=INVENTORY, **LANDED_RESPONSES), run_time=EARLIER
    )
    assert tuples(events_df.filter("asset_id is null"), "price_usd", "event_ts") == [
        (9.0, EARLIER)
    ]


def test_empty_inventory_publishes_no_events(spark, tables):
    assert producer_daily_run(spark, tables(**LANDED_RESPONSES)).isEmpty()


def test_daily_cycle_quarantines_asset_with_invalid_date_but_keeps_its_price(
    spark, tables, out
):
    inventory = [{**INVENTORY[0], "buy_date": "2025-02-30"}, INVENTORY[2]]
    input_dir = tables(inventory=inventory, **LANDED_RESPONSES)
    fact_df = daily_cycle(spark, input_dir, out)
    assert tuples(fact_df, "asset_id", "current_value_pln") == [
        ("c", Decimal("4900.97"))
    ]
    assert_same_rows(
        read_output_table(spark, out, "fct_portfolio"),
        run_reference_query("daily_cycle", input_dir),
    )
    assert tuples(
        read_output_table(spark, out, "quarantine"), "reason", "field_name"
    ) == [("bad_value", "buy_date")]
    assert (
        tuples(read_output_table(spark, out, "test_report"), "passed") == [(True,)] * 8
    )


def test_daily_cycle_values_newly_seeded_inventory(spark, tables, out):
    put = '{"asset_id":{"S":"a"},"item_id":{"S":"Axe"},"quantity":{"N":"2.9"}}'
    input_dir = tables(
        inventory=INVENTORY, inventory_puts=[(1, RUN, put)], **LANDED_RESPONSES
    )
    inventory_upsert(spark, input_dir, out, seed=True)
    fact_df = daily_cycle(spark, input_dir, inventory_dir=out)
    assert tuples(fact_df, "asset_id", "current_value_usd") == [("a", 2469)]


def test_live_lookups_deduplicate_items_retry_and_fall_back(
    spark, tables, out, tmp_path
):
    request_log = tmp_path / "requests"

    # The responses are synthetic test data.
    def fake_get(url: str, timeout_s: float) -> tuple[int, str]:
        with request_log.open("a") as log_file:
            log_file.write(url + "\n")
        if url == "price/Slow":
            raise TimeoutError
        if (
            url == "price/%C5%BB%20%2B"
            and request_log.read_text().split().count(url) > 1
        ):
            return 200, '{"success":true,"lowest_price":"$2.50"}'
        return {"usd/today": (404, ""), "usd/last": (200, RATE_BODY)}.get(
            url, (429, "null")
        )

    stub_client = ServiceClient(
        "price/{item}",
        "{currency}/today",
        "{currency}/last",
        first_pause_s=0,
        get=fake_get,
    )
    item_by_asset = {"a": "Ż +", "b": "Ż +", "c": "Slow", "d": None}
    input_dir = tables(
        inventory=[
            {"asset_id": key, "item_id": item} for key, item in item_by_asset.items()
        ]
    )
    for _ in range(2):
        producer_live_lookups(spark, input_dir, out, RUN, stub_client)

    expected_urls = (
        ["price/%C5%BB%20%2B"] * 2 + ["price/Slow"] * 3 + ["usd/last", "usd/today"]
    )
    assert sorted(request_log.read_text().split()) == expected_urls
    assert tuples(price_lookup_outcomes(spark, out).drop("run_ts", "item_id")) == [
        ("a", 2.5, 2, 2),
        ("b", 2.5, 2, 2),
        ("c", None, None, 3),
    ]
    assert tuples(fx_lookup_outcomes(spark, out)) == [(RUN, "USD", 3.97, 1, True)]
    events_df = producer_daily_run(spark, input_dir, responses_dir=out).filter(
        "asset_id is null"
    )
    assert tuples(events_df, "event_key") == [("USD_PLN",), ("Ż +",), ("Ż +",)]


def test_client_makes_three_attempts_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(services.time, "sleep", delays.append)
    assert list(ServiceClient("", "", "").attempts()) == [1, 2, 3]
    assert delays == [1, 2]


@pytest.mark.parametrize(
    "failure, answer",
    [
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_error_returns_response_and_network_error_has_no_status(
    monkeypatch, failure, answer
):
    def fake_urlopen(url: str, timeout: float):
        assert timeout == 10
        raise failure

    monkeypatch.setattr(services.urllib.request, "urlopen", fake_urlopen)
    assert ServiceClient("", "", "").ask("https://market.example/")[:2] == answer
