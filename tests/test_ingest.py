"""Test record validation and ingestion. All malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC
from pathlib import Path

import pytest

from tests.support import (
    append_file,
    parse_datetime,
    make_envelope_body,
    read_output_table,
    tuples,
)
from trovemark.operators.quality import QualityError
from trovemark.plans.ingest.backfill import history_backfill_merge
from trovemark.plans.ingest.envelopes import (
    consumer_envelope_ingest,
    envelope_strict_status,
)
from trovemark.sources.broker import Broker, from_broker_rows, to_broker_rows
from trovemark.sources.events import decode_events
from trovemark.sources.tables import EVENT_ENVELOPES, HISTORIES

INVENTORY = "db-inventory-events"
PRICES = "market-price-events"
RATES = "exchange-rate-events"
NOON = parse_datetime("2025-05-01 12:00")
PRICE = {"item_id": "Axe", "price_usd": 2.5, "timestamp": "2025-05-01T12:00:00Z"}
HOLDING = {**PRICE, "asset_id": "a"}


def payload(fields: dict, **overrides) -> str:
    return json.dumps({**fields, **overrides})


def test_decode_events_reports_first_applicable_rejection_reason(spark):
    valid = payload(PRICE)
    expected = {
        (PRICES, valid): (None, None),
        (f"mirror.{PRICES}-3", f" \n{valid}\n"): (None, None),
        (PRICES, payload(PRICE, price_usd=None, quantity="many", more={"a": [1]})): (
            None,
            None,
        ),
        (INVENTORY, payload(HOLDING, item_id="", quantity="3", buy_price="1.5")): (
            None,
            None,
        ),
        (PRICES.title(), valid): ("unknown_topic", None),
        ("heartbeat", None): ("unknown_topic", None),
        (f"{PRICES}.{INVENTORY}", valid): ("missing_asset_id", "asset_id"),
        (INVENTORY, payload(HOLDING, asset_id="", item_id=None)): (
            "missing_asset_id",
            "asset_id",
        ),
        (PRICES, "{}"): ("missing_required", "item_id"),
        (PRICES, payload(PRICE, price_usd="x", timestamp=None)): (
            "missing_required",
            "timestamp",
        ),
        (RATES, payload(PRICE, from_currency="USD")): (
            "missing_required",
            "to_currency",
        ),
        (INVENTORY, payload(HOLDING, quantity=3.5, buy_date="")): (
            "bad_value",
            "buy_date",
        ),
        (PRICES, payload(PRICE, price_usd=True)): ("bad_value", "price_usd"),
        (PRICES, payload(PRICE, timestamp=1746100800)): ("bad_value", "timestamp"),
    }
    malformed = [
        None,
        "",
        "null",
        "5",
        valid[:-1],
        f"[{valid}]",
        f"{valid},{valid}",
        f"{valid}]}}",
    ]
    malformed += [valid.replace('"', "'"), valid.replace("2.5", "NaN"), f"{valid} x"]
    malformed += [valid + '],"x":[1', valid + ',{}],"x":[1', valid + ',{"_seal":""}]}']
    expected |= {(PRICES, text): ("malformed", None) for text in malformed}
    decoded_df = decode_events(
        spark.createDataFrame(list(expected), "topic string, payload string")
    )
    rows = tuples(decoded_df, "topic", "payload", "reason", "field_name")
    assert {row[:2]: row[2:] for row in rows} == expected


def test_non_string_json_in_string_field_is_coerced_to_string(spark):
    records = [
        (PRICES, payload(PRICE, item_id=value)) for value in (17, True, [1], "ż")
    ]
    decoded_df = decode_events(
        spark.createDataFrame(records, "topic string, payload string")
    )
    assert tuples(decoded_df, "item_id") == [("17",), ("[1]",), ("true",), ("ż",)]


@pytest.fixture
def deliveries(tables) -> str:
    bodies = [
        make_envelope_body(
            {f"{PRICES}-0": [PRICE, PRICE], f"{INVENTORY}-1": [HOLDING, PRICE]}
        ),
        make_envelope_body({f"{PRICES}-0": [PRICE, {}], "heartbeat-0": [{}]}),
        make_envelope_body({f"{PRICES}-0": [PRICE, b"\xff"]}),
        "{}",
        '{"records":{',
    ]
    return tables(event_envelopes=[(i, NOON, body) for i, body in enumerate(bodies)])


def test_invalid_records_are_quarantined_individually_and_reported(
    spark, deliveries, out
):
    loaded_df = consumer_envelope_ingest(spark, deliveries, out)
    assert tuples(loaded_df, "envelope_id") == [(0,), (0,), (0,), (1,), (2,)]
    assert tuples(
        read_output_table(spark, out, "quarantine"), "envelope_id", "reason", "payload"
    ) == [
        (0, "missing_asset_id", payload(PRICE)),
        (1, "missing_required", "{}"),
        (1, "unknown_topic", "{}"),
        (2, "undecodable", "/w=="),
        (4, "unreadable_envelope", '{"records":{'),
    ]
    report_df = read_output_table(spark, out, "load_report")
    assert tuples(report_df, "target", "rows_appended", "rows_rejected") == [
        ("assets_history", 1, 1),
        ("prices_history", 4, 2),
        (None, 0, 2),
    ]
    for history in HISTORIES:
        assert (
            read_output_table(spark, out, history.name).select(history.columns).schema
            == history.schema
        )


def test_duplicate_json_key_or_non_object_entry_does_not_drop_valid_records(
    spark, tables
):
    body = make_envelope_body({PRICES: [PRICE, PRICE]}).replace(
        '{"value"', '{"x":1,"x":2,"value"', 1
    )
    input_dir = tables(
        event_envelopes=[(0, NOON, body), (1, NOON, body.replace("[", "[5,null,", 1))]
    )
    assert (
        tuples(consumer_envelope_ingest(spark, input_dir), "envelope_id")
        == [(0,)] * 2 + [(1,)] * 2
    )
    statuses = tuples(
        envelope_strict_status(spark, input_dir), "envelope_id", "failed", "rows_loaded"
    )
    assert statuses == [(0, False, 2), (1, True, 0)]


def test_strict_load_fails_on_malformed_json_and_writes_nothing(spark, deliveries, out):
    with pytest.raises(QualityError, match="2 unreadable .* envelope 2"):
        consumer_envelope_ingest(spark, deliveries, out, strict=True)
    assert not Path(out).exists()


def test_incremental_run_loads_only_new_envelopes_regardless_of_id_order(
    spark, deliveries, out
):
    consumer_envelope_ingest(spark, deliveries, out)
    body = make_envelope_body({PRICES: [PRICE]})
    append_file(deliveries, EVENT_ENVELOPES, [(9, NOON, body), (-1, NOON, body)])
    for _ in range(2):
        loaded_df = consumer_envelope_ingest(spark, deliveries, out)
        assert tuples(loaded_df, "envelope_id") == [
            (-1,),
            (0,),
            (0,),
            (0,),
            (1,),
            (2,),
            (9,),
        ]


def test_strict_status_reports_all_or_nothing_outcomes(spark, deliveries):
    assert tuples(envelope_strict_status(spark, deliveries)) == [
        (0, False, "Success", "Success", None, 3, 1),
        (1, False, None, "Errors", None, 0, 0),
        (2, True, None, None, None, 0, 0),
        (3, False, None, None, None, 0, 0),
        (4, True, None, None, None, 0, 0),
    ]


def test_backfill_inserts_only_missing_rows_and_is_idempotent(spark, tables, out):
    events = [
        payload(PRICE, timestamp="2025-05-01T14:00:00+02:00"),
        payload(PRICE, price_usd=None),
        payload(PRICE, price_usd=3),
        payload(PRICE, price_usd="3.0"),
    ]
    input_dir = tables(
        topic_records=[
            (PRICES, 0, offset, None, text, NOON) for offset, text in enumerate(events)
        ],
        prices_history=[("Axe", 2.5, NOON), ("Axe", None, NOON)],
    )

    def read_report() -> list[tuple]:
        return tuples(
            read_output_table(spark, out, "backfill_report").filter(
                "target = 'prices_history'"
            )
        )

    assert tuples(history_backfill_merge(spark, input_dir, out), "price_usd") == [
        (3.0,)
    ]
    assert read_report() == [("prices_history", 1, 2)]
    assert history_backfill_merge(spark, input_dir, out).isEmpty()
    assert read_report() == [("prices_history", 0, 3)]


def test_broker_rows_convert_to_and_from_topic_records(spark):
    broker_df = spark.createDataFrame(
        [(b"\xff", "żółw".encode(), PRICES, 3, 2**40, NOON.replace(tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    records_df = from_broker_rows(broker_df)
    assert tuples(records_df) == [(PRICES, 3, 2**40, None, "żółw", NOON)]
    assert tuples(to_broker_rows(records_df), "topic", "key", "value") == [
        (PRICES, None, "żółw")
    ]


def test_subscription_is_authenticated_and_starts_at_latest_offsets():
    # Dummy credentials for testing only.
    broker = Broker("broker.example:9092", "reader", 'not"real')
    options = broker.subscription_options()
    assert options["subscribe"] == f"{INVENTORY},{PRICES},{RATES}"
    assert options["startingOffsets"] == "latest"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="not\"real";'
    )
    assert "real" not in repr(broker)
