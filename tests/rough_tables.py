"""Generate small input tables that are much dirtier than production data.

All data is synthetic, including the malformed JSON. Low-cardinality keys and timestamps make
ties, duplicates and gaps common, and amounts and timestamps include boundary values.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_envelope_body

NAN, INF = float("nan"), float("inf")

# The last two sort differently by code point and by UTF-16 code unit.
ITEMS = ["Axe", "axe", "Axe ", "", "Żółw + 100%*", "é", "é", "x" * 300, "～", "🐢"]
ASSETS = [f"a{i}" for i in range(30)] + ["A1", "a1 ", "", "ż"]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -2.5,
    4e-10,
    5e-10,
    1.0000000005,
    999999999.9,
    1e9,
    1e300,
]
QUANTITIES = [1, 1, 1, 2, 3, 7, None, 0, -3, 10**9, 10**15]
CURRENCIES = ["PLN", "PLN", "pln", " usd", "USD", "EUR", "zł", "", None]
CATEGORIES = ["Skin", "SKIN", "supply  CRATE", " żółty a-b/c", "", None]
CHANNELS = ["Shop", "shop", "", None]
CURRENCY_PAIRS = [("USD", "PLN")] * 4 + [("usd", "PLN"), ("EUR", "PLN"), ("PLN", "USD")]
TOPICS = [
    *["db-inventory-events", "market-price-events"] * 5,
    *["exchange-rate-events"] * 2,
    "copy.market-price-events",
    "exchange-rate-events.db-inventory-events",
    "Market-Price-Events",
    "heartbeat",
]

# The dates span two month ends and 30 March, when 02:30 falls in the test time zone's DST gap.
DAYS = [date(2025, 2, 20) + timedelta(days=i) for i in range(45) if i % 17 != 5]
TIMES_OF_DAY = [
    time(0),
    time(2, 30),
    time(7),
    time(7),
    time(7),
    time(23, 59, 59, 999999),
]
RUN_TIMESTAMPS = [datetime(2025, 4, 7, 7), datetime(2025, 4, 8, 7, 0, 0, 1)]

EDGE_CASE_FIELDS = {
    "asset_id": [None, "", 17],
    "item_id": [None, 17, True],
    "buy_date": [None, "", "2025-02-30", "2025-3-1", 20250301],
    "buy_price": [None, "12.5", "12,5", "NaN", True, 1e12],
    "quantity": [None, 3.0, "3", 3.5, 2**63, [1]],
    "price_usd": [None, "1e2", "", 0, -1, 1e9],
    "rate": [None, "4.1", "abc", 0, 1e9],
    "from_currency": [None],
    "timestamp": [None, "2025-04-01", "2025-04-01 07:00:00", "2025-04-31T07:00:00", 5],
}
PRICE_BODIES = [
    '{"success":true,"lowest_price":"$2,071.40"}',
    '{"success":true,"lowest_price":" -$3 ","more":{"a":[1]}}',
    '{"lowest_price":"$7.10","success":true}',
    '{"success":true,"lowest_price":"--"}',
    '{"success":true,"lowest_price":"$1e3"}',
    '{"success":true,"lowest_price":4.5}',
    '{"success":"true","lowest_price":"$4"}',
    '{"success":false,"lowest_price":"$4"}',
    '{"success":true}',
]
RATE_BODIES = [
    '{"rates":[{"mid":3.9712}]}',
    '{"rates":[{"mid":"4.05"},{"mid":9}]}',
    '{"rates":[{"mid":null},{"mid":9}]}',
    '{"rates":[{"mid":"NaN"}]}',
    '{"rates":{"mid":4}}',
    '{"rates":[]}',
    "{}",
]
EDGE_CASE_ENVELOPES = [
    "{}",
    '{"records":{}}',
    '{"records":null}',
    '{"records":[]}',
    '{"records":{"market-price-events-0":[]}}',
    '{"records":{"market-price-events-0":null}}',
    '{"records":{"market-price-events-0":{"value":"e30="}}}',
    '{"records":{"market-price-events-0":[{"value":"***"},{"value":null},{},null,5]}}',
]


class _RowGenerator(Random):
    def moment(self, days: list[date] = DAYS) -> datetime:
        return datetime.combine(self.choice(days), self.choice(TIMES_OF_DAY))

    def amount(self, base_amount: float) -> float | None:
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_AMOUNTS)
        return round(
            base_amount
            * self.choice([0.9, 1, 1, 1.1, 1.21, 3, self.uniform(0.8, 1.2)]),
            3,
        )

    def damaged(self, text: str) -> str | None:
        corrupt_variants = [
            None,
            "",
            "null",
            f"[{text}]",
            f"{text} x",
            text[: self.randrange(len(text))],
        ]
        return self.choice(corrupt_variants) if self.random() < 0.08 else text

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def snapshot(self, asset_id: str) -> tuple:
        """Return the asset's usual attributes, or occasionally one of two alternative sets."""
        asset_rng = _RowGenerator(f"{asset_id}{self.choice('0000000012')}")
        buy_date = asset_rng.choice(
            [None, date(1999, 12, 31), date(2030, 1, 1), *DAYS[::4]]
        )
        attributes = map(
            asset_rng.choice, (CURRENCIES, QUANTITIES, CATEGORIES, CHANNELS)
        )
        return (
            asset_id,
            asset_rng.choice([*ITEMS, "Axes", "never"]),
            buy_date,
            asset_rng.amount(40),
            *attributes,
        )

    def holding(self, asset_id: str) -> dict:
        return {
            "asset_id": asset_id,
            "item_id": self.choice([None, *ITEMS[:6], "Axe", "Axe"]),
            "buy_price": self.choice([None, None, Decimal("12.5"), Decimal(-1)]),
            "buy_currency": self.choice([None, None, " pln", "EUR"]),
            "buy_date": self.choice(
                [None, "", "2025-02-30", "1.3.2025", *["2025-03-01"] * 6]
            ),
            "category": self.choice(CATEGORIES),
            "quantity": self.choice([None, None, Decimal("2.9"), Decimal("-0.5")]),
        }

    def put(self) -> str | None:
        key = self.choice(
            [{"S": self.choice([*ASSETS[:12], "new"])}] * 8 + [{"N": "1"}, "a1"]
        )
        numbers = [
            {"N": text} for text in ("2", "1.0000000005", "1e3", "1e9", "1,5", "")
        ]
        item = {
            "asset_id": key,
            "item_id": self.choice([{"S": self.choice(ITEMS)}, {"NULL": True}]),
            self.choice(["buy_price", "quantity"]): self.choice([*numbers, {"S": "2"}]),
            self.choice(["category", "colour"]): {"S": "Skin"},
        }
        return self.damaged(json.dumps(item))

    def payload(self, topic: str) -> str | None:
        if "inventory" in topic:
            field_names = "asset_id item_id buy_date buy_price buy_currency quantity category".split()
            fields = dict(
                zip(field_names, self.snapshot(self.choice([*ASSETS, "new"]))),
                buy_price=9.5,
            )
        elif "rate" in topic:
            pair = self.choice(CURRENCY_PAIRS)
            rate = self.choice([3.9, 4, 4.25])
            fields = {"from_currency": pair[0], "to_currency": pair[1], "rate": rate}
        else:
            fields = {
                "item_id": self.choice(ITEMS),
                "price_usd": self.choice([9, 10, 10.9, 11]),
            }
        utc_offset = self.choice(["", "Z", "+00:00", "+00:00", "+05:30", "-01:00"])
        fields["timestamp"] = (
            self.moment([DAYS[3], *DAYS[-7:]]).isoformat() + utc_offset
        )
        if self.random() < 0.3:
            field_name = self.choice(list(EDGE_CASE_FIELDS))
            fields[field_name] = self.choice(EDGE_CASE_FIELDS[field_name])
        return self.damaged(
            json.dumps(fields, default=str, ensure_ascii=self.random() < 0.5)
        )

    def record(self, offset: int) -> tuple:
        topic = self.choice(TOPICS)
        appended_at = datetime(2025, 3, 29, 22) + timedelta(
            seconds=100 * self.randrange(200)
        )
        key = self.choice([None, *ITEMS])
        return topic, self.randrange(2), offset, key, self.payload(topic), appended_at

    def envelope(self) -> str | None:
        payloads_by_partition = {
            f"{topic}-0": [
                b"\xff\xfe" if text is None else text.encode()
                for text in (self.payload(topic) for _ in range(self.randrange(4)))
            ]
            for topic in self.sample(TOPICS, 2)
        }
        return self.damaged(make_envelope_body(payloads_by_partition))

    def answer(self, bodies: list[str]) -> tuple:
        status = self.choice([200] * 8 + [None, 404, 429, 503])
        body = self.damaged(self.choice(bodies))
        return self.randint(1, 3), status, body, self.choice([None, 5, 2**31 - 1])

    def invocation(self) -> tuple:
        function_name = self.choice(
            ["producer", "consumer", "consumer", "Producer", "other"]
        )
        started_at = datetime(2025, 3, 30, 21) + timedelta(
            seconds=150 * self.randrange(160)
        )
        errors = self.choice([0, 0, 0, 0, 1, 2, -1, None])
        return (
            function_name,
            started_at,
            errors,
            self.choice([5, 80, 23999.9, 24000, 48000, 60000, None, NAN]),
        )


def generate_dirty_rows(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    inventory = [rng.holding(asset_id) for asset_id in [*ASSETS[8:], "fresh"]]
    lookup_keys = [(row["asset_id"], row["item_id"] or "Axe") for row in inventory] + [
        ("a0", "Axe")
    ]
    tables_allowing_duplicates = {
        "assets_history": [
            (*rng.snapshot(rng.choice(ASSETS)), rng.moment()) for _ in range(2000)
        ],
        "prices_history": [
            (rng.choice(ITEMS[: rng.choice([4, 10])]), rng.amount(10), rng.moment())
            for _ in range(1500)
        ],
        "exchange_rates": [
            (
                *rng.choice(CURRENCY_PAIRS),
                rng.amount(4) or 0.0,
                rng.choice(["NBP", None]),
                rng.moment(),
            )
            for _ in range(150)
        ],
        "price_responses": [
            (
                i,
                rng.choice(RUN_TIMESTAMPS),
                *rng.choice(lookup_keys),
                *rng.answer(PRICE_BODIES),
            )
            for i in range(200)
        ],
        "fx_responses": [
            (
                i,
                *map(
                    rng.choice,
                    (RUN_TIMESTAMPS, ["USD", "USD", "usd", "EUR"], ["today", "last"]),
                ),
            )
            + rng.answer(RATE_BODIES)
            for i in range(60)
        ],
        "topic_records": [rng.record(offset) for offset in range(2**33, 2**33 + 900)],
        "run_log": [(i, *rng.invocation()) for i in range(400)],
    }
    return {
        **{
            name: rng.with_repeats(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
        "inventory": inventory,
        "inventory_puts": [
            (i, rng.choice(RUN_TIMESTAMPS), rng.put()) for i in range(60)
        ],
        "event_envelopes": [
            (i, RUN_TIMESTAMPS[0], body)
            for i, body in enumerate(
                [*EDGE_CASE_ENVELOPES, *(rng.envelope() for _ in range(80))]
            )
        ],
    }
