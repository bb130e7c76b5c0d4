"""Definitions, serialisation, topic routing and validation for the three event types."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.functions.parsing import (
    parse_date,
    parse_number,
    parse_time,
    parse_whole_number,
)
from trovemark.functions.times import as_utc
from trovemark.operators.documents import with_column_once, with_json_object
from trovemark.sources.tables import (
    ASSETS_HISTORY,
    EXCHANGE_RATES,
    PRICES_HISTORY,
    History,
)

# The payload's event time field and the column it is decoded into.
TIME_FIELD = "timestamp"
EVENT_TIME_COLUMN = "event_ts"

# Fields not listed here remain strings.
_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "buy_date": parse_date,
    "buy_price": parse_number,
    "quantity": parse_whole_number,
    "price_usd": parse_number,
    "rate": parse_number,
    TIME_FIELD: parse_time,
}


@dataclass(frozen=True)
class EventType:
    """A topic and its target history table. Every payload ends with a required event time."""

    topic: str
    history: History
    fields: tuple[str, ...]
    required: tuple[str, ...]

    def is_target(self) -> Column:
        """Return a predicate matching decoded records routed to this type's history table."""
        return F.col("target") == self.history.name

    def to_history(self, events: DataFrame, *lineage_cols: str) -> DataFrame:
        """Project valid events of this type to its history schema, followed by ``lineage_cols``."""
        matched = events.filter(self.is_target())
        return matched.select(
            *self.fields,
            F.col(EVENT_TIME_COLUMN).alias(self.history.time),
            *lineage_cols,
        )

    def encode(self, df: DataFrame, key: Column, event_time: datetime) -> DataFrame:
        """Serialise ``df`` as keyed JSON records for this type's topic, keeping null fields."""
        timestamp = as_utc(event_time).isoformat(timespec="microseconds") + "+00:00"
        payload = F.struct(*self.fields, F.lit(timestamp).alias(TIME_FIELD))
        return df.select(
            F.lit(self.topic).alias("topic"),
            key.alias("msg_key"),
            F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        )


INVENTORY_EVENTS = EventType(
    topic="db-inventory-events",
    history=ASSETS_HISTORY,
    fields=(
        "asset_id",
        "item_id",
        "buy_date",
        "buy_price",
        "buy_currency",
        "quantity",
        "category",
        "purchase_channel",
    ),
    required=("asset_id", "item_id"),
)
PRICE_EVENTS = EventType(
    topic="market-price-events",
    history=PRICES_HISTORY,
    fields=("item_id", "price_usd"),
    required=("item_id",),
)
RATE_EVENTS = EventType(
    topic="exchange-rate-events",
    history=EXCHANGE_RATES,
    fields=("from_currency", "to_currency", "rate", "source"),
    required=("from_currency", "to_currency", "rate"),
)
EVENT_TYPES = (INVENTORY_EVENTS, PRICE_EVENTS, RATE_EVENTS)


def get_payload_fields(kinds: Sequence[EventType] = EVENT_TYPES) -> list[str]:
    """Return the distinct payload fields of the given event types, excluding the event time."""
    return list(dict.fromkeys(name for kind in kinds for name in kind.fields))


def route_topic(topic: Column) -> Column:
    """Map a topic to a history table name by first substring match, or null if none matches."""
    return F.coalesce(
        *(F.when(topic.contains(kind.topic), kind.history.name) for kind in EVENT_TYPES)
    )


def find_unknown_fields() -> Column:
    """Return the keys in a record's ``payload`` that are not in the schema for its ``topic``."""
    topic = F.col("topic")
    known_fields = [
        F.when(topic.contains(k.topic), F.lit([*k.fields, TIME_FIELD]))
        for k in EVENT_TYPES
    ]
    return F.array_except(F.json_object_keys("payload"), F.coalesce(*known_fields))


def _error_when(condition: Column, reason: str, field: str | None = None) -> Column:
    return F.when(condition, F.array(F.lit(reason), F.lit(field)))


def _first_field_error(kind: EventType) -> Column:
    """Return the first field validation error in a parsed payload, in order of severity."""
    raw, typed = F.col("_text"), F.col("_typed")
    errors = []
    if "asset_id" in kind.required:
        missing_asset_id = raw.asset_id.isNull() | (raw.asset_id == "")
        errors.append(_error_when(missing_asset_id, "missing_asset_id", "asset_id"))
    for name in (*kind.required, TIME_FIELD):
        errors.append(_error_when(raw[name].isNull(), "missing_required", name))
    for name in (*kind.fields, TIME_FIELD):
        if name in _FIELD_PARSERS:
            errors.append(
                _error_when(
                    raw[name].isNotNull() & typed[name].isNull(), "bad_value", name
                )
            )
    return F.when(kind.is_target(), F.coalesce(*errors))


@cache
def _build_parse_and_validation_exprs(*kinds: EventType) -> tuple[Column, Column]:
    """Return expressions for the typed fields and first error. Cached, as they are slow to build."""
    raw = F.col("_text")
    typed_fields = [
        name
        for name in (*get_payload_fields(kinds), TIME_FIELD)
        if name in _FIELD_PARSERS
    ]
    error = F.coalesce(
        _error_when(F.col("target").isNull(), "unknown_topic"),
        _error_when(raw.isNull(), "malformed"),
        *(_first_field_error(kind) for kind in kinds),
    )
    return (
        F.struct(
            *(_FIELD_PARSERS[name](raw[name]).alias(name) for name in typed_fields)
        ),
        error,
    )


def decode_events(
    records: DataFrame, kinds: Sequence[EventType] = EVENT_TYPES
) -> DataFrame:
    """Parse and validate each record from its ``topic`` and JSON ``payload``. No shuffle.

    Adds ``target``, the typed fields of ``kinds``, ``event_ts``, ``readable`` (the payload is one
    complete JSON object), and the error ``reason`` and ``field_name`` for invalid records.
    An invalid record never affects other records.
    """
    raw_schema = ", ".join(
        f"{name} string" for name in (*get_payload_fields(kinds), TIME_FIELD)
    )
    typed, error = _build_parse_and_validation_exprs(*kinds)
    routed = records.withColumn("target", route_topic(F.col("topic")))
    parsed = with_json_object(routed, "_text", F.col("payload"), raw_schema)
    return with_column_once(parsed.withColumn("_typed", typed), "_fault", error).select(
        *routed.columns,
        *(
            f"_typed.{name}" if name in _FIELD_PARSERS else f"_text.{name}"
            for name in get_payload_fields(kinds)
        ),
        F.col("_typed")[TIME_FIELD].alias(EVENT_TIME_COLUMN),
        F.col("_text").isNotNull().alias("readable"),
        F.get("_fault", 0).alias("reason"),
        F.get("_fault", 1).alias("field_name"),
    )


def filter_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return decoded.filter(F.col("reason").isNull())


def decode_valid_events(
    records: DataFrame, kinds: Sequence[EventType] = EVENT_TYPES
) -> DataFrame:
    """Decode the valid events of ``kinds``. Other topics are filtered out before parsing."""
    topic = F.col("topic")
    route_filter = route_topic(topic).isin([kind.history.name for kind in kinds])
    # Implied by the routing filter, but unlike it, this can be pushed down to a Parquet scan.
    pushdown_filter = reduce(or_, (topic.contains(kind.topic) for kind in kinds))
    return filter_valid_events(
        decode_events(records.filter(pushdown_filter & route_filter), kinds)
    )


def union_histories(history_dfs: Sequence[DataFrame], *lineage_cols: str) -> DataFrame:
    """Union the three history tables by name, filling missing columns with nulls."""
    tagged_dfs = [
        df.withColumns(
            {
                "target": F.lit(kind.history.name),
                EVENT_TIME_COLUMN: df[kind.history.time],
            }
        )
        for kind, df in zip(EVENT_TYPES, history_dfs, strict=True)
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    return combined.select(
        "target", *lineage_cols, *get_payload_fields(), EVENT_TIME_COLUMN
    )
