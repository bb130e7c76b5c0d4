"""Ingest broker deliveries that batch base64-encoded records in a JSON envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.text import decode_base64_text
from trovemark.operators.documents import with_json_object
from trovemark.operators.quality import QualityError
from trovemark.plans.ingest.load import decoded_once, load_batch, read_loaded_events
from trovemark.runtime import output_folder
from trovemark.sources.events import (
    INVENTORY_EVENTS,
    PRICE_EVENTS,
    RATE_EVENTS,
    EventType,
    decode_events,
)
from trovemark.sources.sinks import (
    append_batch,
    list_completed_batches,
    read_table_or_empty,
)
from trovemark.sources.tables import BATCH_COLUMN, EVENT_ENVELOPES

LOADED_ENVELOPES = "loaded_envelopes"

_LINEAGE_COLUMNS = ["envelope_id"]
_STATUS_COLUMNS = {
    "inventory_status": INVENTORY_EVENTS,
    "prices_status": PRICE_EVENTS,
    "exchange_rates_status": RATE_EVENTS,
}


def unpack_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per record, with its ``topic`` key and base64 ``value``.

    An empty array or envelope yields a row with ``is_record`` false, so every envelope appears in
    the output. An envelope that is not a JSON object with arrays under ``records`` is flagged as
    ``broken`` and keeps its full body as the value. Entries are parsed individually, so a
    malformed entry does not affect the others.
    """
    parsed = F.col("_parsed")
    records_by_topic = F.col("_parsed.records")
    is_well_formed = (
        F.when(parsed.isNull(), False)
        .when(
            records_by_topic.isNull(),
            ~F.array_contains(F.json_object_keys("body"), "records"),
        )
        .otherwise(
            F.forall(
                F.map_values(records_by_topic), lambda entries: entries.isNotNull()
            )
        )
    )
    return (
        with_json_object(
            envelopes, "_parsed", F.col("body"), "records map<string, array<string>>"
        )
        .withColumn("broken", ~is_well_formed)
        .select(
            "envelope_id",
            "broken",
            F.when(F.col("broken"), F.col("body")).alias("body"),
            F.explode_outer(F.when(~F.col("broken"), records_by_topic)).alias(
                "topic", "entries"
            ),
        )
        .select("*", F.posexplode_outer("entries").alias("position", "entry"))
        .select(
            "envelope_id",
            "broken",
            F.col("position").isNotNull().alias("is_record"),
            "topic",
            F.coalesce(F.get_json_object("entry", "$.value"), "body").alias("value"),
        )
    )


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Unpack, decode and validate envelope records. Undecodable values are kept unchanged."""
    payload = F.when(F.col("is_record"), decode_base64_text(F.col("value")))
    reason = (
        F.when(F.col("broken"), "unreadable_envelope")
        .when(
            (F.col("reason") == "malformed") & F.col("payload").isNull(), "undecodable"
        )
        .otherwise(F.col("reason"))
    )
    return (
        decode_events(unpack_envelopes(envelopes).withColumn("payload", payload))
        .withColumns({"reason": reason, "payload": F.coalesce("payload", "value")})
        .drop("value")
    )


def _is_unreadable() -> Column:
    return F.col("broken") | (F.col("is_record") & ~F.col("readable"))


def require_readable(decoded: DataFrame) -> None:
    """Raise ``QualityError`` if any envelope or record cannot be parsed as a JSON object."""
    unreadable_count, first_id = (
        decoded.filter(_is_unreadable()).agg(F.count("*"), F.min("envelope_id")).first()
    )
    if unreadable_count:
        raise QualityError(
            f"{unreadable_count} unreadable bodies or records, the first in envelope {first_id}"
        )


def strict_statuses(envelopes: DataFrame) -> DataFrame:
    """Return the status each envelope would have under all-or-nothing loading.

    A record that is not a JSON object fails the whole envelope, and an invalid event fails all
    rows for its target table. Only inventory records without an asset ID are skipped individually.
    """
    is_skipped = F.col("reason").eqNullSafe("missing_asset_id")
    has_failed = F.bool_or(_is_unreadable())

    def count_records(event_type: EventType) -> tuple[Column, Column]:
        is_candidate = F.col("is_record") & event_type.is_target() & ~is_skipped
        return F.count_if(is_candidate), F.count_if(
            is_candidate & F.col("reason").isNotNull()
        )

    statuses, loaded_count = [], F.lit(0)
    for column_name, event_type in _STATUS_COLUMNS.items():
        candidate_count, invalid_count = count_records(event_type)
        status = F.when(invalid_count > 0, "Errors").when(
            candidate_count > 0, "Success"
        )
        statuses.append(F.when(~has_failed, status).alias(column_name))
        loaded_count += F.when(invalid_count == 0, candidate_count).otherwise(0)
    return (
        decode_envelopes(envelopes)
        .groupBy("envelope_id")
        .agg(
            has_failed.alias("failed"),
            *statuses,
            F.when(has_failed, 0).otherwise(loaded_count).alias("rows_loaded"),
            F.when(has_failed, 0)
            .otherwise(F.count_if(is_skipped))
            .alias("rows_skipped"),
        )
    )


def _exclude_loaded(envelopes: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the envelopes whose ID is not in ``loaded``.

    IDs generally increase, so filtering on the minimum new ID avoids reading bodies from old files.
    """
    new_ids = envelopes.select("envelope_id").join(loaded, "envelope_id", "left_anti")
    is_recent = F.col("envelope_id") >= F.lit(
        new_ids.agg(F.min("envelope_id")).first()[0]
    )
    return envelopes.filter(is_recent).join(
        loaded.filter(is_recent), "envelope_id", "left_anti"
    )


def consumer_envelope_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load new envelopes and return all rows appended so far.

    A batch's envelope IDs are written last and act as its commit marker. Without them, the next
    run rewrites the batch to the same location. With ``strict``, malformed JSON fails the whole
    batch before anything is written, instead of being quarantined.
    """
    folder = output_folder(spark, data_dir, output_dir)
    envelopes = EVENT_ENVELOPES.read_to_parse(spark, data_dir)
    completed_batch_count = len(list_completed_batches(spark, folder, LOADED_ENVELOPES))
    batch = f"envelopes-{completed_batch_count}"
    if completed_batch_count:
        schema_template = envelopes.select(
            "envelope_id", F.lit(batch).alias(BATCH_COLUMN)
        )
        loaded = read_table_or_empty(schema_template, folder, LOADED_ENVELOPES).filter(
            F.col(BATCH_COLUMN) != batch
        )
        envelopes = _exclude_loaded(envelopes, loaded)

    with decoded_once(
        decode_envelopes(envelopes).filter("broken or is_record")
    ) as decoded:
        if strict:
            require_readable(decoded)
        load_batch(decoded, folder, batch, _LINEAGE_COLUMNS)
    append_batch(envelopes.select("envelope_id"), folder, LOADED_ENVELOPES, batch)
    return read_loaded_events(decoded, folder, _LINEAGE_COLUMNS)


def envelope_strict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each envelope's status per target table under all-or-nothing loading."""
    return strict_statuses(EVENT_ENVELOPES.read_to_parse(spark, data_dir))
