"""Field-level audit trail of inventory puts, used to trace and restore previous values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.times import time_literal
from trovemark.operators.joins import lookup
from trovemark.operators.running import previous, with_window_columns
from trovemark.plans.producer.inventory import (
    NUMERIC_FIELDS,
    REJECTED_PUTS,
    decode_puts,
    rejected_puts,
)
from trovemark.runtime import cached, output_folder
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import INVENTORY, INVENTORY_PUTS

AUDIT_TRAIL = "inventory_audit_trail"

_PUT_ORDER = ["put_at", "put_id"]


def _to_string_struct() -> Column:
    """Convert an inventory row to a struct of strings, formatting numbers to nine decimals."""
    return F.struct(
        *(
            (
                F.translate(F.format_number(name, 9), ",", "").alias(name)
                if name in NUMERIC_FIELDS
                else name
            )
            for name in INVENTORY.columns
        )
    )


def changes_by_put(inventory: DataFrame, decoded_puts: DataFrame) -> DataFrame:
    """Return a row with the old and new value of each field a valid put set, cleared or changed."""
    valid_puts = decoded_puts.filter(F.col("reason").isNull())
    states = valid_puts.select(
        "asset_id", *_PUT_ORDER, _to_string_struct().alias("new")
    )
    transitions = with_window_columns(
        states, ["asset_id"], _PUT_ORDER, {"old": previous(F.col("new"))}
    )
    initial_states = inventory.select("asset_id", _to_string_struct().alias("start"))
    field_diffs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.coalesce("old", "start")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in INVENTORY.columns
    ]
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "set").when(new.isNull(), "cleared").otherwise("changed")
    )
    return (
        lookup(transitions, initial_states, ["asset_id"])
        .select("asset_id", *_PUT_ORDER, F.inline(F.array(*field_diffs)))
        .filter(~old.eqNullSafe(new))
        .select(
            "put_id",
            "field_name",
            "asset_id",
            "put_at",
            change_type.alias("change_type"),
            old,
            new,
        )
    )


def restore_inventory(
    inventory: DataFrame, audit_trail: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the audit trail's changes up to ``as_of`` to the initial ``inventory``."""
    change = F.struct(*_PUT_ORDER, "new_value")
    field = F.col("field_name")
    latest_exprs = [
        F.max(F.when(field == name, change)).alias(name) for name in INVENTORY.columns
    ]
    changes = audit_trail.filter(F.col("put_at") <= time_literal(as_of))
    latest_changes = changes.groupBy(F.col("asset_id").alias("changed")).agg(
        F.struct(*latest_exprs).alias("last")
    )

    def restore_column(name: str) -> Column:
        latest = F.col("last")[name]
        dtype = INVENTORY.schema[name].dataType
        return (
            F.when(latest.isNull(), F.col(name))
            .otherwise(latest.new_value.cast(dtype))
            .alias(name)
        )

    joined = inventory.join(
        latest_changes, F.col("asset_id") == F.col("changed"), "full"
    )
    return joined.select(*map(restore_column, INVENTORY.columns))


def inventory_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the rejected puts and an audit trail of each pending put's old and new values.

    If ``as_of`` is set, also restore the inventory to that time from the trail and write it.
    """
    folder = output_folder(spark, data_dir, output_dir)
    inventory = INVENTORY.read(spark, data_dir)
    with cached(decode_puts(INVENTORY_PUTS.read_to_parse(spark, data_dir))) as puts:
        replace_table(rejected_puts(puts), folder, REJECTED_PUTS)
        audit_trail = replace_table(
            changes_by_put(inventory, puts), folder, AUDIT_TRAIL
        )
    if as_of:
        replace_table(
            restore_inventory(inventory, audit_trail, as_of), folder, INVENTORY.name
        )
    return audit_trail
