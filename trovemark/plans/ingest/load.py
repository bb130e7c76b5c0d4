"""Write a batch of decoded records to the three history tables, quarantine and load report."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.runtime import cached, run_concurrently
from trovemark.sources.events import EVENT_TYPES, filter_valid_events, union_histories
from trovemark.sources.sinks import (
    append_batch,
    append_history,
    read_table_or_empty,
    write_report,
)

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"


@contextmanager
def decoded_once(decoded: DataFrame) -> Iterator[DataFrame]:
    """Cache decoded records for reuse across writes, keeping the payload only for rejected ones."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    with cached(decoded.withColumn("payload", payload)) as cached_records:
        yield cached_records


def get_rejected_records(decoded: DataFrame, lineage: Sequence[str]) -> DataFrame:
    """Return invalid records with their rejection reason and original payload."""
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.select(*lineage, "reason", "field_name", "payload")


def count_load_outcomes(decoded: DataFrame) -> DataFrame:
    """Count appended and rejected rows per history table. Unroutable records have a null target."""
    return decoded.groupBy("target").agg(
        F.count_if(F.col("reason").isNull()).alias("rows_appended"),
        F.count("reason").alias("rows_rejected"),
    )


def load_batch(
    decoded: DataFrame, folder: str, batch: str, lineage: Sequence[str]
) -> None:
    """Append valid events to the history tables in ``folder`` and quarantine invalid records.

    Every table is written under the same batch name, so the whole batch can be safely retried
    after a partial failure. Counts are reported last, once all other writes have succeeded.
    The ``lineage`` columns identify the source of each row.
    """
    events_by_table = {
        event_type.history: event_type.to_history(
            filter_valid_events(decoded), *lineage
        )
        for event_type in EVENT_TYPES
    }
    run_concurrently(
        decoded.sparkSession,
        *(
            partial(append_history, df, folder, table, batch)
            for table, df in events_by_table.items()
        ),
        partial(
            append_batch,
            get_rejected_records(decoded, lineage),
            folder,
            QUARANTINE,
            batch,
        ),
    )
    write_report(count_load_outcomes(decoded), folder, LOAD_REPORT, batch)


def read_loaded_events(
    decoded: DataFrame, folder: str, lineage: Sequence[str]
) -> DataFrame:
    """Read the events with ``lineage`` values appended to ``folder`` since its last compaction.

    ``decoded`` is used only to derive the table schemas.
    """
    tables = [
        read_table_or_empty(
            event_type.to_history(decoded, *lineage), folder, event_type.history.name
        )
        for event_type in EVENT_TYPES
    ]
    return union_histories(tables, *lineage).dropna("all", subset=list(lineage))
