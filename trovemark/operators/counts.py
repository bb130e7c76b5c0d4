"""Expansion of pre-aggregated counts into rows, for aggregates that do not support weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.runtime import materialise

_ROWS_PER_TASK = 2_000_000
_ROWS_PER_RUN = 10_000


def expand_counts(df: DataFrame, count: str) -> DataFrame:
    """Replicate each narrow row by its positive ``count``, keeping partition sizes bounded.

    Large counts are split into chunks, which are repartitioned before being exploded into rows.
    """
    df = materialise(df)
    total_rows = df.agg(F.sum(count)).first()[0] or 0
    remaining = F.explode(F.sequence(count, F.lit(1), F.lit(-_ROWS_PER_RUN)))
    chunks = df.withColumn("_rest", remaining).drop(count)
    chunks = chunks.repartition(total_rows // _ROWS_PER_TASK + 1, *chunks.columns)
    copies = F.array_repeat(
        F.lit(True), F.least("_rest", F.lit(_ROWS_PER_RUN)).cast("int")
    )
    return chunks.withColumn("_copy", F.explode(copies)).drop("_rest", "_copy")
