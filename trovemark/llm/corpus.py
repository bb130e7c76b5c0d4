"""Corpus table definitions and helpers for joining results back to their source rows.

``doc_id`` is nullable and not unique, so rows are identified by a composite key of ``doc_id`` and
``text_key``, a hash of the text. Rows that match on both are *duplicate rows*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemark.operators.joins import broadcast_if_small
from trovemark.runtime import materialise
from trovemark.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")

ROW_KEY = ("doc_id", "text_key")
MAX_ID = 2**63 - 1


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def quoted(name: str) -> str:
    """Quote a column name as an identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def id_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.coalesce("doc_id", F.lit(MAX_ID))


def assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id; a null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def texts(docs: DataFrame, **more: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the columns in ``more``, to avoid name collisions."""
    columns = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "text": or_empty("text"),
        **more,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def select_with_text_key(docs: DataFrame, **more: Column) -> DataFrame:
    """Select the same columns as ``texts``, plus ``text_key``."""
    return texts(docs, text_key=F.xxhash64("text"), **more)


def nest_original_columns(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in struct ``original`` to avoid collisions."""
    return select_with_text_key(docs, original=F.struct("*")).drop("text")


def join_on_row_key(
    df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``results_df`` to ``df`` on ``doc_id`` (null-safe) and ``text_key``."""
    right_df = results_df.withColumnsRenamed(
        {"doc_id": "their_id", "text_key": "their_key"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("their_id")) & (
        F.col("text_key") == F.col("their_key")
    )
    return df.join(right_df, join_condition, how).drop("their_id", "their_key")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``decisions``, preserving all columns.

    ``decisions`` has one row per row of ``docs``. If duplicate rows have conflicting decisions, one
    is kept. No text is shuffled as long as the set of dropped keys is small enough to broadcast.
    """
    outcomes_df = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("any"), F.min("kept").alias("all")
    )
    dropped_df = materialise(outcomes_df.filter(~F.col("all")))
    n_dropped, n_conflicts = dropped_df.agg(F.count("*"), F.count_if("any")).first()
    keyed_df = nest_original_columns(docs)
    filtered_df = join_on_row_key(
        keyed_df, broadcast_if_small(dropped_df, n_dropped), "left_anti"
    )
    if n_conflicts:
        conflicts_df = broadcast_if_small(dropped_df.filter(F.col("any")), n_conflicts)
        filtered_df = filtered_df.unionByName(
            join_on_row_key(keyed_df, conflicts_df, "left_semi").dropDuplicates(
                list(ROW_KEY)
            )
        )
    return filtered_df.select("original.*")


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, excluding nulls and ids with conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("most")
    )
    return label_range_df.filter(F.col("label") == F.col("most")).drop("most")
