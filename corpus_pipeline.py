"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the retained rows of ``docs``
with all their columns. Every column is nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.llm.corpus import DOCUMENTS, LABELS, filter_kept_rows
from trovemark.llm.exact_dedup import find_exact_duplicates
from trovemark.llm.jaccard import jaccard_components
from trovemark.llm.queries import classify_quality_by_source, pack_for_training
from trovemark.llm.repeated_text import strip_repeats
from trovemark.runtime import output_folder
from trovemark.sources.sinks import replace_table


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier. Drops blank texts but does not deduplicate."""
    return filter_kept_rows(
        docs, classify_quality_by_source(docs, LABELS.read(spark, data_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keeps the longest text, then the lowest id."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All blank texts are kept."""
    return filter_kept_rows(docs, jaccard_components(docs))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen passages, recompute ``n_chars`` and drop rows with no text left."""
    stripped_df = strip_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return stripped_df.filter("n_chars > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the packed sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages in order, writing each result to a table that the next stage reads."""
    output_path = output_folder(spark, data_dir, output_dir)
    docs = DOCUMENTS.read(spark, data_dir)
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, data_dir), output_path, name)
    return docs
