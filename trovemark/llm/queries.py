"""Jobs that run each operator on its full table in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.llm import bpe
from trovemark.llm.chunks import resolve_tokenizer_path
from trovemark.llm.class_lm import score_texts, train_class_model
from trovemark.llm.corpus import DOCUMENTS, LABELS, PAGES, assign_fold
from trovemark.llm.exact_dedup import find_exact_duplicates
from trovemark.llm.jaccard import jaccard_components
from trovemark.llm.main_text import extract_main_text
from trovemark.llm.packing import pack_documents
from trovemark.llm.quality import classify_quality
from trovemark.llm.repeated_text import remove_repeats
from trovemark.llm.toxicity import score_toxicity, train_toxicity_model

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def _in_fold(fold: int, num_folds: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(fold)


def classify_quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify quality for documents without a URL, using source as host and language as path."""
    return classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences, returning each chunk's token ids and position."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).drop("text_key")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk and a checksum of its token ids."""
    packed_df = pack_for_training(DOCUMENTS.read(spark, data_dir), tokenizer_dir)
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained on nine of ten folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.decode(bpe.encode(DOCUMENTS.read(spark, data_dir), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a third of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_components(DOCUMENTS.read(spark, data_dir)).drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    return classify_quality_by_source(docs, labels).drop("text_key")
