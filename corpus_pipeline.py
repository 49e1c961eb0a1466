"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Edge-case rows are handled as described in ``tapemill.llm``, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tapemill.llm.columns import unique_column_name
from tapemill.llm.exact_dedup import drop_exact_duplicates
from tapemill.llm.quality import drop_low_quality
from tapemill.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    pack_documents,
    read_documents,
)
from tapemill.llm.secret_scan import redact_secrets
from tapemill.llm.simhash import drop_near_duplicates
from tapemill.session import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster of SimHash fingerprints."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` where the text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, col("text")))
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col(original_text_col), text_length).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning the sequence and offset of each chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``. Each result is written to the shared folder and read from there."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
