"""Ready-made corpus queries. Each applies one operator to all of ``documents.parquet`` in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tapemill.llm.batches import read_tokenizer
from tapemill.llm.columns import collapse_whitespace, text_or_empty
from tapemill.llm.exact_dedup import find_exact_duplicates
from tapemill.llm.lattice import PieceVocabulary
from tapemill.llm.license_templates import BASE_PHRASES
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.packing import pack_pieces
from tapemill.llm.quality import score_quality
from tapemill.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tapemill.llm.segmentation import sample_segmentations
from tapemill.llm.sharding import assign_shards
from tapemill.llm.simhash import find_near_duplicates
from tapemill.llm.substring_dedup import remove_repeated_passages
from tapemill.llm.tokens import Vocabulary, tokenize_into_pieces
from tapemill.session import materialize

NUM_SHARDS = 24
MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
PASSAGE_WORDS = 35


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase count and positions, detected license labels and highest match score."""
    license_spans = col("licenses")
    base_spans = F.filter(
        license_spans,
        lambda span: span["wording"].isin([phrase.wording for phrase in BASE_PHRASES]),
    )

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(license_spans).alias("labels"),
        coalesce(array_max(license_spans["score"]), lit(0.0)).alias("score"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling, its checksum, and its size including an 8-byte header.

    Shards are balanced by row count. Adding a shard redistributes all rows, so ``grown_shard`` is null.
    """
    record_size = octet_length(text_or_empty()).cast("long") + 8
    checksum = crc32(text_or_empty().cast("binary"))
    records_df = read_documents(spark, data_dir).select(
        "doc_id", record_size.alias("size"), checksum.alias("text_crc32")
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(materialize(records_df), NUM_SHARDS).select(
        *records_df.columns, balance_strategy, "shard", "slot", grown_shard
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with inclusion scores and a decoding check."""
    vocabulary = PieceVocabulary.load(read_tokenizer("piece_bpe_32k.model"))
    return sample_segmentations(read_documents(spark, data_dir), vocabulary)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's sequence and offset with a checksum in place of token IDs."""
    tokenizer_definition = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        docs,
        Vocabulary(tokenizer_definition, EOS_TOKEN_ID, splits_words=True),
        MAX_SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document ID in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    return find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, whether it is kept, and its probability of being good."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed in repeated 35-word passages and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_WORDS
    )
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base pattern match counts, a digest of those spans, and all spans with validated keys."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
