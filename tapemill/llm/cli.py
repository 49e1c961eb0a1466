"""CLI for the corpus operators. Each command reads a Parquet table and writes its full result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tapemill.llm.exact_dedup import drop_exact_duplicates
from tapemill.llm.lattice import PieceVocabulary
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.packing import assemble_sequences, pack_pieces
from tapemill.llm.quality import drop_low_quality
from tapemill.llm.queries import (
    MAX_HAMMING_DISTANCE,
    PASSAGE_WORDS,
    MAX_SEQUENCE_LENGTH,
    NUM_SHARDS,
    SHINGLE_WORDS,
)
from tapemill.llm.secret_scan import redact_secrets
from tapemill.llm.segmentation import sample_segmentations
from tapemill.llm.sharding import assign_shards, write_shards
from tapemill.llm.simhash import drop_near_duplicates
from tapemill.llm.substring_dedup import remove_repeated_passages
from tapemill.llm.tokens import Vocabulary, tokenize_into_pieces
from tapemill.llm.url_filter import UrlRule, classify_urls, train_url_model
from tapemill.session import build_session

Operator = Callable[[DataFrame, Namespace], DataFrame]


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _add_operator_parser(
    subparsers, name: str, description: str, operator: Operator
) -> ArgumentParser:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.add_argument("--input", required=True, help="a Parquet file or folder")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    parser.set_defaults(operator=operator, write=_write_table)
    return parser


def _parse_url_rule(verdict: str, prefix: str) -> UrlRule:
    host, slash, path = prefix.partition("/")
    return UrlRule(verdict, host.lower(), slash + path)


def _run_url_filter(pages: DataFrame, args: Namespace) -> DataFrame:
    rules = [
        _parse_url_rule(verdict, prefix)
        for verdict in ("allow", "block")
        for prefix in getattr(args, verdict)
    ]
    return classify_urls(
        pages, train_url_model(pages.sparkSession.read.parquet(args.labels)), rules
    )


def _run_near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _run_segmentation(docs: DataFrame, args: Namespace) -> DataFrame:
    vocabulary = PieceVocabulary.load(args.model.read_bytes())
    return sample_segmentations(docs, vocabulary, args.samples, seed=args.seed)


def _run_packing(docs: DataFrame, args: Namespace) -> DataFrame:
    vocabulary = Vocabulary(args.tokenizer.read_bytes(), args.end_id, args.splits_words)
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, vocabulary, args.length), args.length)
    )


def _run_sharding(rows: DataFrame, args: Namespace) -> DataFrame:
    return assign_shards(rows, args.shards, args.seed, args.order_by)


def _add_filter_commands(subparsers) -> None:
    urls_parser = _add_operator_parser(
        subparsers, "urls", "add a verdict on each url", _run_url_filter
    )
    urls_parser.add_argument(
        "--labels",
        required=True,
        help="a Parquet table of url and blocked to learn from",
    )
    for verdict in ("allow", "block"):
        urls_parser.add_argument(
            f"--{verdict}",
            nargs="+",
            default=[],
            metavar="HOST/PATH",
            help=f"prefixes to {verdict}",
        )
    _add_operator_parser(
        subparsers,
        "licenses",
        "add the licence wordings found in each text",
        lambda docs, _: scan_licenses(docs),
    )
    _add_operator_parser(
        subparsers,
        "secrets",
        "mask passwords, keys and tokens",
        lambda docs, _: redact_secrets(docs),
    )
    quality_parser = _add_operator_parser(
        subparsers,
        "quality",
        "drop bad texts",
        lambda docs, args: drop_low_quality(docs, threshold=args.threshold),
    )
    quality_parser.add_argument(
        "--threshold",
        type=float,
        default=0.5,
        help="the least probability of being good to keep",
    )


def _add_dedup_commands(subparsers) -> None:
    _add_operator_parser(
        subparsers,
        "copies",
        "keep one of each group of equal texts",
        lambda docs, _: drop_exact_duplicates(docs),
    )
    near_dedup_parser = _add_operator_parser(
        subparsers,
        "near-copies",
        "keep one of each group of similar texts",
        _run_near_dedup,
    )
    near_dedup_parser.add_argument("--shingle-words", type=int, default=SHINGLE_WORDS)
    near_dedup_parser.add_argument(
        "--max-distance",
        type=int,
        default=MAX_HAMMING_DISTANCE,
        help="in bits of the fingerprint",
    )
    passages_parser = _add_operator_parser(
        subparsers,
        "passages",
        "cut repeated passages",
        lambda docs, args: remove_repeated_passages(docs, args.words),
    )
    passages_parser.add_argument(
        "--words",
        type=int,
        default=PASSAGE_WORDS,
        help="the length of the shortest passage to cut",
    )


def _add_encoding_commands(subparsers) -> None:
    segment_parser = _add_operator_parser(
        subparsers,
        "segment",
        "sample distinct SentencePiece segmentations",
        _run_segmentation,
    )
    segment_parser.add_argument(
        "--model", type=Path, required=True, help="a SentencePiece model file"
    )
    segment_parser.add_argument("--samples", type=int, default=3)
    segment_parser.add_argument("--seed", type=int, default=0)
    pack_parser = _add_operator_parser(
        subparsers,
        "pack",
        "tokenize texts and pack them into training sequences",
        _run_packing,
    )
    pack_parser.add_argument(
        "--tokenizer",
        type=Path,
        required=True,
        help="a definition for the tokenizers library",
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    pack_parser.add_argument(
        "--length",
        type=int,
        default=MAX_SEQUENCE_LENGTH,
        help="the most tokens in a sequence",
    )
    pack_parser.add_argument(
        "--splits-words",
        action="store_true",
        help="faster, for tokenizers that drop white space",
    )
    shard_parser = _add_operator_parser(
        subparsers,
        "shard",
        "shuffle rows reproducibly into one folder per shard",
        _run_sharding,
    )
    shard_parser.add_argument("--shards", type=int, default=NUM_SHARDS)
    shard_parser.add_argument("--seed", type=int, default=0)
    shard_parser.add_argument(
        "--order-by",
        nargs="+",
        default=["doc_id"],
        help="the columns that number the rows",
    )
    shard_parser.set_defaults(write=write_shards)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tapemill.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_filter_commands(subparsers)
    _add_dedup_commands(subparsers)
    _add_encoding_commands(subparsers)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.write(args.operator(spark.read.parquet(args.input), args), args.output)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"tapemill.llm: {error}\n")
