"""One command per corpus operator. Each reads a Parquet table and writes its result to a folder that is new."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from shoplake.llm import (
    bpe,
    exact_dedup,
    language,
    near_dedup,
    packing,
    quality,
    sharding,
    token_files,
)
from shoplake.llm.corpus import text_or_empty
from shoplake.llm.fingerprints import with_fingerprints
from shoplake.llm.licenses import scan_licenses
from shoplake.llm.tokenizing import DocumentEncoder
from shoplake.session import build_session

Command = Callable[[DataFrame, Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.run((spark or build_session()).read.parquet(args.documents), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per corpus operator."""
    parser = ArgumentParser(prog="python -m shoplake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, handler: Command, *parent_parsers: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parent_parsers,
        )
        command.add_argument("documents", help="Parquet table with doc_id and text")
        command.add_argument("output", help="folder for the result")
        command.set_defaults(run=handler)
        return command

    tokenizer = ArgumentParser(add_help=False)
    end_id = ArgumentParser(add_help=False)
    tokenizer.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    end_id.add_argument(
        "--end-id", type=int, required=True, help="id that ends each document"
    )

    add("language", _language).add_argument(
        "--train", help="table with lang to learn from; default: the documents"
    )
    add("quality", _quality).add_argument(
        "--labels", required=True, help="table with doc_id and quality"
    )
    add("fingerprint", _fingerprint)
    add("licenses", _licenses)
    add("exact-dedup", _exact_dedup)
    add("near-dedup", _near_dedup).add_argument(
        "--shingle-words", type=int, default=5, help="words per shingle"
    )
    add("encode", _encode, tokenizer)
    add("pack", _pack, tokenizer, end_id).add_argument(
        "--capacity", type=int, default=1024, help="ids per sequence"
    )
    add("write-tokens", _write_tokens, tokenizer, end_id)
    add("shard", _shard).add_argument(
        "--target-bytes", type=int, default=1 << 30, help="bytes of text per shard"
    )
    return parser


def _language(docs: DataFrame, args: Namespace) -> None:
    """Add each document's language."""
    train_df = docs.sparkSession.read.parquet(args.train) if args.train else docs
    language.with_language(docs, language.train(train_df)).write.parquet(args.output)


def _quality(docs: DataFrame, args: Namespace) -> None:
    """Add each document's quality score."""
    model = quality.train(docs, docs.sparkSession.read.parquet(args.labels))
    quality.with_quality(docs, model).write.parquet(args.output)


def _fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Add a fingerprint that does not depend on the order of paragraphs."""
    with_fingerprints(docs).write.parquet(args.output)


def _licenses(files: DataFrame, args: Namespace) -> None:
    """List the licence that each file states or inherits. The table also needs the column path."""
    scan_licenses(files).write.parquet(args.output)


def _exact_dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each text."""
    exact_dedup.drop_exact_duplicates(docs).write.parquet(args.output)


def _near_dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    near_dedup.drop_near_duplicates(
        docs, near_dedup.Similarity(args.shingle_words)
    ).write.parquet(args.output)


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Add each document's ids by a byte-level BPE."""
    bpe.encode(docs, args.tokenizer).write.parquet(args.output)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Write training sequences, padded with the end id."""
    packed_df = packing.pack(
        docs, DocumentEncoder.from_file(args.tokenizer, args.end_id), args.capacity
    )
    packing.padded_sequences(packed_df, args.capacity, args.end_id).write.parquet(
        args.output
    )


def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write bit-packed token files."""
    token_files.write_tokens(
        docs, DocumentEncoder.from_file(args.tokenizer, args.end_id), args.output
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write shards of near equal bytes, cut by size, and by lang and source where the table has them."""
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    sizes_df = docs.select(
        "doc_id",
        *metadata_cols,
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
    )
    assignments_df = sharding.assign_shards(
        sizes_df, [*metadata_cols, "size"], target_bytes=args.target_bytes
    )
    sharding.write_shards(docs, assignments_df, args.output)
