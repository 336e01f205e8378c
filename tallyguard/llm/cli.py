"""Run one corpus operator from the command line, from a Parquet table to a new one."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyguard.errors import JobError
from tallyguard.llm import language_id, language_model, licenses, mixing, quality
from tallyguard.llm.decontamination import decontaminate
from tallyguard.llm.near_duplicates import remove_near_duplicates
from tallyguard.llm.sharding import assign_shards
from tallyguard.llm.token_counts import count_tokens
from tallyguard.llm.token_store import write_token_store
from tallyguard.llm.tokenizing import TextEncoder
from tallyguard.session import build_session
from tallyguard.sources import files


def _read(spark: SparkSession, path: str) -> DataFrame:
    files.require_exists(spark, path, "table")
    return spark.read.parquet(path)


def _identify_languages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict each document's language with a model trained on a labelled table."""
    identifier = language_id.train_identifier(_read(spark, args.labelled))
    language_id.identify_languages(_read(spark, args.input), identifier).write.parquet(
        args.output
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    deduplicated = remove_near_duplicates(
        _read(spark, args.input),
        shingle_words=args.shingle_words,
        threshold=args.threshold,
    )
    deduplicated.write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove documents that contain a benchmark item."""
    decontaminate(_read(spark, args.input), _read(spark, args.benchmark)).write.parquet(
        args.output
    )


def _mix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Downsample and upsample documents to match a table of source weights."""
    config = mixing.MixConfig(
        _read(spark, args.weights), args.total_share, args.max_copies
    )
    mixing.apply_mix(_read(spark, args.input), config).write.parquet(args.output)


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents as shards of equal byte size, one directory per shard."""
    sharded = assign_shards(_read(spark, args.input), args.shards)
    sharded.write.partitionBy("shard").parquet(args.output)


def _score_perplexity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each document's perplexity with a language model fitted on a training table."""
    model = language_model.train_language_model(_read(spark, args.training))
    language_model.score_documents(_read(spark, args.input), model).write.parquet(
        args.output
    )


def _scan_licenses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect each document's licences. A catalogue directory adds full licence texts to match."""
    catalog = None
    if args.catalog:
        catalog = licenses.standard_catalog(spark).union(
            licenses.read_catalog(spark, args.catalog)
        )
    licenses.scan_licenses(_read(spark, args.input), catalog).write.parquet(args.output)


def _evaluate_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the quality rule ledger, policy verdicts and per-rule ablations."""
    ledger = quality.write_ledger(
        _read(spark, args.input), files.join_path(args.output, "ledger")
    )
    quality.apply_policy(ledger, args.policy).write.parquet(
        files.join_path(args.output, "verdicts")
    )
    quality.compute_rule_ablations(ledger).write.parquet(
        files.join_path(args.output, "ablations")
    )


def _tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode the documents into a token store using a Hugging Face tokenizers file."""
    encoder = TextEncoder.from_file(args.tokenizer, args.end_id)
    write_token_store(_read(spark, args.input), encoder, args.output)


def _count_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count each document's tokens in a directory of flat token files."""
    count_tokens(spark, args.input, args.end_id, dtype=args.dtype).write.parquet(
        args.output
    )


# Maps each command's usage string to its job function and option defaults.
_COMMANDS = {
    "languages input labelled output": (_identify_languages, {}),
    "deduplicate input output": (
        _deduplicate,
        {"--shingle-words": 5, "--threshold": 0.8},
    ),
    "decontaminate input benchmark output": (_decontaminate, {}),
    "mix input weights output": (_mix, {"--total-share": 1.0, "--max-copies": 2}),
    "shard input output": (_shard, {"--shards": 8}),
    "perplexity input training output": (_score_perplexity, {}),
    "licenses input output": (_scan_licenses, {"--catalog": ""}),
    "quality input output": (_evaluate_quality, {"--policy": quality.LATEST_POLICY}),
    "tokenize input tokenizer output": (_tokenize, {"--end-id": 1}),
    "count-tokens input output": (_count_tokens, {"--end-id": 1, "--dtype": "<u2"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="tallyguard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for usage, (job, options) in _COMMANDS.items():
        name, *positionals = usage.split()
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        for option, value in options.items():
            command.add_argument(
                option, type=type(value), default=value, help=f"default {value!r}"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        fs, output_path = files.resolve_hadoop_path(spark, args.output)
        if fs.exists(output_path):
            raise JobError(f"Refusing to replace {args.output}")
        args.job(spark, args)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
