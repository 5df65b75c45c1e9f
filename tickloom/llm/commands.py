"""CLI jobs that apply the corpus operators to Parquet tables and write to a new directory.

Each job parameter after `spark` becomes a required CLI option. No job overwrites its output.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.errors import InputError
from tickloom.llm import language, packing, pii
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.queries import TOKEN_FILE_EOS_ID, SEQUENCE_EOS_ID
from tickloom.llm.token_counts import TokenRollup, count_tokens, insert_deltas
from tickloom.llm.token_files import write_token_files
from tickloom.session import create_session


def identify_languages(
    spark: SparkSession, docs: str, labelled: str, output: str
) -> None:
    """Add each document's language and score, using profiles fitted on a labelled table's text and lang columns."""
    profiles = language.fit_profiles(spark.read.parquet(labelled))
    language.detect_language(spark.read.parquet(docs), profiles).write.parquet(output)


def dedup_lines(spark: SparkSession, docs: str, output: str) -> None:
    """Deduplicate repeated spans of lines, keeping the first occurrence."""
    remove_repeated_lines(spark.read.parquet(docs)).write.parquet(output)


def dedup_documents(spark: SparkSession, docs: str, output: str) -> None:
    """Keep one document per near-duplicate cluster."""
    drop_near_duplicates(spark.read.parquet(docs)).write.parquet(output)


def decontaminate(spark: SparkSession, docs: str, benchmark: str, output: str) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


def redact(spark: SparkSession, docs: str, output: str) -> None:
    """Replace PII with its entity type, using a model trained on the same documents."""
    docs_df = spark.read.parquet(docs)
    pii.redact(docs_df, pii.train_pii_model(docs_df)).write.parquet(output)


def add_counts(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    version: str,
    batch: str,
    totals: str,
) -> None:
    """Add new documents to a tokenizer version's token totals, unless the batch was already applied."""
    TokenRollup(spark, totals).apply(
        insert_deltas(count_tokens(spark.read.parquet(docs), tokenizer, version)), batch
    )


def encode(spark: SparkSession, docs: str, tokenizer: str, output: str) -> None:
    """Write the documents as Huffman-coded token ids."""
    write_token_files(spark.read.parquet(docs), output, tokenizer, TOKEN_FILE_EOS_ID)


def pack(spark: SparkSession, docs: str, tokenizer: str, output: str) -> None:
    """Write training sequences of at most 2,048 token ids, one per row."""
    chunks = packing.tokenize_and_split(
        spark.read.parquet(docs), tokenizer, SEQUENCE_EOS_ID
    )
    packing.assemble_sequences(packing.pack(chunks)).write.parquet(output)


COMMANDS = (
    identify_languages,
    dedup_lines,
    dedup_documents,
    decontaminate,
    redact,
    add_counts,
    encode,
    pack,
)


def parse(argv: Sequence[str] | None = None) -> dict:
    """Parse command-line arguments into a dict of the selected `command` and its options."""
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{parameter}", required=True)
    return vars(parser.parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command in a new Spark session."""
    options = parse(argv)
    command = options.pop("command")
    with create_session(f"tickloom {command.__name__}") as spark:
        try:
            command(spark, **options)
        except InputError as error:
            raise SystemExit(f"tickloom: {error}") from error
