"""End-to-end tests that CLI commands write their outputs and can be chained."""

import random

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    reference_token_ids,
    random_text,
    unpack_token_ids,
)
from tests.support import write_table
from tickloom.llm.commands import parse
from tickloom.llm.token_counts import TokenRollup
from tickloom.llm.token_files import read_token_files
from tickloom.llm.tokenizing import get_tokenizer_path


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        options = parse(command_line.split())
        options.pop("command")(spark, **options)

    return run_command


def write_documents(directory, texts: list[str | None]) -> str:
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in enumerate(texts)]
    return write_table(directory, "documents", rows, DOCUMENTS_SCHEMA)


def test_cleaning_commands_can_be_chained(spark, run, tmp_path):
    rng = random.Random(30)
    clean_text = random_text(rng, 90)
    item = random_text(rng, 20)
    message = random_text(rng, 40)
    # The email address is synthetic.
    docs_path = write_documents(
        tmp_path,
        [
            clean_text,
            f"{clean_text} zu",
            f"quoted {item}",
            f"{message} ada@example.org\n{clean_text}",
        ],
    )
    benchmark_path = write_table(
        tmp_path, "benchmark", [(0, item)], "item_id long, text string"
    )
    steps = [
        f"identify-languages --labelled {docs_path}",
        "dedup-lines",
        "dedup-documents",
    ]
    for i, step in enumerate(
        [*steps, f"decontaminate --benchmark {benchmark_path}", "redact"]
    ):
        run(f"{step} --docs {docs_path} --output {tmp_path}/{i}")
        docs_path = f"{tmp_path}/{i}"
    result_df = spark.read.parquet(docs_path).select("doc_id", "lang_pred", "text")
    assert sorted(result_df.collect()) == [
        (0, "aa", clean_text),
        (3, "aa", f"{message} [EMAIL]"),
    ]


def test_token_commands_produce_consistent_token_ids(spark, run, tmp_path):
    text = random_text(random.Random(31), 30)
    ids = reference_token_ids(text)
    common_args = f"--docs {write_documents(tmp_path, [text, None])} --tokenizer {get_tokenizer_path()}"
    for _ in range(2):
        run(
            f"add-counts {common_args} --version v1 --batch first --totals {tmp_path}/totals"
        )
    run(f"encode {common_args} --output {tmp_path}/coded")
    run(f"pack {common_args} --output {tmp_path}/packed")

    assert TokenRollup(spark, f"{tmp_path}/totals").totals().select(
        "n_docs", "n_tokens"
    ).collect() == [(2, len(ids))]
    decoded = read_token_files(spark, f"{tmp_path}/coded").orderBy("doc_id").collect()
    assert [unpack_token_ids(row.ids) for row in decoded] == [[*ids, 2], [2]]
    assert [
        unpack_token_ids(row.ids)
        for row in spark.read.parquet(f"{tmp_path}/packed").collect()
    ] == [[*ids, 0, 0]]
