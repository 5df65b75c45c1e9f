"""Tests for the CLI, including using one job's output tables as the next job's input."""

import json

import pytest

from tests.support import at, make_df
from tickloom import cli
from tickloom.commands import BATCH_COMMANDS, STREAM_COMMANDS
from tickloom.schemas import FEATURE_HISTORY_SCHEMA
from tickloom.store.online import OnlineStore


@pytest.fixture
def run(spark):
    return lambda command_line: cli.run(
        spark, cli.build_parser().parse_args(command_line.split())
    )


@pytest.mark.parametrize(
    "command", [*BATCH_COMMANDS, *STREAM_COMMANDS], ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_lookup_returns_zeros_for_expired_entry(spark, run, tmp_path, capsys):
    computed_at_by_symbol = {"A": at(121), "B": at(0)}
    rows = [
        {"symbol": symbol, "current_price": 7.5, "computed_at": ts}
        for symbol, ts in computed_at_by_symbol.items()
    ]
    OnlineStore(spark, str(tmp_path / "online")).upsert(
        make_df(spark, rows, FEATURE_HISTORY_SCHEMA)
    )
    for symbol in "ab":
        run(f"look-up --online {tmp_path}/online --symbol {symbol}")
    responses = map(json.loads, capsys.readouterr().out.splitlines())
    assert [
        (response["found"], response["current_price"]) for response in responses
    ] == [(True, 7.5), (False, 0)]
