"""Tests for the CLI, invoked the way a scheduler would invoke it."""

import shlex

import pytest
from candlemill.cli import main
from tests.support import (
    day,
)

# Sequences of dependent commands, each mapped to its expected output row count. The input is one
# symbol with 100 bars, which yield 71 feature rows and 56 samples, 12 of them in the test split.
COMMAND_SEQUENCES = [
    {
        "extract --tables {t} --landing {o}/zone --run-date 2024-07-01 --symbols A": 1,
        "daily-run --tables {t} --landing {o}/zone --trusted {o}"
        " --run-date 2024-07-01 --symbols A B": 2,
        "clean --landing {t}/landing --trusted {o}": 1,
        "load --landing {o}/zone --trusted {o} --out {o}/loaded"
        " --keys landing/01-07-2024/raw_A.csv unknown": 2,
        "extract-requests --tables {t} --landing {o}/zone --outcomes {o}/outcomes": 2,
        "clean-uploads --tables {t} --trusted {o}/logged --outcomes {o}/outcomes --ids 1": 1,
        "consolidate --landing {t}/landing --out {o}": 100,
        "explore-landing --landing {t}/landing --out {o}": 1,
        "training-set-from-landing --landing {t}/landing --out {o}": 56,
        "clean --landing {t}/landing --trusted {o}/checked": 1,
        "explore-landing --landing {t}/landing --trusted {o}/checked --out {o}": 1,
        "training-set-from-landing --landing {t}/landing --trusted {o}/checked --out {o}": 56,
    },
    {
        "features --tables {t} --out {o}": 71,
        "merge --tables {t} --history {o}/a": 101,
        "refresh --tables {t} --history {o}/a --out {o}/b": 72,
        "stream-updates --tables {t} --history {o}/a --checkpoint {o}/c": 101,
        "stream-indicators --tables {t} --history {o}/a --out {o}/d --checkpoint {o}/e": 1,
        "train-symbols --tables {t} --model {o}/m": 12,
        "predict-symbols --tables {t} --model {o}/m --out {o}/f": 1,
        "monitor-symbols --tables {t} --history {o}/a --model {o}/m --out {o}": 1,
        "stream-forecasts --tables {t} --history {o}/a --model {o}/m"
        " --out {o}/g --checkpoint {o}/h": 1,
    },
    {
        "training-set --tables {t} --out {o}": 56,
        "train-market --tables {t} --model {o}/a": 12,
        "predict-market --tables {t} --model {o}/a --out {o}": 1,
        "train-lstm --tables {t} --model {o}/b --epochs 1 --shards 2 --turns 1": 1,
        "predict-lstm --tables {t} --model {o}/b --out {o}": 1,
        "query --name series_head --tables {t} --out {o}": 30,
    },
    {
        "log-arrivals --tables {t} --out {o}/a": 1,
        "stream-landing --landing {t}/landing --trusted {o}/b --checkpoint {o}/c": 1,
        "stream-uploads --tables {t} --trusted {o}/d --checkpoint {o}/e": 1,
        "stream-arrivals --tables {t} --trusted {o}/f --checkpoint {o}/g --landing {t}/landing": 1,
        "stream-progress --tables {t} --out {o}/h --checkpoint {o}/i": 1,
        "stream-bars --tables {t} --out {o}/j --checkpoint {o}/k": 1,
        "stream-alerts --tables {t} --out {o}/l --checkpoint {o}/m": 1,
    },
]


def run_cli(command):
    main(shlex.split(command))


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        run_cli("clean --landing somewhere")
    assert "--trusted" in capsys.readouterr().err
