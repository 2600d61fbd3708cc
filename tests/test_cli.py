"""Command-line entry points."""

import os
import tempfile

import pytest

from marketgrid.__main__ import main, parse


def test_arguments_are_checked():
    with pytest.raises(SystemExit):
        parse(["monthly", "--registers", "r", "--store", "s"])
    with pytest.raises(SystemExit):
        parse(["marts", "--registers", "r", "--store", "s", "--start", "202101"])
    args = parse(["everything", "--registers", "r", "--store", "s", "--start", "202101", "--end", "202103",
                  "--resume"])
    assert args.resume and args.start == "202101"


def test_marts_command_stores_rows(spark, data_root, capsys):
    store = os.path.join(tempfile.mkdtemp(prefix="marketgrid-cli-"), "store")
    assert main(["marts", "--registers", os.path.join(data_root, "sf0.001"), "--store", store,
                 "--start", "202010", "--end", "202012"]) == 0
    assert "marts:" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(store, "marts", "count"))
