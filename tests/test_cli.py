"""Tests that the CLI exposes every job and its job-specific options."""

import json
import shutil
from pathlib import Path

import pytest

from fieldlore import cli
from tests.support.tables import at


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []


def test_streaming_job_accepts_source_directory(
    spark, odd_dir, store, tmp_path, capsys
):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(f"{odd_dir}/load_log.parquet", tmp_path / "arrivals")
    options = [
        "--input",
        odd_dir,
        "--output",
        store.root,
        "--load-log",
        str(tmp_path / "arrivals"),
    ]
    cli.main(["stream_load_health", *options])
    assert "2025-01-15" in capsys.readouterr().out
