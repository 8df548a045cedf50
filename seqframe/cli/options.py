"""What the commands share: their arguments, their settings and their session."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from seqframe.settings import PROFILES, Layout, Training
from seqframe.training.network import Network

Commands = argparse._SubParsersAction

_PATHS = {
    "data_dir": "folder of <table>.parquet",
    "inbox": "folder in which Parquet files arrive",
    "input_folder": "text files: a folder, or files, folders and patterns separated by commas",
    "model_path": "folder of a saved model",
    "report_folder": "folder for one text report per run",
    "report_path": "file for the run's text report",
    "store": "folder of the job's tables",
    "vector_file": "headerless word vectors: a file or a folder of parts",
}


def add_command(
    commands: Commands, run: Callable, *paths: str, settings: bool = True
) -> argparse.ArgumentParser:
    """A command that is named and described by the function `run`, and takes these paths."""
    name = run.__name__.replace("_", "-")
    command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    command.set_defaults(run=run)
    for path in paths:
        command.add_argument(path, help=_PATHS[path])
    if settings:
        command.add_argument("--profile", choices=PROFILES, default="standard")
        command.add_argument(
            "--settings", type=Path, help="TOML: [layout], [network], [training]"
        )
    if "input_folder" in paths:
        command.add_argument(
            "--decompress", action="store_true", help="unpack .gz and the like"
        )
    return command


def load_settings(profile: str, file: Path | None) -> tuple[Layout, Network, Training]:
    """A profile's sizes and the default network and training, overridden by a TOML file."""
    tables = tomllib.loads(file.read_text()) if file else {}
    layout = replace(PROFILES[profile], **tables.pop("layout", {}))
    network = Network(dims=layout.dims, **tables.pop("network", {}))
    training = Training(**tables.pop("training", {}))
    if tables:
        raise ValueError(f"unknown entries {sorted(tables)}")
    return layout, network, training


def session() -> SparkSession:
    return SparkSession.builder.appName("seqframe").getOrCreate()
