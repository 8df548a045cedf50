"""Command-line interface. Only parses arguments; job logic is in `plans` and `streaming`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

import seqframe
from seqframe.cli import batch, streams
from seqframe.cli.options import load_settings


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seqframe", description=seqframe.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    batch.register(subparsers)
    streams.register(subparsers)

    args = parser.parse_args(argv)
    if "profile" in args:
        try:
            args.layout, args.network, args.training = load_settings(
                args.profile, args.settings
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"bad settings: {error}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seqframe").setLevel(logging.INFO)
    args.run(args)
