"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from stationflow.cli import batch, reports, streams
from stationflow.session import build_session
from stationflow.storage.scratch import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="stationflow", description="Bike-share data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    reports.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stationflow").setLevel(args.log_level.upper())
    with scratch_scope():
        args.run(build_session(f"stationflow {args.command}", dict(args.conf)), args)
