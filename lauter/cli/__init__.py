"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

A failed job exits with code 1.
"""

import argparse
import logging
from collections.abc import Sequence

from lauter.cli import analyses, layers, streams
from lauter.cli.settings import Settings
from lauter.errors import LauterError

log = logging.getLogger("lauter")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(
        "lauter", description="Jobs for a directory of breweries."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (layers, analyses, streams):
        module.commands.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(Settings(args))
    except LauterError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
