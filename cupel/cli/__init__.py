"""Command-line interface for running jobs manually or from a scheduler."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from cupel.cli import batch, streams
from cupel.errors import MissingInputError, QualityGateError, UsageError
from cupel.session import build_session

log = logging.getLogger("cupel")

EXIT_CODES = {UsageError: 2, MissingInputError: 3, QualityGateError: 4}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Errors not covered by ``EXIT_CODES`` propagate."""
    parser = ArgumentParser(
        prog="cupel", description="Bronze, silver and gold jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except tuple(EXIT_CODES) as error:
        log.error("%s", error)
        return next(
            code for exc_type, code in EXIT_CODES.items() if isinstance(error, exc_type)
        )
    if result is not None and args.show:
        result.show(args.show, truncate=False)
    return 0
