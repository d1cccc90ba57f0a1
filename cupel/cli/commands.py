"""Decorator and helpers for declaring CLI commands and their options."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Option = tuple[str, Mapping[str, Any]]
Runner = Callable[[SparkSession, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. If ``run`` returns a DataFrame, up to ``--show`` rows are printed."""

    name: str
    purpose: str
    options: Sequence[Option]
    run: Runner
    epilog: str | None = None

    def add_to(self, subparsers) -> None:
        """Register this command as an ``argparse`` subcommand."""
        parser = subparsers.add_parser(
            self.name,
            help=self.purpose,
            description=self.purpose,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for name, kwargs in self.options:
            parser.add_argument(name, **kwargs)
        parser.add_argument(
            "--show", type=int, default=20, help="result rows to print, if any"
        )
        parser.set_defaults(run=self.run)


def command(*options: Option, epilog: str | None = None) -> Callable[[Runner], Command]:
    """Turn the decorated function into a command, using its name and its docstring as help."""
    return lambda run: Command(
        run.__name__.replace("_", "-"), run.__doc__, options, run, epilog
    )


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Declare a CLI argument. ``kwargs`` are passed to ``add_argument``."""
    return name, {"help": help_text, **kwargs}


def required(name: str, help_text: str, **kwargs: Any) -> Option:
    """Declare a required option."""
    return option(name, help_text, required=True, **kwargs)
