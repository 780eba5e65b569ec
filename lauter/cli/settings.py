"""Command-line options and accessors for the tables they refer to.

Each path option can also be set through an environment variable, such as ``LAUTER_BRONZE`` for
``--bronze``.
"""

import os
import time
from argparse import Action, Namespace
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lauter.errors import MissingSettingError
from lauter.plans.compaction import ROWS_PER_FILE
from lauter.plans.gold import GoldMarts
from lauter.plans.refresh import RETRIES
from lauter.plans.silver import SilverTable
from lauter.schemas import PLACE_SCHEMA, RESPONSE_SCHEMA, VERDICT_SCHEMA
from lauter.session import build_session
from lauter.sources.bronze import BronzeStore
from lauter.sources.paged_api import PagedSource, HttpPageFetcher, crawl
from lauter.sources.tables import read_table
from lauter.sources.timeline import Timeline

_FOLDER_HELP = {
    "source": "the collection's URL, which may hold {page}, or a Parquet log of its responses",
    "bronze": "the folder of raw snapshots",
    "silver": "the silver table",
    "gold": "the folder of gold tables",
    "run": "this run's journal; give the same folder again to resume the run",
    "places": "a Parquet table of valid places",
    "verdicts": "a Parquet table of pairs of listings that were checked by hand",
    "model": "the folder of a model, which is trained if it does not exist yet",
    "data": "a data folder with one <table>.parquet per input table",
    "to": "the folder that the job keeps its tables in",
}

_OPTIONS = {
    "connections": {
        "type": int,
        "default": 8,
        "help": "requests to the source at a time",
    },
    "log-responses": {
        "metavar": "PATH",
        "help": "also append a crawl's responses to this table",
    },
    "transliterate": {
        "action": "store_true",
        "help": "spell all scripts in ASCII from now on",
    },
    "retries": {
        "type": int,
        "default": RETRIES,
        "help": "further attempts at a failed stage",
    },
    "pause": {"type": float, "default": 300.0, "help": "seconds between attempts"},
    "rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the size of a full file",
    },
    "buckets": {
        "type": int,
        "help": "parts of new state tables (default: shuffle partitions)",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, e.g. '1 minute'",
    },
    "save": {
        "metavar": "PATH",
        "help": "write the result to the table PATH/NAME; else print it",
    },
}


@dataclass(frozen=True)
class Settings:
    """Parsed options for a command. The Spark session and tables are opened lazily."""

    options: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one if none is active."""
        return SparkSession.getActiveSession() or build_session(
            f"lauter {self.options.command}"
        )

    def folder(self, name: str) -> str:
        """Return the value of a path option, falling back to its environment variable."""
        path = getattr(self.options, name) or os.environ.get(_get_env_var_name(name))
        if not path:
            raise MissingSettingError(
                f"give --{name} or set {_get_env_var_name(name)}: {_FOLDER_HELP[name]}"
            )
        return path

    def responses(self) -> DataFrame:
        """Return the source's responses from a new crawl or a stored log."""
        source = self.folder("source")
        if not source.startswith(("http://", "https://")) and "{page}" not in source:
            return read_table(self.spark, source, RESPONSE_SCHEMA)
        paged_source = PagedSource(HttpPageFetcher(source), self.options.connections)
        crawl_id = int(time.time())
        return crawl(self.spark, paged_source, crawl_id, self.options.log_responses)

    def bronze(self) -> BronzeStore:
        """Return the bronze store of raw snapshots."""
        return BronzeStore(self.spark, self.folder("bronze"))

    def timeline(self, skip_empty: bool = False) -> Timeline:
        """Return the ordered timeline of snapshots, optionally skipping empty ones."""
        bronze = self.bronze()
        return Timeline(bronze, bronze.snapshots(skip_empty))

    def records(self) -> DataFrame:
        """Read the raw records of all snapshots."""
        bronze = self.bronze()
        return bronze.records(bronze.snapshots())

    def silver(self) -> SilverTable:
        """Return the silver table, which may not exist yet."""
        transliterate = getattr(self.options, "transliterate", False)
        return SilverTable(
            self.spark, self.folder("silver"), transliterate=transliterate
        )

    def breweries(self) -> DataFrame:
        """Read the rows of the silver table."""
        return self.silver().read_existing()

    def gold(self) -> GoldMarts:
        """Return the gold tables."""
        return GoldMarts(self.spark, self.folder("gold"))

    def places(self) -> DataFrame:
        """Read the reference table of valid places."""
        return read_table(self.spark, self.folder("places"), PLACE_SCHEMA)

    def verdicts(self) -> DataFrame:
        """Read the manual review verdicts for listing pairs."""
        return read_table(self.spark, self.folder("verdicts"), VERDICT_SCHEMA)


Command = Callable[[Settings], None]


class CommandRegistry:
    """Registry of subcommands, each defined by a function, its docstring and its options."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, tuple[str, ...], Collection[str]]] = []

    def taking(
        self, *options: str, names: Collection[str] = ()
    ) -> Callable[[Command], Command]:
        """Register a command. If given, ``names`` are the choices for its positional argument."""

        def register(command: Command) -> Command:
            self._declared.append((command, options, names))
            return command

        return register

    def add_to(self, subparsers: Action) -> None:
        """Add a subparser for each registered command."""
        for command, options, names in self._declared:
            name = command.__name__.replace("_", "-")
            help_text = command.__doc__
            parser = subparsers.add_parser(name, help=help_text, description=help_text)
            parser.set_defaults(action=command)
            if names:
                parser.add_argument(
                    "name", choices=names, metavar="NAME", help="%(choices)s"
                )
            for option in options:
                parser.add_argument(
                    f"--{option}",
                    **(_OPTIONS.get(option) or _build_folder_option(option)),
                )


def _build_folder_option(name: str) -> dict[str, str]:
    return {
        "metavar": "PATH",
        "help": f"{_FOLDER_HELP[name]} (default: ${_get_env_var_name(name)})",
    }


def _get_env_var_name(name: str) -> str:
    return f"LAUTER_{name.upper()}"
