"""Commands that build and maintain stored tables."""

import logging

from lauter.cli.settings import CommandRegistry, Settings
from lauter.errors import EmptySnapshotError
from lauter.history.changes import update_change_feed
from lauter.history.versions import VersionHistory
from lauter.plans import compaction, incremental
from lauter.plans import refresh as refreshing
from lauter.plans.archive import BronzeArchive
from lauter.plans.backfill import Backfill
from lauter.plans.evolution import EvolvingTable
from lauter.plans.gate import QualityGate
from lauter.plans.gold import run_gold
from lauter.plans.silver import run_silver
from lauter.quality.quarantine import quarantine_rejects
from lauter.quality.validation import validate_silver
from lauter.reports.warehouse import WarehouseExport

log = logging.getLogger(__name__)
commands = CommandRegistry()

_CRAWL = ("source", "connections", "log-responses")


@commands.taking(
    *_CRAWL, "bronze", "silver", "gold", "run", "transliterate", "retries", "pause"
)
def refresh(settings: Settings) -> None:
    """Run the bronze, silver and gold stages in order, with retries."""
    options = settings.options
    log.info("refreshing from %s", settings.folder("source").partition("?")[0])
    lake = refreshing.Lake(settings.bronze(), settings.silver(), settings.gold())
    run = refreshing.RefreshRun(
        settings.spark, settings.folder("run"), options.retries, options.pause
    )
    refreshing.refresh(lake, run, settings.responses)


@commands.taking(*_CRAWL, "bronze")
def bronze(settings: Settings) -> None:
    """Crawl the source and land it as a raw snapshot."""
    bronze_store = settings.bronze()
    refreshing.land_or_fail(settings.responses(), bronze_store)


@commands.taking("bronze", "silver", "transliterate")
def silver(settings: Settings) -> None:
    """Clean the latest snapshot and overwrite silver with it."""
    run_silver(settings.bronze(), settings.silver())


@commands.taking("silver", "gold")
def gold(settings: Settings) -> None:
    """Rebuild both gold tables from silver."""
    run_gold(settings.silver(), settings.gold())


@commands.taking("bronze", "silver", "to", "transliterate")
def gate(settings: Settings) -> None:
    """Overwrite silver with the latest snapshot that passes the quality gate."""
    QualityGate(settings.bronze(), settings.folder("to")).publish(settings.silver())


@commands.taking("bronze", "silver", "transliterate")
def upsert(settings: Settings) -> None:
    """Upsert the latest snapshot into silver, keeping breweries missing from the snapshot."""
    incremental.upsert_silver(settings.bronze(), settings.silver())


@commands.taking("bronze", "silver", "transliterate")
def refresh_partitions(settings: Settings) -> None:
    """Rewrite only the silver partitions that changed in the latest snapshot."""
    incremental.refresh_partitions(settings.bronze(), settings.silver())


@commands.taking("bronze", "silver", "to")
def update_counts(settings: Settings) -> None:
    """Apply the latest snapshot to stored counts by type and country, initialized from silver."""
    counts_table = incremental.TypeCountsTable(settings.spark, settings.folder("to"))
    bronze_store = settings.bronze()
    silver_table = settings.silver()
    (latest_snapshot,) = bronze_store.counted([bronze_store.latest()])
    if not latest_snapshot.records:
        raise EmptySnapshotError(f"{latest_snapshot.object_key} has no records")
    incremental.advance_type_counts(
        counts_table, bronze_store, silver_table.read(), silver_table.transliterate
    )


@commands.taking("silver", "rows-per-file")
def compact(settings: Settings) -> None:
    """Compact silver partitions that have too many files or oversized files."""
    compaction.compact(settings.silver(), rows_per_file=settings.options.rows_per_file)


@commands.taking("silver")
def folders(settings: Settings) -> None:
    """List the silver table's current and unused version directories."""
    silver_table = settings.silver()
    for status, paths in (
        ("current", silver_table.data_paths()),
        ("unused", silver_table.unused_folders()),
    ):
        for path in paths:
            print(status, path)


@commands.taking("bronze", "to")
def archive(settings: Settings) -> None:
    """Archive superseded snapshots and list the JSON paths that bronze no longer needs."""
    bronze_store = settings.bronze()
    BronzeArchive(bronze_store, settings.folder("to")).take_superseded()
    for path in bronze_store.retired_paths():
        print("unused", path)


@commands.taking(*_CRAWL, "to")
def evolve(settings: Settings) -> None:
    """Append new crawls to a typed table with schema evolution."""
    EvolvingTable(settings.spark, settings.folder("to")).append_crawls(
        settings.responses()
    )


@commands.taking("bronze", "to")
def backfill(settings: Settings) -> None:
    """Backfill silver and the counts by type and country for every snapshot."""
    Backfill(settings.bronze(), settings.folder("to")).run()


@commands.taking("bronze", "to")
def changes(settings: Settings) -> None:
    """Update the change feed with added, removed and changed records."""
    update_change_feed(settings.bronze(), settings.folder("to"))


@commands.taking("bronze", "to")
def versions(settings: Settings) -> None:
    """Update the version history of each brewery."""
    VersionHistory(settings.spark, settings.folder("to")).merge(settings.bronze())


@commands.taking("bronze", "to")
def quarantine(settings: Settings) -> None:
    """Quarantine the records that silver drops, with their rejection reasons."""
    quarantine_rejects(settings.bronze(), settings.folder("to"))


@commands.taking("silver", "places", "to")
def validate(settings: Settings) -> None:
    """List and count validation rule violations in silver."""
    validate_silver(settings.breweries(), settings.places(), settings.folder("to"))


@commands.taking("silver", "to")
def export(settings: Settings) -> None:
    """Export silver to a new directory as a star schema in CSV."""
    WarehouseExport(settings.spark, settings.folder("to")).write(settings.breweries())
