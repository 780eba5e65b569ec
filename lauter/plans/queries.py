"""Queries that run the medallion layer jobs on the tables in a data directory.

Each query runs its job on new tables in the session's scratch directory and returns the output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, transform, try_variant_get

from lauter.errors import EmptySnapshotError, SnapshotNotFoundError
from lauter.operators.joins import union_all
from lauter.plans import gold, incremental
from lauter.plans.archive import BronzeArchive
from lauter.plans.backfill import Backfill
from lauter.plans.bronze import run_bronze
from lauter.plans.evolution import EvolvingTable, cast_variant_strict
from lauter.plans.gate import QualityGate
from lauter.plans.refresh import Lake, RefreshRun, refresh
from lauter.plans.silver import SilverTable, clean_snapshot, run_silver
from lauter.schemas import RECORD_FIELDS, SILVER_SCHEMA, STATE_KEY
from lauter.sources.bronze import BronzeStore, BronzeTables
from lauter.sources.catalog import load_table
from lauter.sources.scratch import materialize, scratch_path
from lauter.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def _create_silver_table(spark: SparkSession, data_dir: str) -> SilverTable:
    silver = SilverTable(spark, scratch_path(spark, "silver"))
    silver.replace(load_table(spark, data_dir, "silver_breweries"))
    return silver


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every successful crawl as a JSON snapshot, and return the stored records."""
    store = BronzeStore(spark, scratch_path(spark, "bronze"))
    records_df = store.records(
        run_bronze(load_table(spark, data_dir, "api_pages"), store).landed
    )
    return records_df.select(
        "crawl_id",
        records_df["object_key"].alias("snapshot_name"),
        "page",
        records_df["position"].cast("int"),
        *RECORD_FIELDS,
    )


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the partitioned silver table from the latest JSON snapshot."""
    lake = Lake.under(spark, scratch_path(spark, "lake"))
    tables = BronzeTables.load(spark, data_dir)
    lake.bronze.import_tables(tables, [tables.latest()])
    run_silver(lake.bronze, lake.silver)
    return lake.silver.read()


def count_by_type_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by type and country."""
    return gold.breweries_by_type_country(
        load_table(spark, data_dir, "silver_breweries")
    )


def count_active_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active breweries by state name."""
    return gold.count_active_breweries_by_state(
        load_table(spark, data_dir, "silver_breweries")
    )


def top_states_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most active breweries in the latest raw snapshot."""
    bronze = BronzeTables.load(spark, data_dir)
    return gold.top_active_states(clean_snapshot(bronze.records([bronze.latest()])))


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold marts from partitioned silver, and return their union."""
    marts = gold.GoldMarts(spark, scratch_path(spark, "gold"))
    silver = SilverTable(spark, scratch_path(spark, "silver"))
    write_table(
        load_table(spark, data_dir, "silver_breweries"), silver.plain.path, STATE_KEY
    )
    gold.run_gold(silver, marts)
    return marts.stacked()


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold on the API pages, and return the union of the gold marts."""
    lake_dir = scratch_path(spark, "lake")
    lake = Lake.under(spark, lake_dir)
    refresh(
        lake,
        RefreshRun(spark, f"{lake_dir}/run"),
        lambda: load_table(spark, data_dir, "api_pages"),
    )
    return lake.gold.stacked()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into silver, and return the table with each row's merge action."""
    bronze = BronzeTables.load(spark, data_dir)
    return incremental.upsert_silver(bronze, _create_silver_table(spark, data_dir))


def silver_plain_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, upsert and overwrite silver, and return the plain Parquet output after each step."""
    bronze = BronzeTables.load(spark, data_dir)
    silver = _create_silver_table(spark, data_dir)

    def read_published(run_number: int) -> DataFrame:
        df = read_table(spark, silver.plain.path, SILVER_SCHEMA)
        return materialize(df.select(lit(run_number).alias("run"), "*"))

    published_dfs = [read_published(1)]
    for job in (incremental.upsert_silver, run_silver):
        try:
            job(bronze, silver)
        except (EmptySnapshotError, SnapshotNotFoundError) as error:
            log.warning("silver stays as it is: %s", error)
        published_dfs.append(read_published(len(published_dfs) + 1))
    return union_all(published_dfs)


def transliterated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with ASCII transliteration, upsert the latest snapshot, and return the table."""
    path = scratch_path(spark, "silver")
    silver_df = load_table(spark, data_dir, "silver_breweries")
    SilverTable(spark, path, transliterate=True).replace(silver_df)
    reopened = SilverTable(spark, path)
    incremental.upsert_silver(BronzeTables.load(spark, data_dir), reopened)
    return reopened.read()


def silver_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver partitions changed by the latest snapshot, and return the comparison."""
    bronze = BronzeTables.load(spark, data_dir)
    return incremental.refresh_partitions(bronze, _create_silver_table(spark, data_dir))


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update counts by type and country to the latest snapshot, and return a per-group summary."""
    counts = incremental.TypeCountsTable(spark, scratch_path(spark, "counts"))
    initial_df = load_table(spark, data_dir, "silver_breweries")
    return incremental.advance_type_counts(
        counts, BronzeTables.load(spark, data_dir), initial_df
    )


def medallion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every snapshot, and return its counts by type and country."""
    return Backfill(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "backfill")
    ).run()


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot that passes the quality gate, and return every verdict."""
    gate = QualityGate(BronzeTables.load(spark, data_dir), scratch_path(spark, "gate"))
    return gate.publish(SilverTable(spark, scratch_path(spark, "silver")))


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every superseded JSON snapshot, and return the records restored from the archive."""
    store = BronzeStore(spark, scratch_path(spark, "bronze"))
    store.import_tables(BronzeTables.load(spark, data_dir))
    archive = BronzeArchive(store, scratch_path(spark, "archive"))
    archive.take_superseded()
    return archive.restore_all().withColumns(
        {name: col(name)["position"] for name in ("seq", "first_seq")}
    )


def source_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every crawl with schema evolution, and return four of the discovered fields."""
    table = EvolvingTable(spark, scratch_path(spark, "typed"))
    table.append_crawls(load_table(spark, data_dir, "api_pages"))
    owner = table.sent("owner")
    tags = try_variant_get(table.sent("tags"), "$", "array<variant>")
    return table.read().select(
        "response_id",
        "position",
        "crawl_id",
        "id",
        cast_variant_strict(table.sent("verified"), "boolean").alias("verified"),
        array_join(
            transform(tags, lambda tag: cast_variant_strict(tag, "string")), "|"
        ).alias("tags"),
        cast_variant_strict(try_variant_get(owner, "$.id", "variant"), "bigint").alias(
            "owner_id"
        ),
        cast_variant_strict(
            try_variant_get(owner, "$.name", "variant"), "string"
        ).alias("owner_name"),
    )
