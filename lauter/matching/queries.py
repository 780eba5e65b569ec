"""Entry points that run the matching queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.matching.businesses import concentration_by_state, linked_groups
from lauter.matching.masters import count_masters, with_masters
from lauter.matching.names import misspelt_twins, similar_names
from lauter.sources.catalog import load_table


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings within a city whose names are at most two edits apart."""
    return misspelt_twins(load_table(spark, data_dir, "silver_breweries"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarly named breweries within a state, such as branches or mislocated duplicates."""
    return similar_names(load_table(spark, data_dir, "silver_breweries"))


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id to a business using phone numbers and websites shared in any snapshot."""
    return linked_groups(load_table(spark, data_dir, "bronze_records"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business count and market concentration of each state's active breweries."""
    silver = load_table(spark, data_dir, "silver_breweries")
    return concentration_by_state(silver, linked_listing_groups(spark, data_dir))


def master_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's master id and the number of listings for its brewery."""
    listings = with_masters(load_table(spark, data_dir, "silver_breweries"))
    return listings.select("id", "master_id", "listings")


def counts_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by type and country, before and after deduplication."""
    return count_masters(load_table(spark, data_dir, "silver_breweries"))
