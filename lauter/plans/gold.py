"""The gold job: aggregate silver into data marts for analysts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.operators.cleaning import filter_by_flag
from lauter.operators.joins import union_all
from lauter.operators.ranking import ranking_order, top_k
from lauter.operators.summaries import RowCounter, count_by
from lauter.plans.silver import SilverTable, nullify_empty_partition_values
from lauter.schemas import BIGINT, STRING, build_schema
from lauter.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

TOP_STATES = 10
TYPE_KEY = ("brewery_type", "country")

MART_SCHEMAS = {
    "breweries_by_type_country": build_schema(
        brewery_type=STRING, country=STRING, count=BIGINT
    ),
    "top_states_active": build_schema(state=STRING, total_breweries=BIGINT),
}


def breweries_by_type_country(silver_df: DataFrame) -> DataFrame:
    """Count breweries by type and country, including closed ones."""
    return count_by(nullify_empty_partition_values(silver_df), TYPE_KEY)


def count_active_breweries_by_state(silver_df: DataFrame) -> DataFrame:
    """Count active breweries by state. States with the same name are combined across countries."""
    active_df = filter_by_flag(
        nullify_empty_partition_values(silver_df), "active_status"
    )
    return count_by(active_df, ["state"], into="total_breweries")


def top_active_states(silver_df: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """Return the ``k`` states with the most active breweries, breaking ties by ascending name."""
    return top_k(
        count_active_breweries_by_state(silver_df),
        ranking_order("total_breweries", "state"),
        k,
    )


class GoldMarts:
    """The gold layer. Each mart is a plain, unpartitioned Parquet table that any tool can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, mart: str, df: DataFrame) -> int:
        """Overwrite a mart and return its row count."""
        counter = RowCounter(df)
        write_table(counter.rows, f"{self.path}/{mart}")
        return counter.total()

    def read(self, mart: str) -> DataFrame:
        """Read a mart by name."""
        return read_table(self.spark, f"{self.path}/{mart}", MART_SCHEMAS[mart])

    def stacked(self) -> DataFrame:
        """Return the union of both marts, with each count column renamed to ``breweries``."""
        mart_dfs = (
            self.read(mart)
            .withColumnRenamed(schema.names[-1], "breweries")
            .withColumn("mart", lit(mart))
            for mart, schema in MART_SCHEMAS.items()
        )
        return union_all(mart_dfs).select("mart", *TYPE_KEY, "state", "breweries")


def run_gold(silver: SilverTable, gold: GoldMarts) -> dict[str, int]:
    """Overwrite both marts from one version of silver, and return their row counts.

    Each run is a full refresh, so rerunning recovers from an interrupted run.
    """
    silver_df = silver.read_existing()
    marts = {
        "breweries_by_type_country": breweries_by_type_country(silver_df),
        "top_states_active": top_active_states(silver_df),
    }
    counts = {mart: gold.write(mart, df) for mart, df in marts.items()}
    log.info(
        "gold: wrote %s",
        " and ".join(f"{n} rows of {mart}" for mart, n in counts.items()),
    )
    return counts
