"""Input tables of a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lauter import schemas
from lauter.sources.tables import FILES_PER_BATCH, stream_files

TABLES = {
    "api_pages": schemas.RESPONSE_SCHEMA,
    "bronze_objects": schemas.OBJECT_SCHEMA,
    "bronze_records": schemas.RECORD_SCHEMA,
    "silver_breweries": schemas.SILVER_SCHEMA,
    "known_places": schemas.PLACE_SCHEMA,
    "match_reviews": schemas.VERDICT_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream."""
    # A streaming file source rejects a single file path but accepts a glob that matches it.
    return stream_files(
        spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name], files_per_batch
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    The shuffle pays off before expensive processing of long text. Large tables are returned as is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
