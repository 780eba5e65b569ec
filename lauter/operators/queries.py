"""Standalone queries that each apply one cleaning step to a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, trim

from lauter.functions.listings import clean_type, is_closed
from lauter.functions.text import fold_accents
from lauter.functions.transliteration import Transliterator
from lauter.operators import cleaning
from lauter.operators.dedup import deduplicate_with_counts
from lauter.plans.silver import FOLDED_FIELDS, normalize_records
from lauter.schemas import (
    ADDRESS_FIELDS,
    BIGINT,
    CITY_KEY,
    CLOSED,
    COORDINATE_FIELDS,
    REQUIRED_FIELDS,
    SILVER_SCHEMA,
    UNUSED_FIELDS,
    build_schema,
)
from lauter.sources.catalog import load_table, ensure_min_parallelism


def _load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bronze_records")


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold Latin accents and typographic punctuation in each document to ASCII."""
    documents = ensure_min_parallelism(load_table(spark, data_dir, "documents"))
    return cleaning.normalize(documents, {"text": [fold_accents]})


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw name and location columns alongside their ASCII transliterations."""
    records = _load_raw_records(spark, data_dir)
    to_ascii = Transliterator.for_table(records, FOLDED_FIELDS)
    ascii_columns = (to_ascii(field).alias(f"{field}_ascii") for field in FOLDED_FIELDS)
    return records.select("seq", *FOLDED_FIELDS, *ascii_columns)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the raw name, type and location columns."""
    steps = dict.fromkeys(("name", "brewery_type", *CITY_KEY), [trim])
    return cleaning.normalize(
        _load_raw_records(spark, data_dir).select("seq", *steps), steps
    )


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the raw type and location columns."""
    steps = dict.fromkeys(("brewery_type", *CITY_KEY), [lower])
    return cleaning.normalize(
        _load_raw_records(spark, data_dir).select("seq", *steps), steps
    )


def merge_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the raw address lines into a single ``address`` column."""
    lines = _load_raw_records(spark, data_dir).select("seq", *ADDRESS_FIELDS)
    return cleaning.merge_columns(lines, ADDRESS_FIELDS, "address")


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw coordinates to numbers. Non-numeric values become null."""
    return cleaning.parse_numbers(
        _load_raw_records(spark, data_dir).select("seq", *COORDINATE_FIELDS),
        COORDINATE_FIELDS,
    )


def active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned brewery type and active flag for each raw record."""
    types = _load_raw_records(spark, data_dir).select(
        "seq", clean_type().alias("brewery_type")
    )
    return cleaning.flag_unless_contains(types, "brewery_type", CLOSED, "active_status")


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all silver normalization rules to every raw record, without dropping rows."""
    normalized_columns = [
        name for name in SILVER_SCHEMA.names if name not in ("id", "postal_code")
    ]
    return normalize_records(_load_raw_records(spark, data_dir)).select(
        "seq", *normalized_columns
    )


def drop_null_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records with a null id, name, type, state or country."""
    return cleaning.drop_nulls(_load_raw_records(spark, data_dir), REQUIRED_FIELDS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw address lines and the columns that silver does not use."""
    return _load_raw_records(spark, data_dir).drop(*ADDRESS_FIELDS, *UNUSED_FIELDS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw records and select the silver columns in schema order."""
    return normalize_records(_load_raw_records(spark, data_dir)).select(
        "seq", *SILVER_SCHEMA.names
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw records to the silver schema without normalizing their text."""
    return (
        _load_raw_records(spark, data_dir)
        .transform(cleaning.merge_columns, ADDRESS_FIELDS, "address")
        .transform(cleaning.parse_numbers, COORDINATE_FIELDS)
        .withColumn("active_status", ~is_closed())
        .transform(
            cleaning.conform, build_schema(build_schema(seq=BIGINT), SILVER_SCHEMA)
        )
    )


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver table to active breweries."""
    return cleaning.filter_by_flag(
        load_table(spark, data_dir, "silver_breweries"), "active_status"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by id and object key, keeping the first and counting occurrences."""
    return deduplicate_with_counts(
        _load_raw_records(spark, data_dir), ["id", "object_key"], "seq"
    )
