"""Export of silver as a star schema in CSV, for warehouses and BI tools.

The files follow RFC 4180 as bulk loaders interpret it: null is an empty field, an empty string is
``""``, and quotes inside a value are doubled.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from lauter.errors import VerificationError
from lauter.operators.joins import union_all
from lauter.schemas import CITY_KEY, SILVER_SCHEMA
from lauter.sources.files import Location

FACTS = "fact_brewery"
DIMENSIONS = {
    "dim_place": ("place_key", CITY_KEY),
    "dim_type": ("type_key", ("brewery_type", "active_status")),
}

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def build_star_schema(silver: DataFrame) -> dict[str, DataFrame]:
    """Return the fact and dimension tables, keyed by table name.

    Each surrogate key is a hash of the dimension's attributes, so facts get their keys without a
    join and keys are stable across exports.
    """
    keyed_df = silver.withColumns(
        {key: _surrogate(cols) for key, cols in DIMENSIONS.values()}
    )
    dimension_cols = [column for _, cols in DIMENSIONS.values() for column in cols]
    return {
        FACTS: keyed_df.drop(*dimension_cols),
        **{
            name: keyed_df.select(key, *cols).distinct()
            for name, (key, cols) in DIMENSIONS.items()
        },
    }


class WarehouseExport:
    """A new folder with one CSV folder per table. It is complete once ``manifest.json`` exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)

    def write(self, silver: DataFrame) -> None:
        """Write the tables, read them back to validate them, then publish the manifest."""
        tables = build_star_schema(silver)
        for name, df in tables.items():
            writer = df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
            writer.csv((self.root / name).path)
        exported_tables = {
            name: self._read(name, df.schema) for name, df in tables.items()
        }
        counts = self._verify(exported_tables)
        if counts[FACTS] != silver.count():
            raise VerificationError(
                f"{counts[FACTS]} facts were exported, not {silver.count()}"
            )
        manifest = {
            name: {"rows": counts[name], "schema": df.schema.jsonValue()}
            for name, df in tables.items()
        }
        (self.root / "manifest.json").publish_text(json.dumps(manifest, indent=1))

    def manifest(self) -> dict[str, dict]:
        """Read the manifest, which holds each table's row count (``rows``) and ``schema``."""
        return json.loads((self.root / "manifest.json").read_bytes())

    def table(self, name: str) -> DataFrame:
        """Read an exported table using the schema from the manifest."""
        return self._read(name, StructType.fromJson(self.manifest()[name]["schema"]))

    def joined(self) -> DataFrame:
        """Join facts to their dimensions and return the silver columns, followed by the keys."""
        df = self.table(FACTS)
        for name, (key, _) in DIMENSIONS.items():
            df = df.join(self.table(name), key)
        return df.select(*SILVER_SCHEMA.names, *(key for key, _ in DIMENSIONS.values()))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        # Spark reads any string equal to nullValue as null, and the default would also match "".
        reader = self.spark.read.options(
            **_DIALECT, multiLine=True, nullValue=uuid4().hex
        )
        return reader.csv((self.root / name).path, schema, mode="FAILFAST")

    @staticmethod
    def _verify(tables: dict[str, DataFrame]) -> dict[str, int]:
        """Validate that every key has exactly one dimension row and return row counts by table."""
        keys = [col(key).alias(name) for name, (key, _) in DIMENSIONS.items()]
        foreign_keys = tables[FACTS].select(*keys).unpivot([], None, "dimension", "key")
        primary_keys = (
            tables[name]
            .select(lit(name), key, lit(True))
            .toDF("dimension", "key", "defines")
            for name, (key, _) in DIMENSIONS.items()
        )
        totals = (
            union_all([foreign_keys, *primary_keys])
            .groupBy("dimension", "key")
            .agg(
                count("defines").alias("rows"),
                count_if(isnull("defines")).alias("facts"),
            )
            .groupBy("dimension")
            .agg(F.sum("rows"), F.sum("facts"), count_if(col("rows") != 1))
        )
        counts = dict.fromkeys(tables, 0)
        for name, dimension_count, fact_count, bad_keys in totals.collect():
            if bad_keys:
                raise VerificationError(
                    f"{bad_keys} keys do not have exactly one row in {name}"
                )
            counts |= {name: dimension_count, FACTS: fact_count}
        return counts


def _surrogate(columns: Sequence[str]) -> Column:
    """Hash string columns into a 64-bit surrogate key.

    JSON encoding distinguishes nulls from empty strings and preserves column boundaries.
    """
    return xxhash64(to_json(array(*columns)))
