"""Store all source records in one typed table with automatic schema evolution.

Silver keeps 15 known fields. Here each extra field becomes a column with an inferred type, and new
nested fields widen that column. Values with an incompatible type go into a new column, so the
files of earlier crawls are never rewritten.
"""

import logging
import re
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    parse_json,
    posexplode,
    schema_of_variant,
    to_json,
    try_element_at,
    variant_get,
    when,
)
from pyspark.sql.types import MapType, StructField, StructType, VariantType

from lauter.functions.json_text import split_objects, to_json_line
from lauter.functions.json_types import infer_column_type, widen_type
from lauter.operators.dedup import first_per_key
from lauter.operators.ranking import top_k_per_group
from lauter.plans.crawls import response_record_count
from lauter.schemas import BIGINT, INT, RAW_SCHEMA, RECORD_FIELDS, STRING, build_schema
from lauter.session import preferring
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import read_json
from lauter.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_ORIGIN_SCHEMA = build_schema(response_id=BIGINT, position=INT, crawl_id=BIGINT)
_KNOWN_SCHEMA = build_schema(_ORIGIN_SCHEMA, RAW_SCHEMA)
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A field with more distinct types than this is treated as free-form and stored as a variant.
_MAX_DISTINCT_TYPES = 200


@dataclass(frozen=True)
class AddedColumn:
    """A column added for a source ``field``. ``definition`` is its ``StructField`` as JSON."""

    field: str
    first_crawl: int
    definition: dict

    @property
    def column(self) -> StructField:
        """The column's name and type."""
        return StructField.fromJson(self.definition)


class EvolvingTable:
    """A table with an evolving schema. Commit metadata tracks loaded crawls and added columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def added_columns(self) -> list[AddedColumn]:
        """Return the columns added by schema evolution, oldest first."""
        return [AddedColumn(**entry) for entry in self._table([]).note("columns", [])]

    def read(self) -> DataFrame:
        """Read all crawls with the latest schema. Columns are null in crawls that predate them."""
        return self._table(self.added_columns()).read()

    def sent(self, field: str) -> Column:
        """Coalesce the columns that store an extra source field into a single variant."""
        column_names = [
            added.column.name for added in self.added_columns() if added.field == field
        ]
        values = (when(isnotnull(name), to_json(array(name))) for name in column_names)
        return variant_get(parse_json(coalesce(*values, lit("[]"))), "$[0]", "variant")

    def append_crawls(self, responses_df: DataFrame) -> None:
        """Append a response log's finished crawls in id order, skipping those already loaded.

        Each readable response is loaded once, even if it was superseded or its crawl failed.
        """
        loaded_crawl_ids = self._table([]).note("crawls", [])
        columns = self.added_columns()
        records_df = _parse_records(
            responses_df.filter(~col("crawl_id").isin(loaded_crawl_ids))
        )
        for crawl_id, field_types in sorted(
            _collect_field_types_by_crawl(records_df).items()
        ):
            values = {}
            for field in sorted(field_types):
                target = _add_or_widen_column(
                    field, field_types[field], crawl_id, columns
                )
                value = try_element_at("further", lit(field))
                values[target.name] = value.cast(target.dataType)
            nulls = {c.column.name: lit(None).cast(c.column.dataType) for c in columns}
            crawl_df = records_df.filter(col("crawl_id") == crawl_id).withColumns(
                nulls | values
            )
            loaded_crawl_ids.append(crawl_id)
            self._table(columns).append(
                crawl_df, crawls=loaded_crawl_ids, columns=list(map(asdict, columns))
            )
            log.info(
                "appended crawl %d; the table has %d added columns",
                crawl_id,
                len(columns),
            )

    def _table(self, columns: list[AddedColumn]) -> VersionedTable:
        schema = StructType([*_KNOWN_SCHEMA, *(added.column for added in columns)])
        return VersionedTable(self.spark, self.path, schema)


def cast_variant_strict(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if it holds a value of any other type."""
    return when(schema_of_variant(value) == data_type.upper(), value.cast(data_type))


def _to_json_lines(responses_df: DataFrame) -> DataFrame:
    """Serialise each record as a JSON line, copying its non-null extra fields into ``further``."""

    def is_extra_field(name: Column, value: Column) -> Column:
        return ~name.isin(*RECORD_FIELDS) & ~is_variant_null(value)

    extras = map_filter(parse_json("text").cast("map<string, variant>"), is_extra_field)
    line = to_json_line(
        "text",
        response_id="response_id",
        position=col("index") + 1,
        further=to_json(extras),
    )
    return (
        first_per_key(responses_df, ["response_id"], ["crawl_id"])
        .filter(response_record_count() > 0)
        .select("*", posexplode(split_objects("body")).alias("index", "text"))
        .select("crawl_id", line.alias("line"))
    )


def _parse_records(responses_df: DataFrame) -> DataFrame:
    """Parse records via scratch files, as only Spark's file reader preserves number formatting."""
    spark = responses_df.sparkSession
    path = scratch_path(spark, "records")
    with preferring(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        _to_json_lines(responses_df).write.partitionBy("crawl_id").text(path)
    schema = build_schema(
        _ORIGIN_SCHEMA, record=RAW_SCHEMA, further=MapType(STRING, VariantType())
    )
    return read_json(spark, path, schema).select(
        *_ORIGIN_SCHEMA.names, "record.*", "further"
    )


def _collect_field_types_by_crawl(
    records_df: DataFrame,
) -> dict[int, dict[str, list[str]]]:
    """Collect the distinct value types of each extra field, grouped by crawl."""
    types_df = (
        records_df.select("crawl_id", explode_outer("further").alias("field", "value"))
        .select("crawl_id", "field", schema_of_variant("value").alias("shape"))
        .distinct()
    )
    ranked_df = top_k_per_group(
        types_df, ["crawl_id", "field"], ["shape"], _MAX_DISTINCT_TYPES + 1, "number"
    )
    types_by_crawl: dict[int, dict[str, list[str]]] = {}
    for crawl_id, field, value_type, rank in ranked_df.orderBy("number").collect():
        field_types = types_by_crawl.setdefault(crawl_id, {})
        if field is not None:
            field_types.setdefault(field, []).append(
                value_type if rank <= _MAX_DISTINCT_TYPES else "VARIANT"
            )
    return types_by_crawl


def _add_or_widen_column(
    field: str, value_types: list[str], crawl_id: int, columns: list[AddedColumn]
) -> StructField:
    """Return a column that fits ``value_types``, widening or adding it in ``columns`` in place."""
    for index, added in enumerate(columns):
        widened = (
            widen_type(added.column.dataType, value_types)
            if added.field == field
            else None
        )
        if widened is not None:
            column = StructField(added.column.name, widened)
            columns[index] = replace(added, definition=column.jsonValue())
            return column
    used_names = {
        *_KNOWN_SCHEMA.names,
        *(added.column.name.lower() for added in columns),
    }
    base_name = re.sub(r"\W", "_", field, flags=re.ASCII) or "_"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    column = StructField(
        next(n for n in candidates if n.lower() not in used_names),
        infer_column_type(value_types),
    )
    columns.append(AddedColumn(field, crawl_id, column.jsonValue()))
    return column
