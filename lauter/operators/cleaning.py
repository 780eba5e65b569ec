"""Row-level cleaning steps. None requires a shuffle, and chained steps plan as one projection."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import BooleanType, StructType

from lauter.functions.columns import all_of
from lauter.functions.numbers import parse_number

TextTransform = Callable[[Column], Column]


def drop_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Blank strings are kept."""
    return rows.filter(all_of(col(column).isNotNull() for column in columns))


def normalize(
    rows: DataFrame, steps: Mapping[str, Sequence[TextTransform]]
) -> DataFrame:
    """Replace each named column with the result of applying its steps in order."""
    return rows.withColumns(
        {
            column: reduce(lambda value, step: step(value), column_steps, col(column))
            for column, column_steps in steps.items()
        }
    )


def merge_columns(
    rows: DataFrame, parts: Sequence[str], into: str, separator: str = ", "
) -> DataFrame:
    """Replace ``parts`` with one concatenated column, skipping nulls but keeping empty strings."""
    merged = rows.withColumn(into, concat_ws(separator, *parts))
    return merged.drop(*(part for part in parts if part != into))


def parse_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; non-numeric values become null."""
    return rows.withColumns({column: parse_number(column) for column in columns})


def flag_unless_contains(
    rows: DataFrame, column: str, token: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag``: false where ``column`` contains ``token``, null where it is null."""
    return rows.withColumn(flag, ~col(column).contains(token))


def filter_by_flag(rows: DataFrame, flag: str) -> DataFrame:
    """Keep rows where ``flag`` is boolean true or the string ``true``.

    The literal matches the column's type, as casting the column would prevent Parquet pushdown.
    """
    is_boolean = isinstance(rows.schema[flag].dataType, BooleanType)
    return rows.filter(col(flag) == (True if is_boolean else "true"))


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types.

    A missing column raises an error. Values that cannot be cast become null.
    """
    return rows.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
