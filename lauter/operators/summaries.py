"""Row counts and count-based aggregations."""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when


class RowCounter:
    """Count a DataFrame's rows with an ``Observation`` to avoid a second pass over the data."""

    def __init__(self, rows: DataFrame) -> None:
        self._unobserved = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, count("*").alias("rows"))

    def total(self) -> int:
        """Return the row count. Call this only after an action on ``rows`` has finished.

        Never undercounts, but may overcount if tasks were rerun after an executor was lost.
        """
        try:
            return self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # When a stage is empty, Spark prunes the plan below it, including any observations.
            return self._unobserved.count()


def count_by(
    rows: DataFrame, keys: Sequence[str], of: str = "*", into: str = "count"
) -> DataFrame:
    """Count the rows in each group, or the non-null values of the column named by ``of``."""
    return rows.groupBy(*keys).agg(count(of).alias(into))


def reaggregate_counts(
    counts: DataFrame, keys: Mapping[str, Column], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace grouping columns with the expressions in ``keys`` and sum ``sum_cols`` per new group.

    Aggregating on raw values before normalizing them processes each distinct value once instead of
    once per row.
    """
    all_keys = [column for column in counts.columns if column not in sum_cols]
    return (
        counts.withColumns(dict(keys))
        .groupBy(*all_keys)
        .agg(*(F.sum(column).alias(column) for column in sum_cols))
    )


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by the lowest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )
